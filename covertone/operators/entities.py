"""Dictionary-based named-entity spans and person mentions.

Matching is a Spark join, not a per-row library call:

1. Each text is tokenised in the JVM (``regexp_extract_all``), keeping the
   whitespace before every token so a token range re-assembles into exactly the
   text it spans.
2. Candidate spans of 1..n tokens (n = longest dictionary entry) are built in
   the row with higher-order functions and pre-filtered by cheap facts about
   the dictionary (first-character class, length range) before ``inline``.
3. Candidates join the dictionary: a broadcast hash join when its size is
   checked to be small, otherwise a shuffle join of those that a bit set of the
   dictionary lets through. Non-matches are discarded here, before any shuffle.
4. Overlaps are resolved per text: matches sorted by start (longest first) and
   folded left to right with ``aggregate``. Texts keyed by ``post_id`` arrive
   hash-partitioned on it, so this grouping does not shuffle again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertone.functions.text import (
    drop_possessive, indices, normalize_name, token_gaps, tokens,
)
from covertone.sources.tables import join_names


@dataclass(frozen=True)
class DictionaryShape:
    """Small facts about a name dictionary used to prune candidate spans."""

    rows: int
    max_tokens: int
    min_chars: int
    max_chars: int
    all_upper_initial: bool


def dictionary_shape(gazetteer: DataFrame) -> DictionaryShape:
    """One aggregate over the dictionary as it is now; a handful of scalars, measured once per job."""
    s = F.col("surface")
    r = gazetteer.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.size(tokens(s))).alias("max_tokens"),
        F.min(F.length(s)).alias("min_chars"),
        F.max(F.length(s)).alias("max_chars"),
        F.min(s.rlike(r"^\p{Lu}").cast("int")).alias("upper"),
    ).first()
    if not r["rows"]:
        return DictionaryShape(0, 0, 0, 0, True)
    return DictionaryShape(int(r["rows"]), int(r["max_tokens"]), int(r["min_chars"]),
                           int(r["max_chars"]), bool(r["upper"]))


def _candidates(text_col: str, shape: DictionaryShape):
    """Array of struct(start, len, span, key) over all 1..n token windows."""
    toks = F.col("_toks")
    pieces = F.col("_pieces")
    n = shape.max_tokens

    def window_at(i):
        limit = F.least(F.lit(n), F.size(toks) - i)

        def one(length):
            span = F.concat(toks[i], F.array_join(F.slice(pieces, i + 2, length - 1), ""))
            return F.struct(i.alias("start"), length.alias("len"), span.alias("span"))

        return F.transform(F.sequence(F.lit(1), limit), one)

    starts = indices(toks)
    if shape.all_upper_initial:
        starts = F.filter(starts, lambda i: toks[i].rlike(r"^\p{Lu}"))
    flat = F.flatten(F.transform(starts, window_at))
    keyed = F.transform(flat, lambda c: c.withField("key", drop_possessive(c["span"])))
    return F.filter(keyed, lambda c: F.length(c["key"]).between(shape.min_chars, shape.max_chars))


def resolve_matches(texts: DataFrame, gazetteer: DataFrame, text_col: str = "text",
                    shape: DictionaryShape | None = None) -> DataFrame:
    """Per text, the kept dictionary matches as an ordered array ``_k``.

    ``texts`` has a key (e.g. ``post_id``), ``text_col`` and any carried
    columns; the result keeps every column but the text. Texts without matches
    have no row.
    """
    shape = shape or dictionary_shape(gazetteer)
    carried = [c for c in texts.columns if c != text_col]
    t = F.col(text_col)
    prepared = texts.where(t.isNotNull()).select(
        *carried, tokens(t).alias("_toks"), token_gaps(t).alias("_gaps"))
    prepared = prepared.select(
        *carried, "_toks",
        F.transform(F.arrays_zip("_gaps", "_toks"),
                    lambda z: F.concat(z["_gaps"], z["_toks"])).alias("_pieces"))
    if shape.rows == 0:
        prepared = prepared.where(F.lit(False))
        shape = DictionaryShape(0, 1, 0, 0, False)
    cands = prepared.select(*carried, F.inline(_candidates(text_col, shape)))

    matches = join_names(cands, gazetteer.select(F.col("surface").alias("key"), "label"), "key", bounded_by=gazetteer)

    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("start"), (-F.col("len")).alias("neg_len"), F.col("span"), F.col("label"))))
    grouped = matches.groupBy(*carried).agg(ordered.alias("_m"))
    init = F.struct(F.lit(-1).alias("end"),
                    F.array().cast("array<struct<start:int,neg_len:int,span:string,label:string>>")
                    .alias("kept"))

    def step(acc, m):
        take = m["start"] > acc["end"]
        return F.when(take, F.struct(
            (m["start"] - m["neg_len"] - 1).alias("end"),
            F.array_append(acc["kept"], m).alias("kept"))).otherwise(acc)

    return grouped.select(*carried, F.aggregate("_m", init, step)["kept"].alias("_k"))


def entity_spans(texts: DataFrame, gazetteer: DataFrame, text_col: str = "text",
                 shape: DictionaryShape | None = None) -> DataFrame:
    """Kept dictionary matches of every label, one row per match.

    Returns the carried columns plus ``pos`` (0-based order of kept matches in
    the text), ``span`` (text including any possessive) and ``label``.
    """
    kept = resolve_matches(texts, gazetteer, text_col, shape)
    carried = [c for c in kept.columns if c != "_k"]
    out = kept.select(*carried, F.posexplode("_k").alias("pos", "_x"))
    return out.select(*carried, F.col("pos").cast("int").alias("pos"),
                      F.col("_x.span").alias("span"), F.col("_x.label").alias("label"))


def person_mentions(texts: DataFrame, gazetteer: DataFrame, text_col: str = "text",
                    shape: DictionaryShape | None = None) -> DataFrame:
    """Every person mention, one row per occurrence, raw and normalised.

    Overlaps are resolved across all labels first, so a longer organisation
    name hides a surname inside it; ``pos`` then counts person matches only.
    """
    kept = resolve_matches(texts, gazetteer, text_col, shape)
    carried = [c for c in kept.columns if c != "_k"]
    persons = F.filter("_k", lambda m: m["label"] == "PERSON")
    out = kept.select(*carried, F.posexplode(persons).alias("pos", "_x"))
    return out.select(*carried, F.col("pos").cast("int").alias("pos"),
                      F.col("_x.span").alias("raw_name"),
                      normalize_name(F.col("_x.span")).alias("person"))


# A capitalised token: one upper-case letter followed only by lower-case letters.
CAPITALISED = r"^\p{Lu}\p{Ll}+$"


def gazetteer_gaps(texts: DataFrame, gazetteer: DataFrame, min_occurrences: int = 5,
                   text_col: str = "text", shape: DictionaryShape | None = None) -> DataFrame:
    """Frequent adjacent capitalised word pairs that no dictionary match covers.

    A pair is two capitalised tokens separated by exactly one space, neither
    inside a kept match of any label. Kept matches come from
    :func:`resolve_matches` and are joined back by key on the same
    partitioning; pairs are found inside each row.
    """
    carried = [c for c in texts.columns if c != text_col]
    t = F.col(text_col)
    prepared = texts.where(t.isNotNull()).select(
        *carried, tokens(t).alias("_toks"), token_gaps(t).alias("_gaps"))
    kept = resolve_matches(texts, gazetteer, text_col, shape)
    joined = prepared.join(kept.select("post_id", "_k"), "post_id", "left")
    covered = F.flatten(F.transform(
        F.coalesce(F.col("_k"), F.array().cast("array<struct<start:int,neg_len:int,span:string,label:string>>")),
        lambda m: F.sequence(m["start"], m["start"] - m["neg_len"] - 1)))
    toks, gaps = F.col("_toks"), F.col("_gaps")

    def is_pair(i):
        return (toks[i].rlike(CAPITALISED) & toks[i + 1].rlike(CAPITALISED) & (gaps[i + 1] == " ")
                & ~F.array_contains(F.col("_cov"), i) & ~F.array_contains(F.col("_cov"), i + 1))

    starts = F.filter(F.slice(indices(toks), 1, F.greatest(F.size(toks) - 1, F.lit(0))), is_pair)
    pairs = joined.withColumn("_cov", covered).select(
        *carried, F.explode(F.transform(starts, lambda i: F.concat(toks[i], F.lit(" "), toks[i + 1]))).alias("pair"))
    agg = pairs.groupBy("pair").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("posts"),
        F.count_distinct("outlet").alias("outlets"))
    return agg.where(F.col("occurrences") >= min_occurrences)
