"""Finding and removing personal data, and the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A word that comes with such an entity can reveal it even when the entity itself is
gone. How much a word discloses is measured by the documents that hold both: the
information it shares with the entity (pointwise mutual information), as a part of
all the information in the entity. Words above a threshold are removed wherever
they stand, in all documents.

Everything runs as built-in Spark functions, in time that grows with the length of
a text: running sums are taken in parts, and a long text is cut into chunks from
which spans are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.session import cut_lineage
from covertone.sources.tables import possible_rows, read_table

# Possessive quantifiers and look-behinds find the same matches as plain ones
# would, in time that grows with the length of the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")

# In how many documents a word and an entity must meet.
LEAST_MEETINGS = 3
DISCLOSURE = 0.95
# Up to this many words are sent to all tasks to be counted; more are joined by shuffling.
SENT_WORDS = 500_000

SPAN = "struct<start:int,kind:int,end:int>"
# Elements summed up one by one, and characters of a chunk of text.
PART = 32
CHUNK = 4_096
LETTER = r"\p{L}\p{M}"
# Words of one to three letters can be names unless they begin with a small letter.
NAME_OR_LONG = r"^(?:\P{Ll}|.{4})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return ~found.rlike(r"(?:^|\.)0*+(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(12, 19), _luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _before(values: Column, merge: Callable[[Column, Column], Column], depth: int = 3) -> Column:
    """For each element of an array, all elements before it merged into one, beginning with 0."""
    def one_by_one(part: Column, start: Column) -> Column:
        return F.transform(part, lambda _, i: F.aggregate(F.slice(part, F.lit(1), i), start, merge))

    def in_parts(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART).cast("int")),
                            lambda p: F.slice(values, p * PART + 1, F.lit(PART)))
        long = _let(parts, lambda parts: F.flatten(F.zip_with(parts, _before(
            F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge)), merge, depth - 1), one_by_one)))
        return F.when(F.size(values) <= PART, one_by_one(values, F.lit(0))).otherwise(long)

    return _let(values, in_parts if depth else lambda values: one_by_one(values, F.lit(0)))


def _chunks(text: Column) -> Column:
    return F.when(F.length(text) > CHUNK, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))) \
        .otherwise(F.array(text))


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in chunks."""
    first = F.floor(start / CHUNK).cast("int")
    count = F.floor(F.greatest(end - 1, start) / CHUNK).cast("int") - first + 1
    near = F.array_join(F.slice(chunks, first + 1, count), "")
    return near.substr(start - first * CHUNK + 1, end - start)


def _located(text: Column, pattern: str | Column, found: Column, kind: int) -> Column:
    """Spans of all matches ``found`` of a pattern, from the lengths of what lies between them."""
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.length)
    sizes = F.transform(found, F.length)

    def spans(steps: Column) -> Column:
        passed = _before(F.transform(steps, lambda s: s["gap"] + s["size"]), lambda a, b: a + b)
        return F.zip_with(steps, passed, lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + s["gap"] + s["size"]).alias("end")))

    return _let(F.zip_with(gaps, sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size"))), spans)


def _with_base_spans(docs: DataFrame) -> DataFrame:
    """Add ``_base``: spans of all entities that have a valid form."""
    text = F.coalesce("text", F.lit(""))
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]{2}|[0-9][ -][0-9]"),
             "phone": text.contains("+")}
    none = F.array().cast("array<string>")
    found = docs.withColumns({f"_{kind}": F.when(hints[kind], F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                              .otherwise(none) for kind, pattern in PATTERNS.items()})
    spans = [_valid_spans(text, kind, number) for number, kind in enumerate(PATTERNS)]
    return found.withColumn("_base", F.concat(*spans)).drop(*[f"_{kind}" for kind in PATTERNS])


def _valid_spans(text: Column, kind: str, number: int) -> Column:
    matches = F.col(f"_{kind}")
    spans = F.zip_with(_located(text, PATTERNS[kind], matches, number), matches,
                       lambda span, match: F.when(_valid(kind, match), span))
    return F.when(F.exists(matches, lambda match: _valid(kind, match)),
                  F.filter(spans, lambda span: span.isNotNull())).otherwise(F.array().cast(f"array<{SPAN}>"))


def _words(text: Column) -> Column:
    """The distinct words of a text, as they are written."""
    return F.array_distinct(F.split(text, f"[^{LETTER}]+"))


def _among(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of ``words`` whose ``term`` is one of ``terms``."""
    return words.join(F.broadcast(terms) if terms.count() <= SENT_WORDS else terms, "term", "left_semi")


def _beside(held: DataFrame, entities: DataFrame) -> DataFrame:
    """Each ``term`` of the rows that hold one of the entities; most others are left out before the shuffle."""
    return possible_rows(held, entities, "row").join(entities.select("row"), "row", "left_semi") \
        .select("row", F.explode("terms").alias("term"))


def disclosing_terms(based: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Each ``term`` (lower-cased word) that gives some entity away."""
    entities = _let(_chunks(F.col("text")), lambda chunks: F.transform(
        "_base", lambda s: F.lower(_cut(chunks, s["start"], s["end"]))))
    names = F.filter(_words(F.col("text")), lambda word: word.rlike(NAME_OR_LONG))
    held = cut_lineage(based.filter(F.size("_base") > 0).select(
        F.monotonically_increasing_id().alias("row"), F.array_distinct(entities).alias("entities"),
        F.array_distinct(F.transform(names, F.lower)).alias("terms")))
    entities = held.select("row", F.explode("entities").alias("entity"))
    often = entities.groupBy("entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity") >= LEAST_MEETINGS)
    entities = cut_lineage(entities.join(often, "entity"))
    terms = _beside(held, entities)
    beside = cut_lineage(terms.groupBy("term").agg(F.count("*").alias("n_beside")).filter(
        F.col("n_beside") >= LEAST_MEETINGS))
    words = based.select(F.explode(_words(F.lower("text"))).alias("term"))
    counts = _among(words, beside.select("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = float(max(1, based.count()))
    # No word that stands more often without any entity can share enough with one;
    # leaving those out first keeps the number of pairs small.
    most = F.col("n_beside") * max(1.0, total ** (1 - disclosure)) * 1.001
    rare = cut_lineage(beside.join(counts, "term").filter(F.col("n_term") <= most).select("term", "n_term"))
    met = terms.join(rare, "term").join(entities, "row").groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.first("n_entity").alias("n_entity"), F.first("n_term").alias("n_term"))
    shared = F.log(F.col("together") * total / (F.col("n_entity") * F.col("n_term")))
    # An entity that all documents hold tells nothing apart.
    return cut_lineage(met.filter((F.col("together") >= LEAST_MEETINGS) & (F.col("n_entity") < total) & (
        shared >= disclosure * F.log(total / F.col("n_entity")) - 1e-9)).select("term").distinct())


def _term_spans() -> Column:
    """Spans of all words in ``_terms``, without those inside an entity."""
    pattern = F.concat(F.lit(f"(?<![{LETTER}])(?:"), F.array_join("_terms", "|"), F.lit(f")(?![{LETTER}])"))
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    return _let(_located(F.col("text"), pattern, found, len(PATTERNS)), lambda terms: F.when(
        F.size("_base") > 0, _outside(F.array_sort(F.concat("_base", terms)))).otherwise(terms))


def _outside(spans: Column) -> Column:
    """Of sorted spans, the terms that overlap no entity."""
    far = F.lit(2**31 - 1)
    is_term = lambda s: s["kind"] == len(PATTERNS)
    reached = _before(F.transform(spans, lambda s: F.when(is_term(s), 0).otherwise(s["end"])), _larger)
    # The nearest start of an entity further on, as a distance from the end of all texts.
    back = F.transform(F.reverse(spans), lambda s: F.when(is_term(s), 0).otherwise(far - s["start"]))
    ahead = F.reverse(_before(back, _larger))
    free = F.zip_with(F.zip_with(spans, reached, lambda s, at: F.when(is_term(s) & (at <= s["start"]), s)), ahead,
                      lambda s, at: F.when(far - at >= s["end"], s))
    return F.filter(free, lambda s: s.isNotNull())


def find_private_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: personal data and words that disclose it.

    A span has ``start`` and ``end`` (characters, end exclusive) and ``kind``: the
    place in ``KINDS``. Spans are sorted by start, then kind. ``docs`` holds
    ``doc_id``, ``text`` and any other columns, which stay; ``spans`` is replaced.
    Null and empty texts have no spans. Repeated rows get the same spans, and
    count as further evidence.
    """
    docs = docs.drop("spans").withColumn("text_hash", F.hash("text"))
    based = _with_base_spans(docs)
    words = docs.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"),
                        F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    terms = cut_lineage(_among(words, disclosing_terms(based, disclosure)).groupBy("_doc", "_hash").agg(
        F.collect_set("word").alias("_terms")))
    # Most texts hold no disclosing word and stay where they are; only the others are shuffled to meet theirs.
    holders = terms.select(F.col("_doc").alias("doc_id"))
    others = _with_base_spans(possible_rows(docs, holders, "doc_id", "left_anti"))
    joined = _with_base_spans(possible_rows(docs, holders, "doc_id")).join(
        terms, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left") \
        .drop("_doc", "_hash").unionByName(others, allowMissingColumns=True)
    found = F.when(F.col("_terms").isNotNull(), _term_spans()).otherwise(F.array().cast(f"array<{SPAN}>"))
    spans = F.array_sort(F.concat("_base", found))
    return joined.withColumn("spans", spans).drop("_base", "_terms", "text_hash")


def without_private_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<email>``, and remove disclosing words."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in PATTERNS], F.lit(""))

    # Where spans overlap, the first gives the name and all are removed.
    def clean(chunks: Column) -> Column:
        reached = _before(F.transform("spans", lambda s: s["end"]), _larger)
        pieces = F.zip_with("spans", reached, lambda s, at: F.when(
            s["start"] >= at, F.concat(_cut(chunks, at, s["start"]), names[s["kind"]])).otherwise(""))
        last = F.array_max(F.transform("spans", lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), _cut(chunks, last, F.length("text")))

    cleaned = _let(_chunks(F.col("text")), clean)
    found = find_private_data(docs, disclosure)
    return found.withColumn("text", F.when(F.size("spans") > 0, cleaned).otherwise(F.col("text"))).drop("spans")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: how much of each kind, and where."""
    found = find_private_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [_count(number).alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
