"""People whom no dictionary lists, learnt from how texts use the names it does list.

1. A run of capitalised words is a candidate. What stands before and after it, its
   last word and its number of words are its marks; equal ones are counted first,
   so all later steps work on distinct names.
2. Each mark gets odds: how many listed people bear it, against listed places,
   organisations and groups.
3. A candidate is a person if its marks, averaged over its occurrences, speak for
   it. People found this way count as listed in the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertone.session import cut_lineage
from covertone.sources.tables import broadcast_if_small

_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:-[\p{L}\p{M}]++)*+"
# Up to four capitalised words with single spaces, and initials between them.
NAME_PATTERN = rf"(?<![\p{{L}}\p{{M}}]){_WORD}(?: (?:\p{{Lu}}\. )?{_WORD}){{0,3}}"
_TOKEN = r"[\p{L}\p{M}]+|[^\s\p{L}]"
# Words whose first letter tells how they are written: small ones, and capitalised ones within a sentence.
_TELLING = (r"(?<![\p{L}\p{M}])\p{Ll}[\p{L}\p{M}]*+", r"(?<=[\p{L}\p{M},;] )\p{Lu}[\p{L}\p{M}]*+")
MARKS = ("before", "after", "last", "size")

LEAST_OCCURRENCES = 3
ROUNDS = 2


def name_contexts(texts: DataFrame) -> DataFrame:
    """Distinct candidates with their marks and ``n`` occurrences: ``name, before, after, last, size, n``.

    Words that texts mostly write small are no names on their own, and none
    begins a name at the start of a sentence, where every word is capitalised.
    """
    text = F.col("text")
    found = texts.where(text.isNotNull()).select(
        F.regexp_extract_all(text, F.lit(NAME_PATTERN), F.lit(0)).alias("names"),
        F.split(text, NAME_PATTERN, -1).alias("gaps"))
    gaps = F.col("gaps")
    cuts = F.transform("names", lambda name, i: F.struct(
        name.alias("name"), F.lower(F.regexp_extract(F.get(gaps, i), rf"({_TOKEN})\s*$", 1)).alias("before"),
        F.lower(F.regexp_extract(F.get(gaps, i + 1), rf"^(?:['’]s)?\s*({_TOKEN})", 1)).alias("after")))
    names = found.select(F.inline(cuts)).groupBy("name", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    words = texts.select(F.explode(F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in _TELLING])).alias("word"))
    small = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).groupBy(F.lower("word").alias("first")).agg(
        F.sum(F.when(F.col("word") == F.lower("word"), F.col("n")).otherwise(-F.col("n"))).alias("more")) \
        .where(F.col("more") > 0).select("first", F.lit(True).alias("small"))
    first = F.lower(F.regexp_extract("name", r"^[^ ]+", 0))
    opening = F.col("before").rlike(r"^$|^[^\p{L}]$")
    known = names.withColumn("first", first).join(small, "first", "left")
    cut = F.col("small").isNotNull() & opening
    rest = F.regexp_replace("name", r"^[^ ]+ ?(?:\p{Lu}\. )?", "")
    names = known.where(~F.col("small").isNotNull() | F.contains("name", F.lit(" "))).select(
        F.when(cut, rest).otherwise(F.col("name")).alias("name"),
        F.when(cut, F.col("first")).otherwise(F.col("before")).alias("before"), "after", "n")
    # What is left of a cut name may be a small word itself.
    alone = F.when(~F.contains("name", F.lit(" ")), F.lower("name"))
    names = names.withColumn("first", alone).join(small, "first", "left").where("small is null")
    return names.groupBy("name", "before", "after").agg(F.sum("n").alias("n")).select(
        "name", "before", "after", F.lower(F.regexp_extract("name", r"[^ ]+$", 0)).alias("last"),
        F.size(F.split("name", " ")).cast("string").alias("size"), "n").where(F.length("last") > 1)


def _log_odds(contexts: DataFrame, labels: DataFrame) -> DataFrame:
    """``mark, value, odds``: how much more people than other names bear a mark; each name counts once."""
    marked = contexts.join(labels, "name").select("name", "person", _marks())
    totals = labels.join(contexts.select("name"), "name", "left_semi").agg(
        F.count_if("person").alias("people"), F.count_if(~F.col("person")).alias("others"))
    seen = marked.select("name", "person", F.inline("marks")).distinct().groupBy("mark", "value").agg(
        F.count_if("person").alias("p"), F.count_if(~F.col("person")).alias("o"))
    # One row of totals.
    return seen.join(F.broadcast(totals)).select("mark", "value", F.log(
        ((F.col("p") + 0.5) / (F.col("people") + 1)) / ((F.col("o") + 0.5) / (F.col("others") + 1))).alias("odds"))


def _marks() -> Column:
    return F.array(*[F.struct(F.lit(m).alias("mark"), F.col(m).alias("value")) for m in MARKS]).alias("marks")


def learn_people(contexts: DataFrame, gazetteer: DataFrame, rounds: int = ROUNDS,
                 least: int = LEAST_OCCURRENCES) -> DataFrame:
    """Names of people that the gazetteer lacks, in its form: ``surface, label``.

    ``contexts`` are those of :func:`name_contexts`. Without listed people or
    other names to compare them with, all marks are even and nothing is learnt.
    """
    listed = gazetteer.groupBy(F.col("surface").alias("name")).agg(F.max(F.col("label") == "PERSON").alias("person"))
    open_names = contexts.join(broadcast_if_small(listed.select("name"), bounded_by=gazetteer), "name", "left_anti")
    labels, learned = listed, None
    for _ in range(rounds):
        odds = broadcast_if_small(cut_lineage(_log_odds(contexts, labels)))
        marked = open_names.select("name", "n", _marks()).select("name", "n", F.inline("marks"))
        scored = marked.join(odds, ["mark", "value"], "left")
        total = scored.groupBy("name").agg(
            F.sum(F.when(F.col("mark") == MARKS[0], F.col("n"))).alias("times"),
            F.sum(F.coalesce("odds", F.lit(0.0)) * F.col("n")).alias("odds"))
        learned = cut_lineage(total.where((F.col("times") >= least) & (F.col("odds") > 0)).select("name"))
        labels = listed.unionByName(learned.withColumn("person", F.lit(True)))
    return learned.select(F.col("name").alias("surface"), F.lit("PERSON").alias("label"))


def withheld_quality(contexts: DataFrame, gazetteer: DataFrame, least: int = 5) -> DataFrame:
    """How many names are learnt again when a fifth of the gazetteer is withheld.

    ``person, withheld, learned``: of withheld people and of other withheld names,
    those that texts hold at least ``least`` times, and how many were taken for people.
    """
    held_back = F.pmod(F.xxhash64("surface"), F.lit(5)) == 0
    learned = learn_people(contexts, gazetteer.where(~held_back)).select("surface", F.lit(True).alias("_learned"))
    times = contexts.groupBy(F.col("name").alias("surface")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return gazetteer.where(held_back).join(times, "surface").join(learned, "surface", "left") \
        .groupBy((F.col("label") == "PERSON").alias("person")).agg(
            F.count(F.lit(1)).alias("withheld"), F.count("_learned").alias("learned"))
