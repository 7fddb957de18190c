"""Misspelled, re-cased or differently encoded names: an edit-distance join of texts with a dictionary.

1. Every run of as many words as some name has is a candidate.
2. A name is cut into one part more than edits are allowed, so at least one part
   survives them. Edits before and after a part also limit how far it can have
   moved. Candidates therefore meet names on equal parts in a hash join, and no
   pair without one is compared.
   Candidates without an equal part are dropped where they are found
   (:mod:`covertone.operators.word_runs`), before they become rows.
3. Pairs that meet are compared by their exact distance.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from covertone.functions.text import drop_possessive
from covertone.operators import word_runs as runs
from covertone.sources.tables import broadcast_if_small, join_names

# A piece of text from its first letter to its last letter or combining mark, with all that precedes it.
_WORD = r"(?U)[^\p{L}]*\p{L}(?:\S*[\p{L}\p{M}])?"
# Characters that composing may change all lie outside these ranges.
_COMPOSED = r"^[\x{0}-\x{2FF}\x{2010}-\x{2027}]*$"


def _words(text: Column) -> tuple[Column, Column]:
    """Words with what precedes them, and without."""
    pieces = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return pieces, F.transform(pieces, lambda p: F.regexp_replace(p, r"^[^\p{L}]+", ""))


def _run(pieces: Column, words: Column, start: Column, size: Column) -> Column:
    return drop_possessive(F.concat(words[start], F.array_join(F.slice(pieces, start + 2, size - 1), "")))


@F.pandas_udf(ArrayType(StringType()))
def _compose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda row: row if row is None else [unicodedata.normalize("NFC", t) for t in row])


def _plain(texts: Column, whole: Column) -> Column:
    """``texts`` composed and lower-cased; only rows whose ``whole`` text may need composing leave the JVM."""
    return F.transform(F.coalesce(_compose(F.when(~whole.rlike(_COMPOSED), texts)), texts), F.lower)


def _names(gazetteer: DataFrame) -> DataFrame:
    """``name`` (as listed), ``spelling`` (cut like a candidate), ``plain`` and ``size`` in words."""
    pieces, words = _words(F.col("surface"))
    cut = gazetteer.select("surface", "label", pieces.alias("pieces"), words.alias("words")).where(F.size("words") > 0)
    cut = cut.select("surface", "label", F.size("words").alias("size"),
                     _run(F.col("pieces"), F.col("words"), F.lit(0), F.size("words")).alias("spelling"))
    return cut.select(F.col("surface").alias("name"), "label", "size", "spelling",
                      _plain(F.array("spelling"), F.col("spelling"))[0].alias("plain"))


def near_names(texts: DataFrame, gazetteer: DataFrame, edits: int = 2) -> DataFrame:
    """Spellings in ``texts`` that differ from a person's full name by at most ``edits`` characters.

    Takes ``post_id`` (one row each) and ``text``. Returns ``spelling``, ``name`` (the
    nearest, ties to the first), ``distance`` (0 where only case or encoding differ),
    ``occurrences`` and ``posts``. Names of one word are left out, as are spellings
    that the gazetteer lists under any label.
    """
    listed = _names(gazetteer)
    people = listed.where((F.col("label") == "PERSON") & (F.col("size") > 1))
    most, least_length, most_length = people.agg(
        F.max("size"), F.min(F.length("plain")), F.max(F.length("plain"))).first()
    if most is None:
        most, least_length, most_length = 1, 0, 0

    parts = people.select("name", F.col("plain").alias("wanted"),
                          F.explode(runs.parts_of_names(edits)("plain", "size")).alias("part"))
    keyed = runs.runs_sharing_parts(texts, parts, range(2, most + 1), least_length, most_length, edits)
    pairs = join_names(keyed.withColumn("plain", F.lower("composed")), parts, "part", bounded_by=gazetteer) \
        .withColumn("distance", F.levenshtein("plain", "wanted", edits)).where(F.col("distance") >= 0)
    known = listed.select("spelling").union(gazetteer.select("surface"))
    pairs = pairs.join(broadcast_if_small(known, bounded_by=gazetteer), "spelling", "left_anti")
    by_post = pairs.groupBy("spelling", "post_id").agg(
        F.min(F.struct("distance", "name")).alias("nearest"), F.count_distinct("start").alias("n"))
    return by_post.groupBy("spelling").agg(
        F.min("nearest").alias("nearest"), F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts")).select(
        "spelling", "nearest.name", "nearest.distance", "occurrences", "posts")
