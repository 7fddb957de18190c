"""Jobs on names that the dictionary lacks: people it doesn't list, and other spellings of those it does."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.functions.text import normalize_name
from covertone.operators import coverage, entities
from covertone.operators.spellings import near_names
from covertone.operators.unlisted_names import learn_people, name_contexts, withheld_quality
from covertone.plans.corpus import Corpus
from covertone.session import cut_lineage, work_dir
from covertone.sources.tables import broadcast_if_small


def open_person_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """outlet, person, listed, mentions, avg_polarity: everyone an outlet names, listed in the dictionary or not.

    Writes the names it learnt (``learned_names``, in the dictionary's form) and how
    well it finds names withheld from the dictionary (``withheld_quality``).
    """
    root, c = out_dir or work_dir(spark, "open_person_report"), Corpus(spark, data_dir)
    listed = c.tables.entity_gazetteer.select("surface", "label")
    contexts = cut_lineage(name_contexts(c.texts))
    path = os.path.join(root, "learned_names")
    learn_people(contexts, listed).write.mode("overwrite").parquet(path)
    withheld_quality(contexts, listed).write.mode("overwrite").parquet(os.path.join(root, "withheld_quality"))
    known = listed.unionByName(spark.read.schema("surface string, label string").parquet(path))
    found = coverage.average_polarity(coverage.with_post_polarity(entities.person_mentions(c.texts, known), c.sentiment))
    given = listed.where("label = 'PERSON'").select(normalize_name(F.col("surface")).alias("person")).distinct()
    return found.join(broadcast_if_small(given.withColumn("_given", F.lit(True)), bounded_by=listed), "person", "left").select(
        "outlet", "person", F.col("_given").isNotNull().alias("listed"), "mentions", "avg_polarity")


def unlisted_spellings(spark: SparkSession, data_dir: str, out_dir: str | None = None, edits: int = 2) -> DataFrame:
    """spelling, name, distance, occurrences, posts: full names written otherwise than the dictionary has them.

    Writes them as ``proposed_aliases`` (``alias``, ``canonical``), by normalised name as reports look them up.
    """
    root, c = out_dir or work_dir(spark, "unlisted_spellings"), Corpus(spark, data_dir)
    found = cut_lineage(near_names(c.texts, c.tables.entity_gazetteer, edits))
    found.groupBy(normalize_name(F.col("spelling")).alias("alias")).agg(
        F.min(F.struct("distance", "name"))["name"].alias("name")).select(
        "alias", normalize_name(F.col("name")).alias("canonical")).where("alias <> canonical") \
        .write.mode("overwrite").parquet(os.path.join(root, "proposed_aliases"))
    return found
