"""Keeping stored results current as new exports arrive: enriched posts, and scores of new posts."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.models import engagement
from covertone.plans import ingest, model
from covertone.plans.corpus import Corpus
from covertone.plans.outputs import accepted_posts, write_by_outlet
from covertone.session import cut_lineage, work_dir
from covertone.sources import archive
from covertone.sources import export_files as ex
from covertone.sources.tables import Tables

ENRICHED_SCHEMA = """post_id string, outlet string, message string, description string, likes_count long,
    comments_count long, shares_count long, persons array<string>, polarity double, subjectivity double,
    analysis string"""
ENRICHED_COLUMNS = [c.split()[0] for c in ENRICHED_SCHEMA.split(",")]


class EnrichedStore:
    """A stored table of enriched posts that is replaced as a whole.

    Each version has its own folder. A row in ``versions``, written last, makes it
    current, so a run that stops half-way leaves the version before in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _current(self) -> tuple[int, str | None]:
        try:
            versions = self.spark.read.parquet(os.path.join(self.path, "versions"))
        except AnalysisException:  # nothing stored yet: the folder does not exist
            return 0, None
        return tuple(versions.orderBy(F.desc("version")).select("version", "folder").first())

    def read(self) -> DataFrame | None:
        _, folder = self._current()
        return folder and self.spark.read.schema(ENRICHED_SCHEMA).parquet(os.path.join(self.path, folder))

    def replace(self, posts: DataFrame) -> DataFrame:
        folder = f"posts-{uuid.uuid4().hex}"
        posts.select(*ENRICHED_COLUMNS).write.parquet(os.path.join(self.path, folder))
        self.spark.range(1).select(F.lit(self._current()[0] + 1).alias("version"), F.lit(folder).alias("folder")) \
            .write.mode("append").parquet(os.path.join(self.path, "versions"))
        return self.read()


def _refreshed(spark: SparkSession, data_dir: str, stored: DataFrame, posts: DataFrame) -> DataFrame:
    """Enriched ``posts``, analysing only those whose text ``stored`` does not have.

    ``analysis`` tells ``reused`` (same text stored), ``changed`` (other text) and ``new`` posts apart.
    """
    old = stored.select("post_id", F.struct("message", "description").alias("_text"),
                        "persons", "polarity", "subjectivity")
    same = F.col("_text") == F.struct("message", "description")
    compared = posts.join(old, "post_id", "left").withColumn(
        "analysis", F.when(F.col("_text").isNull(), "new").when(same, "reused").otherwise("changed"))
    # Stored, as the reused posts and each step of the analysis would compare all texts again.
    path = work_dir(spark, "compared_posts")
    compared.select(*ENRICHED_COLUMNS).write.parquet(path)
    compared = spark.read.schema(ENRICHED_SCHEMA).parquet(path)
    reused = compared.where("analysis = 'reused'")
    fresh = cut_lineage(compared.where("analysis <> 'reused'").drop("persons", "polarity", "subjectivity"))
    return reused.unionByName(Corpus(spark, data_dir, posts=fresh).enriched("analysis").select(*ENRICHED_COLUMNS))


def enriched_posts_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored enriched posts up to date with the new export; rebuild report and model from them.

    The first run in ``out_dir`` stores the archive's posts. Posts whose newest
    version is incomplete or of an unlisted page leave the table.
    """
    root, t = out_dir or work_dir(spark, "enriched_posts_refresh"), Tables(spark, data_dir)
    store = EnrichedStore(spark, os.path.join(root, "enriched_posts"))
    stored = store.read()
    if stored is None:
        stored = complete = store.replace(Corpus(spark, data_dir).enriched().withColumn("analysis", F.lit("new")))
    else:
        complete = archive.null_free_posts(t.page_posts, t.outlets)

    merged = ingest.merge_archive(spark, ex.archive_candidates(t.page_posts), t.export_lines, t.outlets,
                                  os.path.join(root, "archive"))
    usable = merged.where((F.col("source") == "export") | F.col("post_id").isin(complete.select("post_id")))
    current = store.replace(_refreshed(spark, data_dir, stored, accepted_posts(usable, t.outlets)))

    c = Corpus.from_enriched(spark, data_dir, current)
    write_by_outlet(c.report(), os.path.join(root, "outlet_person_report"))
    train, _ = model.split_rows(c)
    if not train.isEmpty():
        engagement.fit(train).write().overwrite().save(os.path.join(root, "model"))
    return current


def _saved_model(spark: SparkSession, data_dir: str, folder: str) -> PipelineModel:
    """The model that ``engagement_model_run`` left in ``folder``; only where no run has ended there, one is made."""
    try:
        spark.read.parquet(os.path.join(folder, "test_predictions"))  # written after the model
    except AnalysisException:
        model.engagement_model_run(spark, data_dir, folder)
    return PipelineModel.load(os.path.join(folder, "model"))


def new_post_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Predicted comment counts of newly exported posts, by the model saved from the archive.

    ``model_dir`` is the output folder of an ``engagement_model_run`` (by default
    ``engagement`` in ``out_dir``); its model is loaded, not fitted again. Covers every exported post of a listed outlet that the archive lacks; a missing
    message or description counts as empty.
    """
    root, t = out_dir or work_dir(spark, "new_post_scoring"), Tables(spark, data_dir)
    saved = _saved_model(spark, data_dir, model_dir or os.path.join(root, "engagement"))

    merged = ingest.merge_archive(spark, ex.archive_candidates(t.page_posts), t.export_lines, t.outlets,
                                  os.path.join(root, "archive"))
    new = merged.where("source = 'export'").join(t.page_posts.select("post_id"), "post_id", "left_anti")
    posts = archive.tag_outlets(new, t.outlets, "inner").select(
        "post_id", "outlet", F.coalesce("message", F.lit("")).alias("message"),
        F.coalesce("description", F.lit("")).alias("description"), F.col("comments").alias("comments_count"))
    scored = saved.transform(model.feature_rows(Corpus(spark, data_dir, posts=posts))).select(
        "post_id", "outlet", F.col("label").cast("long").alias("comments"), *engagement.FEATURES, "prediction")
    path = os.path.join(root, "scored_posts")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.schema(scored.schema).parquet(path)
