"""Jobs that write report tables: the end-to-end report run, stored outputs, scheduled refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.operators import coverage
from covertone.plans import ingest as ingest_jobs
from covertone.plans.corpus import Corpus
from covertone.session import cut_lineage, work_dir
from covertone.sources import export_files as ex
from covertone.sources.archive import tag_outlets
from covertone.sources.raw_files import read_export_lines
from covertone.sources.tables import Tables

REPORT_COLUMNS = ("outlet", "rank", "person", "mentions", "avg_polarity")


def write_by_outlet(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` partitioned by outlet; returns the stored table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outlet").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_tables(c: Corpus, k: int = 200) -> dict[str, DataFrame]:
    """The report, its two chart series and the name-cloud term weights."""
    report = c.report(k)
    counts = coverage.mention_counts(c.mentions)
    return {
        "outlet_person_report": report,
        "frequency_series": coverage.frequency_series(coverage.top_people(counts, 20)),
        "sentiment_series": coverage.sentiment_series(c.report(20)),
        "name_cloud_terms": coverage.name_cloud_terms(c.mentions, c.tables.stop_words),
    }


def report_outputs_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four report tables partitioned by outlet; return stored row counts per partition.

    Texts are analysed once: all tables start from the stored enriched posts.
    """
    root = out_dir or work_dir(spark, "report_outputs")
    stored = _stored(Corpus(spark, data_dir).enriched(), os.path.join(root, "enriched_posts"))
    counts = None
    for name, df in report_tables(Corpus.from_enriched(spark, data_dir, stored)).items():
        stored = write_by_outlet(df, os.path.join(root, name))
        part = stored.groupBy("outlet").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "outlet", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _ingested_posts(kept: DataFrame) -> DataFrame:
    """Export records of listed outlets as report posts; each record is its own post."""
    listed = kept.where(F.col("outlet").isNotNull())
    key = F.concat_ws("#", "post_id", "file_name", F.col("line_no").cast("string"))
    return listed.select(
        key.alias("post_id"), "outlet", "message", "description",
        F.col("likes").alias("likes_count"), F.col("comments").alias("comments_count"),
        F.col("shares").alias("shares_count"), "link", "posted_at")


def csv_folder_report(spark: SparkSession, data_dir: str, csv_dir: str, out_dir: str | None = None,
                      merge_aliases: bool = True, k: int = 200) -> DataFrame:
    """The per-outlet person report straight from a folder of raw CSV export files.

    Finds files in all subfolders and writes what ``outlet_report_run`` writes.
    ``merge_aliases`` counts all spellings of a name as one person.
    """
    lines = read_export_lines(spark, csv_dir, csv_dir)
    return outlet_report_run(spark, data_dir, out_dir, lines, merge_aliases, k)


def outlet_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      export_lines: DataFrame | None = None, merge_aliases: bool = False,
                      k: int = 200) -> DataFrame:
    """From raw export files to every report output, all outlets in one run.

    Writes: ingested records (by outlet) and the quarantine, enriched posts,
    person mentions, the report (by outlet), both chart series and the
    name-cloud terms. Returns the report as stored.
    """
    root = out_dir or work_dir(spark, "outlet_report_run")
    t = Tables(spark, data_dir)
    parsed = cut_lineage(ex.parsed_records(t.export_lines if export_lines is None else export_lines))
    kept = ex.typed_records(parsed).withColumn("_base", ex.base_name(F.col("file_name"))) \
        .join(ex.manifest_by_file(t.outlets), "_base", "left").select(*ex.INGEST_COLUMNS)
    rejected = parsed.where((F.col("kind") == "record") & F.col("reason").isNotNull()) \
        .select(*ex.QUARANTINE_COLUMNS)
    kept_path, _ = ingest_jobs.write_ingest(kept, rejected, os.path.join(root, "ingest"))
    posts = _ingested_posts(ingest_jobs.read_ingested(spark, kept_path))

    # Texts are analysed once; everything else starts from the stored posts.
    enriched = _stored(Corpus(spark, data_dir, posts=posts).enriched("posted_at"), os.path.join(root, "enriched_posts"))
    stored = Corpus.from_enriched(spark, data_dir, enriched)
    mentions = _stored(stored.mentions, os.path.join(root, "person_mentions"))
    if merge_aliases:
        mentions = coverage.with_canonical_names(mentions, t.name_aliases)
    stored = Corpus(spark, data_dir, posts=enriched, mentions=mentions, sentiment=stored.sentiment)
    tables = report_tables(stored, k)
    report = None
    for name, df in tables.items():
        out = write_by_outlet(df, os.path.join(root, name))
        if name == "outlet_person_report":
            report = out
    return report.select(*REPORT_COLUMNS)


def accepted_posts(merged: DataFrame, outlets: DataFrame) -> DataFrame:
    """Rows of a merged archive that reports can use: of listed outlets, with nothing missing."""
    complete = merged.dropna(subset=["page_id", "message", "description", "likes", "comments", "shares",
                                     "link", "posted_at"])
    return tag_outlets(complete, outlets, "inner").select(
        "post_id", "outlet", "message", "description", F.col("likes").alias("likes_count"),
        F.col("comments").alias("comments_count"), F.col("shares").alias("shares_count"),
        "link", "posted_at")


def report_after_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest export into the archive, then rebuild and replace the person report."""
    root = out_dir or work_dir(spark, "report_after_upsert")
    t = Tables(spark, data_dir)
    merged = ingest_jobs.merge_archive(spark, ex.archive_candidates(t.page_posts), t.export_lines,
                                       t.outlets, os.path.join(root, "archive"))
    posts = accepted_posts(merged, t.outlets)
    report = Corpus(spark, data_dir, posts=posts).report(200)
    stored = write_by_outlet(report, os.path.join(root, "outlet_person_report"))
    return stored.select(*REPORT_COLUMNS)
