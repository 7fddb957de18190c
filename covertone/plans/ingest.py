"""Export-file jobs: ingest with quarantine, validation, tagging, upsert, restartable ingest."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.session import work_dir
from covertone.sources import export_files as ex
from covertone.sources.raw_files import read_export_csv
from covertone.sources.tables import Tables

# Export text that incremental ingest takes at a time.
BATCH_BYTES = 1 << 38


def write_ingest(kept: DataFrame, rejected: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write kept records partitioned by outlet and the quarantine; return both paths."""
    kept_path, bad_path = os.path.join(out_dir, "posts"), os.path.join(out_dir, "quarantine")
    kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outlet").parquet(kept_path)
    rejected.write.mode("overwrite").parquet(bad_path)
    return kept_path, bad_path


def read_ingested(spark: SparkSession, kept_path: str) -> DataFrame:
    return spark.read.schema(ex.INGEST_SCHEMA).parquet(kept_path).select(*ex.INGEST_COLUMNS)


def export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept, typed export records; writes them (by outlet) and the quarantine."""
    t = Tables(spark, data_dir)
    kept, rejected = ex.kept_and_rejected(t.export_lines, t.outlets)
    kept_path, _ = write_ingest(kept, rejected, out_dir or work_dir(spark, "export_ingest"))
    return read_ingested(spark, kept_path)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.export_quarantine(Tables(spark, data_dir).export_lines)


def export_fields_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.export_fields_literal(Tables(spark, data_dir).export_lines)


def export_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.validation_summary(Tables(spark, data_dir).export_lines)


def outlet_file_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.outlet_file_tagging(t.export_lines, t.outlets)


def duplicate_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.duplicate_export_records(ex.export_ingest(t.export_lines, t.outlets))


def merge_archive(spark: SparkSession, archive_rows: DataFrame, export_lines: DataFrame,
                  outlets: DataFrame, out_dir: str) -> DataFrame:
    """Merge an export into an archive and write the merged archive to ``out_dir``."""
    merged = ex.upsert_archive(archive_rows, ex.export_ingest(export_lines, outlets))
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(merged.schema).parquet(out_dir).select(*ex.UPSERT_COLUMNS)


def archive_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The post archive with newly exported records merged in, newest version per post."""
    t = Tables(spark, data_dir)
    target = out_dir or os.path.join(work_dir(spark, "archive_upsert"), "archive")
    return merge_archive(spark, ex.archive_candidates(t.page_posts), t.export_lines, t.outlets, target)


# ---------------------------------------------------------------- restartable


class IncrementalIngest:
    """Ingest export files in batches so a stopped run can resume without loss or duplicates.

    Layout under ``state_dir``:

    - ``pending/<run>/part=<n>/``: lines of the files not yet taken when a run
      began, dealt out to its batches, so that a batch reads only its own lines;
    - ``posts/batch=<key>/``, ``quarantine/batch=<key>/``: each batch's output;
    - ``committed/batch=<key>/``: the batch's file names, written last. A batch
      counts only once committed; readers join outputs to committed batches, so
      a batch stopped half-way stays invisible and its files are taken again.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(os.path.join(self.state_dir, "committed"))
        except AnalysisException:  # no batch committed yet: the folder does not exist
            return None

    def pending_lines(self, export_lines: DataFrame) -> DataFrame:
        """Lines of all files that no committed batch holds."""
        done = self.committed()
        return export_lines if done is None else export_lines.join(done, "file_name", "left_anti")

    def run_batch(self, lines: DataFrame, outlets: DataFrame) -> None:
        """Ingest the lines of some whole files and commit them."""
        key = f"b{uuid.uuid4().hex}"
        kept, rejected = ex.kept_and_rejected(lines, outlets)
        kept.write.parquet(os.path.join(self.state_dir, "posts", f"batch={key}"))
        rejected.write.parquet(os.path.join(self.state_dir, "quarantine", f"batch={key}"))
        self.commit(lines.select("file_name").distinct(), key)

    def commit(self, files: DataFrame, key: str) -> None:
        files.write.parquet(os.path.join(self.state_dir, "committed", f"batch={key}"))

    def run(self, export_lines: DataFrame, outlets: DataFrame, batch_bytes: int = BATCH_BYTES,
            max_batches: int | None = None) -> int:
        """Take pending files in batches of about ``batch_bytes``; stop after ``max_batches``. Returns batches run."""
        pending = self.pending_lines(export_lines).select("file_name", "line_no", "line")
        size = pending.agg(F.sum(F.octet_length("line"))).first()[0] or 0
        part = F.pmod(F.xxhash64("file_name"), F.lit(math.ceil(size / batch_bytes) or 1)).cast("int")
        path = os.path.join(self.state_dir, "pending", uuid.uuid4().hex)
        # Dealt out by range, so that a large file is written by several tasks.
        pending.withColumn("part", part).repartitionByRange("part", "file_name", "line_no") \
            .write.partitionBy("part").parquet(path)
        dealt = self.spark.read.schema("file_name string, line_no long, line string, part int").parquet(path)
        parts = sorted(r.part for r in dealt.select("part").distinct().collect())[:max_batches]
        for number in parts:
            self.run_batch(dealt.where(F.col("part") == number).drop("part"), outlets)
        return len(parts)

    def _committed_output(self, name: str, schema: str) -> DataFrame | None:
        done = self.committed()
        if done is None:
            return None
        out = self.spark.read.schema(f"{schema}, batch string").parquet(os.path.join(self.state_dir, name))
        return out.join(done.select("batch").distinct(), "batch", "left_semi").drop("batch")

    def result(self) -> DataFrame | None:
        return self._committed_output("posts", ex.INGEST_SCHEMA)

    def quarantine(self) -> DataFrame | None:
        return self._committed_output("quarantine", ex.QUARANTINE_SCHEMA)


def restartable_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Incremental ingest of all export files; equal to the kept rows of a full ingest."""
    t = Tables(spark, data_dir)
    job = IncrementalIngest(spark, state_dir or work_dir(spark, "restartable_ingest"))
    job.run(t.export_lines, t.outlets, batch_bytes)
    out = job.result()
    return spark.createDataFrame([], ex.INGEST_SCHEMA) if out is None else out


def ingest_export_files(spark: SparkSession, paths: str | list[str], data_dir: str,
                        root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Ingest raw export CSV files (not yet stored as lines) with the manifest of ``data_dir``."""
    from covertone.sources.raw_files import read_export_lines
    t = Tables(spark, data_dir)
    lines = read_export_lines(spark, paths, root)
    kept, rejected = ex.kept_and_rejected(lines, t.outlets)
    kept_path, _ = write_ingest(kept, rejected, out_dir or work_dir(spark, "export_files_ingest"))
    return read_ingested(spark, kept_path)


def csv_reader_posts(spark: SparkSession, data_dir: str, csv_dir: str) -> DataFrame:
    """Typed export records of a folder of CSV files, parsed by Spark's own CSV reader.

    A short way into files of moderate size and clean quotes: each file is read by one
    task and records have no line numbers. ``export_ingest`` has neither limit.
    """
    parsed = ex.records_from_csv(read_export_csv(spark, csv_dir))
    return ex.tagged_records(parsed, Tables(spark, data_dir).outlets).drop("line_no")
