"""Continuous ingest of export files with the batch ingest's validation.

Export lines arrive as Parquet files in a folder, each arriving file holding
whole export files (a record never spans two arrivals). Every micro-batch is
parsed by the batch operators and written to ``posts/batch_id=<n>`` and
``quarantine/batch_id=<n>`` with overwrite: a micro-batch replayed after a
restart (same id, same input, per the checkpoint's offset log) replaces its
own output, so each record lands exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from covertone.sources import export_files as ex

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def start_export_ingest(spark: SparkSession, source_dir: str, outlets: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        files_per_batch: int = 4):
    """Start the stream; returns the ``StreamingQuery``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept, bad = ex.kept_and_rejected(batch, outlets)
        kept.write.mode("overwrite").parquet(os.path.join(out_dir, "posts", f"batch_id={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))

    stream = (spark.readStream.format("parquet").schema(EXPORT_LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).load(source_dir))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "posts")).select(*ex.INGEST_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select(*ex.QUARANTINE_COLUMNS)
