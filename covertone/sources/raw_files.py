"""Reading raw export files into one row per physical line, numbered per file.

Files are split by Spark like any text input; line numbers are recovered
without reading a file in one task: each (file, split) counts its lines, the
counts are prefix-summed per file in split order (a few rows per file), and
each line adds its position inside its split. Lines are cut at line feeds
only, so a carriage return before the line feed stays part of the line. A
byte-order mark at the very start of a file is dropped by the text reader;
ingest treats a first field with or without it alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` for every line of the given files (1-based line_no).

    ``file_name`` is the file's path, relative to ``root`` when one is given.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    lines = raw.select(F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("_seq"),
                       F.col("value").alias("line"))
    per_split = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("path", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("path", "block").orderBy("_seq")
    numbered = lines.join(offsets, ["path", "block"]) \
        .withColumn("line_no", (F.col("_off") + F.row_number().over(within)).cast("long"))
    name = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, "^(file:)?" + _literal(prefix), "")
    return numbered.select(name.alias("file_name"), "line_no", "line")


def _literal(text: str) -> str:
    """``text`` as a regular expression matching itself."""
    import re
    return re.escape(text)


def read_export_csv(spark: SparkSession, paths: str | list[str], width: int = 20) -> DataFrame:
    """Export files through Spark's CSV reader: ``file_name`` plus fields ``f1``..``f<width>``.

    Quoted fields may span lines (``multiLine``), which makes each file a
    single split, so this path suits moderate files; the line-based ingest
    scales to any file size. Records of another width land in ``_corrupt``
    and header records are kept as rows, for the caller to drop.
    """
    schema = ", ".join([f"f{i} string" for i in range(1, width + 1)] + ["_corrupt string"])
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", True).option("multiLine", True).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
          .option("nullValue", "\u0000").option("emptyValue", "")
          .csv(paths))
    return df.select(F.col("_metadata.file_path").alias("file_name"), *[f"f{i}" for i in range(1, width + 1)],
                     "_corrupt")
