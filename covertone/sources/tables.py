"""Reading the project's tables from a folder of Parquet files.

Every table is one ``<name>.parquet`` under a data folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the tables a data folder holds.
TABLE_NAMES = (
    "page_posts", "export_lines", "linked_pages", "outlets", "entity_gazetteer",
    "name_aliases", "sentiment_lexicon", "tracked_terms", "stop_words",
)

# The 20 export fields of page_posts, in export order.
EXPORT_FIELDS = (
    "post_id", "page_id", "page_name", "message", "description", "caption",
    "post_type", "status_type", "likes_count", "comments_count", "shares_count",
    "love_count", "wow_count", "haha_count", "sad_count", "thankful_count",
    "angry_count", "link", "picture", "posted_at",
)

# Largest dictionary (bytes, as Spark estimates it from the files) that is shipped whole to every task.
BROADCAST_BYTES = 64_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).page_posts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of a plan, from the sizes of the files it reads now; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTES,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark a dictionary-like side for broadcast only after checking its size.

    ``bounded_by`` is a table at least as large as ``df`` (``df`` is a filter,
    projection or grouping of it), for plans whose own estimate is too high.
    Above the limit, and where no size is known, the side is returned unmarked,
    so the join falls back to a shuffle join (and adaptive execution may still
    pick a broadcast at runtime).
    """
    known = estimated_bytes(bounded_by if bounded_by is not None else df)
    return F.broadcast(df) if known <= limit_bytes else df


# Rows of the bit set that stands for a large dictionary, 64 bits each.
BIT_ROWS = 1 << 20


def _bit(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))
    return F.pmod(F.shiftright(hashed, 6), F.lit(BIT_ROWS)).cast("int"), bit


def join_names(rows: DataFrame, names: DataFrame, key: str, limit_bytes: int = BROADCAST_BYTES,
               bounded_by: DataFrame | None = None) -> DataFrame:
    """Inner join of many ``rows``, few of which match, with a dictionary on ``key``.

    A dictionary too large for a broadcast is first sent as a bit set of its hashed
    keys, whose size is fixed, so that hardly any row without a match is shuffled.
    """
    known = estimated_bytes(bounded_by if bounded_by is not None else names)
    if known <= limit_bytes:
        return rows.join(F.broadcast(names), key)
    return possible_rows(rows, names, key).join(names, key)


def possible_rows(rows: DataFrame, names: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` may be among the names; a few others remain. With ``left_anti``, all rows but these."""
    at, bit = _bit(F.col(key))
    bits = names.groupBy(at.alias("_at")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(bits), (at == F.col("_at")) & (F.col("_bits").bitwiseAND(bit) != 0), how)
