"""The post archive: one row per fetched version of a post.

``current_posts`` keeps the latest version of each post. It aggregates by
``post_id`` with map-side partial aggregation (``max_by`` and a per-post set of
fetch times), so even a post repeated across a large share of the rows
collapses before the shuffle. Its output is hash-partitioned by ``post_id``;
everything downstream that works per post (text analysis, per-post joins)
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertone.sources.tables import EXPORT_FIELDS, broadcast_if_small

CURRENT_COLUMNS = (
    "post_id", "outlet", "page_id", "message", "description", "caption",
    "likes_count", "comments_count", "shares_count", "link", "posted_at",
    "fetched_at", "versions",
)

# Reaction counts of a post (zero before reactions existed).
REACTIONS = ("love_count", "wow_count", "haha_count", "sad_count", "thankful_count", "angry_count")

# Columns carried from the chosen version besides the key.
_CARRIED = tuple(c for c in EXPORT_FIELDS if c != "post_id") + ("fetched_at",)


def latest_versions(page_posts: DataFrame, columns: tuple[str, ...] = _CARRIED) -> DataFrame:
    """One row per post_id: its newest version plus ``versions`` and ``complete``.

    ``complete`` is true when the chosen version has no null export field. It is
    worked out first, so that only ``columns`` are carried through the shuffle.
    """
    complete = F.lit(True)
    for c in EXPORT_FIELDS:
        complete = complete & F.col(c).isNotNull()
    row = F.struct(*[F.col(c) for c in columns], complete.alias("complete"))
    agg = page_posts.groupBy("post_id").agg(
        F.max_by(row, F.col("fetched_at")).alias("v"),
        F.size(F.collect_set("fetched_at")).cast("long").alias("versions"),
    )
    return agg.select("post_id", "v.*", "versions")


def tag_outlets(df: DataFrame, outlets: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``outlet`` by ``page_id`` from the manifest (a small, checked broadcast)."""
    manifest = broadcast_if_small(outlets.select("page_id", "outlet"), bounded_by=outlets)
    return df.join(manifest, "page_id", how)


def current_posts(page_posts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Latest fetched version of each post, tagged with its outlet (null if unlisted)."""
    latest = tag_outlets(latest_versions(page_posts), outlets)
    return latest.select(*CURRENT_COLUMNS, "post_type", "complete", *REACTIONS)


def null_free_posts(page_posts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Current posts of listed outlets whose chosen version has no null export field."""
    columns = ("page_id", "message", "description", "likes_count", "comments_count", "shares_count",
               "link", "posted_at")
    cur = tag_outlets(latest_versions(page_posts, columns), outlets, "inner")
    return cur.where(F.col("complete")).select(
        "post_id", "outlet", "message", "description", "likes_count",
        "comments_count", "shares_count", "link", "posted_at")


def orphan_page_posts(page_posts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Archive rows from pages missing from the manifest, summarised per page."""
    orphans = page_posts.join(broadcast_if_small(outlets.select("page_id"), bounded_by=outlets),
                              "page_id", "left_anti")
    return orphans.groupBy("page_id").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count(F.lit(1)).alias("rows"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )


def engagement_growth(page_posts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Engagement change between the first and latest fetch of re-fetched posts.

    Exact repeats collapse map-side (aggregation by post and fetch time); the
    versions of a post are then streamed in fetch order by a window that
    carries the previous non-null comment count, and one aggregation on the
    same partitioning summarises each post. No post's versions are gathered
    into one in-memory value.
    """
    from pyspark.sql import Window
    versions = page_posts.groupBy("post_id", "fetched_at").agg(
        F.first("page_id").alias("page_id"),
        F.first("likes_count").alias("likes_count"),
        F.first("comments_count").alias("comments_count"),
    )
    before = Window.partitionBy("post_id").orderBy("fetched_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("comments_count", ignorenulls=True).over(before)
    flagged = versions.withColumn("_fell", F.col("comments_count") < prev)
    per_post = flagged.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("page_id", "fetched_at").alias("page_id"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        (F.max_by("likes_count", "fetched_at") - F.min_by("likes_count", "fetched_at")).alias("likes_gain"),
        (F.max_by("comments_count", "fetched_at") - F.min_by("comments_count", "fetched_at")).alias("comments_gain"),
        F.coalesce(F.max("_fell"), F.lit(False)).alias("decreased"),
    ).where(F.col("versions") >= 2)
    return tag_outlets(per_post, outlets).select(
        "post_id", "outlet", "versions", "first_fetch", "last_fetch",
        "likes_gain", "comments_gain", "decreased")


def outlet_post_volume(current: DataFrame) -> DataFrame:
    """Posts per outlet, month and post type, with how many carry a link."""
    from covertone.functions.text import month_start
    base = current.where(F.col("outlet").isNotNull() & F.col("posted_at").isNotNull())
    return base.groupBy("outlet", month_start(F.col("posted_at")).alias("month"), "post_type").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("link").alias("with_link"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# archive queries, used to test the Spark jobs above.

CURRENT_POSTS_SQL = """
WITH versions AS (
  SELECT post_id, CAST(count(DISTINCT fetched_at) AS BIGINT) AS versions
  FROM page_posts GROUP BY post_id),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn
  FROM page_posts)
SELECT l.post_id, o.outlet, l.page_id, l.message, l.description, l.caption, l.likes_count,
       l.comments_count, l.shares_count, l.link, l.posted_at, l.fetched_at, v.versions
FROM latest l
JOIN versions v ON v.post_id = l.post_id
LEFT JOIN outlets o ON o.page_id = l.page_id
WHERE l.rn = 1
"""

NULL_FREE_POSTS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn
  FROM page_posts)
SELECT l.post_id, o.outlet, l.message, l.description, l.likes_count, l.comments_count,
       l.shares_count, l.link, l.posted_at
FROM latest l JOIN outlets o ON o.page_id = l.page_id
WHERE l.rn = 1
  AND l.post_id IS NOT NULL AND l.page_id IS NOT NULL AND l.page_name IS NOT NULL
  AND l.message IS NOT NULL AND l.description IS NOT NULL AND l.caption IS NOT NULL
  AND l.post_type IS NOT NULL AND l.status_type IS NOT NULL AND l.likes_count IS NOT NULL
  AND l.comments_count IS NOT NULL AND l.shares_count IS NOT NULL AND l.love_count IS NOT NULL
  AND l.wow_count IS NOT NULL AND l.haha_count IS NOT NULL AND l.sad_count IS NOT NULL
  AND l.thankful_count IS NOT NULL AND l.angry_count IS NOT NULL AND l.link IS NOT NULL
  AND l.picture IS NOT NULL AND l.posted_at IS NOT NULL
"""

ORPHAN_PAGE_POSTS_SQL = """
SELECT page_id, CAST(count(DISTINCT post_id) AS BIGINT) AS posts, CAST(count(*) AS BIGINT) AS "rows",
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM page_posts
WHERE page_id NOT IN (SELECT page_id FROM outlets)
GROUP BY page_id
"""

OUTLET_POST_VOLUME_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn
  FROM page_posts)
SELECT o.outlet, CAST(date_trunc('month', l.posted_at) AS DATE) AS month, l.post_type,
       CAST(count(*) AS BIGINT) AS posts, CAST(count(l.link) AS BIGINT) AS with_link
FROM latest l JOIN outlets o ON o.page_id = l.page_id
WHERE l.rn = 1 AND l.posted_at IS NOT NULL
GROUP BY ALL
"""
