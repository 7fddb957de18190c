"""Mention counts and the person report kept current while archive rows stream in.

Each micro-batch (``foreachBatch``):

1. reduces the batch to the newest version per post and keeps those newer
   than the stored version of the post;
2. analyses only those posts (mentions and tone, by the batch operators) into
   per-post contributions (outlet, person, mentions, polarity sum) and writes
   them as a delta ``posts/v=<batch_id>`` (only posts touched by the batch);
3. adds the contributions just written and subtracts the replaced ones from the
   stored per-(outlet, person) totals. Sums are ``decimal(38, 18)``, so adding
   and subtracting is exact and the final totals equal a batch run's;
4. writes the totals and the report as version ``v=<batch_id>``, and then a
   commit marker. A post's current state is its row in the latest committed
   delta that holds it; a batch looks up only its own posts (a semi-join on the
   batch's keys), so per-batch writes stay proportional to the batch.

A restarted query replays its last uncommitted micro-batch with the same id
and input; the replay starts again from the last committed version, so nothing
is counted twice. Readers use the latest committed version.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.functions.text import post_text
from covertone.operators import coverage, entities, sentiment
from covertone.sources import archive

_CONTRIB = "array<struct<outlet:string,person:string,n:bigint,pol:decimal(38,18)>>"


class MentionState:
    """Versioned post state and per-(outlet, person) totals under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def _path(self, kind: str, version: int) -> str:
        return os.path.join(self.state_dir, kind, f"v={version}")

    def last_committed(self, before: int | None = None) -> int | None:
        try:
            commits = self.spark.read.parquet(os.path.join(self.state_dir, "commits"))
        except AnalysisException:  # nothing committed yet: the folder does not exist
            return None
        if before is not None:
            commits = commits.where(F.col("v") < before)
        v = commits.agg(F.max("v")).first()[0]
        return None if v is None else int(v)

    def last_snapshot(self, upto: int) -> int | None:
        try:
            marks = self.spark.read.parquet(os.path.join(self.state_dir, "snapshot_marks"))
        except AnalysisException:  # no snapshot yet: the folder does not exist
            return None
        v = marks.where(F.col("v") <= upto).agg(F.max("v")).first()[0]
        return None if v is None else int(v)

    def posts(self, version: int | None, keys: DataFrame | None = None) -> DataFrame:
        """Current state of posts as of ``version`` (optionally only those in ``keys``).

        Reads the latest snapshot at or before ``version`` plus the deltas
        after it, so a lookup never scans the whole history.
        """
        empty = self.spark.createDataFrame([], f"post_id string, fetched_at timestamp_ntz, contrib {_CONTRIB}")
        if version is None:
            return empty
        snap = self.last_snapshot(version)
        # Batch ids follow one another, so the folders to read are known without listing all.
        first = 0 if snap is None else snap + 1
        schema = f"post_id string, fetched_at timestamp_ntz, contrib {_CONTRIB}, v int"
        deltas = self.spark.createDataFrame([], schema)
        if first <= version:
            deltas = self.spark.read.schema(schema).option("basePath", os.path.join(self.state_dir, "posts")) \
                .parquet(*[self._path("posts", v) for v in range(first, version + 1)])
        if snap is not None:
            base = self.spark.read.parquet(self._path("snapshots", snap)).withColumn("v", F.lit(snap))
            deltas = base.unionByName(deltas)
        if keys is not None:
            deltas = deltas.join(keys, "post_id", "left_semi")
        latest = deltas.groupBy("post_id").agg(
            F.max_by(F.struct("fetched_at", "contrib"), F.col("v")).alias("s"))
        return latest.select("post_id", "s.fetched_at", "s.contrib")

    def changed_posts(self, version: int) -> DataFrame:
        """New state of the posts that the batch ``version`` changed."""
        return self.spark.read.schema(f"post_id string, fetched_at timestamp_ntz, contrib {_CONTRIB}") \
            .parquet(self._path("posts", version))

    def totals(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame(
                [], "outlet string, person string, mentions bigint, posts bigint, polarity_sum decimal(38,18)")
        return self.spark.read.parquet(self._path("totals", version))

    def commit(self, version: int) -> None:
        marker = self.spark.createDataFrame([(version,)], "committed int")
        marker.write.mode("overwrite").parquet(self._path("commits", version))

    def snapshot(self, version: int) -> None:
        """Store the full post state as of a committed ``version``, then mark it."""
        self.posts(version).write.mode("overwrite").parquet(self._path("snapshots", version))
        marker = self.spark.createDataFrame([(version,)], "snapshot int")
        marker.write.mode("overwrite").parquet(self._path("snapshot_marks", version))


def newest_posts(batch: DataFrame, outlets: DataFrame) -> DataFrame:
    """The newest version of each post with its outlet; only what is analysed is shuffled."""
    return archive.tag_outlets(
        archive.latest_versions(batch, ("page_id", "message", "description", "fetched_at")), outlets)


def contributions(posts: DataFrame, gazetteer: DataFrame, lexicon: DataFrame,
                  shape: entities.DictionaryShape) -> DataFrame:
    """Per analysed post: post_id and its (outlet, person, mentions, polarity sum) entries."""
    texts = posts.select("post_id", "outlet", post_text(F.col("message"), F.col("description")).alias("text"))
    mentions = entities.person_mentions(texts, gazetteer, shape=shape)
    scores = sentiment.score_texts(texts, lexicon, ["post_id"]).select("post_id", "polarity")
    # Summing the per-mention decimals (not multiplying) keeps the exact scale.
    per = mentions.join(scores, "post_id").groupBy("post_id", "outlet", "person").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("polarity").cast(coverage.EXACT)).alias("pol"))
    return per.groupBy("post_id").agg(
        F.collect_list(F.struct("outlet", "person", "n", "pol")).alias("contrib"))


def apply_batch(state: MentionState, batch: DataFrame, batch_id: int, outlets: DataFrame,
                gazetteer: DataFrame, lexicon: DataFrame, shape: entities.DictionaryShape,
                report_k: int = 200, snapshot_every: int = 20) -> None:
    prev = state.last_committed(before=batch_id)
    latest = newest_posts(batch, outlets)
    known = state.posts(prev, keys=batch.select("post_id")) \
        .select("post_id", F.col("fetched_at").alias("_old_ts"))
    newer = latest.join(known, "post_id", "left") \
        .where(F.col("_old_ts").isNull() | (F.col("fetched_at") > F.col("_old_ts")))
    eligible = newer.where(F.col("complete") & F.col("outlet").isNotNull())
    contrib = contributions(eligible, gazetteer, lexicon, shape)
    newer.select("post_id", "fetched_at").join(contrib, "post_id", "left") \
        .select("post_id", "fetched_at", F.coalesce("contrib", F.array().cast(_CONTRIB)).alias("contrib")) \
        .write.mode("overwrite").parquet(state._path("posts", batch_id))

    # The totals change by what was just stored, so no text is analysed a second time for them.
    changed = state.changed_posts(batch_id)
    replaced = state.posts(prev, keys=changed.select("post_id"))
    plus = changed.select(F.inline("contrib"))
    minus = replaced.select(F.inline("contrib")) \
        .select("outlet", "person", (-F.col("n")).alias("n"), (-F.col("pol")).alias("pol"))
    sign_posts = F.when(F.col("n") > 0, 1).otherwise(-1)
    delta = plus.unionByName(minus).groupBy("outlet", "person").agg(
        F.sum("n").alias("_dm"), F.sum(sign_posts).alias("_dp"), F.sum("pol").alias("_ds"))
    totals = state.totals(prev).join(delta, ["outlet", "person"], "full_outer").select(
        "outlet", "person",
        (F.coalesce("mentions", F.lit(0)) + F.coalesce("_dm", F.lit(0))).cast("long").alias("mentions"),
        (F.coalesce("posts", F.lit(0)) + F.coalesce("_dp", F.lit(0))).cast("long").alias("posts"),
        # Adding in decimal(37, 18) keeps all 18 decimals (38 digits would lose one).
        (F.coalesce("polarity_sum", F.lit(0)).cast("decimal(37,18)") +
         F.coalesce("_ds", F.lit(0)).cast("decimal(37,18)")).cast(coverage.EXACT).alias("polarity_sum"),
    ).where(F.col("mentions") > 0)

    totals.write.mode("overwrite").parquet(state._path("totals", batch_id))
    stored = state.totals(batch_id)
    report_of(stored, report_k).write.mode("overwrite").parquet(state._path("report", batch_id))
    state.commit(batch_id)
    if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
        state.snapshot(batch_id)


def report_of(totals: DataFrame, k: int = 200) -> DataFrame:
    avg = totals.select("outlet", "person", "mentions",
                        (F.col("polarity_sum") / F.col("mentions")).cast("double").alias("avg_polarity"))
    return coverage.person_report(avg, k)


def start_mention_stream(spark: SparkSession, source_dir: str, schema, outlets: DataFrame,
                         gazetteer: DataFrame, lexicon: DataFrame, state_dir: str,
                         checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 2,
                         report_k: int = 200):
    """Start the stream over archive rows arriving as Parquet files; returns the query."""
    state = MentionState(spark, state_dir)
    shape = entities.dictionary_shape(gazetteer)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(state, batch, batch_id, outlets, gazetteer, lexicon, shape, report_k)

    stream = (spark.readStream.format("parquet").schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).load(source_dir))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """outlet, person, mentions, posts as of the latest committed batch."""
    state = MentionState(spark, state_dir)
    return state.totals(state.last_committed()).select("outlet", "person", "mentions", "posts")


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    state = MentionState(spark, state_dir)
    v = state.last_committed()
    if v is None:
        return report_of(state.totals(None))
    return spark.read.parquet(state._path("report", v)).select(
        "outlet", "rank", "person", "mentions", "avg_polarity")
