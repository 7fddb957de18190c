"""Comparisons over time, across outlets and across people; networks; sketches."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.functions.text import month_start
from covertone.operators import coverage, network
from covertone.plans.corpus import Corpus

# Election days framing the study, and the length of the run-up window (days).
ELECTION_DAYS = {2012: dt.date(2012, 11, 6), 2016: dt.date(2016, 11, 8)}
RUN_UP_DAYS = 60


def _mentions_dated(c: Corpus) -> DataFrame:
    return c.mentions_pol.join(c.posts.select("post_id", "posted_at"), "post_id")


def monthly_person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """outlet, person, month, mentions, avg_polarity."""
    m = _mentions_dated(Corpus(spark, data_dir)).withColumn("month", month_start(F.col("posted_at")))
    out = coverage.average_polarity(m, keys=("outlet", "person", "month"))
    return out.select("outlet", "person", "month", "mentions", "avg_polarity")


def election_year(posted_at: Column) -> Column:
    """The election year whose run-up (its last days up to and including election day) holds a time, else null."""
    day, year = F.to_date(posted_at), F.lit(None).cast("int")
    for number, last in ELECTION_DAYS.items():
        first = last - dt.timedelta(days=RUN_UP_DAYS - 1)
        year = F.when(day.between(F.lit(first), F.lit(last)), F.lit(number)).otherwise(year)
    return year


def election_window_coverage(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top people per outlet in the 60 days up to and including each election day."""
    posts = Corpus(spark, data_dir).posts
    # Only posts of the windows are analysed.
    year = election_year(F.col("posted_at"))
    windowed = _mentions_dated(Corpus(spark, data_dir, posts=posts.where(year.isNotNull()))) \
        .withColumn("election_year", year)
    avg = coverage.average_polarity(windowed, keys=("election_year", "outlet", "person"))
    ranked = coverage.rank_within(avg, ["election_year", "outlet"], [F.desc("mentions"), F.asc("person")], top)
    return ranked.select("election_year", "outlet", "rank", "person", "mentions", "avg_polarity")


def person_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _mentions_dated(Corpus(spark, data_dir))
    return m.groupBy("outlet", "person").agg(
        F.min("posted_at").alias("first_seen"), F.max("posted_at").alias("last_seen"),
        F.count(F.lit(1)).alias("mentions"))


def new_people_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = person_first_last_seen(spark, data_dir)
    per = seen.groupBy("outlet", month_start(F.col("first_seen")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_people"), F.array_sort(F.collect_list("person")).alias("names"))
    return per.select("outlet", "month", "new_people", "names")


def tracked_term_share(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    kw = coverage.keyword_counts(c.posts, c.mentions, c.tables.tracked_terms)
    dated = kw.join(c.posts.select("post_id", "posted_at"), "post_id")
    return dated.groupBy("outlet", month_start(F.col("posted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.avg((F.col(f"kw{s}") > 0).cast("double")).alias(f"share{s}") for s in (1, 2, 3)])


def outlet_tone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    named = c.mentions.select("post_id").distinct().withColumn("_named", F.lit(1.0))
    s = c.sentiment.join(named, "post_id", "left")
    return s.groupBy("outlet").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("avg_polarity"), F.avg("subjectivity").alias("avg_subjectivity"),
        F.avg(F.coalesce("_named", F.lit(0.0))).alias("with_people"),
        F.avg((F.col("hits") > 0).cast("double")).alias("with_hits"))


def person_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    named = c.mentions.select("post_id", "outlet", "person").distinct()
    counts = c.posts.select("post_id", "likes_count", "comments_count", "shares_count")
    j = named.join(counts, "post_id")
    return j.groupBy("outlet", "person").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("likes_count").alias("avg_likes"),
        F.avg("comments_count").alias("avg_comments"), F.avg("shares_count").alias("avg_shares"))


# Day reactions beyond likes became available on the platform.
REACTIONS_START = dt.date(2016, 2, 24)


def person_reaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How audiences react to posts naming each person, per outlet.

    Over report posts published on or after the day reactions began: posts
    naming the person (each once), the summed reactions of those posts, and
    the angry and love shares of all reactions (null when there are none).
    """
    from covertone.sources.archive import REACTIONS
    c = Corpus(spark, data_dir)
    posts = c.posts.where(F.to_date("posted_at") >= F.lit(REACTIONS_START)).select("post_id")
    reactions = c.current.select("post_id", *REACTIONS)
    named = c.mentions.select("post_id", "outlet", "person").distinct()
    j = named.join(posts, "post_id").join(reactions, "post_id")
    sums = [F.sum(F.coalesce(r, F.lit(0))).cast("long").alias(r.replace("_count", "")) for r in REACTIONS]
    agg = j.groupBy("outlet", "person").agg(F.count(F.lit(1)).alias("posts"), *sums)
    total = sum((F.col(r.replace("_count", "")) for r in REACTIONS), F.lit(0))
    return agg.select("outlet", "person", "posts", *[r.replace("_count", "") for r in REACTIONS],
                      F.try_divide(F.col("angry").cast("double"), total).alias("angry_share"),
                      F.try_divide(F.col("love").cast("double"), total).alias("love_share"))


def outlet_link_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement of report posts by linked host: own-site articles against other hosts.

    outlet, host, own, posts, avg_likes, avg_comments, avg_shares.
    """
    from covertone.functions.text import link_host
    c = Corpus(spark, data_dir)
    homes = c.tables.outlets.select("outlet", "home_host")
    from covertone.sources.tables import broadcast_if_small
    posts = c.posts.where(F.col("link").isNotNull()).withColumn("host", link_host(F.col("link")))
    agg = posts.groupBy("outlet", "host").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("likes_count").alias("avg_likes"),
        F.avg("comments_count").alias("avg_comments"), F.avg("shares_count").alias("avg_shares"))
    out = agg.join(broadcast_if_small(homes), "outlet", "left")
    return out.select("outlet", "host", F.coalesce(F.col("host") == F.col("home_host"), F.lit(False)).alias("own"),
                      "posts", "avg_likes", "avg_comments", "avg_shares")


def person_weekly_tone(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Weekly mention counts and tone per outlet and person, with a rolling mean.

    week = Monday of the posting week; rolling_avg_polarity is the
    mention-weighted tone over the ``weeks`` weeks ending with this one (weeks
    without mentions contribute nothing). The window is per (outlet, person),
    ordered by week, so it streams each person's weeks.
    """
    from pyspark.sql import Window
    m = _mentions_dated(Corpus(spark, data_dir)).withColumn(
        "week", F.date_trunc("week", F.col("posted_at")).cast("date"))
    weekly = m.groupBy("outlet", "person", "week").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.col("polarity").cast(coverage.EXACT)).alias("_sum"))
    day = F.unix_date("week")
    span = Window.partitionBy("outlet", "person").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    return weekly.select(
        "outlet", "person", "week", "mentions",
        (F.col("_sum") / F.col("mentions")).cast("double").alias("avg_polarity"),
        (F.sum("_sum").over(span) / F.sum("mentions").over(span)).cast("double").alias("rolling_avg_polarity"))


def cross_outlet_person_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Corpus(spark, data_dir).average_polarity
    agg = a.groupBy("person").agg(
        F.count(F.lit(1)).alias("outlets"), F.sum("mentions").cast("long").alias("mentions"),
        F.sum(F.col("polarity_sum").cast(coverage.EXACT)).alias("_s"),
        F.min("avg_polarity").alias("min_outlet_avg"), F.max("avg_polarity").alias("max_outlet_avg"))
    return agg.where(F.col("outlets") >= 2).select(
        "person", "outlets", "mentions", (F.col("_s") / F.col("mentions")).cast("double").alias("avg_polarity"),
        "min_outlet_avg", "max_outlet_avg",
        (F.col("max_outlet_avg") - F.col("min_outlet_avg")).alias("spread"))


def person_tone_divergence(spark: SparkSession, data_dir: str, min_mentions: int = 20,
                           top: int = 25) -> DataFrame:
    a = Corpus(spark, data_dir).average_polarity.where(F.col("mentions") >= min_mentions)
    agg = a.groupBy("person").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("outlet", F.struct("avg_polarity", "outlet")).alias("low_outlet"),
        F.min_by("outlet", F.struct((-F.col("avg_polarity")).alias("neg"), "outlet")).alias("high_outlet"),
        F.min("avg_polarity").alias("_lo"), F.max("avg_polarity").alias("_hi"))
    agg = agg.where(F.col("_n") >= 2).withColumn("spread", F.col("_hi") - F.col("_lo"))
    # A global top-k (Spark keeps k rows per task, then merges); the rank is
    # then numbered over those k rows only.
    ranked = agg.orderBy(F.desc("spread"), F.asc("person")).limit(top)
    from pyspark.sql import Window
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("spread"), F.asc("person"))).cast("long"))
    return ranked.select("rank", "person", "low_outlet", "high_outlet", "spread")


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.co_mention_pairs(Corpus(spark, data_dir).mentions)


def comention_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.pagerank(network.co_mention_pairs(Corpus(spark, data_dir).mentions))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mentioned person's alias-linked component (any chain length) and its mentions."""
    c = Corpus(spark, data_dir)
    people = c.mentions.groupBy("person").agg(F.count(F.lit(1)).alias("_m"))
    links = c.tables.name_aliases.select(F.col("alias").alias("a"), F.col("canonical").alias("b"))
    nodes = people.select(F.col("person").alias("name"))
    labels = network.connected_components(nodes, links)
    tagged = people.join(labels.withColumnRenamed("name", "person"), "person")
    totals = tagged.groupBy("cluster").agg(F.sum("_m").cast("long").alias("cluster_mentions"))
    return tagged.join(totals, "cluster").select("person", "cluster", "cluster_mentions")


# ------------------------------------------------------------------ sketches


def approx_distinct_people(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct people per outlet from mergeable HLL sketches (exact while small).

    lgK 14 gives about 0.8% relative standard error at 16 KB per sketch.
    """
    m = Corpus(spark, data_dir).mentions
    return m.groupBy("outlet").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person", lg_k)).cast("long").alias("people_estimate"))


def approx_polarity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """p10, p50, p90 of post polarity per outlet (rank error at most n / accuracy)."""
    s = Corpus(spark, data_dir).sentiment
    q = s.groupBy("outlet").agg(F.percentile_approx(
        "polarity", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("outlet", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_top_people(spark: SparkSession, data_dir: str, share: float = 0.0075,
                      tracked: int = 10_000) -> DataFrame:
    """People holding about ``share`` of an outlet's mentions or more, with estimated counts.

    Each outlet has one mergeable sketch of at most ``tracked`` names. With 10,000,
    estimates are at most 0.03% of the outlet's mentions too high, so the cut keeps
    everyone at or above 1% and nobody below 0.5%.
    """
    # No more people than this can hold such a share, errors included.
    most = math.ceil(1.1 / share)
    top = F.call_function("approx_top_k", F.col("person"), F.lit(most), F.lit(tracked))
    found = Corpus(spark, data_dir).mentions.groupBy("outlet").agg(F.count("*").alias("n"), top.alias("top"))
    people = found.select("outlet", "n", F.inline("top").alias("person", "mentions_estimate"))
    return people.where(F.col("mentions_estimate") >= F.col("n") * share).drop("n")
