"""How outlets differ on the same person and on the same article, once their usual tone is set aside."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertone.operators import coverage
from covertone.plans.corpus import Corpus
from covertone.session import cut_lineage


def _outlet_values(people: DataFrame) -> DataFrame:
    """``outlet, of_outlet``: each outlet's part of the expected tone.

    The people's parts follow from the outlets', which leaves one equation for each
    outlet. Only these, a square table as wide as the manifest, leave the tasks.
    """
    one, other = F.explode("found").alias("one"), F.explode("found").alias("other")
    pairs = people.select("found", "all_mentions", "usual", one).select("all_mentions", "usual", "one", other)
    same = F.col("one.outlet") == F.col("other.outlet")
    together = F.col("one.mentions") * F.col("other.mentions") / F.col("all_mentions")
    rows = pairs.groupBy(F.col("one.outlet").alias("a"), F.col("other.outlet").alias("b")).agg(
        F.sum(F.when(same, F.col("one.mentions")).otherwise(0) - together).alias("weight"),
        F.sum(F.when(same, F.col("one.mentions") * (F.col("one.tone") - F.col("usual")))).alias("beyond")).collect()
    names = sorted({r.a for r in rows})
    place = {name: i for i, name in enumerate(names)}
    weights, beyond = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in rows:
        weights[place[r.a], place[r.b]] = r.weight
        if r.a == r.b:
            beyond[place[r.a]] = r.beyond
    solved = np.linalg.lstsq(weights, beyond, rcond=1e-12)[0] if names else beyond
    return people.sparkSession.createDataFrame(list(zip(names, solved.tolist())), "outlet string, of_outlet double")


def person_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """outlet, person, mentions, tone, expected, lean: tone towards a person beyond what is usual for both.

    ``expected`` is a value of the outlet plus one of the person, such that what is
    left over evens out, weighted by mentions, within each outlet and each person.
    """
    c = Corpus(spark, data_dir)
    named = coverage.with_canonical_names(c.mentions_pol, c.tables.name_aliases).where(F.col("polarity").isNotNull())
    tones = coverage.average_polarity(named).select("outlet", "person", "mentions", F.col("avg_polarity").alias("tone"))
    # An outlet gives a person one row, so these lists are no longer than the manifest.
    people = cut_lineage(tones.groupBy("person").agg(
        F.collect_list(F.struct("outlet", "mentions", "tone")).alias("found"), F.sum("mentions").alias("all_mentions"),
        (F.sum(F.col("mentions") * F.col("tone")) / F.sum("mentions")).alias("usual")).where(F.size("found") > 1))
    rows = people.select("person", "all_mentions", F.inline("found")).join(F.broadcast(_outlet_values(people)), "outlet")
    of_person = F.sum(F.col("mentions") * (F.col("tone") - F.col("of_outlet"))).over(Window.partitionBy("person"))
    expected = rows.withColumn("expected", F.col("of_outlet") + of_person / F.col("all_mentions"))
    return expected.select("outlet", "person", "mentions", "tone", "expected",
                           F.round(F.col("tone") - F.col("expected"), 6).alias("lean"))


def article_of(link: Column) -> Column:
    """What a link leads to: without scheme, ``www.``, tracking query, fragment and final slash."""
    for pattern in (r"^(?s).*?://", r"^www\.", r"(?s)(?:[?&]utm_|#).*$", r"/\z"):
        link = F.regexp_replace(link, pattern, "")
    return link


def article_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each post whose article other posts announce too: its tone and people against theirs.

    ``turn`` orders the posts of an article in time, ``tone_lead`` is the polarity
    beyond the others' mean, and ``unnamed`` are people whom only other posts name.
    """
    c = Corpus(spark, data_dir)
    posts = c.posts.select("post_id", "outlet", article_of(F.col("link")).alias("article"), "posted_at", "comments_count")
    shared = posts.where("article <> ''").groupBy("article").agg(F.count(F.lit(1)).alias("posts")).where("posts > 1")
    posts = posts.join(shared, "article").join(c.sentiment.select("post_id", "polarity", "subjectivity"), "post_id", "left")
    named = coverage.with_canonical_names(c.mentions.select("post_id", "person"), c.tables.name_aliases)
    named = cut_lineage(named.join(posts.select("post_id", "article"), "post_id").distinct())
    posts = posts.join(named.groupBy("post_id").agg(F.collect_set("person").alias("own")), "post_id", "left") \
        .join(named.groupBy("article").agg(F.sort_array(F.collect_set("person")).alias("all_people")), "article", "left")
    none = F.array().cast("array<string>")
    article = Window.partitionBy("article")
    exact = F.col("polarity").cast(coverage.EXACT)
    others = (F.sum(exact).over(article) - exact) / F.nullif(F.count("polarity").over(article) - 1, F.lit(0))
    return posts.select(
        "article", "post_id", "outlet",
        F.row_number().over(article.orderBy("posted_at", "post_id")).cast("long").alias("turn"),
        "polarity", "subjectivity", (exact - others).cast("double").alias("tone_lead"),
        F.array_except(F.coalesce("all_people", none), F.coalesce("own", none)).alias("unnamed"), "comments_count")
