"""Who each outlet names and in what tone: counts, sums, averages and rankings.

All of these aggregate person mentions. Mentions come out of per-post arrays,
so they are partitioned by ``post_id``; per-post steps and the join to post
sentiment reuse that partitioning, and per-(outlet, person) aggregates are
combined map-side before the one shuffle, so a hot outlet is pre-aggregated.

Polarity sums are accumulated as ``decimal(38, 18)``: exact, so results do not
depend on the order rows arrive in (repartitioning changes nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covertone.functions.text import terms
from covertone.sources.tables import broadcast_if_small

EXACT = "decimal(38,18)"


def with_post_polarity(mentions: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Mentions with the polarity of the post they occur in."""
    return mentions.join(sentiment.select("post_id", "polarity"), "post_id")


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Mentions (occurrences) and distinct posts per (outlet, person)."""
    per_post = mentions.groupBy("outlet", "person", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("outlet", "person").agg(
        F.sum("n").cast("long").alias("mentions"), F.count(F.lit(1)).alias("posts"))


def _sum_polarity(col: str = "polarity"):
    return F.sum(F.col(col).cast(EXACT))


def polarity_sums_raw(mentions_pol: DataFrame) -> DataFrame:
    """Post polarity summed per (outlet, raw spelling), once per mention."""
    return mentions_pol.groupBy("outlet", "raw_name").agg(
        F.count(F.lit(1)).alias("mentions"),
        _sum_polarity().cast("double").alias("polarity_sum"))


def average_polarity(mentions_pol: DataFrame, keys=("outlet", "person")) -> DataFrame:
    """Mention-weighted mean tone of the posts naming each person."""
    agg = mentions_pol.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("mentions"), _sum_polarity().alias("_sum"))
    return agg.select(*keys, "mentions", F.col("_sum").cast("double").alias("polarity_sum"),
                      (F.col("_sum") / F.col("mentions")).cast("double").alias("avg_polarity"))


def rank_within(df: DataFrame, partition: list[str], order: list, k: int | None) -> DataFrame:
    """Add ``rank`` (1, 2, ... per partition in ``order``) and keep rank <= k.

    With a limit, Spark plans a partial per-partition top-k before the
    exchange (window group limit), so only k rows per outlet cross it.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_people(counts: DataFrame, k: int = 200) -> DataFrame:
    ranked = rank_within(counts, ["outlet"], [F.desc("mentions"), F.asc("person")], k)
    return ranked.select("outlet", "rank", "person", "mentions")


def top_polarity(sums: DataFrame, k: int = 1000) -> DataFrame:
    ranked = rank_within(sums, ["outlet"], [F.desc("polarity_sum"), F.asc("raw_name")], k)
    return ranked.select("outlet", "rank", "raw_name", "polarity_sum")


def counts_polarity_join(top_counts: DataFrame, top_sums: DataFrame) -> DataFrame:
    """The original report's join: normalised-name counts to raw-name sums, exact name match."""
    sums = top_sums.select("outlet", F.col("raw_name").alias("person"), "polarity_sum")
    joined = top_counts.select("outlet", "person", "mentions").join(sums, ["outlet", "person"])
    return joined.select("outlet", "person", "mentions", "polarity_sum",
                         (F.col("polarity_sum") / F.col("mentions")).alias("avg_polarity"))


def person_report(avg: DataFrame, k: int = 200) -> DataFrame:
    """Most-mentioned people per outlet with the mean tone of posts naming them."""
    ranked = rank_within(avg, ["outlet"], [F.desc("mentions"), F.asc("person")], k)
    return ranked.select("outlet", "rank", "person", "mentions", "avg_polarity")


def frequency_series(top: DataFrame, k: int = 20) -> DataFrame:
    return top.where(F.col("rank") <= k).select(
        "outlet", "rank", "person", F.col("mentions").alias("score"))


def sentiment_series(report: DataFrame, k: int = 20) -> DataFrame:
    """The k most-mentioned people per outlet, re-ranked by their average tone."""
    top = report.where(F.col("rank") <= k).drop("rank")
    ranked = rank_within(top, ["outlet"], [F.desc("avg_polarity"), F.asc("person")], None)
    return ranked.select("outlet", "rank", "person", F.col("avg_polarity").alias("score"))


def name_normalization(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("raw_name").agg(
        F.first("person").alias("person"), F.count(F.lit(1)).alias("occurrences"))


def alias_resolution(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """One exact, single-hop alias lookup per normalised name."""
    people = mentions.groupBy("person").agg(F.count(F.lit(1)).alias("mentions"))
    table = broadcast_if_small(aliases.select(F.col("alias").alias("person"), "canonical"))
    out = people.join(table, "person", "left")
    return out.select("person", F.coalesce("canonical", "person").alias("canonical"), "mentions")


def with_canonical_names(mentions: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Mentions with each person's canonical name where the alias table has one (one hop)."""
    names = broadcast_if_small(name_aliases.select(F.col("alias").alias("person"), "canonical"))
    return mentions.join(names, "person", "left").withColumn("person", F.coalesce("canonical", "person")) \
        .drop("canonical")


def entity_corpus(mentions: DataFrame) -> DataFrame:
    """Per post, its raw person names in order, each preceded by one space."""
    grouped = mentions.groupBy("post_id", "outlet").agg(
        F.array_sort(F.collect_list(F.struct("pos", "raw_name"))).alias("_n"))
    return grouped.select("post_id", "outlet", F.concat(F.lit(" "), F.array_join(
        F.transform("_n", lambda x: x["raw_name"]), " ")).alias("corpus"))


def tracked_terms_by_slot(terms: DataFrame) -> dict[int, str]:
    """The three tracked surnames by feature slot (a fixed, three-row parameter table)."""
    rows = terms.where(F.col("slot").between(1, 3)).select("slot", "term").limit(4).collect()
    if len(rows) > 3:
        raise ValueError("tracked_terms must hold at most one term per slot 1-3")
    return {int(r["slot"]): r["term"] for r in rows}


def keyword_counts(posts: DataFrame, mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Per post, mentions whose lower-cased raw name contains each tracked term.

    One mention can count for several slots; posts without persons get zeros.
    """
    by_slot = tracked_terms_by_slot(terms)
    lname = F.lower("raw_name")

    def hit(s):
        term = by_slot.get(s)
        return lname.contains(F.lit(term)) if term is not None else F.lit(False)

    per_post = mentions.groupBy("post_id").agg(
        *[F.count_if(hit(s)).alias(f"_k{s}") for s in (1, 2, 3)])
    out = posts.select("post_id", "outlet").join(per_post, "post_id", "left")
    return out.select("post_id", "outlet", *[
        F.coalesce(f"_k{s}", F.lit(0)).cast("long").alias(f"kw{s}") for s in (1, 2, 3)])


def name_cloud_terms(mentions: DataFrame, stop_words: DataFrame, k: int = 200) -> DataFrame:
    """Single-word weights behind each outlet's name cloud."""
    words = mentions.select("outlet", F.explode(terms(F.col("raw_name"))).alias("term"))
    words = words.join(broadcast_if_small(stop_words.select(F.col("word").alias("term"))),
                       "term", "left_anti")
    counts = words.groupBy("outlet", "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_within(counts, ["outlet"], [F.desc("n"), F.asc("term")], k)
    top_n = F.max("n").over(Window.partitionBy("outlet"))
    return ranked.select("outlet", "rank", "term", "n",
                         (F.col("n") / top_n).cast("double").alias("weight"))
