"""Outlets side by side: whom they name, in which words, on which days, and what they leave out.

Names are replaced by their canonical spelling first (one exact look-up in the
alias table), so that "Name" and "First Name" are one person where the table says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertone.functions.text import terms
from covertone.operators import entities
from covertone.operators.coverage import EXACT, with_canonical_names
from covertone.operators.sentiment import lexicon_entries, lower_tokens
from covertone.plans.articles import linked_articles
from covertone.plans.corpus import Corpus
from covertone.plans.insights import election_year
from covertone.session import cut_lineage
from covertone.sources.tables import broadcast_if_small


def _named_posts(c: Corpus) -> DataFrame:
    """post_id, outlet, person: each person once per post."""
    named = with_canonical_names(c.mentions.select("post_id", "outlet", "person"), c.tables.name_aliases)
    return named.select("post_id", "outlet", "person").distinct()


def _lead_over_others(found: DataFrame, totals: DataFrame, group: str, item: str) -> DataFrame:
    """How much more often an outlet's posts hold an item than those of all other outlets together.

    ``found`` has ``posts`` per (group, outlet, item), ``totals`` has ``all_posts``
    per (group, outlet). The windows hold one row per outlet at most.
    """
    group_posts = F.sum("all_posts").over(Window.partitionBy(group))
    item_posts = F.sum("posts").over(Window.partitionBy(group, item))
    totals = totals.withColumn("others", group_posts - F.col("all_posts"))
    rows = found.withColumn("elsewhere", item_posts - F.col("posts")).join(totals, [group, "outlet"])
    rows = rows.withColumn("share", F.col("posts") / F.col("all_posts")) \
        .withColumn("other_share", F.try_divide("elsewhere", "others"))
    return rows.select(group, "outlet", item, "posts", "share", "other_share",
                       (F.col("share") - F.col("other_share")).alias("lead"))


def election_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each outlet used more, or less, than the others in the run-up to each election.

    ``posts`` counts the outlet's posts with the term; ``other_share`` is null when
    no other outlet has posts in the window.
    """
    c = Corpus(spark, data_dir)
    dated = c.posts.select("post_id", election_year(F.col("posted_at")).alias("election_year")) \
        .where(F.col("election_year").isNotNull())
    posts = c.texts.join(dated, "post_id")
    words = posts.select("election_year", "outlet", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
    stop_words = broadcast_if_small(c.tables.stop_words.select(F.col("word").alias("term")))
    found = words.join(stop_words, "term", "left_anti") \
        .groupBy("election_year", "outlet", "term").agg(F.count("*").alias("posts"))
    totals = posts.groupBy("election_year", "outlet").agg(F.count("*").alias("all_posts"))
    return _lead_over_others(found, totals, "election_year", "term")


def person_tone_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotive words in each outlet's posts about a person, against other outlets' posts about them.

    A post counts once per person and word. ``other_share`` and ``lead`` are null
    when no other outlet names the person.
    """
    c = Corpus(spark, data_dir)
    named = _named_posts(c)
    scored, _, _ = lexicon_entries(c.tables.sentiment_lexicon)
    words = c.texts.select("post_id", F.explode(F.array_distinct(lower_tokens(F.col("text")))).alias("word")) \
        .join(broadcast_if_small(scored.select("word"), bounded_by=c.tables.sentiment_lexicon), "word")
    found = named.join(words, "post_id").groupBy("person", "outlet", "word").agg(F.count("*").alias("posts"))
    totals = named.groupBy("person", "outlet").agg(F.count("*").alias("all_posts"))
    return _lead_over_others(found, totals, "person", "word").select(
        "outlet", "person", "word", "posts", "share", "other_share", "lead")


def person_news_days(spark: SparkSession, data_dir: str, least_posts: int = 3, factor: float = 3,
                     days: int = 28) -> DataFrame:
    """Days on which far more posts than usual name a person, and the outlet that posted first.

    ``usual`` is the mean number of such posts on the ``days`` calendar days before.
    """
    c = Corpus(spark, data_dir)
    dated = _named_posts(c).join(c.posts.select("post_id", "posted_at"), "post_id")
    daily = dated.groupBy("person", F.to_date("posted_at").alias("day")).agg(
        F.count("*").alias("posts"), F.size(F.collect_set("outlet")).cast("long").alias("outlets"),
        F.min_by("outlet", F.struct("posted_at", "outlet")).alias("first_outlet"))
    before = Window.partitionBy("person").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0)) / F.lit(days)
    return daily.withColumn("usual", usual) \
        .where((F.col("posts") >= least_posts) & (F.col("posts") >= F.col("usual") * factor)) \
        .select("person", "day", "posts", "usual", "outlets", "first_outlet")


def _pairs(items: Column, make) -> Column:
    """``make(a, b)`` for every two items of an array in order, and for each with itself."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 1, F.size(items)), lambda b: make(a, b))))


def outlet_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every two outlets are in whom they name and in what tone.

    ``similarity`` is the cosine of their mention counts; ``tone_gap`` the mean
    difference of tone over shared people, weighted by the smaller count, and null
    if they share nobody. Outlets without mentions have no row.
    """
    c = Corpus(spark, data_dir)
    mentions = with_canonical_names(c.mentions_pol.select("outlet", "person", "polarity"), c.tables.name_aliases)
    per_outlet = mentions.groupBy("person", "outlet").agg(
        F.count("*").alias("n"), (F.sum(F.col("polarity").cast(EXACT)) / F.count("*")).cast("double").alias("tone"))
    # One entry per outlet that names the person, so the arrays are no longer than the manifest.
    people = per_outlet.groupBy("person").agg(F.array_sort(F.collect_list(F.struct("outlet", "n", "tone"))).alias("by"))
    both = people.select(F.inline(_pairs(F.col("by"), lambda a, b: F.struct(
        a["outlet"].alias("outlet_a"), b["outlet"].alias("outlet_b"),
        (a["n"].cast("double") * b["n"]).alias("product"), F.least(a["n"], b["n"]).alias("weight"),
        F.abs(a["tone"] - b["tone"]).alias("gap")))))
    sums = cut_lineage(both.groupBy("outlet_a", "outlet_b").agg(
        F.count("*").alias("shared_people"), F.sum("product").alias("product"),
        (F.sum(F.col("weight") * F.col("gap")) / F.sum("weight")).alias("tone_gap")))

    # An outlet paired with itself gives its own length; at most one row per outlet.
    own = sums.where("outlet_a = outlet_b").agg(
        F.array_sort(F.collect_list(F.struct(F.col("outlet_a").alias("outlet"), F.sqrt("product").alias("length")))).alias("o"))
    pairs = own.select(F.inline(_pairs(F.col("o"), lambda a, b: F.struct(
        a["outlet"].alias("outlet_a"), b["outlet"].alias("outlet_b"), (a["length"] * b["length"]).alias("lengths")))))
    return pairs.where("outlet_a < outlet_b").join(sums, ["outlet_a", "outlet_b"], "left").select(
        "outlet_a", "outlet_b", F.coalesce("shared_people", F.lit(0)).cast("long").alias("shared_people"),
        F.least(F.lit(1.0), F.coalesce(F.col("product") / F.col("lengths"), F.lit(0.0))).alias("similarity"), "tone_gap")


def article_people_in_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom outlets lift from an article into the post about it, and whom they leave out.

    ``article_posts``: posts whose linked article names the person; ``named_posts``:
    those that name the person themselves. Posts are counted per link before the
    people of its article are joined, so a link in many posts stays cheap.
    """
    c = Corpus(spark, data_dir)
    linked, texts = linked_articles(c)
    in_articles = entities.person_mentions(texts, c.tables.entity_gazetteer, shape=c.shape).select("link", "person")
    in_articles = with_canonical_names(in_articles, c.tables.name_aliases).select("link", "person").distinct()
    posts = linked.groupBy("outlet", "link").agg(F.count("*").alias("posts"))
    named = _named_posts(c).select("post_id", "person").join(linked, "post_id") \
        .groupBy("outlet", "link", "person").agg(F.count("*").alias("named"))
    rows = posts.join(in_articles, "link").join(named, ["outlet", "link", "person"], "left")
    return rows.groupBy("outlet", "person").agg(
        F.sum("posts").alias("article_posts"), F.coalesce(F.sum("named"), F.lit(0)).cast("long").alias("named_posts")) \
        .withColumn("named_share", F.col("named_posts") / F.col("article_posts"))
