"""Report jobs: posts, text, mentions, tone and the per-outlet person rankings.

Every function takes ``(spark, data_dir)`` (plus optional parameters) and
returns a DataFrame with the columns named in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.operators import coverage
from covertone.operators import sentiment as sent
from covertone.plans.corpus import Corpus
from covertone.session import work_dir
from covertone.sources import archive
from covertone.sources.tables import Tables


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetched version of each post with its outlet and version count."""
    c = Corpus(spark, data_dir)
    return c.current.select(*archive.CURRENT_COLUMNS)


def null_free_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts of listed outlets with no missing export field."""
    return Corpus(spark, data_dir).posts


def orphan_page_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return archive.orphan_page_posts(t.page_posts, t.outlets)


def engagement_growth_between_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return archive.engagement_growth(t.page_posts, t.outlets)


def outlet_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.outlet_post_volume(Corpus(spark, data_dir).current)


def post_text(spark: SparkSession, data_dir: str, sep: str = " ") -> DataFrame:
    """post_id, outlet, text = message + sep + description."""
    return Corpus(spark, data_dir, sep=sep).texts


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, outlet, pos, span, label of every kept dictionary match."""
    return Corpus(spark, data_dir).spans.select("post_id", "outlet", "pos", "span", "label")


def person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, outlet, pos, raw_name, person; one row per person occurrence."""
    return Corpus(spark, data_dir).mentions.select("post_id", "outlet", "pos", "raw_name", "person")


def gazetteer_gaps(spark: SparkSession, data_dir: str, min_occurrences: int = 5) -> DataFrame:
    """pair, occurrences, posts, outlets: frequent capitalised pairs the dictionary misses."""
    from covertone.operators.entities import gazetteer_gaps as gaps
    c = Corpus(spark, data_dir)
    return gaps(c.texts, c.tables.entity_gazetteer, min_occurrences, shape=c.shape)


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, outlet, polarity, subjectivity, hits."""
    return Corpus(spark, data_dir).sentiment.select("post_id", "outlet", "polarity", "subjectivity", "hits")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return sent.lexicon_coverage(c.texts, c.sentiment, c.tables.sentiment_lexicon)


def enriched_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store posts with their ordered raw person names and sentiment, link dropped; return the stored table.

    ``Corpus.from_enriched`` starts reports and models from it without analysing texts again.
    """
    enriched = Corpus(spark, data_dir).enriched()
    path = out_dir or work_dir(spark, "enriched_posts")
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.schema(enriched.schema).parquet(path)


def name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.name_normalization(Corpus(spark, data_dir).mentions)


def alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return coverage.alias_resolution(c.mentions, c.tables.name_aliases)


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Corpus(spark, data_dir)
    return coverage.keyword_counts(c.posts, c.mentions, c.tables.tracked_terms)


def entity_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.entity_corpus(Corpus(spark, data_dir).mentions)


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.mention_counts(Corpus(spark, data_dir).mentions)


def polarity_sums_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.polarity_sums_raw(Corpus(spark, data_dir).mentions_pol)


def average_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).average_polarity


def top_people(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    return coverage.top_people(coverage.mention_counts(Corpus(spark, data_dir).mentions), k)


def top_polarity(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    return coverage.top_polarity(coverage.polarity_sums_raw(Corpus(spark, data_dir).mentions_pol), k)


def _literal_join(c: Corpus) -> DataFrame:
    counts = coverage.top_people(coverage.mention_counts(c.mentions), 200)
    sums = coverage.top_polarity(coverage.polarity_sums_raw(c.mentions_pol), 1000)
    return coverage.counts_polarity_join(counts, sums)


def counts_polarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _literal_join(Corpus(spark, data_dir))


def outlet_person_report(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """outlet, rank, person, mentions, avg_polarity: the most-mentioned people per outlet."""
    return Corpus(spark, data_dir).report(k)


def outlet_person_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _literal_join(Corpus(spark, data_dir))
    ranked = coverage.rank_within(joined, ["outlet"], [F.desc("mentions"), F.asc("person")], None)
    return ranked.select("outlet", "rank", "person", "mentions", "avg_polarity")


def frequency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.frequency_series(
        coverage.top_people(coverage.mention_counts(Corpus(spark, data_dir).mentions), 20))


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.sentiment_series(Corpus(spark, data_dir).report(20))


def name_cloud_terms(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    c = Corpus(spark, data_dir)
    return coverage.name_cloud_terms(c.mentions, c.tables.stop_words, k)
