"""The shared chain every report builds on, assembled once per job.

posts (latest version, listed outlet, no missing export field)
  -> text (message + sep + description)
  -> entity spans -> person mentions
  -> post sentiment
  -> mentions with post polarity

Each stage is a lazy DataFrame; a job that uses several outputs shares one plan
prefix, and Spark reuses exchanges between them where the plans coincide.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.functions.text import normalize_name, post_text
from covertone.operators import coverage, entities, sentiment
from covertone.sources import archive
from covertone.sources.tables import Tables


class Corpus:
    """Lazy stages of the post-analysis chain over one data folder (or given posts)."""

    def __init__(self, spark: SparkSession, data_dir: str, sep: str = " ",
                 posts: DataFrame | None = None, mentions: DataFrame | None = None,
                 sentiment: DataFrame | None = None):
        """``posts``, ``mentions`` and ``sentiment`` replace the derived stages,
        e.g. with tables stored by an earlier step of the same job."""
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.sep = sep
        self._posts = posts
        if mentions is not None:
            self.__dict__["mentions"] = mentions
        if sentiment is not None:
            self.__dict__["sentiment"] = sentiment

    @classmethod
    def from_enriched(cls, spark: SparkSession, data_dir: str, enriched: DataFrame) -> Corpus:
        """Start from a stored table of enriched posts instead of analysing texts again."""
        mentions = enriched.select("post_id", "outlet", F.posexplode("persons").alias("pos", "raw_name")) \
            .withColumn("person", normalize_name(F.col("raw_name")))
        scores = enriched.select("post_id", "outlet", "polarity", "subjectivity")
        return cls(spark, data_dir, posts=enriched, mentions=mentions, sentiment=scores)

    @cached_property
    def current(self) -> DataFrame:
        return archive.current_posts(self.tables.page_posts, self.tables.outlets)

    @cached_property
    def posts(self) -> DataFrame:
        if self._posts is not None:
            return self._posts
        return archive.null_free_posts(self.tables.page_posts, self.tables.outlets)

    @cached_property
    def texts(self) -> DataFrame:
        p = self.posts
        return p.select("post_id", "outlet",
                        post_text(F.col("message"), F.col("description"), self.sep).alias("text"))

    @cached_property
    def shape(self) -> entities.DictionaryShape:
        return entities.dictionary_shape(self.tables.entity_gazetteer)

    @cached_property
    def spans(self) -> DataFrame:
        return entities.entity_spans(self.texts, self.tables.entity_gazetteer, shape=self.shape)

    @cached_property
    def mentions(self) -> DataFrame:
        return entities.person_mentions(self.texts, self.tables.entity_gazetteer, shape=self.shape)

    @cached_property
    def sentiment(self) -> DataFrame:
        return sentiment.score_texts(self.texts, self.tables.sentiment_lexicon, ["post_id"])

    @cached_property
    def mentions_pol(self) -> DataFrame:
        return coverage.with_post_polarity(self.mentions, self.sentiment)

    @cached_property
    def average_polarity(self) -> DataFrame:
        return coverage.average_polarity(self.mentions_pol)

    def enriched(self, *more: str) -> DataFrame:
        """Posts with their ordered raw person names and sentiment, and ``more`` columns of the posts."""
        names = self.mentions.groupBy("post_id").agg(
            F.array_sort(F.collect_list(F.struct("pos", "raw_name"))).alias("_n"))
        joined = self.posts.join(names, "post_id", "left").join(
            self.sentiment.select("post_id", "polarity", "subjectivity"), "post_id")
        persons = F.coalesce(F.col("_n.raw_name"), F.array().cast("array<string>"))
        return joined.select("post_id", "outlet", "message", "description", "likes_count", "comments_count",
                             "shares_count", persons.alias("persons"), "polarity", "subjectivity", *more)

    def report(self, k: int = 200) -> DataFrame:
        return coverage.person_report(self.average_polarity, k)
