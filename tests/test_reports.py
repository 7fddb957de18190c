"""Report laws on the sf0.01 tables and known answers on small hand-made mentions."""

import pytest
from pyspark.sql import functions as F

from covertone.operators import coverage
from covertone.plans import report
from covertone.plans.corpus import Corpus


def test_report_laws(spark, sf001):
    rows = report.outlet_person_report(spark, sf001).toPandas()
    for outlet, g in rows.groupby("outlet"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g.person.is_unique
        assert (g.mentions.diff().dropna() <= 0).all()
    assert rows["rank"].max() <= 200


def test_report_ignores_partitioning(spark, sf001):
    c = Corpus(spark, sf001)
    a = c.report().toPandas().sort_values(["outlet", "rank"]).reset_index(drop=True)
    shuffled = Corpus(spark, sf001, posts=c.posts.repartition(5, F.rand(7)))
    b = shuffled.report().toPandas().sort_values(["outlet", "rank"]).reset_index(drop=True)
    assert a.equals(b)


def test_mention_counts_sum_to_mentions(spark, sf001):
    c = Corpus(spark, sf001)
    total = coverage.mention_counts(c.mentions).agg(F.sum("mentions")).first()[0]
    assert total == c.mentions.count()


@pytest.fixture(scope="module")
def small_mentions(spark):
    # Seven invented mentions in one outlet with their post polarity.
    rows = [("p1", 0, "Donald Trump", 0.5), ("p2", 0, "Donald J. Trump", 0.5),
            ("p3", 0, "Donald Trump’s", 0.5), ("p4", 0, "Obama", -0.5), ("p5", 0, "Obama", -1.0),
            ("p6", 0, "Clinton's", 1.0), ("p7", 0, "Biden", 0.25)]
    df = spark.createDataFrame(rows, "post_id string, pos int, raw_name string, polarity double")
    from covertone.functions.text import normalize_name
    return df.select("post_id", F.lit("o").alias("outlet"), "pos", "raw_name",
                     normalize_name(F.col("raw_name")).alias("person"), "polarity")


def test_default_average(small_mentions):
    got = {r["person"]: (r["mentions"], r["avg_polarity"])
           for r in coverage.average_polarity(small_mentions).collect()}
    assert got == {"Donald Trump": (3, pytest.approx(0.5)), "Obama": (2, pytest.approx(-0.75)),
                   "Clinton": (1, pytest.approx(1.0)), "Biden": (1, pytest.approx(0.25))}


def test_literal_join_and_cut(small_mentions):
    counts = coverage.top_people(coverage.mention_counts(small_mentions), 200)
    sums = coverage.polarity_sums_raw(small_mentions)
    full = {r["person"]: r["avg_polarity"] for r in
            coverage.counts_polarity_join(counts, coverage.top_polarity(sums, 1000)).collect()}
    assert full == {"Donald Trump": pytest.approx(1 / 6), "Obama": pytest.approx(-0.75),
                    "Biden": pytest.approx(0.25)}
    cut = {r["person"] for r in
           coverage.counts_polarity_join(counts, coverage.top_polarity(sums, 5)).collect()}
    assert cut == {"Donald Trump", "Biden"}


def test_sentiment_series_keeps_most_mentioned(small_mentions):
    rep = coverage.person_report(coverage.average_polarity(small_mentions), 200)
    got = [r["person"] for r in coverage.sentiment_series(rep, 2).orderBy("rank").collect()]
    assert got == ["Donald Trump", "Obama"]
