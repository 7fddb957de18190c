"""Approximate queries against exact values on the sf0.01 tables."""

import numpy as np

from covertone.plans import insights, report


def test_distinct_people(spark, sf001):
    m = report.person_mentions(spark, sf001).toPandas()
    exact = m.groupby("outlet").person.nunique()
    got = insights.approx_distinct_people(spark, sf001).toPandas().set_index("outlet").people_estimate
    for outlet, n in exact.items():
        if n < 100:
            assert got[outlet] == n
        else:
            assert abs(got[outlet] - n) <= 0.05 * n


def test_polarity_quantiles(spark, sf001):
    s = report.post_sentiment(spark, sf001).toPandas()
    got = insights.approx_polarity_quantiles(spark, sf001).toPandas().set_index("outlet")
    for outlet, g in s.groupby("outlet"):
        vals = np.sort(g.polarity.to_numpy())
        n = len(vals)
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = got.loc[outlet, col]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * n
            # Some position holding the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_people_bounds(spark, sf001):
    counts = report.mention_counts(spark, sf001).toPandas()
    got = insights.approx_top_people(spark, sf001).toPandas().set_index(["outlet", "person"])
    for outlet, g in counts.groupby("outlet"):
        n = g.mentions.sum()
        for person, c in zip(g.person, g.mentions):
            if c >= 0.01 * n:
                assert (outlet, person) in got.index
            if c < 0.005 * n:
                assert (outlet, person) not in got.index
            if (outlet, person) in got.index:
                assert abs(got.loc[(outlet, person)].mentions_estimate - c) <= round(0.001 * n)
