"""Comparison and ingest-summary jobs against pandas statements of their rules (sf0.01)."""

import itertools
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from covertone.plans import ingest, insights, report
from covertone.plans.corpus import Corpus


@pytest.fixture(scope="module")
def frames(spark, sf001):
    c = Corpus(spark, sf001)
    posts = c.posts.toPandas()
    m = c.mentions.toPandas()
    s = c.sentiment.toPandas()
    mp = m.merge(s[["post_id", "polarity"]], on="post_id").merge(posts[["post_id", "posted_at"]], on="post_id")
    return posts, m, s, mp


def test_election_windows(spark, sf001, frames):
    _, _, _, mp = frames
    day = mp.posted_at.dt.normalize()
    rows = []
    for year, end in ((2012, "2012-11-06"), (2016, "2016-11-08")):
        end = pd.Timestamp(end)
        w = mp[(day <= end) & (day > end - pd.Timedelta(days=60))]
        agg = w.groupby(["outlet", "person"]).polarity.agg(["count", "mean"]).reset_index()
        agg = agg.sort_values(["outlet", "count", "person"], ascending=[True, False, True])
        agg["rank"] = agg.groupby("outlet").cumcount() + 1
        for r in agg[agg["rank"] <= 10].itertuples():
            rows.append((year, r.outlet, r.rank, r.person, r.count, r.mean))
    got = insights.election_window_coverage(spark, sf001).toPandas()
    got_rows = sorted(tuple(x) for x in got[["election_year", "outlet", "rank", "person", "mentions"]].values)
    assert got_rows == sorted(r[:5] for r in rows)
    means = {r[:3]: r[5] for r in rows}
    for r in got.itertuples():
        assert r.avg_polarity == pytest.approx(means[(r.election_year, r.outlet, r.rank)], abs=1e-12)


def test_cross_outlet_and_divergence(spark, sf001, frames):
    _, _, _, mp = frames
    avg = mp.groupby(["outlet", "person"]).polarity.agg(["count", "sum", "mean"]).reset_index()
    got = insights.cross_outlet_person_tone(spark, sf001).toPandas().set_index("person")
    multi = avg.groupby("person").filter(lambda g: len(g) >= 2)
    assert set(got.index) == set(multi.person)
    for person, g in multi.groupby("person"):
        r = got.loc[person]
        assert r.outlets == len(g) and r.mentions == g["count"].sum()
        assert r.avg_polarity == pytest.approx(g["sum"].sum() / g["count"].sum(), abs=1e-12)
        assert r.spread == pytest.approx(g["mean"].max() - g["mean"].min(), abs=1e-12)
    big = avg[avg["count"] >= 20]
    rows = []
    for person, g in big.groupby("person"):
        if len(g) < 2:
            continue
        low = g.sort_values(["mean", "outlet"]).outlet.iloc[0]
        high = g.assign(neg=-g["mean"]).sort_values(["neg", "outlet"]).outlet.iloc[0]
        rows.append((person, low, high, g["mean"].max() - g["mean"].min()))
    rows.sort(key=lambda r: (-r[3], r[0]))
    got = insights.person_tone_divergence(spark, sf001).toPandas().sort_values("rank")
    assert list(got.person) == [r[0] for r in rows[:25]]
    assert list(got.low_outlet) == [r[1] for r in rows[:25]]
    assert list(got.high_outlet) == [r[2] for r in rows[:25]]


def test_co_mention_pairs(spark, sf001, frames):
    _, m, _, _ = frames
    expected = {}
    for (post, outlet), g in m.groupby(["post_id", "outlet"]):
        for a, b in itertools.combinations(sorted(set(g.person)), 2):
            expected[(outlet, a, b)] = expected.get((outlet, a, b), 0) + 1
    got = {(r["outlet"], r["person_a"], r["person_b"]): r["posts"]
           for r in insights.co_mention_pairs(spark, sf001).collect()}
    assert got == expected


def test_profiles_and_shares(spark, sf001, frames):
    posts, m, s, mp = frames
    named = set(m.post_id)
    prof = insights.outlet_tone_profile(spark, sf001).toPandas().set_index("outlet")
    for outlet, g in s.groupby("outlet"):
        r = prof.loc[outlet]
        assert r.posts == len(g)
        assert r.with_people == pytest.approx(g.post_id.isin(named).mean())
        assert r.with_hits == pytest.approx((g.hits > 0).mean())
    kw = report.keyword_counts(spark, sf001).toPandas().merge(posts[["post_id", "posted_at"]], on="post_id")
    kw["month"] = kw.posted_at.dt.to_period("M").dt.start_time
    got = insights.tracked_term_share(spark, sf001).toPandas()
    got["month"] = pd.to_datetime(got.month)
    got = got.set_index(["outlet", "month"])
    for (outlet, month), g in kw.groupby(["outlet", "month"]):
        r = got.loc[(outlet, month)]
        assert r.posts == len(g) and r.share1 == pytest.approx((g.kw1 > 0).mean())
    first = mp.groupby(["outlet", "person"]).posted_at.min().reset_index()
    first["month"] = first.posted_at.dt.to_period("M").dt.start_time
    newp = insights.new_people_by_month(spark, sf001).toPandas()
    newp["month"] = pd.to_datetime(newp.month)
    newp = newp.set_index(["outlet", "month"])
    for (outlet, month), g in first.groupby(["outlet", "month"]):
        r = newp.loc[(outlet, month)]
        assert r.new_people == len(g) and list(r.names) == sorted(g.person)


def test_duplicates_and_tagging(spark, sf001):
    kept = ingest.export_ingest(spark, sf001).toPandas()
    cols = [c for c in kept.columns if c not in ("file_name", "line_no", "outlet")]
    got = ingest.duplicate_export_records(spark, sf001).toPandas().set_index("post_id")
    for pid, g in kept.groupby("post_id"):
        if len(g) < 2:
            assert pid not in got.index
            continue
        r = got.loc[pid]
        variants = g[cols].astype(str).drop_duplicates()
        assert (r.copies, r.files, bool(r.identical)) == (len(g), g.file_name.nunique(), len(variants) == 1)
    outlets = pq.read_table(os.path.join(sf001, "outlets.parquet")).to_pandas().set_index("export_file")
    tag = ingest.outlet_file_tagging(spark, sf001).toPandas().set_index("file_name")
    for fn, g in kept.groupby("file_name"):
        base = fn.rsplit("/", 1)[-1]
        r = tag.loc[fn]
        assert r.kept == len(g)
        if base in outlets.index:
            assert r.outlet == outlets.loc[base, "outlet"]
            assert r.misfiled == (g.page_id != outlets.loc[base, "page_id"]).sum()
        else:
            assert pd.isna(r.outlet) and r.misfiled == 0
