"""Downstream jobs against pandas statements of their rules, on the sf0.01 tables.

Inputs already checked elsewhere (ingested records, mentions, page text) are
taken from the library; the rule under test is restated here.
"""

import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from covertone.plans import ingest, report
from covertone.plans.corpus import Corpus


def test_archive_upsert_rules(spark, sf001):
    got = ingest.archive_upsert(spark, sf001).toPandas().set_index("post_id")
    pp = pq.read_table(os.path.join(sf001, "page_posts.parquet")).to_pandas()
    exp = ingest.export_ingest(spark, sf001).toPandas()
    arch = pd.DataFrame({"post_id": pp.post_id, "t": pp.fetched_at, "src": 0, "f": "", "l": -1,
                         "comments": pp.comments_count, "link": pp.link})
    dates = pd.to_datetime(exp.file_name.str.extract(r"dumps/(\d{4}-\d{2}-\d{2})/")[0])
    new = pd.DataFrame({"post_id": exp.post_id, "t": dates, "src": 1, "f": exp.file_name,
                        "l": exp.line_no, "comments": exp.comments, "link": exp.link})
    both = pd.concat([arch, new]).sort_values(["post_id", "t", "src", "f", "l"])
    win = both.groupby("post_id").tail(1).set_index("post_id")
    assert set(got.index) == set(win.index)
    for pid, w in win.iterrows():
        g = got.loc[pid]
        assert g.source == ("export" if w.src == 1 else "archive")
        assert g.version_time == w.t
        assert (pd.isna(g.comments) and pd.isna(w.comments)) or g.comments == w.comments


def test_name_cloud_terms(spark, sf001):
    c = Corpus(spark, sf001)
    m = c.mentions.select("outlet", "raw_name").toPandas()
    stop = set(c.tables.stop_words.toPandas().word)
    counts = {}
    for outlet, raw in zip(m.outlet, m.raw_name):
        for w in re.findall(r"[^\W\d_]+(?:['’][^\W\d_]+)*", raw.lower()):
            w = re.sub(r"['’]s$", "", w)
            if len(w) > 1 and w not in stop:
                counts[(outlet, w)] = counts.get((outlet, w), 0) + 1
    got = report.name_cloud_terms(spark, sf001).toPandas()
    for outlet, g in got.groupby("outlet"):
        mine = sorted(((-n, t) for (o, t), n in counts.items() if o == outlet))[:200]
        assert [(t, -n) for n, t in mine] == list(zip(g.sort_values("rank").term, g.sort_values("rank").n))
        assert g.sort_values("rank").weight.iloc[0] == 1.0


def test_person_reaction_mix(spark, sf001):
    from covertone.plans import insights
    c = Corpus(spark, sf001)
    named = c.mentions.select("post_id", "outlet", "person").distinct().toPandas()
    posts = report.null_free_posts(spark, sf001).toPandas()
    posts = posts[posts.posted_at >= pd.Timestamp("2016-02-24")]
    pp = pq.read_table(os.path.join(sf001, "page_posts.parquet")).to_pandas()
    latest = pp.sort_values("fetched_at").groupby("post_id").tail(1).set_index("post_id")
    j = named[named.post_id.isin(posts.post_id)]
    got = insights.person_reaction_mix(spark, sf001).toPandas().set_index(["outlet", "person"])
    assert len(got) == len(j.groupby(["outlet", "person"]))
    for (outlet, person), g in j.groupby(["outlet", "person"]):
        rows = latest.loc[g.post_id]
        r = got.loc[(outlet, person)]
        assert r.posts == len(g)
        assert r.angry == rows.angry_count.fillna(0).sum()
        total = sum(rows[c].fillna(0).sum() for c in ("love_count", "wow_count", "haha_count",
                                                      "sad_count", "thankful_count", "angry_count"))
        if total:
            assert r.angry_share == pytest.approx(rows.angry_count.fillna(0).sum() / total)


def test_outlet_link_engagement(spark, sf001):
    from covertone.plans import insights
    posts = report.null_free_posts(spark, sf001).toPandas()
    homes = pq.read_table(os.path.join(sf001, "outlets.parquet")).to_pandas().set_index("outlet").home_host
    posts["host"] = posts.link.map(lambda u: re.sub(r"^www\.", "", (re.search(r"://([^/?]*)", u) or [None, ""])[1].lower()))
    got = insights.outlet_link_engagement(spark, sf001).toPandas().set_index(["outlet", "host"])
    assert len(got) == len(posts.groupby(["outlet", "host"]))
    for (outlet, host), g in posts.groupby(["outlet", "host"]):
        r = got.loc[(outlet, host)]
        assert r.posts == len(g) and bool(r.own) == (host == homes[outlet])
        assert r.avg_comments == pytest.approx(g.comments_count.mean())


def test_person_weekly_tone(spark, sf001):
    from covertone.plans import insights
    c = Corpus(spark, sf001)
    m = c.mentions_pol.join(c.posts.select("post_id", "posted_at"), "post_id").toPandas()
    m["week"] = (m.posted_at - pd.to_timedelta(m.posted_at.dt.weekday, unit="D")).dt.normalize()
    got = insights.person_weekly_tone(spark, sf001).toPandas()
    got["week"] = pd.to_datetime(got.week)
    got = got.set_index(["outlet", "person", "week"])
    weekly = m.groupby(["outlet", "person", "week"]).polarity.agg(["count", "sum"])
    assert len(got) == len(weekly)
    for (outlet, person, week), w in weekly.iterrows():
        r = got.loc[(outlet, person, week)]
        assert r.mentions == w["count"]
        assert r.avg_polarity == pytest.approx(w["sum"] / w["count"], abs=1e-12)
        near = weekly.loc[(outlet, person)]
        near = near[(near.index <= week) & (near.index > week - pd.Timedelta(weeks=4))]
        assert r.rolling_avg_polarity == pytest.approx(near["sum"].sum() / near["count"].sum(), abs=1e-12)
