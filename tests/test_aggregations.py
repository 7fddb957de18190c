"""Per-person aggregations and enriched posts against pandas (sf0.01)."""

import pandas as pd
import pytest

from covertone.plans import insights, model, report
from covertone.plans.corpus import Corpus


@pytest.fixture(scope="module")
def frames(spark, sf001):
    c = Corpus(spark, sf001)
    posts = c.posts.toPandas()
    m = c.mentions.toPandas()
    s = c.sentiment.toPandas()
    return posts, m, s


def test_monthly_and_first_last(spark, sf001, frames):
    posts, m, s = frames
    mp = m.merge(s[["post_id", "polarity"]], on="post_id").merge(posts[["post_id", "posted_at"]], on="post_id")
    mp["month"] = mp.posted_at.dt.to_period("M").dt.start_time
    want = mp.groupby(["outlet", "person", "month"]).polarity.agg(["count", "mean"])
    got = insights.monthly_person_mentions(spark, sf001).toPandas()
    got["month"] = pd.to_datetime(got.month)
    got = got.set_index(["outlet", "person", "month"])
    assert len(got) == len(want)
    for k, w in want.iterrows():
        assert got.loc[k].mentions == w["count"]
        assert got.loc[k].avg_polarity == pytest.approx(w["mean"], abs=1e-12)
    seen = insights.person_first_last_seen(spark, sf001).toPandas().set_index(["outlet", "person"])
    for (outlet, person), g in mp.groupby(["outlet", "person"]):
        r = seen.loc[(outlet, person)]
        assert (r.first_seen, r.last_seen, r.mentions) == (g.posted_at.min(), g.posted_at.max(), len(g))


def test_person_engagement(spark, sf001, frames):
    posts, m, _ = frames
    named = m[["post_id", "outlet", "person"]].drop_duplicates().merge(posts, on=["post_id", "outlet"])
    got = insights.person_engagement(spark, sf001).toPandas().set_index(["outlet", "person"])
    for k, g in named.groupby(["outlet", "person"]):
        r = got.loc[k]
        assert r.posts == len(g)
        assert r.avg_likes == pytest.approx(g.likes_count.mean())
        assert r.avg_shares == pytest.approx(g.shares_count.mean())


def test_corpus_normalization_enriched(spark, sf001, frames):
    posts, m, s = frames
    ordered = m.sort_values(["post_id", "pos"])
    corpus = {r["post_id"]: r["corpus"] for r in report.entity_corpus(spark, sf001).collect()}
    want = ordered.groupby("post_id").raw_name.apply(lambda x: "".join(" " + n for n in x)).to_dict()
    assert corpus == want
    norm = report.name_normalization(spark, sf001).toPandas().set_index("raw_name")
    for raw, g in m.groupby("raw_name"):
        assert norm.loc[raw].occurrences == len(g) and norm.loc[raw].person == g.person.iloc[0]
    enriched = report.enriched_posts(spark, sf001).toPandas().set_index("post_id")
    assert set(enriched.index) == set(posts.post_id)
    names = ordered.groupby("post_id").raw_name.apply(list).to_dict()
    for pid, r in enriched.iterrows():
        assert list(r.persons) == names.get(pid, [])


def test_feature_category_index(spark, sf001):
    feats = model.engagement_features(spark, sf001).toPandas()
    side = model.train_test_split(spark, sf001).toPandas().set_index("post_id").side
    train = feats[feats.post_id.map(side) == "train"]
    got = model.feature_category_index(spark, sf001).toPandas().sort_values("position")
    assert list(got.feature) == ["kw1", "kw2", "kw3", "polarity", "subjectivity"]
    for r in got.itertuples():
        n = train[r.feature].nunique()
        assert r.distinct_values == n and bool(r.categorical) == (n <= 4)
