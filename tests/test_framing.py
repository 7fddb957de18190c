"""Lean and framing against pandas and numpy on the tables."""

import re

import numpy as np
import pytest

from covertone.plans import framing, report


def _named(spark, folder):
    aliases = {r.alias: r.canonical for r in spark.read.parquet(f"{folder}/name_aliases.parquet").collect()}
    found = report.person_mentions(spark, folder).toPandas()
    found["person"] = found.person.map(lambda p: aliases.get(p, p))
    return found.merge(report.post_sentiment(spark, folder).toPandas()[["post_id", "polarity"]], on="post_id")


def test_lean_is_what_both_usual_tones_leave(spark, sf001):
    found = framing.person_lean(spark, sf001).toPandas().set_index(["outlet", "person"]).sort_index()
    rows = _named(spark, sf001).groupby(["outlet", "person"]).polarity.agg(["size", "mean"])
    rows = rows[rows.groupby("person")["size"].transform("size") > 1].sort_index()
    assert found.index.equals(rows.index) and (found.mentions == rows["size"]).all()
    outlets, people = (rows.index.get_level_values(i).factorize()[0] for i in (0, 1))
    design = np.concatenate([np.eye(outlets.max() + 1)[outlets], np.eye(people.max() + 1)[people]], axis=1)
    weight = np.sqrt(rows["size"].to_numpy())[:, None]
    expected = design @ np.linalg.lstsq(design * weight, rows["mean"].to_numpy() * weight[:, 0], rcond=None)[0]
    assert np.abs(found.expected - expected).max() < 1e-9 and np.abs(found.tone - rows["mean"]).max() < 1e-12


def test_framing_of_shared_articles(spark, sf001):
    found = framing.article_framing(spark, sf001).toPandas().set_index("post_id")
    posts = report.null_free_posts(spark, sf001).toPandas().merge(
        report.post_sentiment(spark, sf001).toPandas()[["post_id", "polarity"]], on="post_id")
    posts["article"] = [re.sub(r"/\Z", "", re.sub(r"(?s)([?&]utm_|#).*", "", re.sub(r"^www\.", "", re.sub(r"(?s)^.*?://", "", x))))
                        for x in posts.link]
    people = _named(spark, sf001).groupby("post_id").person.agg(set).to_dict()
    shared = [g for name, g in posts.groupby("article") if name and len(g) > 1]
    assert len(found) == sum(map(len, shared)) > 0
    for group in shared:
        for turn, r in enumerate(group.sort_values(["posted_at", "post_id"]).itertuples(), 1):
            got, others = found.loc[r.post_id], group[group.post_id != r.post_id]
            named = set().union(*[people.get(i, set()) for i in others.post_id]) - people.get(r.post_id, set())
            assert (got.turn, got.article, list(got.unnamed)) == (turn, r.article, sorted(named))
            assert got.tone_lead == pytest.approx(r.polarity - others.polarity.mean(), abs=1e-12)
