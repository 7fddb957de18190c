"""Refreshing stored posts and scoring new ones: laws that hold for any export."""

import os

import pytest

from covertone.plans import model, outputs, refresh, report
from covertone.plans.corpus import Corpus
from covertone.sources.tables import Tables


def by_post(df) -> dict:
    return {r.post_id: r.asDict() for r in df.collect()}


def test_refresh_reuses_what_is_stored(spark, sf001, tmp_path):
    first = by_post(refresh.enriched_posts_refresh(spark, sf001, str(tmp_path)))
    archived = by_post(report.enriched_posts(spark, sf001))
    for post_id, row in first.items():
        old = archived.get(post_id)
        same = old and (old["message"], old["description"]) == (row["message"], row["description"])
        assert row["analysis"] == ("new" if not old else "reused" if same else "changed")
        if same:
            assert (row["persons"], row["polarity"]) == (old["persons"], old["polarity"])
    assert {"new", "reused"} <= {r["analysis"] for r in first.values()}

    again = by_post(refresh.enriched_posts_refresh(spark, sf001, str(tmp_path)))
    assert again == {k: r | {"analysis": "reused"} for k, r in first.items()}
    # The report from the stored table equals one that analyses the texts of the same posts anew.
    stored = spark.read.parquet(os.path.join(tmp_path, "outlet_person_report")).select(*outputs.REPORT_COLUMNS)
    posts = refresh.EnrichedStore(spark, os.path.join(tmp_path, "enriched_posts")).read()
    full = {(r.outlet, r.rank): r for r in Corpus(spark, sf001, posts=posts).report().collect()}
    rows = stored.collect()
    assert len(rows) == len(full)
    for r in rows:
        expected = full[r.outlet, r.rank]
        assert (r.person, r.mentions, r.avg_polarity) == (expected.person, expected.mentions, pytest.approx(expected.avg_polarity))


def test_stopped_refresh_leaves_the_stored_table(spark, sf001, tmp_path):
    store = refresh.EnrichedStore(spark, str(tmp_path))
    assert store.read() is None
    posts = spark.createDataFrame([("a", "o", "m", "d", 1, 2, 3, ["P"], 0.0, 0.0, "new")], refresh.ENRICHED_SCHEMA)
    store.replace(posts)
    with pytest.raises(Exception):
        store.replace(posts.selectExpr("* except (message)", "raise_error('stopped') AS message"))
    assert [r.post_id for r in store.read().collect()] == ["a"]
    assert store.replace(posts.where("false")).count() == 0


def _compared(spark, data_dir, folder: str):
    """Refreshed posts whose texts are made up for the test, with repeated, missing and empty ids and texts."""
    posts = [("same", "a", "b"), ("same", "a", "b"), ("other", "a", "b"), ("twice", "a", "b"), ("empty", "", ""),
             ("moved", "a b", ""), ("no text before", "a", "b"), ("", "good", ""), (None, "a", "b")]
    stored = [("same", "a", "b"), ("other", "a", "B"), ("twice", "a", "b"), ("twice", "a", "b"), ("empty", "", ""),
              ("moved", "a", "b"), ("no text before", None, "b"), ("gone", "a", "b"), (None, "a", "b")]
    spark.createDataFrame([(i, "o", m, d, 5, 6, 7, "l", None) for i, m, d in posts], """post_id string, outlet string,
        message string, description string, likes_count long, comments_count long, shares_count long, link string,
        posted_at timestamp_ntz""").write.parquet(f"{folder}/posts")
    spark.createDataFrame([(i, "o", m, d, 1, 2, 3, ["P"], 0.5, 0.5, "new") for i, m, d in stored],
                          refresh.ENRICHED_SCHEMA).write.parquet(f"{folder}/stored")
    return refresh._refreshed(spark, data_dir, spark.read.parquet(f"{folder}/stored"), spark.read.parquet(f"{folder}/posts"))


def test_refresh_of_odd_rows(spark, sf001, tmp_path):
    found = _compared(spark, sf001, str(tmp_path)).collect()
    assert sorted((r.post_id, r.analysis, r.likes_count, r.persons) for r in found) == [
        ("", "new", 5, []), ("empty", "reused", 5, ["P"]), ("moved", "changed", 5, []),
        ("no text before", "changed", 5, []), ("other", "changed", 5, []), ("same", "reused", 5, ["P"]),
        ("same", "reused", 5, ["P"]), ("twice", "reused", 5, ["P"]), ("twice", "reused", 5, ["P"])]


def test_refresh_compares_texts_once(spark, sf001, tmp_path):
    """What is stored and what came in are not read again for each step of the analysis."""
    read = _compared(spark, sf001, str(tmp_path)).inputFiles()
    assert read and not [f for f in read if f"{tmp_path}/" in f]


def test_scores_of_new_posts(spark, sf001, tmp_path, monkeypatch):
    rows = refresh.new_post_scoring(spark, sf001, str(tmp_path)).collect()
    monkeypatch.delattr(model, "engagement_model_run")
    again = refresh.new_post_scoring(spark, sf001, str(tmp_path / "again"), str(tmp_path / "engagement"))
    assert sorted(again.collect()) == sorted(rows)
    known = {r.post_id for r in Tables(spark, sf001).page_posts.select("post_id").collect()}
    labels = [r.label for r in model.feature_rows(Corpus(spark, sf001)).collect()]
    assert rows and len({r.post_id for r in rows}) == len(rows) and not known & {r.post_id for r in rows}
    assert all(min(labels) <= r.prediction <= max(labels) for r in rows)
    assert len({r.prediction for r in rows}) <= 32
    by_features = {}
    for r in rows:
        key = (r.kw1, r.kw2, r.kw3, r.polarity, r.subjectivity)
        assert by_features.setdefault(key, r.prediction) == r.prediction
