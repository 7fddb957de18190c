"""Restartable ingest, archive merge, model and graph jobs: laws and small known answers."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from covertone.operators import network
from covertone.plans import ingest, model
from covertone.sources import export_files as ex
from covertone.sources.tables import Tables


def _keys(df):
    return sorted(tuple(r) for r in df.select("file_name", "line_no").collect())


def test_restartable_ingest_resumes_without_loss(spark, sf001):
    t = Tables(spark, sf001)
    full = ex.export_ingest(t.export_lines, t.outlets)
    state = tempfile.mkdtemp(prefix="covertone-restart-")
    job = ingest.IncrementalIngest(spark, state)
    assert job.run(t.export_lines, t.outlets, batch_bytes=100_000, max_batches=1) == 1
    partial = job.result().count()
    assert 0 < partial < full.count()

    class Stopped(ingest.IncrementalIngest):
        def commit(self, files, key):
            raise InterruptedError("stopped after the outputs, before the commit")

    with pytest.raises(InterruptedError):
        Stopped(spark, state).run(t.export_lines, t.outlets)
    assert job.result().count() == partial
    # A new run picks up only the files not yet committed, in a different batch size.
    again = ingest.IncrementalIngest(spark, state)
    assert again.run(t.export_lines, t.outlets, batch_bytes=50_000) > 1
    assert again.pending_lines(t.export_lines).isEmpty()
    assert again.run(t.export_lines, t.outlets) == 0
    res = again.result()
    assert res.count() == full.count()
    assert _keys(res) == _keys(full)
    assert again.quarantine().count() == ex.export_quarantine(t.export_lines).count()


def test_archive_upsert_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="covertone-upsert-")
    first = ingest.merge_archive(spark, ex.archive_candidates(t.page_posts), t.export_lines,
                                 t.outlets, os.path.join(out, "a"))
    second = ingest.merge_archive(spark, first, t.export_lines, t.outlets, os.path.join(out, "b"))
    cols = list(ex.UPSERT_COLUMNS)
    assert first.select(cols).exceptAll(second.select(cols)).count() == 0
    assert second.select(cols).exceptAll(first.select(cols)).count() == 0
    assert first.select("post_id").distinct().count() == first.count()


def test_split_is_stable_and_complete(spark, sf001):
    split = model.train_test_split(spark, sf001)
    feats = model.engagement_features(spark, sf001)
    assert split.count() == feats.count() == split.select("post_id").distinct().count()
    again = model.train_test_split(spark, sf001).repartition(3)
    assert split.exceptAll(again).count() == 0
    share = split.where(F.col("side") == "train").count() / split.count()
    assert 0.6 < share < 0.8


def test_model_laws(spark, sf001):
    run = model.engagement_model_run(spark, sf001, out_dir=tempfile.mkdtemp(prefix="covertone-model-"))
    r = run.first()
    assert r["train_rows"] + r["test_rows"] == model.engagement_features(spark, sf001).count()
    assert r["rmse"] < r["mean_rmse"]
    assert 0 <= r["depth"] <= 5 and r["nodes"] <= 63
    preds = model.engagement_predictions(spark, sf001)
    assert preds.where(F.col("prediction").isNull()).count() == 0
    assert preds.select("prediction").distinct().count() <= 32
    imp = model.engagement_feature_importance(spark, sf001).toPandas()
    assert list(imp.feature) == ["kw1", "kw2", "kw3", "polarity", "subjectivity"]
    assert imp.importance.between(0, 1).all() and imp.importance.sum() == pytest.approx(1.0)


def test_unseen_category_still_scored(spark):
    from covertone.models import engagement as eng
    # Invented feature rows: kw1 takes the value 3 only in the test row.
    train = spark.createDataFrame(
        [(f"t{i}", "o", i % 2, 0, 0, 0.1 * (i % 5), 0.2, float(i % 2) * 10) for i in range(40)],
        "post_id string, outlet string, kw1 bigint, kw2 bigint, kw3 bigint, "
        "polarity double, subjectivity double, label double")
    test = spark.createDataFrame([("x", "o", 3, 0, 0, 0.1, 0.2, 5.0)], train.schema)
    pred = eng.predict(eng.fit(train), test).first()
    assert pred["prediction"] is not None


def test_pagerank_matches_power_iteration(spark):
    # A small invented co-mention graph in one outlet.
    edges = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "D", 1)]
    pairs = spark.createDataFrame([("o", a, b, w) for a, b, w in edges],
                                  "outlet string, person_a string, person_b string, posts bigint")
    got = {r["person"]: r["score"] for r in network.pagerank(pairs, tol=1e-14).collect()}
    names = ["A", "B", "C", "D"]
    w = np.zeros((4, 4))
    for a, b, x in edges:
        i, j = names.index(a), names.index(b)
        w[i, j] = w[j, i] = x
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(4, 0.25)
    for _ in range(500):
        s = 0.15 / 4 + 0.85 * p.T @ s
    assert sum(got.values()) == pytest.approx(1.0)
    for i, n in enumerate(names):
        assert got[n] == pytest.approx(s[i], abs=1e-9)


def test_components_follow_chains(spark):
    nodes = spark.createDataFrame([("Ann Bee",), ("Bee",), ("Cy",)], "name string")
    links = spark.createDataFrame([("Bee", "A. Bee"), ("A. Bee", "Ann Bee")], "a string, b string")
    got = {r["name"]: r["cluster"] for r in network.connected_components(nodes, links).collect()}
    assert got["Bee"] == got["Ann Bee"] == "A. Bee"
    assert got["Cy"] == "Cy"


def test_ingest_independent_of_chunk_size(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    cols = list(ex.INGEST_COLUMNS)
    default = ex.export_ingest(t.export_lines, t.outlets).select(cols)
    monkeypatch.setattr(ex, "CHUNK_LINES", 5)
    small = ex.export_ingest(t.export_lines, t.outlets).select(cols)
    assert small.exceptAll(default).count() == 0 and default.exceptAll(small).count() == 0
    bad_small = ex.export_quarantine(t.export_lines)
    monkeypatch.setattr(ex, "CHUNK_LINES", 1 << 16)
    assert bad_small.exceptAll(ex.export_quarantine(t.export_lines)).count() == 0


def test_depth_search_and_per_outlet_models(spark, sf001):
    tune = model.engagement_depth_tuning(spark, sf001).toPandas().sort_values("depth")
    assert list(tune.depth) == [2, 3, 4, 5, 6, 8]
    assert tune.chosen.sum() == 1
    best = tune.sort_values(["cv_rmse", "depth"]).depth.iloc[0]
    assert tune[tune.chosen].depth.iloc[0] == best
    per = model.engagement_model_per_outlet(spark, sf001).toPandas()
    split = model.train_test_split(spark, sf001).toPandas()
    feats = model.engagement_features(spark, sf001).toPandas().merge(split, on="post_id")
    sizes = feats.groupby(["outlet", "side"]).size().unstack(fill_value=0)
    for r in per.itertuples():
        assert (r.train_rows, r.test_rows) == (sizes.loc[r.outlet, "train"], sizes.loc[r.outlet, "test"])
        assert r.rmse >= 0 and r.mean_rmse >= 0
