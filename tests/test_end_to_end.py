"""End-to-end report runs against a plain-Python report over the same posts (sf0.01)."""

import tempfile

import pandas as pd
import pytest

import bruteforce as bf
from covertone.plans import ingest, outputs
from covertone.sources.tables import Tables


def python_report(posts: pd.DataFrame, gaz, lex, k=200):
    rows = []
    for r in posts.itertuples():
        text = r.message + " " + r.description
        pol = bf.sentiment(text, lex)[0]
        for span, label in bf.entity_spans(text, gaz):
            if label == "PERSON":
                rows.append((r.outlet, bf.normalize(span), pol))
    df = pd.DataFrame(rows, columns=["outlet", "person", "pol"])
    agg = df.groupby(["outlet", "person"]).pol.agg(["count", "mean"]).reset_index()
    agg = agg.sort_values(["outlet", "count", "person"], ascending=[True, False, True])
    agg["rank"] = agg.groupby("outlet").cumcount() + 1
    return agg[agg["rank"] <= k]


@pytest.fixture(scope="module")
def dictionaries(spark, sf001):
    t = Tables(spark, sf001)
    gaz = {r["surface"]: r["label"] for r in t.entity_gazetteer.collect()}
    lex = [tuple(r) for r in t.sentiment_lexicon.select(
        "word", "kind", "polarity", "subjectivity", "intensity").collect()]
    return gaz, lex


def check(got, want):
    got = got.toPandas().set_index(["outlet", "rank"])
    want = want.set_index(["outlet", "rank"])
    assert len(got) == len(want)
    for k, w in want.iterrows():
        assert (got.loc[k].person, got.loc[k].mentions) == (w.person, w["count"])
        assert got.loc[k].avg_polarity == pytest.approx(w["mean"], abs=1e-12)


def test_outlet_report_run(spark, sf001, dictionaries):
    gaz, lex = dictionaries
    kept = ingest.export_ingest(spark, sf001).toPandas()
    posts = kept[kept.outlet.notna()]
    got = outputs.outlet_report_run(spark, sf001, out_dir=tempfile.mkdtemp(prefix="covertone-run-"))
    check(got, python_report(posts, gaz, lex))


def test_report_after_upsert(spark, sf001, dictionaries):
    gaz, lex = dictionaries
    merged = ingest.archive_upsert(spark, sf001).toPandas()
    outlets = Tables(spark, sf001).outlets.toPandas()[["page_id", "outlet"]]
    need = ["page_id", "message", "description", "likes", "comments", "shares", "link", "posted_at"]
    posts = merged.dropna(subset=need).merge(outlets, on="page_id")
    got = outputs.report_after_upsert(spark, sf001, out_dir=tempfile.mkdtemp(prefix="covertone-upsert-"))
    check(got, python_report(posts, gaz, lex))
