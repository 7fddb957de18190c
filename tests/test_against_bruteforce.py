"""Spark jobs against plain-Python statements of the same rules, on the sf0.01 tables."""

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from covertone.plans import ingest, report
from covertone.plans.corpus import Corpus


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return Corpus(spark, sf001)


def test_mentions_and_sentiment(spark, sf001, corpus):
    posts = corpus.posts.toPandas()
    mentions = corpus.mentions.toPandas()
    scores = corpus.sentiment.toPandas()
    gaz = {r["surface"]: r["label"] for r in corpus.tables.entity_gazetteer.collect()}
    lex = [tuple(r) for r in corpus.tables.sentiment_lexicon.select(
        "word", "kind", "polarity", "subjectivity", "intensity").collect()]
    expected_m, expected_s = [], {}
    for r in posts.itertuples():
        text = r.message + " " + r.description
        persons = [s for s, label in bf.entity_spans(text, gaz) if label == "PERSON"]
        expected_m += [(r.post_id, i, s, bf.normalize(s)) for i, s in enumerate(persons)]
        expected_s[r.post_id] = bf.sentiment(text, lex)
    got_m = sorted(zip(mentions.post_id, mentions.pos, mentions.raw_name, mentions.person))
    assert got_m == sorted(expected_m)
    assert len(scores) == len(posts)
    for r in scores.itertuples():
        pol, subj, hits = expected_s[r.post_id]
        assert r.polarity == pytest.approx(pol, abs=1e-12)
        assert r.subjectivity == pytest.approx(subj, abs=1e-12)
        assert r.hits == hits


def test_null_free_posts_match_rule(spark, sf001):
    pp = pq.read_table(os.path.join(sf001, "page_posts.parquet")).to_pandas()
    outlets = pq.read_table(os.path.join(sf001, "outlets.parquet")).to_pandas()
    latest = pp.sort_values("fetched_at").groupby("post_id").tail(1)
    export_cols = list(pp.columns[:20])
    keep = latest[latest.page_id.isin(outlets.page_id) & latest[export_cols].notna().all(axis=1)]
    got = report.null_free_posts(spark, sf001).select("post_id").toPandas()
    assert sorted(got.post_id) == sorted(keep.post_id)


def _python_ingest(sf001):
    lines = pq.read_table(os.path.join(sf001, "export_lines.parquet")).to_pandas()
    kept, bad = {}, {}
    field = re.compile(r'(?:^|,)("(?:[^"]|"")*"[^,]*|[^,]*)')
    for fn, g in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        rows = [(n, line[:-1] if line.endswith("\r") else line) for n, line in zip(g.line_no, g.line)]
        i = 0
        while i < len(rows):
            start, rec = rows[i]
            i += 1
            while rec.count('"') % 2 == 1 and i < len(rows):
                rec += "\n" + rows[i][1]
                i += 1
            if rec == "":
                continue
            raw = field.findall(rec)
            if raw[0].replace("\ufeff", "").replace('"', "") == "id":
                continue
            fields = next(csv.reader(io.StringIO(rec)))
            if len(fields) != 20:
                bad[(fn, start)] = "width"
            elif any(f in ("NULL", '"NULL"') for f in raw):
                bad[(fn, start)] = "null"
            else:
                kept[(fn, start)] = fields
    return kept, bad


def test_export_ingest_and_quarantine(spark, sf001):
    kept, bad = _python_ingest(sf001)
    got = {(r.file_name, r.line_no): r for r in ingest.export_ingest(spark, sf001).toPandas().itertuples()}
    assert set(got) == set(kept)
    for key, f in kept.items():
        r = got[key]
        assert (r.message, r.description, r.link) == (f[3], f[4], f[17])
        assert r.post_id == f[0].replace("\ufeff", "").replace('"', "")
    q = ingest.export_quarantine(spark, sf001).toPandas()
    assert dict(zip(zip(q.file_name, q.line_no), q.reason)) == bad
    summary = ingest.export_validation_summary(spark, sf001).toPandas()
    assert (summary.kept + summary.rejected_width + summary.rejected_null == summary.records).all()
    assert summary.kept.sum() == len(kept)


def test_gazetteer_gaps(spark, sf001, corpus):
    from collections import Counter
    posts = corpus.posts.toPandas()
    gaz = {r["surface"]: r["label"] for r in corpus.tables.entity_gazetteer.collect()}
    occ, post_sets, outlet_sets = Counter(), {}, {}
    for r in posts.itertuples():
        for pair in bf.gap_pairs(r.message + " " + r.description, gaz):
            occ[pair] += 1
            post_sets.setdefault(pair, set()).add(r.post_id)
            outlet_sets.setdefault(pair, set()).add(r.outlet)
    expected = {p: (n, len(post_sets[p]), len(outlet_sets[p])) for p, n in occ.items() if n >= 5}
    got = {r["pair"]: (r["occurrences"], r["posts"], r["outlets"])
           for r in report.gazetteer_gaps(spark, sf001).collect()}
    assert got == expected


def test_engagement_growth(spark, sf001):
    import pandas as pd
    got = report.engagement_growth_between_fetches(spark, sf001).toPandas().set_index("post_id")
    pp = pq.read_table(os.path.join(sf001, "page_posts.parquet")).to_pandas()
    pp = pp.drop_duplicates(["post_id", "fetched_at"]).sort_values("fetched_at")
    expected = 0
    for pid, g in pp.groupby("post_id"):
        if len(g) < 2:
            continue
        expected += 1
        r = got.loc[pid]
        counts = [x for x in g.comments_count if pd.notna(x)]
        assert r.versions == len(g)
        assert r.first_fetch == g.fetched_at.iloc[0] and r.last_fetch == g.fetched_at.iloc[-1]
        assert bool(r.decreased) == any(b < a for a, b in zip(counts, counts[1:]))
        first, last = g.iloc[0], g.iloc[-1]
        if pd.isna(first.comments_count) or pd.isna(last.comments_count):
            assert pd.isna(r.comments_gain)
        else:
            assert r.comments_gain == last.comments_count - first.comments_count
    assert len(got) == expected
