"""Article-side jobs and stored outputs against plain-Python rules (sf0.01)."""

import os
import tempfile

import pandas as pd
import pytest

import bruteforce as bf
from covertone.plans import outputs, report
from covertone.plans.corpus import Corpus


def test_lexicon_coverage(spark, sf001):
    import regex
    c = Corpus(spark, sf001)
    texts = c.texts.toPandas()
    words = set(c.tables.sentiment_lexicon.where("kind = 'word'").toPandas().word)
    scores = report.post_sentiment(spark, sf001).toPandas()
    got = report.lexicon_coverage(spark, sf001).toPandas().set_index("outlet")
    for outlet, g in texts.groupby("outlet"):
        toks = [t for text in g.text for t, _, _ in bf.tokens_with_offsets(text.lower())
                if regex.search(r"\p{L}", t)]
        r = got.loc[outlet]
        assert r.tokens == len(toks) and r.hit_tokens == sum(t in words for t in toks)
        assert r.no_hit_posts == (scores[scores.outlet == outlet].hits == 0).sum()


def test_report_outputs_row_counts(spark, sf001):
    got = outputs.report_outputs_write(spark, sf001, out_dir=tempfile.mkdtemp(prefix="covertone-out-"))
    got = got.toPandas().set_index(["table_name", "outlet"]).rows
    for name, fn in (("outlet_person_report", report.outlet_person_report),
                     ("frequency_series", report.frequency_series),
                     ("sentiment_series", report.sentiment_series),
                     ("name_cloud_terms", report.name_cloud_terms)):
        counts = fn(spark, sf001).toPandas().groupby("outlet").size()
        for outlet, n in counts.items():
            assert got[(name, outlet)] == n
        assert len(got[name]) == len(counts)
