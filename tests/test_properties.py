"""Generated texts: entity matching and sentiment agree with the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from covertone.operators import entities, sentiment

# Invented dictionary entries and text pieces, made up for these tests.
GAZETTEER = {
    "Ann Lee": "PERSON", "Lee": "PERSON", "Ann J. Lee": "PERSON", "Lee Foundation": "ORG",
    "Bo Zed-Quill": "PERSON", "Zed-Quill": "PERSON", "R\u00e9 Mon": "PERSON", "Port Lee": "GPE",
}
LEXICON = [("good", "word", 0.5, 0.6, None), ("bad", "word", -0.7, 0.8, None),
           ("good", "word", 0.3, 0.4, None), ("very", "intensifier", None, None, 1.4),
           ("not", "negator", None, None, None), ("no", "negator", None, None, None)]
PIECES = ["Ann", "Lee", "J.", "Foundation", "Bo", "Zed", "-", "Quill", "Port", "Ré", "Ré",
          "Mon", "’s", "'s", "s", ".", ",", "good", "Good", "bad", "very", "not", "no", "LEE",
          "x", "O’Lee", "Lee’s", "Ann's"]
GAPS = [" ", " ", " ", "", "  ", " ", "\n", "\t"]

texts = st.lists(st.tuples(st.sampled_from(GAPS), st.sampled_from(PIECES)), max_size=14).map(
    lambda parts: "".join(g + p for g, p in parts))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_generated_texts(spark, batch):
    rows = [(f"p{i}", "o", t) for i, t in enumerate(batch)]
    df = spark.createDataFrame(rows, "post_id string, outlet string, text string")
    gaz = spark.createDataFrame(list(GAZETTEER.items()), "surface string, label string")
    got = {}
    for r in entities.entity_spans(df, gaz).collect():
        got.setdefault(r["post_id"], []).append((r["pos"], r["span"], r["label"]))
    for pid, _, text in rows:
        want = [(i, s, label) for i, (s, label) in enumerate(bf.entity_spans(text, GAZETTEER))]
        assert sorted(got.get(pid, [])) == want, text
    lex = spark.createDataFrame(LEXICON, "word string, kind string, polarity double, "
                                         "subjectivity double, intensity double")
    scores = {r["post_id"]: r for r in sentiment.score_texts(df, lex, ["post_id"]).collect()}
    for pid, _, text in rows:
        pol, subj, hits = bf.sentiment(text, LEXICON)
        r = scores[pid]
        assert abs(r["polarity"] - pol) < 1e-12 and abs(r["subjectivity"] - subj) < 1e-12, text
        assert r["hits"] == hits, text
