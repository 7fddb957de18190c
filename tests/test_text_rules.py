"""Text rules on small hand-made inputs with known answers."""

import pytest
from pyspark.sql import functions as F
from covertone.functions.text import normalize_name, tokens
from covertone.operators import coverage, entities, sentiment

# Invented names and dictionary entries, made up for these tests.
GAZETTEER = [
    ("Barack Obama", "PERSON"), ("Michelle Obama", "PERSON"), ("Obama", "PERSON"),
    ("Hillary Clinton", "PERSON"), ("Clinton", "PERSON"), ("Donald J. Trump", "PERSON"),
    ("Donald Trump", "PERSON"), ("Trump", "PERSON"), ("Joe Biden", "PERSON"), ("Biden", "PERSON"),
    ("Congress", "ORG"), ("Obama Foundation", "ORG"), ("Zo\u00eb Quill", "PERSON"),
]
LEXICON = [
    ("great", "word", 1.0, 0.75, None), ("good", "word", 0.5, 0.5, None),
    ("bad", "word", -0.5, 0.75, None), ("terrible", "word", -1.0, 1.0, None),
    ("fair", "word", 0.4, 0.6, None), ("fair", "word", 0.6, 0.8, None),
    ("very", "intensifier", None, None, 1.5), ("not", "negator", None, None, None),
]
LEX_SCHEMA = "word string, kind string, polarity double, subjectivity double, intensity double"


@pytest.fixture(scope="module")
def gaz(spark):
    return spark.createDataFrame(GAZETTEER, "surface string, label string")


@pytest.fixture(scope="module")
def lex(spark):
    return spark.createDataFrame(LEXICON, LEX_SCHEMA)


def spans_of(spark, gaz, text):
    df = spark.createDataFrame([("p1", "o", text)], "post_id string, outlet string, text string")
    rows = entities.entity_spans(df, gaz).orderBy("pos").collect()
    return [(r["span"], r["label"]) for r in rows]


def test_tokens_keep_initials_and_apostrophes(spark):
    df = spark.createDataFrame([("J. K. O’Neil's day, ok.",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["J.", "K.", "O’Neil's", "day", ",", "ok", "."]


def test_longest_match_and_possessive(spark, gaz):
    got = spans_of(spark, gaz, "Barack Obama met Congress and Obama’s team")
    assert got == [("Barack Obama", "PERSON"), ("Congress", "ORG"), ("Obama’s", "PERSON")]


def test_organisation_hides_surname(spark, gaz):
    assert spans_of(spark, gaz, "The Obama Foundation said") == [("Obama Foundation", "ORG")]


def test_exact_case_spacing_and_composition(spark, gaz):
    # All caps, a double space and a decomposed accent do not match.
    assert spans_of(spark, gaz, "OBAMA and Donald  Trump and Zoe\u0308 Quill") == [("Trump", "PERSON")]
    assert spans_of(spark, gaz, "Zo\u00eb Quill") == [("Zo\u00eb Quill", "PERSON")]


def test_middle_initial_name(spark, gaz):
    assert spans_of(spark, gaz, "Donald J. Trump, Trump's aide") == [
        ("Donald J. Trump", "PERSON"), ("Trump's", "PERSON")]


def test_normalize_name(spark):
    df = spark.createDataFrame([("O.J. Simpson",), ("J. K. Rowling",), ("TRUMP'S",), ("Obama’s",)], "n string")
    got = [r[0] for r in df.select(normalize_name(F.col("n"))).collect()]
    assert got == ["O.Simpson", "K. Rowling", "TRUMP'S", "Obama"]


@pytest.mark.parametrize("text,expected", [
    ("very good", (0.75, 0.75, 1)),
    ("not good", (-0.25, 0.5, 1)),
    ("not very good", (-0.375, 0.75, 1)),
    ("great but bad", (0.25, 0.75, 2)),
    ("very terrible", (-1.0, 1.0, 1)),
    ("Fair", (0.5, 0.7, 1)),
    ("", (0.0, 0.0, 0)),
    ("nothing here", (0.0, 0.0, 0)),
])
def test_sentiment_rules(spark, lex, text, expected):
    df = spark.createDataFrame([("p", text)], "post_id string, text string")
    r = sentiment.score_texts(df, lex, ["post_id"]).first()
    assert r["polarity"] == pytest.approx(expected[0])
    assert r["subjectivity"] == pytest.approx(expected[1])
    assert r["hits"] == expected[2]


def test_keyword_counts_case_and_overlap(spark):
    posts = spark.createDataFrame([("p1", "o"), ("p2", "o")], "post_id string, outlet string")
    mentions = spark.createDataFrame(
        [("p1", "o", 0, "Michelle Obama", "Michelle Obama"), ("p1", "o", 1, "OBAMA", "OBAMA"),
         ("p1", "o", 2, "Clinton-Trump", "Clinton-Trump")],
        "post_id string, outlet string, pos int, raw_name string, person string")
    terms = spark.createDataFrame([("obama", 1), ("clinton", 2), ("trump", 3)], "term string, slot int")
    got = {r["post_id"]: (r["kw1"], r["kw2"], r["kw3"]) for r in
           coverage.keyword_counts(posts, mentions, terms).collect()}
    assert got == {"p1": (2, 1, 1), "p2": (0, 0, 0)}
