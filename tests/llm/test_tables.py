"""URL rules, inner products and the whole pipeline, on small made-up rows."""

import random
import re

import corpus_pipeline
from covertone.llm import top_products, url_rules


def test_urls(spark, stored):
    urls = ["http://www.example.com/en/1", "https://EXAMPLE.com/en/2?x#y", "http://a.net/es/", "http://a.net/es", "no url",
            None, "http://com/x", "http://xcom/x", "http://evil.org/x.com/", "ftp://a.org/b.zip", "http://a.com", "://", "http://é.com/" + "x" * 20_000]
    rows = {r.page_id: tuple(r)[1:] for r in url_rules.page_verdicts(spark, stored(
        "pages", list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i][2:] for i in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), ("com/", "allow")]
    assert rows[1][:2] == ("example.com", "/en/2") and rows[5][:2] == ("", "")


def test_automaton_matches_like_a_regular_expression():
    import pyarrow as pa

    pick = random.Random(2)
    rules = ["".join(pick.choices(["a", "b", "/", "*", "**", "?"], k=pick.randint(0, 7))) for _ in range(60)]
    texts = ["".join(pick.choices("ab/", k=pick.randint(0, 8))) for _ in range(300)]
    found = url_rules.Automaton(rules).matches(pa.array(texts))
    for i, rule in enumerate(rules):
        parts = re.findall(r"\*+|.", rule)
        pattern = re.compile("".join(".*" if len(p) > 1 else {"*": "[^/]*", "?": "[^/]"}.get(p, p) for p in parts))
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, i].tolist(), rule


def test_inner_products(spark, stored):
    pick = random.Random(4)
    rows = [(i, [pick.choice([-1.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(700)]
    rows += [(800, None), (900, [1.0, None, 0.0, 0.0]), (1000, [float("nan")] * 4), (1100, [float("inf")] * 4)]
    found = top_products.similar_embeddings(spark, stored("embeddings", rows, "vec_id long, embedding array<float>"))
    expected = []
    for q in range(0, 700, 100):
        scores = sorted((-sum(int(a * 1024) * int(b * 1024) for a, b in zip(rows[q][1], v)), i) for i, v in rows[:700] if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_inner_products_of_repeated_and_nameless_vectors(spark):
    rows = [(i, [i, 1]) for i in range(30)]
    vectors = spark.createDataFrame(rows + rows[20:] + [(None, [99, 1])], "vec_id long, vector array<long>").coalesce(1)
    queries = spark.createDataFrame([(5, [1, 0]), (5, [1, 0]), (5, [-1, 0]), (None, [1, 0])], vectors.schema)
    found = top_products.top_products(queries, vectors, 10).collect()
    up = [(5, rank, 30 - rank, 30 - rank) for rank in range(1, 11)]
    down = [(5, rank, i, -i) for rank, i in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 1)]
    assert sorted(map(tuple, found)) == sorted(up + down)


def test_pipeline(spark, stored):
    pick = random.Random(6)
    text = lambda n: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))
    leak, copied = text(40), text(200)
    rows = [(1, text(100), "aa", "s", 0), (2, copied, "aa", "s", 0), (3, copied + " more", "aa", "s", 0), (3, copied + " more", "aa", "s", 0),
            (4, text(20) + " " + leak, "aa", "s", 0), (5, None, "aa", "s", 0), (6, "", None, None, None), (7, text(50) + " me@example.org", "aa", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    stored("benchmark", [(1, leak)], "item_id long, text string")
    folder = stored("documents", rows, schema)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 2, 7}
    assert corpus_pipeline.run(spark, stored("documents", [], schema)).count() == 0


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_other_columns_pass_every_stage_unchanged(spark, stored):
    names = ["score", "n_words", "items", "text_hash", "_terms", "_text", "spans", "class_id", "a.b", "others"]
    pick = random.Random(9)
    text = lambda: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(30))
    rows = [(i, text() + " me@example.org", "aa", "s", 0, *range(i, i + len(names))) for i in range(12)]
    folder = stored("benchmark", [(1, text())], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{n}` long" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        kept = found.collect()
        assert len(kept) == len(rows) and all(tuple(r)[5:] == rows[r.doc_id][5:] for r in kept)
        docs = spark.createDataFrame(kept, docs.schema)
