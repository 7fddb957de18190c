"""The dual-tree search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from covertone.llm import ranked_search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(queries: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    held = [(i, c, c.total()) for i, c in ((i, Counter(terms(t))) for i, t in docs) if c]
    n, total = len(held), sum(size for *_, size in held)
    frequency, found = Counter(t for _, c, _ in held for t in c), []
    for item, text in set(queries):
        scored = []
        for i, c, size in held:
            length = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        found += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return found


@pytest.mark.parametrize("sampled, pass_bytes", [(20_000, 1_000_000), (100, 1_000)])
def test_best_documents(spark, monkeypatch, sampled, pass_bytes):
    """Made-up texts with common and rare words, ties, and a passage that many documents share."""
    monkeypatch.setattr(ranked_search, "SAMPLED_DOCUMENTS", sampled)
    monkeypatch.setattr(ranked_search, "PASS_BYTES", pass_bytes)
    pick = random.Random(3)
    words = [f"W{int(pick.paretovariate(0.7)) % 4_000}é" for _ in range(20_000)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    queries = [(i, text(pick.randint(1, 40))) for i in range(60)] + [(7, text(9)), (100, None), (101, ""), (102, "no such!")]
    docs = [(i, text(pick.choice([1, 5, 30, 80]))) for i in range(5_000)]
    docs += [(i, f"{text(3)} {queries[0][1]}") for i in range(5_000, 5_600)] + [(9_000, queries[1][1])] * 3
    docs += [(None, queries[1][1]), (9_001, None), (9_002, "…"), (9_003, text(60_000))]
    found = ranked_search.rank_documents(
        spark.createDataFrame(queries + queries[:3], "item_id long, text string"),
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as terms", "2 as score").repartition(3))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(queries, docs, 10), key=key)


def test_empty_tables(spark, stored):
    schema = "item_id long, text string"
    folder = stored("documents", [], "doc_id long, text string")
    stored("benchmark", [(1, "some words")], schema)
    assert ranked_search.benchmark_documents(spark, folder).count() == 0
    stored("documents", [(1, "some words")], "doc_id long, text string")
    stored("benchmark", [], schema)
    assert ranked_search.benchmark_documents(spark, folder).count() == 0
