"""Graph and alias jobs on the sf0.01 tables against plain-Python versions."""

import numpy as np
import pytest

from covertone.plans import insights, report
from covertone.plans.corpus import Corpus


@pytest.fixture(scope="module")
def mentions(spark, sf001):
    return Corpus(spark, sf001).mentions.toPandas()


@pytest.fixture(scope="module")
def aliases(spark, sf001):
    return Corpus(spark, sf001).tables.name_aliases.toPandas()


def test_alias_resolution_single_hop(spark, sf001, mentions, aliases):
    table = dict(zip(aliases.alias, aliases.canonical))
    got = {r["person"]: (r["canonical"], r["mentions"]) for r in report.alias_resolution(spark, sf001).collect()}
    counts = mentions.person.value_counts()
    assert got == {p: (table.get(p, p), int(n)) for p, n in counts.items()}


def test_variant_clusters(spark, sf001, mentions, aliases):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in zip(aliases.alias, aliases.canonical):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    names = set(mentions.person) | set(aliases.alias) | set(aliases.canonical)
    members = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    least = {root: min(ns) for root, ns in members.items()}
    counts = mentions.person.value_counts()
    total = {root: int(sum(counts.get(n, 0) for n in ns)) for root, ns in members.items()}
    got = {r["person"]: (r["cluster"], r["cluster_mentions"]) for r in
           insights.name_variant_clusters(spark, sf001).collect()}
    assert got == {p: (least[find(p)], total[find(p)]) for p in set(mentions.person)}


def test_centrality_matches_power_iteration(spark, sf001):
    pairs = insights.co_mention_pairs(spark, sf001).toPandas()
    got = insights.comention_centrality(spark, sf001).toPandas()
    for outlet, g in pairs.groupby("outlet"):
        names = sorted(set(g.person_a) | set(g.person_b))
        idx = {n: i for i, n in enumerate(names)}
        w = np.zeros((len(names), len(names)))
        for a, b, x in zip(g.person_a, g.person_b, g.posts):
            w[idx[a], idx[b]] = w[idx[b], idx[a]] = x
        p = w / w.sum(axis=1, keepdims=True)
        s = np.full(len(names), 1.0 / len(names))
        for _ in range(1000):
            s = 0.15 / len(names) + 0.85 * p.T @ s
        mine = got[got.outlet == outlet].set_index("person").score
        assert mine.sum() == pytest.approx(1.0)
        for n in names:
            assert mine[n] == pytest.approx(s[idx[n]], abs=1e-9)
