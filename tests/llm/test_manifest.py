"""The Merkle manifest against a plain Python tree."""

import random
from collections import defaultdict
from hashlib import sha256

from covertone.llm import manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on every level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        nodes, at = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(leaves: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for group, i, leaf, altered in leaves:
        groups[group].append((i is not None, i or 0, leaf, altered))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found = {g: tree([leaf for *_, leaf, _ in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, trunk = tree([found[g][0] for g in names])
    rows = []
    for group, above in zip(names, trunk):
        for (known, i, leaf, altered), path in zip(sorted(groups[group], key=lambda x: x[:3]), found[group][1]):
            node = altered or leaf
            for before, after in path + above:
                node = digest(before, node, after)
            rows.append((i if known else None, leaf, found[group][0], root,
                         digest(*[s for pair in path + above for s in pair]), node))
    return rows


def test_every_leaf_is_proved(spark):
    pick = random.Random(7)
    ids = [("large", i) for i in pick.sample(range(-50_000, 90_000), 4_500)]
    ids += [("far", i) for i in (-2**63, 2**63 - 1, 0, 1 << 40, -(1 << 40))] + [(None, 5), (None, None), ("", 3), ("é", 1)]
    ids += [("again", 4), ("again", 4), ("again", None), ("again", None), ("again", 9), ("again", 70_000), ("again", 4)]
    ids += [(f"s{i}", 1) for i in range(40)]
    leaves = [(g, i, digest(str(n)), digest("other") if n % 5 == 0 else None) for n, (g, i) in enumerate(ids)]
    leaves.append(leaves[-1])
    given = spark.createDataFrame(leaves, "group string, id long, digest string, altered string")
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, manifest.prove(given).collect()), key=key) == sorted(expected(leaves), key=key)


def test_document_manifest(spark, stored):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
    rows = [(i, t, None, "s" if i % 2 else None, 7, "an extra column")
            for i, t in enumerate(["Éa B", None, "", "small", "X" * 100_000] * 20)]
    found = {r.doc_id: r for r in manifest.document_manifest(spark, stored("documents", rows, schema)).collect()}
    assert found[0].leaf == digest("1:0", "-", "-", "1:7", "5:Éa B") and len(found) == 100
    tampered = {i for i, r in found.items() if not r.verified}
    assert tampered and all((rows[i][1] or "").upper()[:1] in "ÉX" and rows[i][1] for i in tampered)
    assert manifest.document_manifest(spark, stored("documents", [], schema)).count() == 0
