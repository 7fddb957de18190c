"""Other spellings of listed names, against a comparison of all pairs in plain Python."""

import os
import random
import re
import unicodedata

from pyspark.sql import functions as F

from covertone.operators import entities, spellings, word_runs
from covertone.plans import open_names, report
from covertone.sources import tables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def runs(text: str):
    """Each run of words as (number of words, text)."""
    places = []
    for piece in re.finditer(r"\S+", text):
        letters = [i for i, c in enumerate(piece[0]) if unicodedata.category(c)[0] == "L"]
        if letters:
            last = max(i for i, c in enumerate(piece[0]) if unicodedata.category(c)[0] in "LM")
            places.append((piece.start() + letters[0], piece.start() + last + 1))
    for i, (start, _) in enumerate(places):
        for j, (_, end) in enumerate(places[i:], 1):
            yield j, re.sub("['’]s$", "", text[start:end])


def plain(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


def compared(texts: list, names: list, edits: int) -> set:
    cut = {name: max(runs(name)) for name, _ in names}
    listed, found = {c[1] for c in cut.values()} | set(cut), {}
    for post, text in enumerate(texts):
        for size, spelling in runs(text or ""):
            near = [(d, name) for name, label in names if label == "PERSON" and cut[name][0] == size > 1
                    and abs(len(cut[name][1]) - len(plain(spelling))) <= edits + 2
                    and (d := distance(plain(spelling), plain(cut[name][1]))) <= edits]
            if near and spelling not in listed:
                best, posts = found.setdefault(spelling, (min(near), []))
                posts.append(post)
    return {(s, name, d, len(posts), len(set(posts))) for s, ((d, name), posts) in found.items()}


def test_all_pairs_within_the_distance_are_found(spark):
    """Made-up names with random edits, also in spaces, among other words."""
    rng = random.Random(4)
    names = [("Ann Bo", "PERSON"), ("José Núñez", "PERSON"), ("Abcdef G Hij", "PERSON"), ("Li Wei", "PERSON"),
             ("Li Wen", "PERSON"), ("Maria del Mar", "PERSON"), ("Solo", "PERSON"), ("Ann Bay", "GPE")]

    def damaged(name: str) -> str:
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "a", " ", "-", "É", "7"]) + name[at + rng.randrange(2):]
        return unicodedata.normalize(rng.choice(["NFC", "NFD"]), name)

    texts = [" ".join(rng.choice(["the", "« ", "2", damaged(rng.choice(names)[0]) + rng.choice(["", "'s", "’s,", "!"])])
                      for _ in range(8)) for _ in range(300)]
    texts += [None, "", " ", "abc def ghij", "Ann Bo", "ann bo ann bo", "ANN BO 😀"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id int, text string")
    listed = spark.createDataFrame(names, "surface string, label string")
    for edits in (1, 2):
        found = {tuple(r) for r in spellings.near_names(posts, listed, edits).collect()}
        assert found == compared(texts, names, edits) and len(found) > 100
    assert spellings.near_names(posts, listed.limit(0)).count() == 0
    assert spellings.near_names(posts.limit(0), listed).count() == 0


def test_runs_without_a_part_of_a_name_never_become_rows(spark):
    """Made-up names and texts; all but one run of each text is far from every name."""
    posts = spark.range(200).selectExpr(
        "id AS post_id", "repeat('the council met again about water, ', 20) || 'Marla Quintrelo' AS text")
    listed = spark.createDataFrame([("Marla Quintrell", "PERSON"), ("Bodo van Ypsel", "PERSON")], "surface string, label string")
    people = spellings._names(listed)
    parts = people.select(F.explode(word_runs.parts_of_names(2)("plain", "size")).alias("part"))
    found = word_runs.runs_sharing_parts(posts, parts, range(2, 4), 14, 15, 2)
    assert {r.spelling for r in found.select("spelling").distinct().collect()} == {"Marla Quintrelo"}
    assert found.count() <= 3 * 200
    assert [tuple(r) for r in spellings.near_names(posts, listed).collect()] == [("Marla Quintrelo", "Marla Quintrell", 1, 200, 200)]


def test_proposals_leave_once_they_are_listed(spark, sf001, tmp_path):
    found = open_names.unlisted_spellings(spark, sf001, str(tmp_path))
    rows = found.collect()
    assert rows and all(r.distance <= 2 and r.occurrences >= r.posts > 0 for r in rows)
    assert spark.read.parquet(os.path.join(tmp_path, "proposed_aliases")).columns == ["alias", "canonical"]
    listed = spark.read.parquet(os.path.join(sf001, "entity_gazetteer.parquet")).select("surface", "label")
    added = found.selectExpr("spelling AS surface", "'OTHER' AS label")
    assert spellings.near_names(report.post_text(spark, sf001), listed.union(added)).count() == 0


def test_large_dictionaries_drop_candidates_before_the_shuffle(spark, sf001, monkeypatch):
    texts = report.post_text(spark, sf001).select("post_id", "text")
    listed = spark.read.parquet(os.path.join(sf001, "entity_gazetteer.parquet"))
    small = entities.entity_spans(texts, listed).collect()
    monkeypatch.setattr(tables.join_names, "__defaults__", (0, None))
    assert sorted(entities.entity_spans(texts, listed).collect()) == sorted(small)
    words = texts.selectExpr("explode(split(text, ' ')) AS surface").distinct()
    left, hits = tables.possible_rows(words, listed, "surface"), words.join(listed, "surface", "left_semi")
    assert hits.exceptAll(left).count() == 0 and left.count() - hits.count() <= words.count() / 100
