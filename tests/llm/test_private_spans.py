"""Spans of personal data against Python's regular expressions. All data is made up for the test."""

import random
import re
import time

from covertone.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), number, m.end()) for number, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text or "") if valid(kind, m[0]))


def cleaned(text: str) -> str:
    out, at = "", 0
    for start, kind, end in spans(text):
        if start >= at:
            out += text[at:start] + f"<{list(PLAIN)[kind]}>"
        at = max(at, end)
    return out + text[at:]


def test_random_texts(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices("a.@-+ 0123(é😀", k=pick.randint(0, 80))) for _ in range(6_000)]
    texts += ["".join(pick.choices(["a@b.cc ", "1.2.3.4 ", "é " * 30, "+1 555 010 0199 ", "4111 1111 1111 1111,"], k=3_000)) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    # Above 1, no word discloses enough to be removed.
    for r in private_data.find_private_data(docs, disclosure=2.0).collect():
        assert [tuple(s) for s in r.spans] == spans(texts[r.doc_id]), texts[r.doc_id][:200]
    for r in private_data.without_private_data(docs, disclosure=2.0).collect():
        assert r.text == cleaned(texts[r.doc_id])


def test_a_text_with_very_many_numbers(spark):
    text = ", ".join(["4111111111111111", *(str(n) for n in range(10**11, 10**11 + 100_000))])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = private_data.without_private_data(docs).first().text
    assert found.startswith("<card>, ") and len(found) > 1_000_000 and time.monotonic() - began < 120


def naming_texts() -> list[tuple[int | None, str | None]]:
    """Texts with a name that gives an address away among many others, repeated and missing ids and texts."""
    rows = [(i, "Write to Zebulon at z@example.org") for i in range(80)]
    rows += [(80, "Zebulon"), (80, "Zebulon"), (80, "no name"), (None, "to Zebulon"), (None, "nobody"), (81, None), (82, "")]
    return rows + [(i, "Write to others") for i in range(100, 500)]


def test_disclosing_words_in_odd_rows(spark):
    rows = naming_texts()
    docs = spark.createDataFrame([(i, text, n) for n, (i, text) in enumerate(rows)], "doc_id long, text string, n long")
    found = private_data.without_private_data(docs)
    assert found.columns == ["doc_id", "text", "n"]
    expected = [(i, text and text.replace("Zebulon", "").replace("z@example.org", "<email>"), n)
                for n, (i, text) in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == expected


def shuffled_rows(df) -> list[int]:
    """Rows that each last shuffle of a collected plan wrote."""
    leaves = df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    return [int(str(leaf.getRuntimeStatistics().rowCount().get())) for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "ShuffleQueryStage"]


def test_texts_without_disclosing_words_are_not_shuffled(spark):
    found = private_data.find_private_data(spark.createDataFrame(naming_texts(), "doc_id long, text string"))
    assert len(found.collect()) == len(naming_texts())
    assert all(rows < 100 for rows in shuffled_rows(found))


def test_only_words_beside_the_entities_are_shuffled(spark):
    held = spark.createDataFrame([(i, [f"w{i}", "all"]) for i in range(500)], "row long, terms array<string>")
    entities = spark.createDataFrame([("a", 3), ("b", 3), ("a", 400), ("a", 900)], "entity string, row long")
    found = private_data._beside(held, entities)
    assert sorted(map(tuple, found.collect())) == [(3, "all"), (3, "w3"), (400, "all"), (400, "w400")]
    assert all(rows < 100 for rows in shuffled_rows(found))
