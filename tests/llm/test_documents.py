"""Operators on whole documents against plain Python versions, on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from tokenizers import Tokenizer

from covertone.llm import (
    decontaminate, language_model, languages, near_duplicates, packing, private_data, repeats, token_files,
)
from covertone.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented texts: short, long, empty, repeated, edited and with personal data that belongs to nobody."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeéfg", k=pick.randint(1, 9))) for _ in range(800)]
    texts = [" ".join(pick.choices(words, k=n)) for n in (1, 4, 9, 60, 150, 300, 5_000)]
    near = texts[5].split()
    near[20] = "changed"
    shared = " ".join(texts[4].split()[30:90])
    return [*texts, None, "", "  \n", texts[5], texts[5], " ".join(near), f"Before, {shared} after.  Two spaces",
            texts[1], "a@b.cc_d@e.f x 1.2.3.4.5 999.1.1.1 by 4111 1111 1111 1111 +1 (555) 010-0199.", "…" * 40,
            "x" * 50_000, "<|endoftext|> end"]


@pytest.fixture(params=["full", "empty"])
def docs(request):
    if request.param == "empty":
        return []
    return [(i, t, "xx" if i % 2 else None, "s", 0) for i, t in enumerate(made_up_texts())]


def test_packing_keeps_every_id_once(spark, stored, docs):
    rows = packing.packed_documents(spark, stored("documents", docs, SCHEMA)).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in docs:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        length = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == length
            length += r.length
        assert length <= 2048 and length & (length - 1) == 0


def test_packing_respects_all_limits(spark):
    rows = [(i, bytes(4 * n), bytes([1, 0] * n)[:n]) for i, n in enumerate([7, 3, 12, 1, 1, 1, 30, 0])] + [(9, None, None)]
    examples = spark.createDataFrame(rows, "start_id long, tokens binary, bears binary")
    limits = packing.Limits(tokens=16, segments=3, loss_tokens=6)
    found = packing.pack(examples, ["start_id"], limits, cut=False, loss_mask="bears").collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
    for parts in sequences.values():
        loss = sum(dict((i, m) for i, _, m in rows)[r.start_id][r.start:r.start + len(r.tokens) // 4].count(1) for r in parts)
        assert sum(len(r.tokens) for r in parts) <= 64 and len(parts) <= 3 and loss <= 6
    assert sum(len(r.tokens) for r in found) == 4 * 55
    with pytest.raises(ValueError, match="result columns"):
        packing.pack(examples.withColumnRenamed("start_id", "start"), ["start"])


def test_token_files_round_trip(spark, stored, docs, tmp_path):
    out = str(tmp_path / "ids")
    found = token_files.stored_token_ids(spark, stored("documents", docs, SCHEMA), out).collect()
    tokenizer, at = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for r, (doc_id, text, *_) in zip(sorted(found), docs, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (doc_id, at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        at += len(ids)
    if docs:
        assert [r.doc_id for r in token_files.read_token_files(spark, out, [3, 8, 99]).orderBy("doc_id").collect()] == [3, 8]


def test_contamination(spark, stored, docs):
    texts = [t for _, t, *_ in docs if t]
    items = [(1, texts[4][100:400]), (10, "Only Before, x"), (2, None), (3, texts[1])] if docs else []
    stored("benchmark", items, "item_id long, text string")
    found = decontaminate.benchmark_contamination(spark, stored("documents", docs, SCHEMA)).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    for r, (doc_id, text, *_) in zip(sorted(found), docs, strict=True):
        words, hit, which = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (key := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    which |= windows[key]
        digest = hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()
        assert tuple(r) == (doc_id, len(words), len(hit), len(which), digest, bool(hit))


def test_repeated_passages(spark, stored, docs):
    found = repeats.without_repeated_passages(spark, stored("documents", docs, SCHEMA)).collect()
    split = [SPACED.findall(t or "") for _, t, *_ in docs]
    counts = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    for r, words in zip(sorted(found), split, strict=True):
        gone = {k for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(r)[1:] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_near_duplicates(spark, stored, docs):
    found = {r.doc_id: r for r in near_duplicates.similar_documents(spark, stored("documents", docs, SCHEMA)).collect()}
    assert len(found) == len(docs)
    if docs:
        assert {k for k, r in found.items() if r.class_id == 5} == {5, 10, 11, 12}
        assert {found[k].n_links for k in (5, 10, 11, 12)} == {3}
        assert found[14].class_id == 1
        assert all(found[k].class_id == k and not found[k].n_links for k in (0, 3, 7, 8, 9, 13))


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8])
def test_near_duplicates_are_all_found_at_any_similarity(spark, similarity):
    """Made-up pairs of texts whose similarity lies just above or below the wanted one."""
    pick, texts = random.Random(8), []
    for i in range(150):
        words = [f"w{pick.randrange(10**9)}" for _ in range(104)]
        shared = round(200 * similarity / (1 + similarity)) + pick.choice([-2, 1, 2])
        texts += [" ".join(words), " ".join(words[:shared + 4] + [f"v{pick.randrange(10**9)}" for _ in range(100 - shared)])]
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(docs, similarity).collect()}
    links = {i: int(len(grams[i] & grams[i ^ 1]) / len(grams[i] | grams[i ^ 1]) >= similarity) for i in range(300)}
    assert found == links and 100 < sum(links.values()) < 300


def test_private_data(spark, stored, docs):
    found = {r.doc_id: r for r in private_data.document_private_data(spark, stored("documents", docs, SCHEMA)).collect()}
    assert len(found) == len(docs)
    if docs:
        text = docs[15][1]
        spans = [tuple(s.split(":")) for s in found[15].spans.split(",")]
        assert [(k, text[int(a):int(b)]) for k, a, b in spans] == [
            ("email", "a@b.cc"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
            ("phone", "+1 (555) 010-0199")]
        clean = private_data.without_private_data(spark.createDataFrame(docs, SCHEMA)).filter("doc_id = 15").first().text
        assert clean == "<email><email> x <ip>.5 999.1.1.1 by <card> <phone>."
        assert not found[7].spans and not found[17].spans


def test_words_that_disclose_an_entity_are_found(spark):
    filler = ["about many other things here", "while nothing else happened there", "since people came along today", "with letters from abroad again"]
    rows = [(i, f"{f} write to Zebulon at z@example.org {f}") for i, f in enumerate(filler)]
    rows += [(i + 10, f"{f} and write more") for i, f in enumerate(filler * 5)]
    cleaned = private_data.without_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert "Zebulon" not in texts[0] and "write to" in texts[0] and texts[10] == rows[4][1]


def test_disclosing_words_are_removed_wherever_they_stand(spark):
    """Made-up people and addresses that belong to nobody."""
    far = "words that keep the name and the address apart " * 5
    rows = [(i, f"Kim {far} k@example.org {far} Zebulon") for i in range(4)]
    rows += [(4, "KIM and zebulon, Kimberly")] + [(i, far) for i in range(10, 400)]
    cleaned = private_data.without_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[0] == f" {far} <email> {far} " and texts[4] == " and , Kimberly" and texts[10] == far


def test_word_likelihoods(spark, stored, docs):
    found = {r.doc_id: r for r in language_model.document_likelihoods(spark, stored("documents", docs, SCHEMA)).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t, *_ in docs}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    total = counts.total()
    assert found.keys() == tokens.keys()
    for i, t in tokens.items():
        assert tuple(found[i])[1:5] == (i in held_out, len(t), sum(counts[w] > 0 for w in t), total)
        assert found[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        assert found[i].score < 0


def test_words_before_help_to_predict_held_out_texts(spark, stored):
    """Made-up texts in two vocabularies: the words before tell which one a text uses."""
    pick = random.Random(5)
    words = [["".join(pick.choices(sounds, k=4)) for _ in range(60)] for sounds in ("abcd", "wxyz")]
    rows = [(i, " ".join(pick.choices(words[i % 2], k=80)), None, "s", 0) for i in range(300)]
    found = language_model.document_likelihoods(spark, stored("documents", rows, SCHEMA)).where("held_out").collect()
    assert len(found) > 20
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_languages_of_held_out_texts(spark, stored):
    pick, sounds = random.Random(1), {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ver", "ung", "ei"], "cc": ["ção", "lh", "os", "é"]}
    rows = [(i, " ".join("".join(pick.choices(sounds[k], k=3)) for _ in range(12)), k, "s", 0)
            for i, k in enumerate(list(sounds) * 60)]
    rows += [(900, None, "aa", "s", 0), (901, "12 !", "aa", "s", 0), (902, "", None, "s", 0)]
    found = {r.doc_id: r for r in languages.document_languages(spark, stored("documents", rows, SCHEMA)).collect()}
    assert all(found[i].lang_pred == k and 0 <= found[i].score <= 1 for i, _, k, *_ in rows[:-3])
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert languages.document_languages(spark, stored("documents", [], SCHEMA)).count() == 0
