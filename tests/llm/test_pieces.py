"""Vectorised merge rounds against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from covertone.llm import pieces
from covertone.llm.tokens import tokenizer_file

TEXTS = [None, "", " ", "Hello world", "a  b", "   x", "x   ", "▁a▁▁b", "\n\n a\tb\0", "日本語 テスト", "é́ 𝒳 😀😀", "<s> </s>",
         "x" * 60_000, "thethethe" * 3_000, " " * 5_000 + "the", "=" * 700 + "-" * 600, "ab" * 40, "Hello world"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_ids_are_the_librarys(library):
    pick = random.Random(1)
    texts = TEXTS + ["".join(pick.choices("aehinot  rsTHE'.,▁\n0é日😀", k=pick.randint(0, 60))) for _ in range(5_000)]
    texts += ["".join(pick.choices("ab the= -", k=pick.randint(500, 1_500))) for _ in range(40)]
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read())
    for text, ids in zip(texts, model.encode(pa.array(texts))):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids.as_buffer(), "<u4").tolist() == expected, text


def test_texts_and_other_columns_come_back(spark, library):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, extra long")
    coded = pieces.encode_pieces(docs, path)
    assert coded.columns == ["doc_id", "decoded", "extra", "tokens"]
    for r in pieces.decode_pieces(coded, path).collect():
        given = rows[r.doc_id][1] or ""
        assert r.text == given.replace("▁", " ") == library.decode(library.encode(given)) and r["extra"] == r.doc_id


def test_document_pieces(spark, stored):
    schema = "doc_id long, text string"
    found = pieces.document_pieces(spark, stored("documents", [(1, "Hello world"), (2, None)], schema)).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {1: 4, 2: 2}
    assert pieces.document_pieces(spark, stored("documents", [], schema)).count() == 0
