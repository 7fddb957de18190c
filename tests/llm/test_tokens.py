"""Encoding by remembered words against the tokenizers library on whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from covertone.llm import tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(monkeypatch, name):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 20_000)
    letters = [c for c in map(chr, range(0xD800)) if c.isalpha()]
    marked = [f"x{letter}{mark}" for letter in letters for mark in tokens.PUNCTUATION]
    pick = random.Random(2)
    texts = [" ".join(marked[i:i + 3_000]) for i in range(0, len(marked), 3_000)]
    texts += ["".join(pick.choices("abCD ee  .,'!?\nJ̌é1-", k=pick.randint(0, 50))) for _ in range(8_000)]
    texts += [None, "", "<|endoftext|> end", "a<|endoftext|>b", "x" * 50_000]
    with open(tokens.tokenizer_file(name), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    for part in (texts[:30], texts[30:4_000], texts[4_000:]):
        for text, ids in zip(part, encoder.encode(pa.array(part))):
            expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, text
