"""Token ids of whole texts, by a public tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import blocks, text_hashes

# A space before a word always begins a token, so each word can be encoded with
# the space before it once, and looked up from then on. Texts with other runs of
# white space around a space are split with more care.
WORD_SPACE = re.compile(r" (?=\S)")
OTHER_SPACE = r" (?:[\s\pZ\x{1c}-\x{1f}\x{85}\v]|$)"
KEPT_WORDS = 1_500_000
# Bytes of text encoded at a time: the more, the more of their words repeat.
ENCODED_BYTES = 4 << 20
# Words given to the tokenizer as one text, with special tokens between them.
JOINED_WORDS = 100
# These tokenizers part letters from the punctuation behind them.
PUNCTUATION = ".,;:!?"
MARKED_WORD = rf"^\pL+[{PUNCTUATION}]$"

_ENCODERS: dict[int, Encoder] = {}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Ids:
    """Id lists end to end in one array, each known by its number."""

    def __init__(self):
        self.count, self.used = 0, 0
        self.starts, self.sizes, self.data = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 18, "<u4")

    def add(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Add lists and return their numbers."""
        while self.count + len(sizes) > len(self.sizes):
            self.starts, self.sizes = (np.concatenate([v, np.zeros_like(v)]) for v in (self.starts, self.sizes))
        while self.used + len(data) > len(self.data):
            self.data = np.concatenate([self.data, np.zeros_like(self.data)])
        numbers = np.arange(self.count, self.count + len(sizes))
        self.starts[numbers], self.sizes[numbers] = self.used + np.cumsum(sizes) - sizes, sizes
        self.data[self.used:self.used + len(data)] = data
        self.count, self.used = self.count + len(sizes), self.used + len(data)
        return numbers

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some lists one after another, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.arange(total) + np.repeat(self.starts[numbers] - ends + sizes, sizes)], ends


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids and remembers words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Spark's tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A special token parts what stands before it from what follows, whatever that is.
        self.break_text = next(iter(self.special), None)
        self.normalised = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lowers = self.normalised("AZ") == "az"
        self.ids = _Ids()
        # The hashes of known words in ascending order, and the words' numbers.
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.marks = {m: self.ids.data[self.ids.starts[n]:][:self.ids.sizes[n]].copy()
                      for m, n in zip(PUNCTUATION, self._add(list(PUNCTUATION)))}

    def _add(self, texts: list[str]) -> np.ndarray:
        """Encode texts, each on its own, and return their numbers."""
        if self.break_text is None:
            found = [f.ids for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return self.ids.add(np.fromiter(chain.from_iterable(found), "<u4"), np.array([*map(len, found)], np.int64))
        numbers = [np.zeros(0, np.int64)]
        for at in range(0, len(texts), JOINED_WORDS * 100):
            groups = [texts[i:i + JOINED_WORDS] for i in range(at, min(at + JOINED_WORDS * 100, len(texts)), JOINED_WORDS)]
            joined = [self.break_text.join(["", *group]) for group in groups]
            found = [np.array(f.ids, "<u4") for f in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
            data = np.concatenate(found)
            breaks = np.flatnonzero(data == data[0])
            numbers.append(self.ids.add(data[data != data[0]], np.diff(breaks, append=len(data)) - 1))
        return np.concatenate(numbers)

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words by their hashes; -1 where unknown."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.numbers[at], -1)

    def _remember(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        hashes, numbers = np.concatenate([self.known, hashes]), np.concatenate([self.numbers, numbers])
        order = np.argsort(hashes, kind="stable")
        first = np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)) != 0
        self.known, self.numbers = hashes[order[first]], numbers[order[first]]

    def _learn(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of words that follow a space, and hashes and numbers of what they were looked up by.

        Of a word with a punctuation mark behind it, only the word is encoded, and capitals only where they count.
        """
        marked = pc.match_substring_regex(new, MARKED_WORD).to_numpy(zero_copy_only=False).copy()
        # A letter may become several characters when the tokenizer normalises it, not all of them letters.
        for i in np.flatnonzero(marked & ~pc.string_is_ascii(new).to_numpy(zero_copy_only=False)):
            marked[i] = self.normalised(new[i].as_py()[:-1]).isalpha()
        stems = pc.if_else(pa.array(marked), pc.utf8_slice_codeunits(new, 0, -1), new)
        if self.lowers:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        coded = stems.dictionary_encode()
        hashes = text_hashes(coded.dictionary)
        numbers = self._lookup(hashes)
        missing = np.flatnonzero(numbers < 0)
        numbers[missing] = self._add([" " + w for w in coded.dictionary.take(pa.array(missing)).to_pylist()])
        found = numbers[coded.indices.to_numpy()]
        last = pc.utf8_slice_codeunits(new, -1)
        for mark, ids in self.marks.items():
            rows = np.flatnonzero(marked & pc.equal(last, mark).to_numpy(zero_copy_only=False))
            data, ends = self.ids.joined(found[rows])
            found[rows] = self.ids.add(np.insert(data, np.repeat(ends, len(ids)), np.tile(ids, len(rows))),
                                       np.diff(ends, prepend=0) + len(ids))
        return found, hashes[missing], numbers[missing]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        found: list[bytes] = [b""] * len(texts)
        special = reduce(pc.or_, (pc.match_substring(texts, s) for s in self.special), pa.scalar(False))
        special = pc.or_(special, pa.array(np.zeros(len(texts), bool)))
        spaced = pc.and_not(pc.match_substring_regex(texts, OTHER_SPACE), special)
        rows = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        for row, one in zip(rows, self.tokenizer.encode_batch_fast(
                texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)):
            found[row] = np.array(one.ids, "<u4").tobytes()
        for chosen, split in (
            (spaced, lambda t: pa.array([WORD_SPACE.split(x) for x in t.to_pylist()], pa.list_(pa.string()))),
            (pc.invert(pc.or_(special, spaced)), lambda t: pc.split_pattern(t, " ")),
        ):
            rows = np.flatnonzero(chosen.to_numpy(zero_copy_only=False))
            if len(rows):
                for row, ids in zip(rows, self._encode_split(split(texts.take(pa.array(rows))))):
                    found[row] = ids
        return found

    def _encode_split(self, lists: pa.ListArray) -> list[bytes]:
        """Look up the ids of all words but each text's first, which no space precedes."""
        ends = np.cumsum(lists.value_lengths().to_numpy())
        begins = np.concatenate([[0], ends[:-1]])
        coded = lists.flatten().dictionary_encode()
        which, words = coded.indices.to_numpy().copy(), coded.dictionary
        firsts = words.take(coded.indices.take(pa.array(begins))).to_pylist()
        keep, count, used = len(self.known) <= KEPT_WORDS, self.ids.count, self.ids.used
        hashes = text_hashes(words)
        numbers = self._lookup(hashes)
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            numbers[missing], parts, of_parts = self._learn(words.take(pa.array(missing)))
            if keep:
                self._remember(np.concatenate([hashes[missing], parts]), np.concatenate([numbers[missing], of_parts]))
                count, used = self.ids.count, self.ids.used
        which[begins] = len(words) + np.arange(len(begins))
        numbers = np.concatenate([numbers, self._add(firsts)])
        data, stops = self.ids.joined(numbers[which])
        # The frequent words are known by now; what isn't kept makes room again.
        self.ids.count, self.ids.used = count, used
        data = data.tobytes()
        return [data[a:b] for a, b in pairwise([0, *(stops[ends - 1] * 4).tolist()])]


class TextEncoder:
    """Turns text columns into ids inside tasks; made where the tokenizer file can be read."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        with open(tokenizer_path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())
        self.end = np.array([end_id], "<u4").tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text and the end id, unsigned 32-bit little-endian; null counts as empty."""
        key = hash(self.definition.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = Encoder(self.definition.value)
        found = _ENCODERS[key].encode(texts)
        return pa.array([ids + self.end for ids in found], pa.binary())


def encode_texts(docs: DataFrame, encoder: TextEncoder, column: str = "text", to: str = "tokens") -> DataFrame:
    """Replace a text column by ``to``, its ids as ``TextEncoder`` gives them. All other columns stay."""
    rest = [c for c in docs.columns if c not in (column, to)]
    given = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{column}`").cast("string").alias(to))
    schema = given.withColumn(to, F.col(to).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, to, ENCODED_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], encoder(part[to])], [*rest, to])

    return given.mapInArrow(run, schema)
