"""Runs of words in texts that share a part with a name, found for many texts at once.

A text has many more runs of words than names, and each run has several places where a
part of a name may stand. So parts are compared by hashes taken from running sums over
the characters of a whole batch, and only runs whose hash some name has become rows.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

_LETTER, _MARK, _SPACE = 1, 2, 3
_FACTOR = 0x9E3779B97F4A7C15
# Characters that are looked at together; bounds the memory of a task.
_CHARS = 1_000_000
# Most bits of a hash that the set of the names' parts tells apart.
_MOST_BITS = 24


@cache
def _kinds() -> np.ndarray:
    """For each character whether it is a letter, a combining mark or white space."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))
        kinds[code] = {"L": _LETTER, "M": _MARK, "Z": _SPACE}.get(category[0], 0)
    kinds[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return kinds


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece between white space, from its first letter to its last letter or mark."""
    kinds = _kinds()[codes]
    piece = np.cumsum(kinds == _SPACE)
    letters = np.flatnonzero(kinds == _LETTER)
    starts = letters[np.diff(piece[letters], prepend=-1) > 0]
    inner = np.flatnonzero((kinds == _LETTER) | (kinds == _MARK))
    last = np.searchsorted(piece[inner], piece[starts], "right") - 1
    return starts, inner[last] + 1


def _is_plain(text: str) -> bool:
    """Whether composing and lower-casing keep every character in its place."""
    return text.isascii() or (unicodedata.is_normalized("NFC", text) and "İ" not in text)


def _plain(text: str, cuts: np.ndarray) -> tuple[str, np.ndarray]:
    """``text`` composed and lower-cased between ``cuts``, and where these are then."""
    if _is_plain(text):
        return text.lower(), cuts
    pieces = [unicodedata.normalize("NFC", text[a:b]).lower() for a, b in pairwise([0, *cuts.tolist(), len(text)])]
    return "".join(pieces), np.cumsum([len(p) for p in pieces[:-1]])


class _Parts:
    """Hashes of parts of names, or of runs of words, that stand in ``plain``."""

    def __init__(self, plain: str, edits: int):
        # A final sigma depends on what follows, which differs between a text and a name.
        codes = _codes(plain.replace("ς", "σ")).astype(np.uint64)
        powers = np.full(len(codes) + 1, _FACTOR, np.uint64)
        inverse = np.full(len(codes) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * np.cumprod(powers)[:-1])])
        self.edits = edits

    def hashed(self, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray | int, i: int, moved: int = 0) -> np.ndarray:
        """Of part ``i`` of names with these ``lengths`` and ``sizes`` in words, if it has ``moved`` so far."""
        first, end = (lengths * n // (self.edits + 1) for n in (i, i + 1))
        at = np.clip(starts + first + moved, 0, len(self.sums) - 1)
        to = np.clip(at + end - first, 0, len(self.sums) - 1)
        found = (self.sums[to] - self.sums[at]) * self.inverse[at]
        found += ((lengths * 64 + sizes) * 64 + i).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)


def parts_of_names(edits: int):
    """Function of a name (composed, in small letters) and its number of words: the hash of each of its parts."""
    @F.pandas_udf("array<bigint>")
    def parts(names: pd.Series, sizes: pd.Series) -> pd.Series:
        lengths = names.str.len().to_numpy(np.int64)
        starts, of = np.cumsum(lengths) - lengths, _Parts("".join(names), edits)
        found = [of.hashed(starts, lengths, sizes.to_numpy(np.int64), i) for i in range(edits + 1)]
        return pd.Series(list(np.stack(found, axis=1).view(np.int64)), index=names.index, dtype=object)

    return parts


def _chunks(texts: list[str | None]) -> Iterator[list[int]]:
    """Positions of texts to look at together; those that change places when composed are apart."""
    for plain in (True, False):
        rows, chars = [], 0
        for row, text in enumerate(texts):
            if text and _is_plain(text) == plain:
                rows.append(row)
                chars += len(text)
                if chars >= _CHARS:
                    yield rows
                    rows, chars = [], 0
        if rows:
            yield rows


def _matching(texts: list[str], known: np.ndarray, sizes: range, least: int, most: int, edits: int) -> Iterator[tuple]:
    """Per part that matches: text, first word, spelling as written, composed spelling and hash."""
    text = "\n".join(texts)
    codes = _codes(text)
    starts, ends = _words(codes)
    if not len(starts):
        return
    plain, cuts = _plain(text, np.stack([starts, ends], axis=1).ravel())
    of, plain_starts, plain_ends = _Parts(plain, edits), cuts[::2], cuts[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    possessive = 2 * ((codes[ends - 1] == ord("s")) & np.isin(codes[ends - 2], [ord("'"), ord("’")]))
    shift = np.uint64(64 - (len(known).bit_length() - 1))
    for size in sizes:
        first = np.flatnonzero(owner[:max(0, len(owner) - size + 1)] == owner[size - 1:])
        last = first + size - 1
        lengths = plain_ends[last] - possessive[last] - plain_starts[first]
        fits = (lengths >= least - edits) & (lengths <= most + edits)
        first, last, lengths = first[fits], last[fits], lengths[fits]
        for longer in range(-edits, edits + 1):
            for i in range(edits + 1):
                for moved in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1):
                    hashes = of.hashed(plain_starts[first], lengths - longer, size, i, moved)
                    hit = np.flatnonzero(known[hashes >> shift])
                    a, b = first[hit], last[hit]
                    spellings = [text[x:y] for x, y in zip(starts[a].tolist(), (ends[b] - possessive[b]).tolist())]
                    yield (owner[a], a - np.searchsorted(owner, owner[a]), spellings,
                           [unicodedata.normalize("NFC", s) for s in spellings], hashes[hit].view(np.int64))


def runs_sharing_parts(texts: DataFrame, parts: DataFrame, sizes: range, least: int, most: int, edits: int) -> DataFrame:
    """Runs of words that may share a part with a name of as many words: a row for each such part.

    ``parts`` has the hashes of the names' parts as ``part``; ``least`` and ``most`` are
    the names' lengths. Returns ``post_id``, ``start`` (first word), ``spelling``,
    ``composed`` and ``part``. Few rows have a part that no name has.
    """
    bits = min(_MOST_BITS, max(16, (64 * parts.count()).bit_length()))
    slots = parts.select(F.shiftrightunsigned("part", 64 - bits).alias("slot")).distinct().toArrow()
    known = np.zeros(1 << bits, bool)
    known[slots["slot"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, written = batch.column(0), batch.column(1).to_pylist()
            for rows in _chunks(written):
                for owner, start, spellings, composed, hashes in _matching(
                        [written[r] for r in rows], shared.value, sizes, least, most, edits):
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(np.array(rows)[owner])), pa.array(start, pa.int32()),
                         pa.array(spellings, pa.string()), pa.array(composed, pa.string()), pa.array(hashes)],
                        names=["post_id", "start", "spelling", "composed", "part"])

    schema = StructType([texts.schema["post_id"], StructField("start", IntegerType()), StructField("spelling", StringType()),
                         StructField("composed", StringType()), StructField("part", LongType())])
    return texts.select("post_id", "text").mapInArrow(find, schema)
