"""Finding benchmark passages in training documents by winnowing.

Of the word k-grams in each window only the one with the smallest hash is a
fingerprint. Texts that share a whole window choose the same one there, so
joining documents and benchmark items on fingerprints misses no shared window.
Each joined fingerprint is then extended to the windows around it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import PLAIN, Words, blocks, covered, window_hashes
from covertone.session import cut_lineage
from covertone.sources.tables import read_table

# Words of a fingerprinted k-gram.
GRAM = 5
# Benchmark text held by each task at a time; larger benchmarks take several passes.
PASS_BYTES = 16_000_000

FOUND = "n_words long, n_hit long, hit_starts array<long>, hit_ends array<long>, items array<string>"


def winnowed(grams: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Position of the last smallest of ``size`` k-grams, for each window that starts at ``windows``."""
    best, at = grams[windows], windows.copy()
    for step in range(1, size):
        value = grams[windows + step]
        better = value <= best
        best, at = np.where(better, value, best), np.where(better, windows + step, at)
    return at


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted array ``known``, and where they would stand in it."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


class _Windows:
    """The benchmark's windows of one length: fingerprints, window hashes and their items."""

    def __init__(self, size: int, parts: list[tuple[np.ndarray, np.ndarray, int]]):
        self.size, self.gram = size, min(GRAM, size)
        self.prints = np.unique(np.concatenate([p[0] for p in parts]))
        hashes = np.concatenate([p[1] for p in parts])
        items = np.concatenate([np.full(len(p[1]), p[2]) for p in parts])
        pairs = np.unique(np.rec.fromarrays([hashes, items]))
        self.hashes, self.first = np.unique(pairs.f0, return_index=True)
        self.first = np.append(self.first, len(pairs))
        self.items = pairs.f1

    @staticmethod
    def of(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        gram = min(GRAM, size)
        grams = window_hashes(hashes, gram)
        starts = np.flatnonzero(words.whole(size))
        return grams, np.unique(winnowed(grams, starts, size - gram + 1))

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the benchmark's windows occur, and which they are."""
        grams, places = self.of(words, hashes, self.size)
        places = places[_among(grams[places], self.prints)[0]]
        if not len(places):
            return places, places
        starts = np.unique(places[:, None] - np.arange(self.size - self.gram + 1))
        starts = starts[starts >= 0]
        starts = starts[words.whole(self.size)[starts]]
        found, which = _among(window_hashes(hashes, self.size)[starts], self.hashes)
        return starts[found], which[found]


def _index(benchmark: list[tuple[str, str]], window: int) -> tuple[list[str], list[_Windows]]:
    names = sorted({name for name, _ in benchmark})
    number, parts = {name: i for i, name in enumerate(names)}, {}
    for name, text in benchmark:
        words = Words(pa.array([text]), PLAIN, lower=True)
        if size := min(window, len(words)):
            hashes = words.hashes
            grams, places = _Windows.of(words, hashes, size)
            whole = window_hashes(hashes, size)[words.whole(size)]
            parts.setdefault(size, []).append((grams[places], whole, number[name]))
    return names, [_Windows(size, found) for size, found in parts.items()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a passage shared with a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one; words are lower-cased runs of letters and digits. Adds to every
    row of ``docs`` (``doc_id``, ``text`` and any others, which stay):
    ``n_words``, ``n_hit``, ``hit_starts`` and ``hit_ends`` (word numbers, end
    exclusive) and ``items`` (ids of the items found, sorted as strings).
    Columns of these names are replaced. Null and empty texts have no words.
    Items without words are never found; a null item id counts as "".
    """
    keep = [c for c in docs.columns if c not in {f.split()[0] for f in FOUND.split(", ")}]
    none = F.array().cast("array<long>")
    given = docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), none.alias("hit_starts"), none.alias("hit_ends"),
                        F.array().cast("array<string>").alias("items"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    for i in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        given = _mark(given, _index([tuple(r) for r in part], window))
        if passes > 1:
            given = cut_lineage(given)
    return given


def _mark(docs: DataFrame, index: tuple[list[str], list[_Windows]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = shared.value
        for batch in batches:
            for part in blocks(batch):
                words = Words(part["text"], PLAIN, lower=True)
                hashes, hit = words.hashes, np.zeros(len(words), bool)
                items = [set(known) for known in part["items"].to_pylist()]
                for i, spans in enumerate(zip(part["hit_starts"].to_pylist(), part["hit_ends"].to_pylist())):
                    for start, end in zip(*spans):
                        hit[words.first[i] + start:words.first[i] + end] = True
                for table in tables:
                    starts, which = table.find(words, hashes)
                    if len(starts):
                        hit |= covered(starts, table.size, len(words))
                        rows = np.searchsorted(words.first, starts, "right") - 1
                        for row, one in np.unique(np.stack([rows, which]), axis=1).T:
                            found = table.items[table.first[one]:table.first[one + 1]]
                            items[row].update(names[k] for k in found)
                new = {"n_words": words.counts, "items": [sorted(s) for s in items],
                       "n_hit": [], "hit_starts": [], "hit_ends": []}
                for first, last in zip(words.first, words.first[1:]):
                    edges = np.flatnonzero(np.diff(hit[first:last], prepend=False, append=False))
                    new["hit_starts"].append(edges[::2])
                    new["hit_ends"].append(edges[1::2])
                    new["n_hit"].append(int((edges[1::2] - edges[::2]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else part[f.name] for f in part.schema],
                    part.schema.names)

    return docs.mapInArrow(run, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
