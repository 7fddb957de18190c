"""Removing long passages that occur more than once, with a De Bruijn graph of words.

Windows of words are the graph's edges. Each runs through a node: the k-mer
inside it with the smallest hash, which neighbouring edges mostly share. Nodes
that occur once rule out their edges, which leaves a small part of the corpus.
Of the edges left, those that occur once are ruled out as well. What remains in
a document are paths of repeated edges, compacted to spans by their coordinates
in the source.

Only what occurs once is sent back to the documents, so frequent passages are
summed up before any shuffle, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.decontaminate import winnowed
from covertone.llm.words import SPACED, Words, blocks, covered, window_hashes
from covertone.sources.tables import read_table

# Words of a k-mer that serves as a node.
NODE = 12

KEY = ["doc_id", "text_hash"]


class _Graph:
    """Nodes and edges of a block of documents."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.window = Words(texts, SPACED), window
        self.hashes = self.words.hashes
        grams = window_hashes(self.hashes, min(NODE, window))
        self.starts = np.flatnonzero(self.words.whole(window))
        self.node_of = winnowed(grams, self.starts, window - min(NODE, window) + 1)
        self.nodes = np.unique(self.node_of)
        self.node_hashes = grams[self.nodes]

    def places(self, lists: pa.Array) -> np.ndarray:
        """Word numbers given per document, as numbers in the block."""
        sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
        return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(self.words.first[:-1], sizes)

    def edges(self, single_nodes: pa.Array) -> np.ndarray:
        """Windows whose node isn't known to occur once."""
        single = np.zeros(len(self.words), bool)
        single[self.places(single_nodes)] = True
        return self.starts[~single[self.node_of]]


def _occurrences(docs: DataFrame, window: int, choose: Callable) -> DataFrame:
    """Rows (hash, doc_id, spot) of what ``choose`` takes from each block; a spot holds text hash and word number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                graph = _Graph(part["text"], window)
                at, hashes = choose(graph, part)
                rows = np.searchsorted(graph.words.first, at, "right") - 1
                texts = part["text_hash"].to_numpy().astype(np.int64)[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part["doc_id"].take(pa.array(rows)),
                     pa.array((texts << 32) + at - graph.words.first[rows])], ["hash", "doc_id", "spot"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"hash long, doc_id {kind}, spot long")


def _single(occurrences: DataFrame, name: str) -> DataFrame:
    """Per document, the word numbers of what occurs once in the corpus."""
    # Of one row, the largest value is the value; sums like this run before the shuffle.
    once = occurrences.groupBy("hash").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("doc_id"), F.max("spot").alias("spot")).filter("n = 1")
    return once.groupBy("doc_id", F.shiftright("spot", 32).cast("int").alias("text_hash")).agg(
        F.collect_list(F.col("spot").bitwiseAND(F.lit(2**32 - 1))).alias(name))


def _with(docs: DataFrame, more: DataFrame) -> DataFrame:
    on: Column = docs["doc_id"].eqNullSafe(more["doc_id"]) & (docs["text_hash"] == more["text_hash"])
    return docs.join(more, on, "left").drop(more["doc_id"], more["text_hash"])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts anywhere else.

    Words are runs of anything but white space. All occurrences go, also those
    within one document; windows are judged on the input. Takes ``doc_id`` and
    ``text`` and returns one row for each of theirs: ``doc_id``, ``n_words``,
    ``n_removed``, ``removed_starts`` and ``removed_ends`` (word numbers, end
    exclusive) and ``kept`` (the other words, joined by single spaces). Null and
    empty texts have no words. A repeated row counts as another occurrence.
    """
    docs = docs.select("doc_id", F.hash("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    nodes = _single(_occurrences(docs, window, lambda g, part: (g.nodes, g.node_hashes)), "single_nodes")
    docs = _with(docs, nodes)

    def edges(graph: _Graph, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        at = graph.edges(part["single_nodes"])
        return at, window_hashes(graph.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)

    docs = _with(docs, _single(_occurrences(docs, window, edges), "single_edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                graph = _Graph(part["text"], window)
                repeated = np.zeros(len(graph.words), bool)
                repeated[graph.edges(part["single_nodes"])] = True
                repeated[graph.places(part["single_edges"])] = False
                gone = covered(np.flatnonzero(repeated), window, len(graph.words))
                yield _result(part["doc_id"], graph.words, gone)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, removed_starts array<long>, "
                                "removed_ends array<long>, kept string")


def _result(doc_ids: pa.Array, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    starts, ends, removed = [], [], []
    for first, last in zip(words.first, words.first[1:]):
        edges = np.flatnonzero(np.diff(gone[first:last], prepend=False, append=False))
        starts.append(edges[::2])
        ends.append(edges[1::2])
        removed.append(int((edges[1::2] - edges[::2]).sum()))
    # Keep the bytes of the words that stay, and one byte, made a space, after each but a row's last.
    stay = np.flatnonzero(~gone)
    rows = words.row_of_word()[stay]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[stay]] += 1
    np.add.at(change, words.ends[stay], -1)
    keep, data = np.cumsum(change[:-1]) > 0, words.data.copy()
    spaces = words.ends[stay[:-1]][rows[:-1] == rows[1:]]
    keep[spaces], data[spaces] = True, 32
    at = np.concatenate([[0], np.cumsum(keep)])[words.rows]
    kept = pa.LargeStringArray.from_buffers(
        len(doc_ids), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(starts, lists),
         pa.array(ends, lists), kept],
        ["doc_id", "n_words", "n_removed", "removed_starts", "removed_ends", "kept"])


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
