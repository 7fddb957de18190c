"""Joining documents whose word 5-grams overlap, with a forest of MinHash prefix tries.

1. Documents with the same set of n-grams are one text from here on.
2. Each tree of the forest is a trie of labels of MinHash values, kept as the
   sorted list of all whole labels. Texts that share a prefix of a label stand
   next to each other there and are candidates. The prefix starts at the whole
   label and is shortened level by level until pairs of the wanted similarity
   meet with the target recall. That level depends on the similarity alone, so
   it is the same for all texts.
3. Texts linked by candidates, however indirectly, form a family. All pairs of
   a family are verified by exact Jaccard similarity, in blocks of bounded
   size, and only link counts and local groups leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import SPACED, Words, blocks, mixed, window_hashes
from covertone.operators.network import connected_components
from covertone.session import cut_lineage
from covertone.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
TREES = 24
LABEL = 8
RECALL = 0.99999

# Texts of a family that are compared with as many others at a time.
BLOCK = 128
# N-grams compared at a time within a block.
COLUMNS = 1 << 16


def forest_shape(similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """How many trees, and the longest label prefix with which pairs of this similarity meet in one often enough.

    Where even one value is too long for the usual number of trees, there are more.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    for length in range(LABEL, 0, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return TREES, length
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text of fewer words has one n-gram of all its words; without words, none.
    """
    words = Words(texts, SPACED)
    hashes = words.hashes
    rows = words.row_of_word()
    grams = window_hashes(hashes, WORDS)
    whole = words.whole(WORDS)
    short = (words.counts > 0) & (words.counts < WORDS)
    for row in np.flatnonzero(short):
        first, last = words.first[row], words.first[row + 1]
        grams[first], whole[first] = window_hashes(hashes[first:last], int(last - first))[0], True
    grams, rows = grams[whole], rows[whole]
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[new], rows[new]
    return grams, np.searchsorted(rows, np.arange(len(texts) + 1))


def set_hashes(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash per set, from the sum of its members'."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams), dtype=np.uint64)])[at]
    return mixed(np.diff(sums) + np.diff(at).astype(np.uint64)).view(np.int64)


def _labels(grams: np.ndarray, at: np.ndarray, trees: int) -> pa.ListArray:
    """Each text's label in each tree, as bytes that sort by tree, then value by value; none without n-grams."""
    full = np.diff(at) > 0
    starts = at[:-1][full]
    short, seeds = (grams >> np.uint64(32)).astype(np.uint32), np.random.default_rng(5)
    found = np.zeros((len(starts), trees, 1 + LABEL), ">u4")
    found[:, :, 0] = np.arange(trees)
    for tree in range(trees if len(starts) else 0):
        for level in range(LABEL):
            factor, turn = seeds.integers(2**31, size=2, dtype=np.uint32)
            found[:, tree, 1 + level] = np.minimum.reduceat((short ^ turn) * (2 * factor + np.uint32(1)), starts)
    ends = np.arange(len(starts) * trees + 1, dtype=np.int32) * (4 + 4 * LABEL)
    labels = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(found.tobytes())])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full) * trees]).astype(np.int32)), labels)


def _sketches(docs: DataFrame, trees: int) -> DataFrame:
    """``doc_id``, ``text_id`` (hash of the n-gram set, null without words) and ``labels``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                grams, at = gram_sets(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(set_hashes(grams, at), mask=np.diff(at) == 0), _labels(grams, at, trees)],
                    ["doc_id", "text_id", "labels"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text_id long, labels array<binary>")


def _candidates(texts: DataFrame, length: int) -> DataFrame:
    """Links (``a``, ``b``) that join all texts with a common label prefix of ``length`` values in some tree."""
    forest = cut_lineage(texts.select("text_id", F.explode("labels").alias("label")))
    size = 4 + 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each text with the first one of its prefix; ``prefix`` is given where the next task may go on with it."""
        hub, last, begun = 0, None, False
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["text_id"].to_numpy()
            labels = np.frombuffer(b"".join(batch["label"].to_pylist()), np.uint8).reshape(len(ids), -1)[:, :size]
            new = np.ones(len(ids), bool)
            new[1:] = (labels[1:] != labels[:-1]).any(axis=1)
            new[0] = last is None or labels[0].tobytes() != last
            hubs = np.concatenate([[hub], ids[new]])[np.cumsum(new)]
            edge = [None] * len(ids)
            if not begun:
                edge[0], begun = labels[0].tobytes(), True
            hub, last = int(hubs[-1]), labels[-1].tobytes()
            kept = (ids != hubs) | np.array([e is not None for e in edge])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(hubs), pa.array(edge, pa.binary())], ["a", "b", "prefix"]).filter(pa.array(kept))
        if begun:
            yield pa.RecordBatch.from_arrays(
                [pa.array([hub]), pa.array([hub]), pa.array([last], pa.binary())], ["a", "b", "prefix"])

    found = cut_lineage(forest.sort("label", "text_id").mapInArrow(run, "a long, b long, prefix binary"))
    edges = found.filter("prefix is not null")
    across = edges.join(edges.groupBy("prefix").agg(F.min("b").alias("hub")), "prefix").select("a", F.col("hub").alias("b"))
    return found.select("a", "b").unionByName(across).filter("a != b").distinct()


def _similar(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray],
             similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each text, and the least text it is linked with, also through others.

    Where texts of both sides are given, only pairs across are linked.
    """
    sizes = np.array([len(s) for s in sets])
    grams, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    rows, column = rows[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column, common = rows[order], column[order], np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS if len(column) > COLUMNS else int(column[-1]) + 1), np.float32)
        table[rows[part], column[part] - start] = 1
        common += table @ table.T
    linked = common / (sizes[:, None] + sizes - common) >= similarity
    if side.any() and not side.all():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    least = ids.copy()
    while True:
        new = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (new == least).all():
            return linked @ copies, least
        least = new


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Find all documents that share enough of their word 5-grams (Jaccard ``similarity``).

    Words are runs of anything but white space. Returns one row for each of
    ``docs``: ``doc_id``, ``class_id`` (least ``doc_id`` of the documents it is linked
    with, directly or through others) and ``n_links`` (documents directly linked
    with it, copies included). Texts under five words are alike if their words
    are the same. Null, empty and blank texts are linked with nothing. Repeated
    rows are copies. Rows with a null ``doc_id`` are compared like all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    trees, length = forest_shape(similarity)
    sketches = cut_lineage(_sketches(docs, trees))
    worded = sketches.filter("text_id is not null")
    texts = worded.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                          F.min("labels").alias("labels"))
    links = _candidates(texts, length)
    families = connected_components(links.select(F.col("a").alias("name")).limit(0), links)
    families = cut_lineage(families.select(F.col("name").alias("text_id"), F.col("cluster").alias("family")))

    # Each text meets all blocks of its family, in one task per pair of blocks.
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("text_id"), F.col("n_blocks")).cast("int")
    members = families.join(sizes, "family").join(texts.select("text_id", "doc_id", "copies"), "text_id") \
        .select("family", "text_id", F.col("doc_id").alias("of"), "copies", "n_blocks", own.alias("own"))
    sets = _member_sets(docs, members)
    pairs = sets.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")) \
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def verify(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["text_id"].to_numpy(), return_index=True)
        table = table.take(first)
        grams = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["grams"]]
        side = table["own"].to_numpy() == table["high"].to_numpy()
        links, least = _similar(ids, table["copies"].to_numpy(), side, grams, similarity)
        return pa.table({"text_id": ids, "links": links, "least": least}).filter(pa.array(links > 0))

    found = cut_lineage(pairs.groupBy("family", "low", "high").applyInArrow(
        verify, "text_id long, links long, least long"))
    groups = connected_components(found.select(F.col("text_id").alias("name")),
                                  found.select(F.col("text_id").alias("a"), F.col("least").alias("b")))
    linked = found.groupBy("text_id").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("name", "text_id"), "text_id")
    classes = texts.select("text_id", "doc_id", "copies").join(linked, "text_id", "left").select(
        "text_id", "doc_id", F.coalesce("cluster", "text_id").alias("cluster"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = classes.groupBy("cluster").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(least, "cluster").select("text_id", "class_id", "n_links")
    alone = sketches.filter("text_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return worded.select("doc_id", "text_id").join(classes, "text_id").select(
        "doc_id", F.col("class_id").cast(kind), "n_links").unionByName(alone)


def _member_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The n-grams of each member of a family, from one document that has its text."""
    given = docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("of"))).drop("doc_id", "of")
    rest = [c for c in given.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                grams, at = gram_sets(part["text"])
                sets = [grams[a:b].tobytes() for a, b in zip(at, at[1:])]
                made = pa.RecordBatch.from_arrays([*map(part.column, rest), pa.array(sets, pa.binary())],
                                                  [*rest, "grams"])
                # Rows that repeat an id may hold another text.
                yield made.filter(pa.array(set_hashes(grams, at) == part["text_id"].to_numpy()))

    schema = given.select(*rest).withColumn("grams", F.lit(b"")).schema
    return given.select(*rest, "text").mapInArrow(run, schema)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document and how many documents it is linked with."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
