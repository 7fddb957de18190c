"""Exact ranked search of texts for many queries at once, by a dual-tree search.

Queries and documents each lie in a tree whose nodes hold, term by term, the
largest weight below them. Weighted and summed over the terms that two nodes
share, these bound the score of every document below one node for every query
below the other. Where the bound falls short of the weakest k-th best score among
those queries, the whole batch of documents is passed over for all of them.

Documents are read once: what they share with the queries is stored as sparse
vectors, from which document frequencies, first thresholds and scores are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertone.llm.words import PLAIN, Words, blocks
from covertone.session import work_dir
from covertone.sources.tables import read_table

# Queries and bytes of their texts that a task holds at a time; more take further passes.
PASS_QUERIES = 4_096
PASS_BYTES = 1_000_000
# Children of a node. Documents come in pools as large as a tree of two levels below the root.
FAN_OUT = 16
POOL = FAN_OUT ** 3
# Documents (about) whose scores give the first thresholds. They only affect the speed.
SAMPLED_DOCUMENTS = 20_000

VECTORS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


class _Queries:
    """Terms of some queries: a sorted vocabulary of hashes, and which query holds which term."""

    def __init__(self, names: pa.Array, texts: pa.Array):
        words = Words(texts, PLAIN, lower=True)
        self.names, self.vocabulary = names, np.unique(words.hashes)
        self.query, self.term = np.unique(
            np.stack([words.row_of_word(), np.searchsorted(self.vocabulary, words.hashes)]), axis=1)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """For each text its number of terms, the queries' terms that it holds and how often."""
        words = Words(texts, PLAIN, lower=True)
        hashes = words.hashes
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        keys, counts = np.unique(words.row_of_word()[known] * len(self.vocabulary) + at[known], return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(self.vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (keys % len(self.vocabulary), counts)]
        return words.counts, *lists


@dataclass
class _Node:
    """Queries ``first`` to ``end``, the terms that any of them holds, and the nodes below."""

    first: int
    end: int
    holds: np.ndarray
    below: list[_Node]
    weights: np.ndarray | None = None


class _Scoring:
    """Term weights, the tree of queries and the scores that the k-th best of each must reach."""

    def __init__(self, queries: _Queries, frequency: np.ndarray, documents: int, all_terms: int, k: int):
        self.k, self.documents, self.all_terms = k, documents, all_terms
        weight = np.log((2 * documents + 2) / (2 * frequency + 1)) * 1000
        self.weight = np.floor(weight).astype(np.int64)
        # Queries whose rarest terms are alike become neighbours.
        rarest = np.zeros(len(queries.names), np.int64)
        by_weight = np.argsort(self.weight[queries.term], kind="stable")
        rarest[queries.query[by_weight]] = queries.term[by_weight]
        self.order = np.argsort(rarest, kind="stable")
        self.place = np.argsort(self.order)[queries.query]
        self.term = queries.term
        self.floor = np.zeros(len(self.order), np.int64)
        size = FAN_OUT
        while size * FAN_OUT < len(self.order):
            size *= FAN_OUT
        self.root = self._node(0, len(self.order), max(size, FAN_OUT * FAN_OUT))

    def _node(self, first: int, end: int, size: int) -> _Node:
        inside = (self.place >= first) & (self.place < end)
        holds = np.zeros(len(self.weight), bool)
        holds[self.term[inside]] = True
        if size < FAN_OUT:
            weights = np.zeros((np.count_nonzero(holds), end - first), np.int64)
            weights[(np.cumsum(holds) - 1)[self.term[inside]], self.place[inside] - first] = self.weight[self.term[inside]]
            return _Node(first, end, holds, [], weights)
        return _Node(first, end, holds, [
            self._node(at, min(at + size, end), size // FAN_OUT) for at in range(first, end, size)])


class _Pool:
    """A tree over some documents: on each level, the largest weight of each term below each node."""

    def __init__(self, scoring: _Scoring, batch: pa.RecordBatch):
        sizes = np.array(batch["terms"].value_lengths().fill_null(0), np.int64)
        term = batch["terms"].flatten().to_numpy().astype(np.int64)
        count = batch["counts"].flatten().to_numpy().astype(np.int64)
        length = 100 - 90 + 90 * batch["n_terms"].to_numpy() * scoring.documents // scoring.all_terms
        doc = np.repeat(np.arange(len(batch)), sizes)
        gain = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
        # Documents whose rarest terms are alike become neighbours.
        rarest = np.full(len(batch), -1)
        by_weight = np.argsort(scoring.weight[term], kind="stable")
        rarest[doc[by_weight]] = term[by_weight]
        self.order = np.argsort(rarest, kind="stable")
        place = np.argsort(self.order)[doc]
        self.levels = []
        for size in (1, FAN_OUT, FAN_OUT ** 2, FAN_OUT ** 3):
            keys, which = np.unique(place // size * len(scoring.weight) + term, return_inverse=True)
            largest = np.zeros(len(keys), np.int64)
            np.maximum.at(largest, which, gain)
            place, term, gain = keys // len(scoring.weight) * size, keys % len(scoring.weight), largest
            self.levels.append((place // size, term, gain, scoring.weight[term] * gain))

    def bounds(self, level: int, node: _Node, among: np.ndarray) -> np.ndarray:
        """For the documents' nodes on a level, how much any query below ``node`` can score there at most."""
        place, term, _, score = self.levels[level]
        first, end = np.searchsorted(place, [among[0], among[-1] + 1])
        held = node.holds[term[first:end]]
        total = np.zeros(among[-1] - among[0] + 1, np.int64)
        np.add.at(total, place[first:end][held] - among[0], score[first:end][held])
        return total[among - among[0]]


class _Search:
    """The best documents so far of each query, in the order of the queries' tree."""

    def __init__(self, scoring: _Scoring):
        self.scoring = scoring
        self.weakest = np.maximum(scoring.floor, 1)
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(scoring.order)
        self.docs: list[np.ndarray] = [np.zeros(0, np.int64)] * len(scoring.order)

    def visit(self, batch: pa.RecordBatch) -> None:
        ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        pool = _Pool(self.scoring, batch)
        self._descend(pool, ids[pool.order], self.scoring.root, 3, np.zeros(1, np.int64))

    def _descend(self, pool: _Pool, ids: np.ndarray, node: _Node, level: int, among: np.ndarray) -> None:
        bounds = pool.bounds(level, node, among)
        live = bounds >= self.weakest[node.first:node.end].min()
        among, bounds = among[live], bounds[live]
        if not len(among):
            return
        if level > 1:
            deeper = (among[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            for below in node.below or [node]:
                self._descend(pool, ids, below, level - 1, deeper)
        elif node.below:
            for below in node.below:
                self._descend(pool, ids, below, level, among)
        else:
            # The most promising documents first: they raise what others have to reach.
            among = among[np.argsort(-bounds, kind="stable")]
            bounds = np.sort(bounds)[::-1]
            step = at = 0
            while at < len(among) and bounds[at] >= self.weakest[node.first:node.end].min():
                step += 8
                self._score(pool, ids, node, np.sort(among[at:at + step]))
                at += step

    def _score(self, pool: _Pool, ids: np.ndarray, node: _Node, among: np.ndarray) -> None:
        place, term, gain, _ = pool.levels[0]
        edges = np.searchsorted(place, np.stack([among * FAN_OUT, (among + 1) * FAN_OUT]))
        at = np.concatenate([np.arange(a, b) for a, b in edges.T])
        at = at[node.holds[term[at]]]
        row = (np.cumsum(node.holds) - 1)[term[at]]
        docs, starts = np.unique(place[at], return_index=True)
        scores = np.add.reduceat(node.weights[row] * gain[at][:, None], starts)
        for query in np.flatnonzero((scores >= self.weakest[node.first:node.end]).any(axis=0)):
            self._keep(node.first + query, ids[docs], scores[:, query])

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.weakest[query]
        scores = np.concatenate([self.scores[query], scores[good]])
        ids = np.concatenate([self.docs[query], ids[good]])
        best = np.lexsort((ids, -scores))[:self.scoring.k]
        self.scores[query], self.docs[query] = scores[best], ids[best]
        if len(best) == self.scoring.k:
            self.weakest[query] = max(self.weakest[query], scores[best[-1]])


def _store_vectors(docs: DataFrame, queries: _Queries, path: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b)):
            counts, *lists = shared.value.vectors(part["text"])
            found = pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])
            yield found.filter(pa.array(counts > 0))

    docs.select("doc_id", "text").mapInArrow(run, VECTORS).write.parquet(path)
    return docs.sparkSession.read.schema(VECTORS).parquet(path)


def _frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    # As many rows as the queries of one pass have terms.
    rows = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(terms, np.int64)
    frequency[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return frequency


def _search(vectors: DataFrame, scoring: _Scoring) -> DataFrame:
    """The best documents of each query that each task finds: ``query``, ``doc_id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(scoring)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(shared.value)
        for batch in batches:
            for at in range(0, len(batch), POOL):
                search.visit(batch.slice(at, POOL))
        query = np.repeat(shared.value.order, [len(s) for s in search.scores])
        ids = np.concatenate([np.zeros(0, np.int64), *search.docs])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=ids == np.iinfo(np.int64).min),
             pa.array(np.concatenate([np.zeros(0, np.int64), *search.scores]))], ["query", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= scoring.k)


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query, of those that score at all.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` (long) and
    ``text``; other columns are left out. Terms are runs of letters and digits with
    A-Z lower-cased; rare terms weigh more, and repeats in a document and a short
    document count for more. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores rank by smaller id, null first. Null and empty texts
    hold no terms. Repeated queries are ranked once, queries that share an id but
    not the text each on their own; each row of ``docs`` is a document.
    """
    spark = docs.sparkSession
    given = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = given.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = max(1, math.ceil(size.n / PASS_QUERIES), math.ceil((size.bytes or 0) / PASS_BYTES))
    none = F.lit(0).cast("long")
    found = given.where(F.lit(False)).select("item_id", F.lit(0).alias("rank"), none.alias("doc_id"), none.alias("score"))
    for i in range(passes):
        part = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow().combine_chunks()
        texts = pa.concat_arrays([pa.array([], pa.string()), *part["text"].cast(pa.string()).chunks])
        held = _Queries(part["item_id"], texts)
        if not len(held.vocabulary):
            continue
        vectors = _store_vectors(docs, held, work_dir(spark, "search-vectors"))
        totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.sum("n_terms").alias("terms")).first()
        if not totals.n:
            continue
        scoring = _Scoring(held, _frequencies(vectors, len(held.vocabulary)), totals.n, totals.terms, k)
        if totals.n > 4 * SAMPLED_DOCUMENTS:
            share = F.pmod(F.xxhash64("doc_id"), F.lit(totals.n // SAMPLED_DOCUMENTS)) == 0
            place = np.argsort(scoring.order)
            for row in _search(vectors.where(share), scoring).where(F.col("rank") == k).collect():
                scoring.floor[place[row.query]] = row.score
        names = spark.createDataFrame(pa.table({"query": np.arange(len(part)), "item_id": part["item_id"]}))
        found = found.unionByName(_search(vectors, scoring).join(F.broadcast(names), "query").drop("query"))
    return found


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents")) \
        .select("item_id", "rank", "doc_id", "score")
