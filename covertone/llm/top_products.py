"""Exact top-k search by inner product, block by block.

Vectors lie in blocks of neighbouring rows. Per dimension, a block knows its
largest and smallest component; weighted by the query and summed, they bound
the score of any vector in the block. Each query visits blocks in the order of
their bounds and stops where a bound falls below its k-th best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from covertone.sources.tables import read_table

# Vectors in a block, and components of the queries that each task holds at a time.
BLOCK = 256
PASS_COMPONENTS = 4_000_000


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, and what exceeds ``width`` is left out."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.array(vectors.value_lengths(), np.int64)
    wide = int(sizes.max(initial=0)) if width is None else width
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix, inside = np.zeros((len(vectors), wide), np.int64), column < wide
    matrix[np.repeat(np.arange(len(vectors)), sizes)[inside], column[inside]] = values[inside]
    return matrix


class _Search:
    """The best ``k`` vectors so far of each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries = ids, queries
        self.largest = int(np.abs(queries).max(initial=0))
        self.found = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.filled = np.zeros((len(ids), k), bool)

    def product(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        # Sums below 2^53 are exact as doubles, which multiply much faster.
        if self.largest * int(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1]) < 2**53:
            return (rows.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return rows @ vectors.T

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search some blocks, for each query the most promising one first."""
        edges = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
        bounds = self.product(np.maximum(self.queries, 0), high) + self.product(np.minimum(self.queries, 0), low)
        order = np.argsort(-bounds, axis=1, kind="stable")
        for rank in range(len(edges)):
            block = order[:, rank]
            live = np.flatnonzero(~self.filled[:, -1] | (bounds[np.arange(len(block)), block] >= self.scores[:, -1]))
            if not len(live):
                break
            for one in np.unique(block[live]):
                part = slice(edges[one], edges[one] + BLOCK)
                self._merge(live[block[live] == one], ids[part], vectors[part])

    def _merge(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.product(self.queries[rows], vectors)
        other = ids[None, :] != self.ids[rows][:, None]
        better = (other & (~self.filled[rows, -1:] | (scores >= self.scores[rows, -1:]))).any(axis=1)
        rows, scores, other = rows[better], scores[better], other[better]
        if not len(rows):
            return
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], np.tile(ids, (len(rows), 1))], axis=1)
        filled = np.concatenate([self.filled[rows], other], axis=1)
        # ~x falls as x rises, without overflow.
        order = np.lexsort((found, ~scores, ~filled), axis=1)
        ranked = [np.take_along_axis(values, order, axis=1) for values in (found, scores, filled)]
        again = np.logical_and.reduce([values[:, 1:] == values[:, :-1] for values in ranked]) & ranked[2][:, 1:]
        if again.any():
            # Repeated vectors take one place.
            np.put_along_axis(filled, order[:, 1:], ranked[2][:, 1:] & ~again, axis=1)
            order = np.lexsort((found, ~scores, ~filled), axis=1)
        best = order[:, :self.scores.shape[1]]
        for to, values in ((self.scores, scores), (self.found, found), (self.filled, filled)):
            to[rows] = np.take_along_axis(values, best, axis=1)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, itself left out.

    Both sides hold ``vec_id`` and ``vector`` (array of longs, without nulls). Of
    vectors of different lengths, the shorter one counts as ending in zeros.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    rank by smaller id. All vectors are searched for all queries. Repeated rows
    count once on either side; queries that share an id but not the vector are
    ranked each on its own. Rows with a null ``vec_id`` are left out, as no result
    could name them. Queries are
    held by the tasks in slices of bounded size, each with a pass over the vectors.
    """
    queries = queries.filter("vec_id is not null").select("vec_id", "vector").distinct()
    vectors = vectors.filter("vec_id is not null")
    size = queries.agg(F.sum(F.size("vector")).alias("n")).first().n or 0
    passes = max(1, math.ceil(size / PASS_COMPONENTS))
    found = None
    for i in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        one = _search(part.combine_chunks(), vectors, k).withColumn("slice", F.lit(i))
        found = one if found is None else found.unionByName(one)
    best = Window.partitionBy("slice", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    lists = pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *queries["vector"].cast(pa.list_(pa.int64())).chunks])
    shared = vectors.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), _matrix(lists)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        search = _Search(ids, matrix, k)
        for batch in batches:
            if len(batch) and len(ids):
                search.visit(batch["vec_id"].to_numpy(), _matrix(batch["vector"], matrix.shape[1]))
        rows, places = np.nonzero(search.filled)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(ids[rows]), pa.array(search.found[rows, places]), pa.array(search.scores[rows, places])],
            ["query", "query_id", "vec_id", "score"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "query long, query_id long, vec_id long, score long")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, the ten others most similar to it."""
    rows = read_table(spark, data_dir, "embeddings").filter(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    vectors = rows.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    return top_products(vectors.filter("vec_id % 100 = 0"), vectors)
