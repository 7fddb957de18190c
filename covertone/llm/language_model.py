"""Scoring texts with a hashed maximum-entropy model, factored by word classes.

The probability of a word is that of its class, given the words before it, times
that of the word within its class. The first factor is a softmax over weights of
hashed features: the previous word, the one before it (a skip feature), both
together, and a constant. The second comes from counts over all training texts.
Classes gather words by their last letters, which tell languages and word forms
apart. Words are runs of anything but white space, with ASCII letters
lower-cased; each text ends in an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import SPACED, Words, blocks, mixed
from covertone.session import cut_lineage
from covertone.sources.tables import read_table

CLASSES = 32
FEATURES = 1 << 13
# Rounds of distributed training; each takes another part of the texts.
ROUNDS = 2
STEP_TOKENS = 8_192
RATE = 0.2
# Added to a feature's squared gradients, so that one sight of a rare feature moves it little.
DAMPING = 1.0
# At most this many of the most frequent words are held by every task; the counts
# of all others are joined.
FREQUENT = 500_000

END = np.uint64(0x656E64)


@dataclass
class Tokens:
    """Tokens of a block of texts: hash, class and hashed features; text ``i`` begins at ``first[i]``."""

    hashes: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: bool = True) -> Tokens:
        words = Words(texts, SPACED, lower=True)
        first = words.first + np.arange(len(words.first))
        place = np.arange(len(words)) + words.row_of_word()
        hashes = np.full(first[-1], END)
        hashes[place] = words.hashes
        classes = np.zeros(len(hashes), np.int64)
        last = words.data[words.ends - 1].astype(np.uint64)
        for back in (2, 3):
            at = words.ends - back
            letter = np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0)
            last = last * np.uint64(256) + letter.astype(np.uint64)
        classes[place] = 1 + (mixed(last) % np.uint64(CLASSES - 1)).astype(np.int64)
        if not features:
            return cls(hashes, classes, np.zeros((0, 0), np.int64), first)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        since = np.arange(len(hashes)) - first[rows]
        before = [np.where(since >= n, np.roll(hashes, n), np.uint64(n)) for n in (1, 2)]
        kinds = [before[0], before[1] + np.uint64(7), before[0] * np.uint64(31) + before[1]]
        hashed = [1 + (mixed(k) % np.uint64(FEATURES - 1)).astype(np.int64) for k in kinds]
        return cls(hashes, classes, np.stack([np.zeros_like(rows), *hashed], axis=1), first)


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over classes for each row of active features."""
    sums = reduce(np.add, (weights[f] for f in features.T))
    sums = np.exp(sums - sums.max(axis=1, keepdims=True))
    return sums / sums.sum(axis=1, keepdims=True)


def _learn(weights: np.ndarray, squares: np.ndarray, tokens: Tokens) -> None:
    """Gradient steps over a block, each scaled by how much a feature's weights have moved."""
    for start in range(0, len(tokens.hashes), STEP_TOKENS):
        features, classes = tokens.features[start:start + STEP_TOKENS], tokens.classes[start:start + STEP_TOKENS]
        miss = -class_probabilities(weights, features)
        miss[np.arange(len(classes)), classes] += 1
        for column in features.T:
            order = np.argsort(column, kind="stable")
            active, at = np.unique(column[order], return_index=True)
            gradient = np.add.reduceat(miss[order], at)
            squares[active] += np.square(gradient).mean(axis=1, keepdims=True)
            weights[active] += RATE * gradient / np.sqrt(squares[active] + DAMPING)


def fit_class_weights(docs: DataFrame, class_tokens: np.ndarray) -> np.ndarray:
    """Train on all texts: tasks update copies of the weights, which are then averaged by tokens seen.

    Training starts from how often each class occurs (``class_tokens``), which is
    what the model falls back to where the words before tell nothing.
    """
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    weights[0] = np.log((class_tokens + 1) / (class_tokens + 1).sum())
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, seen = shared.value.copy(), np.zeros((FEATURES, 1), np.float32), 0
            for batch in batches:
                for part in blocks(batch):
                    tokens = Tokens.of(part["text"])
                    _learn(own, squares, tokens)
                    seen += len(tokens.hashes)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()]), pa.array([seen])], ["weights", "seen"])

        part = docs.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        moved = part.mapInArrow(train, "weights binary, seen long").rdd.map(
            lambda r: (np.frombuffer(r.weights, np.float32).astype(float) * r.seen, r.seen))
        total, seen = moved.treeAggregate(
            (0.0, 0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=3)
        if seen:
            weights = (total / seen).reshape(weights.shape).astype(np.float32)
    return weights


def word_counts(docs: DataFrame) -> DataFrame:
    """``token`` (hash), ``class`` and ``n`` of every distinct token of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Tokens.of(part["text"], features=False) for part in blocks(batch)]
            if not found:
                continue
            hashes, first, n = np.unique(np.concatenate([t.hashes for t in found]), return_index=True,
                                         return_counts=True)
            classes = np.concatenate([t.classes for t in found])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(n)],
                ["token", "class", "n"])

    counted = docs.select("text").mapInArrow(count, "token long, class int, n long")
    return counted.groupBy("token").agg(F.max("class").alias("class"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """A count that at most ``FREQUENT`` words reach, and those words, sorted, with their counts."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).agg(F.count("*").alias("words")).collect()
    least, held = 62, 0
    for row in sorted(sizes, reverse=True):
        held += row.words
        if held > FREQUENT:
            break
        least = row["size"]
    table = counts.filter(F.col("n") >= 2**least).select("token", "n").toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return 2**least, tokens[order], table["n"].to_numpy()[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds and score the whole text of every row.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, add-one smoothed) and
    ``score`` (by the model). Columns of these names are replaced and ``text`` is
    dropped. Null texts count as empty: they have the end token alone. Repeated
    rows are scored, and learnt from, each. Without training rows all words are unknown.
    """
    known = docs.filter(training)
    counts = cut_lineage(word_counts(known))
    per_class = np.zeros((2, CLASSES))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        per_class[:, row["class"]] = row.n, row.words
    total, distinct = int(per_class[0].sum()), int(per_class[1].sum())
    least, frequent, often = _frequent(counts)
    shared = docs.sparkSession.sparkContext.broadcast((fit_class_weights(known, per_class[0]), frequent, often, per_class))

    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rest = [c for c in docs.columns if c != "text" and c not in new]
    given = docs.select(*[F.col(f"`{c}`") for c in rest], "text")
    schema = given.select(*[F.col(f"`{c}`") for c in rest]).withColumns(
        {"_tokens": F.lit(0).cast("long"), "_known": F.lit(0).cast("long"), "_logs": F.lit(0.0),
         "_classes": F.lit(0.0), "_rare": F.array().cast("array<long>")}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words, numbers, (n, v) = shared.value
        within = np.log10(n + v + 1)
        for batch in batches:
            for part in blocks(batch):
                tokens = Tokens.of(part["text"])
                begin = tokens.first[:-1]
                at = np.minimum(np.searchsorted(words, tokens.hashes), max(0, len(words) - 1))
                found = words[at] == tokens.hashes if len(words) else np.zeros(len(at), bool)
                logs = np.where(found, np.log10(numbers[at] + 1), 0) if len(words) else np.zeros(len(at))
                chance = np.concatenate([
                    class_probabilities(weights, f)[np.arange(len(f)), c] for f, c in
                    ((tokens.features[i:i + STEP_TOKENS], tokens.classes[i:i + STEP_TOKENS])
                     for i in range(0, len(at), STEP_TOKENS))])
                classes = np.log10(np.maximum(chance, 1e-30), dtype=float) - within[tokens.classes]
                rare = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(~found)])[tokens.first].astype(np.int32)),
                    pa.array(tokens.hashes[~found].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, rest), pa.array(np.diff(tokens.first)),
                     pa.array(np.add.reduceat(found.astype(np.int64), begin)),
                     pa.array(np.add.reduceat(logs, begin)), pa.array(np.add.reduceat(classes, begin)), rare],
                    schema.names)

    scored = cut_lineage(given.mapInArrow(score, schema)).withColumn("_row", F.monotonically_increasing_id())
    # Tokens that no training text has add nothing, so an inner join is enough.
    rare = scored.select("_row", F.explode("_rare").alias("token")).join(
        counts.filter(F.col("n") < least).select("token", "n"), "token")
    sums = rare.groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_more_logs"))
    logs = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0))
    return scored.drop("_rare").join(sums, "_row", "left").select(
        *[F.col(f"`{c}`") for c in rest], F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (logs + F.col("_classes")).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model that has not seen the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
