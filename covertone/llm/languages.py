"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import blocks, mixed
from covertone.sources.tables import read_table

BUCKETS = 1 << 15
GRAM_SIZES = (1, 2, 3)
# The model is fitted on about this many labelled documents of each language at most.
TRAINING_DOCUMENTS = 10_000

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def hashed_grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each size, where each text's begin, and its number of letters.

    Texts are lower-cased, and each run of other characters than letters is one space.
    """
    lowered = [" " + (t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    at = np.cumsum([0, *map(len, lowered)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[at[:-1]] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    counted = np.concatenate([[0], np.cumsum(keep)])[at]
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[at])
    grams, rolled = [], np.zeros(len(codes), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        moved = np.zeros_like(codes)
        moved[size - 1:] = codes[:len(codes) - size + 1]
        rolled = rolled * np.uint64(1_000_003) + moved + np.uint64(size)
        if size in GRAM_SIZES:
            grams.append((mixed(rolled) % np.uint64(BUCKETS)).astype(np.int32))
    return grams, counted, letters


@dataclass
class LanguageModel:
    """Log probabilities: of each language, and of each bucket in it (languages by buckets)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        grams, at, letters = hashed_grams(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sums = np.stack([p + sum(np.add.reduceat(row[g], at[:-1]) for g in grams)
                         for p, row in zip(self.prior, self.weights)], axis=1)
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def fit_language_model(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows with a null in either, or no letter, teach nothing.

    Of a language with more than ``per_language`` documents, a share is used
    that holds about as many, chosen by a hash of the text.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / totals[k]))])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    number = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for part in blocks(batch):
                grams, at, letters = hashed_grams(part["text"])
                rows = np.repeat([number[k] for k in part["lang"].to_pylist()], np.diff(at))
                for found in grams:
                    counts += np.bincount(rows * BUCKETS + found, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], ["language", "bucket", "n"])

    # As many rows as the model has weights.
    sums = sample.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.ones((len(languages), BUCKETS))
    counts[sums.language.to_numpy(np.int64), sums.bucket.to_numpy(np.int64)] += sums.n.to_numpy(np.int64)
    total = np.array([totals[k] for k in languages], float)
    return LanguageModel(languages, np.log(total / total.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from each whole ``text`` alone.

    Null texts and texts without a letter get ``und`` and 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    given = docs.select(*[F.col(f"`{c}`") for c in keep])
    schema = given.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found, score = shared.value.predict(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.string()), pa.array(score)], schema.names)

    return given.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
