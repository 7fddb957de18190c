"""From raw documents to training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and is stored before the next one begins. All but the last return the
columns of ``documents``. Null and empty texts have no language and go first;
an empty table passes through; columns beyond ``documents``' own stay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.decontaminate import find_contamination
from covertone.llm.languages import UNKNOWN, fit_language_model, identify_languages
from covertone.llm.near_duplicates import near_duplicates
from covertone.llm.packing import pack_documents
from covertone.llm.private_data import without_private_data
from covertone.llm.tokens import tokenizer_file
from covertone.session import work_dir
from covertone.sources.tables import read_table

# Texts whose likeliest language is less likely than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _others_apart(stage: Stage) -> Stage:
    """Let all further columns of the documents pass a stage in one struct, so that no name clashes with its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        own = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
        found = stage(spark, packed, data_dir)
        return found.select(*[F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in docs.columns])

    return run


@_others_apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without letters or without a clear language.

    Languages are learnt from the labels in ``lang``. Where no row has one, no
    language can be told, and all documents with letters stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


@_others_apart
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and one of repeated rows."""
    classes = near_duplicates(docs)
    kept = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_kept"))
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return rows.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


@_others_apart
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("n_hit = 0").select(*docs.columns)


@_others_apart
def remove_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and remove words that disclose it."""
    return without_private_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences, one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("benchmarks", drop_benchmark_texts),
    ("private_data", remove_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one stored."""
    docs, out_dir = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
