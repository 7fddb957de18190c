"""Token ids of a corpus as compressed blocks with an index, for reading single documents.

Each document is its own zstandard frame. As most documents are short, the
frames share a dictionary trained on serialised ids; blocks name it by hash.
A block row holds the frames of neighbouring documents end to end, and where
each begins. Blocks are stored through Spark's Parquet writer, so a table is
complete or absent in any store, whatever executors are lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.tokens import ENCODED_BYTES, TextEncoder, encode_texts, tokenizer_file
from covertone.llm.words import blocks as text_blocks
from covertone.session import work_dir
from covertone.sources.tables import read_table

# The shared dictionary: its size, how many documents it is trained on (about),
# and how many bytes of each. It only affects how small the files get.
DICTIONARY_BYTES = 64_000
SAMPLED_DOCUMENTS = 2_000
SAMPLED_BYTES = 32_000

BLOCK_BYTES = 1_000_000

BLOCK_SCHEMA = """shard int, first_id long, last_id long, start long, total long, width int,
    dictionary string, doc_ids array<long>, counts array<long>, frame_at array<long>, frames binary"""


def train_dictionary(docs: DataFrame, encoder: TextEncoder, width: int) -> bytes:
    """A zstandard dictionary from a bounded sample of documents; empty if there are too few."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    ids = encode_texts(sample.select("text"), encoder)
    rows = ids.select(F.substring("tokens", 1, SAMPLED_BYTES // width * 4).alias("tokens")).toLocalIterator()
    samples = [np.frombuffer(r.tokens, "<u4").astype(f"<u{width}").tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int,
                      width: int = 2, partitions: int | None = None) -> None:
    """Tokenise whole documents and write their ids in ascending order of ``doc_id``.

    ``width`` is the number of bytes that hold any id. Null texts count as empty;
    rows with a null ``doc_id`` come first and repeated ids stay side by side.
    ``out_dir`` gets two tables: ``blocks`` and the one-row ``dictionary``.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    trained = train_dictionary(docs, encoder, width)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "name string, data binary").write.parquet(f"{out_dir}/dictionary")
    shared = spark.sparkContext.broadcast(trained)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        shard, before = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            at = np.cumsum([0, *map(len, frames)])
            known = [i for i in ids if i is not None]
            row = [shard, min(known, default=None), max(known, default=None), before, sum(counts), width, name,
                   ids, counts, at.tolist(), b"".join(frames)]
            kinds = [pa.int32(), *[pa.int64()] * 4, pa.int32(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = [f.split()[0] for f in BLOCK_SCHEMA.split(",")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in (part for b in batches for part in text_blocks(b, "text", ENCODED_BYTES)):
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), encoder(batch["text"])):
                found = np.frombuffer(tokens.as_buffer(), "<u4")
                ids.append(doc_id)
                counts.append(len(found))
                frames.append(pack.compress(found.astype(f"<u{width}").tobytes()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{out_dir}/blocks")


def read_token_files(spark: SparkSession, out_dir: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents from token files: ``doc_id``, ``start`` (ids before it in the corpus) and ``tokens``.

    ``tokens`` are unsigned 32-bit little-endian ids. With ``doc_ids``, only blocks
    that may hold them are read, and only their frames are decompressed.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{out_dir}/blocks")
    # One row per shard, and a shard is what one task wrote.
    totals = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("total").alias("n")).collect()}
    before, total = {}, 0
    for shard in sorted(totals):
        before[shard], total = total, total + totals[shard]
    dictionary = spark.sparkContext.broadcast(
        {r.name: r.data for r in spark.read.parquet(f"{out_dir}/dictionary").collect()})
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        near = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in sorted(wanted)]
        blocks = blocks.filter(F.array_max(F.array(*near)) if near else F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
                   for name, data in dictionary.value.items()}
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in batch.schema.names if c != "frames"}
                frames = memoryview(batch["frames"][i].as_buffer())
                starts = before[row["shard"]] + row["start"] + np.cumsum([0, *row["counts"][:-1]])
                for part in range(0, len(starts), 1_000):
                    these = [k for k in range(part, min(part + 1_000, len(starts)))
                             if wanted is None or row["doc_ids"][k] in wanted]
                    read = readers[row["dictionary"]].decompress
                    tokens = [np.frombuffer(read(frames[row["frame_at"][k]:row["frame_at"][k + 1]]),
                                            f"<u{row['width']}").astype("<u4").tobytes() for k in these]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][k] for k in these], pa.int64()),
                         pa.array(starts[these] if these else [], pa.int64()), pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "tokens"])

    return blocks.mapInArrow(run, "doc_id long, start long, tokens binary")


def stored_token_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    out_dir = out_dir or work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), out_dir, tokenizer_file("word_bpe_49k.json"), 2)
    return read_token_files(spark, out_dir).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
