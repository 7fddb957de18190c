"""Packing tokenised examples into training sequences by vector bin packing.

A sequence has room for a number of tokens, of segments and of loss-bearing
tokens. Sequences are filled one at a time: of the examples that still fit in
all three respects, the one whose demand has the largest dot product with the
room left goes in next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertone.llm.tokens import ENCODED_BYTES, TextEncoder, tokenizer_file
from covertone.llm.words import blocks
from covertone.sources.tables import read_table

# Examples that a task holds to choose from: as many, or as many tokens, at most.
POOL_EXAMPLES = 2_048
POOL_TOKENS = 2_000_000


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 2_048
    segments: int = 256
    loss_tokens: int = 2_048


class _Piece:
    """A part of an example: its row's kept values, where it starts, its ids and loss counts."""

    __slots__ = ("ids", "loss", "of", "row", "start")

    def __init__(self, row: tuple, of: int, start: int, ids: np.ndarray, loss: np.ndarray | None):
        self.row, self.of, self.start, self.ids, self.loss = row, of, start, ids, loss

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) if self.loss is None else int(self.loss.sum())

    def fitting(self, room: np.ndarray) -> int:
        """How many of its first tokens fit in ``room``."""
        if room[1] < 1:
            return 0
        if self.loss is None:
            return int(min(len(self.ids), room[0], room[2]))
        return int(min(room[0], np.searchsorted(np.cumsum(self.loss), room[2], "right")))

    def cut(self, at: int) -> tuple[_Piece, _Piece]:
        head, tail = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return (_Piece(self.row, self.of, self.start, self.ids[:at], head),
                _Piece(self.row, self.of, self.start + at, self.ids[at:], tail))


class _Packer:
    def __init__(self, limits: Limits, cut: bool):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.may_cut = cut
        self.pieces: list[_Piece] = []
        self.demands = np.zeros((POOL_EXAMPLES * 2, 3))
        self.tokens = 0

    def add(self, piece: _Piece) -> None:
        if len(self.pieces) == len(self.demands):
            self.demands = np.concatenate([self.demands, np.zeros_like(self.demands)])
        self.demands[len(self.pieces)] = piece.demand()
        self.pieces.append(piece)
        self.tokens += len(piece.ids)

    def take(self, at: int) -> _Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if piece is not last:
            self.pieces[at] = last
            self.demands[at] = self.demands[len(self.pieces)]
        self.tokens -= len(piece.ids)
        return piece

    def offer(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Put an example in the pool; what exceeds a whole sequence is cut off first."""
        while (fits := piece.fitting(self.limits)) < len(piece.ids):
            head, piece = piece.cut(max(1, fits))
            if len(head.ids) == self.limits[0]:
                yield [head]
            else:
                self.add(head)
        self.add(piece)
        while len(self.pieces) >= POOL_EXAMPLES or self.tokens >= POOL_TOKENS:
            yield self.sequence()

    def sequence(self) -> list[_Piece]:
        """Fill one sequence from the pool."""
        room, placed = self.limits.copy(), []
        while self.pieces and room[0] > 0 and room[1] > 0:
            demands = self.demands[:len(self.pieces)]
            fits = (demands <= room).all(axis=1)
            if fits.any():
                gain = np.where(fits, (demands / self.limits) @ (room / self.limits), -1)
                piece = self.take(int(gain.argmax()))
            else:
                at = int(demands[:, 0].argmax())
                size = self.pieces[at].fitting(room) if self.may_cut else 0
                if not size:
                    break
                piece, rest = self.take(at).cut(size)
                self.add(rest)
            placed.append(piece)
            room -= piece.demand()
        return self._without_padding(placed) if self.may_cut and room[0] > 0 else placed

    def _without_padding(self, placed: list[_Piece]) -> list[_Piece]:
        """Shorten a sequence that can't be filled to a power of two; the rest waits in the pool."""
        length = sum(len(p.ids) for p in placed)
        over = length - (1 << (length.bit_length() - 1))
        while over:
            piece = placed.pop()
            if len(piece.ids) > over:
                piece, rest = piece.cut(len(piece.ids) - over)
                placed.append(piece)
            else:
                rest = piece
            self.add(rest)
            over -= len(rest.ids)
        return placed


def pack(examples: DataFrame, keep: Sequence[str], limits: Limits = Limits(), cut: bool = True,
         tokens: str = "tokens", loss_mask: str | None = None, encoder: TextEncoder | None = None) -> DataFrame:
    """Pack examples into sequences; one row per piece of an example.

    ``tokens`` holds unsigned 32-bit little-endian ids, or texts if an ``encoder``
    is given that turns them into such; ``loss_mask`` names a
    binary column with one byte per token, 1 where the token bears loss (by
    default all do). Each id lies in exactly one piece. With ``cut``, examples
    are cut to fill sequences, and a sequence that can't be filled is cut to a
    power of two, a length that trainers run unpadded. Without it, only
    examples that exceed a whole sequence are cut. Examples with no ids
    (null or empty ``tokens``) have no piece; repeated rows are packed each.

    Columns: those of ``keep``, then ``start`` (ids of the example before the
    piece), ``tokens``, ``example_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Each task packs what it reads, without a shuffle, holding a
    bounded pool; sequence ids are unique and the same when a task runs again.
    """
    clash = {"start", "tokens", "example_tokens", "sequence_id", "offset"} & set(keep)
    if clash:
        raise ValueError(f"keep holds names of result columns: {sorted(clash)}")
    mask = F.col(f"`{loss_mask}`") if loss_mask else F.lit(None)
    given = examples.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{tokens}`").alias("tokens"),
                            mask.cast("binary").alias("_loss"))
    schema = T.StructType([*given.schema.fields[:-2], *T.StructType.fromDDL(
        "start long, tokens binary, example_tokens long, sequence_id long, offset long").fields])
    kinds = [None] * len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, made = _Packer(limits, cut), TaskContext.get().partitionId() << 33
        out: list[list] = []

        def write() -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [[] for _ in schema.names]
            types = [*kinds, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        def placed(sequences: Iterator[list[_Piece]]) -> None:
            nonlocal made
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append([*p.row, p.start, p.ids.tobytes(), p.of, made, offset])
                    offset += len(p.ids)
                made += 1

        for batch in (part for b in batches for part in (blocks(b, "tokens", ENCODED_BYTES) if encoder else [b])):
            kinds[:] = batch.schema.types[:-2]
            kept = list(zip(*[c.to_pylist() for c in batch.columns[:-2]])) or [()] * len(batch)
            given_ids = encoder(batch["tokens"]) if encoder else batch["tokens"]
            for row, ids, loss in zip(kept, given_ids, batch["_loss"]):
                # Copies, so that what waits in the pool doesn't keep whole batches in memory.
                found = np.frombuffer(ids.as_buffer() if ids.is_valid else b"", "<u4").copy()
                flags = np.frombuffer(loss.as_buffer(), np.uint8).copy() if loss.is_valid else None
                if len(found):
                    placed(packer.offer(_Piece(row, len(found), 0, found, flags)))
                if len(out) >= 4_096:
                    yield write()
        while packer.pieces:
            placed([packer.sequence()])
            if len(out) >= 4_096:
                yield write()
        if out:
            yield write()

    return given.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them; all tokens bear loss."""
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)
    return pack(docs, keep=["doc_id"], tokens="text", encoder=encoder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"),
        "sequence_id", "offset",
    )
