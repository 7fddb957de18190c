"""SentencePiece ids of whole texts, and texts of such ids, by a byte-pair model with byte fallback.

Such a model merges the best-scored pair of neighbouring symbols, the leftmost
of equal ones, until no neighbours make up a piece. No piece spans a space and
what stands before it, so each distinct word of a block of texts is encoded once,
all of them at a time in flat numpy arrays: a round finds the best pair of every
word, merges it and closes the gaps, and words without a pair left drop out.

Null texts count as empty. A word too long for rounds (over 512 characters
between which pieces may join) is merged on its own with a heap, so that the work
on very long texts without spaces doesn't grow with the square of their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.tokens import tokenizer_file
from covertone.llm.words import blocks, text_bytes
from covertone.sources.tables import read_table

SPACE = "▁"
NONE = np.iinfo(np.int32).max
LONG = 512
ENCODED_BYTES = 4 << 20

_MODELS: dict[int, PieceModel] = {}


class PieceModel:
    """A model file's pieces as tables for merging. Symbols are piece ids; unknown characters come after them."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        found = sentencepiece_model_pb2.ModelProto()
        found.ParseFromString(model)
        rules, kinds = found.normalizer_spec, found.SentencePiece
        if (found.trainer_spec.model_type != found.trainer_spec.BPE or not found.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in found.pieces)):
            raise ValueError("only byte-pair models with byte fallback and without text normalisation are supported")
        self.model = model
        self.begin, self.end = found.trainer_spec.bos_id, found.trainer_spec.eos_id
        self.size = len(found.pieces)
        scores = {p.piece: (i, p.score) for i, p in enumerate(found.pieces) if p.type == kinds.NORMAL}
        if missing := {c for p in scores for c in p} - scores.keys():
            raise ValueError(f"characters that are no pieces themselves: {sorted(missing)[:5]}")
        self.byte_ids = np.array([i for i, p in enumerate(found.pieces) if p.type == kinds.BYTE], np.int32)

        singles = sorted((ord(p), i) for p, (i, _) in scores.items() if len(p) == 1)
        self.chars, self.char_ids = np.array(singles, np.int64).T
        ranks = {s: r for r, s in enumerate(sorted({s for _, s in scores.values()}, reverse=True))}
        pairs, touching, best_use = [], set(), {}
        for piece, (i, score) in scores.items():
            touching.update(zip(piece, piece[1:]))
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if left in scores and right in scores:
                    pairs.append((scores[left][0] * self.size + scores[right][0], ranks[score], i))
                    for part in (left, right):
                        best_use[part] = max(best_use.get(part, score), score)
        self.pairs, self.ranks, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        self.touching = np.array(sorted(scores[a][0] * self.size + scores[b][0] for a, b in touching), np.int64)
        # If a merge can open up a better one, further places in the word have to wait for it.
        shared = [ranks[s] for _, s in scores.values()]
        self.alone = np.bincount(shared, minlength=len(ranks)) > 1
        for piece, used in best_use.items():
            self.alone[ranks[scores[piece][1]]] |= used >= scores[piece][1]

    @cached_property
    def decoder(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.model)

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; rank ``NONE`` if they make up no piece."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = (self.pairs[at] == keys) & (left < self.size) & (right < self.size)
        return np.where(known, self.ranks[at], NONE).astype(np.int32), self.merged[at].astype(np.int32)

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges in one long run of symbols; returns which places are left, and their symbols."""
        symbols, count = symbols.tolist(), len(symbols)
        after, before, alive = list(range(1, count + 1)), list(range(-1, count - 1)), [True] * count
        table = {k: (r, m) for k, r, m in zip(self.pairs.tolist(), self.ranks.tolist(), self.merged.tolist())}
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < count and max(symbols[left], symbols[right]) < self.size:
                key = symbols[left] * self.size + symbols[right]
                if key in table:
                    heapq.heappush(heap, (table[key][0], left, right, key))

        for i in range(count - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, key = heapq.heappop(heap)
            if alive[left] and after[left] == right and symbols[left] * self.size + symbols[right] == key:
                symbols[left], alive[right], after[left] = table[key][1], False, after[right]
                if after[left] < count:
                    before[after[left]] = left
                offer(before[left], left)
                offer(left, after[left])
        left = np.flatnonzero(alive)
        return left, np.array(symbols, np.int64)[left]

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge the symbols of many words, whose ends ``last`` marks; -1 where a symbol became part of one before it."""
        result = np.full(len(symbols), -1, np.int64)
        keys = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.touching, keys), len(self.touching) - 1)
        last = last.copy()
        last[:-1] |= (self.touching[at] != keys) | (symbols[:-1] >= self.size) | (symbols[1:] >= self.size)
        ends = np.flatnonzero(last) + 1
        starts = np.concatenate([[0], ends[:-1]])
        place = np.arange(len(symbols))
        for word in np.flatnonzero(ends - starts > LONG):
            left, found = self._merge_long(symbols[starts[word]:ends[word]])
            result[starts[word] + left] = found
        keep = np.repeat(ends - starts <= LONG, ends - starts)
        symbols, last, place = symbols[keep], last[keep], place[keep]
        ranks, merged = self._found(symbols, np.append(symbols[1:], 0))
        ranks[last] = NONE
        while len(symbols):
            ends = np.flatnonzero(last) + 1
            sizes = np.diff(ends, prepend=0)
            best = np.minimum.reduceat(ranks, ends - sizes)
            done = best == NONE
            if done.any():
                out = np.repeat(done, sizes)
                result[place[out]] = symbols[out]
                symbols, last, place, ranks, merged = (a[~out] for a in (symbols, last, place, ranks, merged))
                sizes, best = sizes[~done], best[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.repeat(np.arange(len(sizes)), sizes)[hits]
            first = np.diff(word, prepend=-1) > 0
            # Of hits that overlap, every second one goes; of those that must wait, all but the word's first.
            begins = np.diff(hits, prepend=-2) > 1
            run = np.arange(len(hits)) - np.maximum.accumulate(np.where(begins, np.arange(len(hits)), 0))
            hits = hits[np.where(self.alone[best[word]], first, run % 2 == 0)]
            symbols[hits] = merged[hits]
            last[hits] = last[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, last, place, ranks, merged = (a[keep] for a in (symbols, last, place, ranks, merged))
            hits = hits - np.arange(len(hits))
            changed = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
            ranks[changed], merged[changed] = self._found(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[changed[last[changed]]] = NONE
        return result

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after another, and how many each has."""
        data, rows = text_bytes(words.cast(pa.large_string()))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.add.reduceat((data & 0xC0) != 0x80, rows[:-1])
        points[points == 32] = ord(SPACE)
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == points, self.char_ids[at], self.size + points)
        last = np.zeros(len(points), bool)
        last[np.cumsum(sizes) - 1] = True
        found = self.merge(symbols, last)
        left = found >= 0
        ids, word = found[left], np.repeat(np.arange(len(sizes)), sizes)[left]
        # Characters without a piece become the bytes they are stored as.
        unknown = np.flatnonzero(ids >= self.size)
        texts = [chr(i - self.size).encode() for i in ids[unknown].tolist()]
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(t) for t in texts]
        ids, word, is_byte = np.repeat(ids, times), np.repeat(word, times), np.repeat(ids >= self.size, times)
        ids[is_byte] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        return ids.astype("<u4"), np.bincount(word, minlength=len(sizes))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text between the begin and the end id, as unsigned 32-bit little-endian numbers."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), SPACE, " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        data, rows = text_bytes(pc.if_else(
            pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing)))
        counts = np.zeros(len(texts), np.int64)
        ids = np.zeros(0, "<u4")
        if len(data):
            spaces = data == 32
            begins = spaces.copy()
            begins[1:] &= ~spaces[:-1]
            begins[rows[:-1][np.diff(rows) > 0]] = True
            starts = np.flatnonzero(begins)
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            known, sizes = self._word_ids(words.dictionary)
            which = words.indices.to_numpy()
            lengths, from_ = sizes[which], (np.cumsum(sizes) - sizes)[which]
            stops = np.cumsum(lengths)
            ids = known[np.arange(stops[-1]) + np.repeat(from_ - stops + lengths, lengths)]
            counts = np.diff(np.append(0, stops)[np.searchsorted(starts, rows)])
        ends = np.cumsum(counts + 2)
        out = np.empty(int(ends[-1]) if len(ends) else 0, "<u4")
        inner = np.ones(len(out), bool)
        inner[ends - 1] = inner[ends - counts - 2] = False
        out[ends - 1], out[ends - counts - 2], out[inner] = self.end, self.begin, ids
        offsets = np.append(0, ends * 4)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The texts of ids."""
        lists = [np.frombuffer(t.as_buffer(), "<u4").tolist() if t.is_valid else [] for t in tokens]
        return pa.array([self.decoder.decode(ids) for ids in lists], pa.large_string())


class _Shared:
    """The model of a file, sent to the tasks; a worker sets its tables up once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def __call__(self) -> PieceModel:
        key = hash(self.model.value)
        if key not in _MODELS:
            _MODELS[key] = PieceModel(self.model.value)
        return _MODELS[key]


def encode_pieces(docs: DataFrame, model_path: str, column: str = "text", to: str = "tokens",
                  decoded: str | None = None) -> DataFrame:
    """Replace a text column by ``to``, its ids with begin and end id (binary, unsigned 32-bit little-endian).

    With ``decoded``, a column of that name gets what the ids are decoded to. All other columns stay.
    """
    added = [to] + ([decoded] if decoded else [])
    rest = [c for c in docs.columns if c not in (column, *added)]
    given = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{column}`").cast("string").alias(to))
    schema = given.withColumn(to, F.col(to).cast("binary"))
    if decoded:
        schema = schema.withColumn(decoded, F.lit("").cast("string"))
    shared = _Shared(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            for part in blocks(batch, to, ENCODED_BYTES):
                tokens = model.encode(part[to])
                found = [tokens.cast(pa.binary())] + ([model.decode(tokens).cast(pa.string())] if decoded else [])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], [*rest, *added])

    return given.mapInArrow(run, schema.schema)


def decode_pieces(tokenised: DataFrame, model_path: str, column: str = "tokens", to: str = "text") -> DataFrame:
    """Replace a column of ids by ``to``, the text they stand for; null counts as no ids."""
    rest = [c for c in tokenised.columns if c not in (column, to)]
    given = tokenised.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{column}`").alias(to))
    shared = _Shared(tokenised.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], shared().decode(batch[to]).cast(pa.string())], [*rest, to])

    return given.mapInArrow(run, given.withColumn(to, F.lit("").cast("string")).schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    return coded.select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
