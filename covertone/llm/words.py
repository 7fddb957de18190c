"""Words and word windows of whole Arrow text columns, found with numpy.

Words are runs of bytes of one class. All separators used here are ASCII, so
working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of texts handled at a time, so that the arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Everything but white space: words as they stand in the text.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# ASCII letters and digits and everything beyond ASCII: words without punctuation.
PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20_021).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row starts in them (one more at the end)."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return found, at - at[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, one row at least."""
    _, at = text_bytes(batch[column])
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


class Words:
    """The words of a text column: ``starts`` and ``ends`` in ``data``, row by row.

    Row ``i`` has the words ``first[i]`` to ``first[i + 1]``. ``hashes`` are 64-bit.
    """

    def __init__(self, column: pa.Array, kind: np.ndarray, lower: bool = False):
        data, self.rows = text_bytes(column)
        self.data = _LOWER[data] if lower else data
        inside = kind[self.data]
        begin, stop = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        stop[:-1] &= ~inside[1:]
        edges = self.rows[self.rows < len(data)]
        begin[edges] = inside[edges]
        edges = self.rows[self.rows > 0] - 1
        stop[edges] = inside[edges]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        self.first = np.searchsorted(self.starts, self.rows)
        self.counts = np.diff(self.first)
        self._inside = inside

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if not len(self):
            return np.zeros(0, np.uint64)
        sizes = np.diff(self.starts, append=len(self.data))
        place = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, sizes)
        steps = np.full(int(sizes.max()), _STEP)
        steps[0] = 1
        values = _BYTE_VALUES[self.data[self.starts[0]:]] * np.multiply.accumulate(steps)[place]
        values[~self._inside[self.starts[0]:]] = 0
        return mixed(np.add.reduceat(values, self.starts - self.starts[0]))

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def whole(self, size: int) -> np.ndarray:
        """For each word, whether a window of ``size`` words that starts there ends in its row."""
        return np.arange(len(self)) + size <= np.repeat(self.first[1:], self.counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def text_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text of a column."""
    data, rows = text_bytes(column)
    sizes = np.diff(rows)
    steps = np.full(int(sizes.max(initial=0)) + 1, _STEP)
    steps[0] = 1
    values = _BYTE_VALUES[data] * np.multiply.accumulate(steps)[np.arange(len(data)) - np.repeat(rows[:-1], sizes)]
    sums = np.add.reduceat(np.append(values, np.uint64(0)), rows[:-1]) if len(sizes) else np.zeros(0, np.uint64)
    return mixed(np.where(sizes > 0, sums, np.uint64(0)) + sizes.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; short of the end, of what there is.

    Windows double in length, so the work grows with the logarithm of ``size``.
    """
    result, done = np.zeros_like(hashes), 0
    power, reach, step = hashes.copy(), 1, int(_MIX)
    while size:
        if size & 1:
            moved = np.zeros_like(result)
            moved[:max(0, len(hashes) - reach)] = result[reach:]
            result, done = power + moved * np.uint64(step), done + reach
        size >>= 1
        if size:
            moved = np.zeros_like(power)
            moved[:max(0, len(hashes) - reach)] = power[reach:]
            power, reach, step = power + moved * np.uint64(step), 2 * reach, step * step % 2**64
    return mixed(result)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.zeros(total + size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:total] > 0
