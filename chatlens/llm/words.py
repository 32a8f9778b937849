"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python loop per word.

Hashes are polynomial over random byte values and mixed afterwards, so equal
words (and equal word sequences) always hash alike and different ones collide
with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Rows are handled in slices of about this many bytes of text, which bounds the arrays.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed * 0x51_7C_C1 & _MASK))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _byte_values(fold: bool, seed: int) -> np.ndarray:
    values = random_values(256, seed)
    if fold:
        values[65:91] = values[97:123]
    return values


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches by the size of their texts; one longer text makes a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a text column: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, column: pa.Array, separators: bytes = BLANKS, fold: bool = False):
        """``separators`` are the bytes between words; ``fold`` makes hashes ignore the case of A-Z."""
        self.bytes, self.offsets = text_buffer(column)
        self.fold = fold
        apart = np.zeros(256, bool)
        apart[list(separators)] = True
        n = len(self.bytes)
        inside = ~apart[self.bytes]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self), np.uint64)
        values = _byte_values(self.fold, seed)
        longest = int((self.end - self.start).max(initial=0))
        up, down = powers(min(len(self.bytes), _BLOCK + longest))
        lo = 0
        while lo < len(out):
            at = self.start[lo]
            hi = max(lo + 1, int(np.searchsorted(self.end, at + _BLOCK, "right")))
            block = self.bytes[at:self.end[hi - 1]]
            total = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(values[block] * up[:len(block)], out=total[1:])
            start = self.start[lo:hi] - at
            out[lo:hi] = (total[self.end[lo:hi] - at] - total[start]) * down[start]
            lo = hi
        return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; entry ``i`` covers values ``i`` to ``i + length - 1``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if length <= 12:
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total += hashes[k:k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        return mix(total)
    up, down = powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[1:len(hashes) + 1], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:n])
