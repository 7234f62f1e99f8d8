"""Texts of an Arrow batch as flat byte arrays: words, hashes, bounded slices.

A hash of any byte range costs two look-ups, because prefix sums of a
polynomial (modulo 2**64, over randomly drawn byte values) are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes of ranges of one sequence; equal ranges hash alike wherever they lie."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(BASE, n), out=self._sums[1:])
        self._back = powers(_INVERSE, n + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The polynomial itself, its first element counted at power 0."""
        return (self._sums[end] - self._sums[start]) * self._back[start]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))


def byte_hasher(data: np.ndarray, fold_case: bool = False) -> RangeHasher:
    """Hasher of a byte array; ``fold_case`` takes A-Z as a-z."""
    table = _BYTE_VALUES
    if fold_case:
        table = table.copy()
        table[65:91] = table[97:123]
    return RangeHasher(table[data])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins (NULL: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_ranges(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more than texts).

    ``in_word`` says for each byte value whether it belongs to words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    # Whether a byte goes on with the word of the byte before it, in the same text.
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:] = inside[1:] & inside[:-1]
    goes_on[offsets] = False
    starts = np.flatnonzero(inside & ~goes_on)
    ends = np.flatnonzero(inside[:-1] & ~goes_on[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def slices(batches: Iterable[pa.RecordBatch], columns: tuple[str, ...] = ("text",), most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: at most ``most_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            taken = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, "right"))
            stop = max(start + 1, taken)
            yield batch.slice(start, stop - start)
            start = stop


#: Bytes of words made of letters, digits and everything beyond ASCII.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
