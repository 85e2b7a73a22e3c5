"""Words of many texts at once, as 64-bit hashes, from an Arrow string column.

The texts of a batch lie end to end in one byte buffer. Word borders and word
hashes come from a few passes over that buffer, so no Python object is made per
word. Letters A-Z count as a-z. Two equal words have equal hashes; two different
words share one with a chance of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(nonword: str) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(nonword.encode("latin-1"))] = False
    return table


#: Words end at a space or at one of the control characters tab to carriage return.
SPACED = _byte_table(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32
_BYTE_VALUES = mix((_FOLD.astype(np.uint64) + np.uint64(1)) * _BASE)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        return self.up[:n], self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive rows: row r has words bounds[r] to bounds[r + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of the words' first `size` bytes; shorter words count whole."""
        end = np.minimum(self.start + size, self.end)
        down = _POWERS.upto(len(self.data))[1]
        return mix((self.sums[end] - self.sums[self.start]) * down[self.start] + np.uint64(size))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs of about `size` bytes, whole rows each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def iter_words(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of every row of a string column, some rows at a time."""
    data, offsets = string_buffers(column)
    for row, stop in row_chunks(offsets):
        part = data[offsets[row] : offsets[stop]]
        own = offsets[row : stop + 1] - offsets[row]
        yield split_words(row, part, own, word_bytes)


def split_words(first_row: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of rows that lie end to end in `data`, cut at `offsets`."""
    n = len(data)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _POWERS.upto(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start]) if n else np.zeros(0, np.uint64)
    return Words(first_row, data, offsets, start, end, np.searchsorted(start, offsets), hashes, sums)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each row's hashes begin.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none. Repeated shingles stay.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(out_bounds[-1], dtype=np.uint64)
    if not len(h):
        return out, out_bounds
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    if len(h) >= size:
        runs = len(h) - size + 1
        total = np.zeros(runs, dtype=np.uint64)
        for k in range(size):
            total += h[k : k + runs] * factors[k]
        row_of = np.repeat(np.arange(len(counts)), np.where(counts >= size, made, 0))
        at = np.flatnonzero(np.repeat(counts >= size, made))
        out[at] = total[bounds[row_of] + at - out_bounds[row_of]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[bounds[row] : bounds[row + 1]]
        out[out_bounds[row]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), out_bounds


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` bytes."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])
