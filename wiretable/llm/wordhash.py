"""Word and character hashes of whole text columns, computed on Arrow batches.

An Arrow string column is one block of UTF-8 bytes. Words are runs of bytes of one class, and
the hash of any span comes from prefix sums over the block, so no word becomes a Python object.
Equal words have equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
#: A to Z become a to z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_class(chars: bytes, non_ascii: bool = True) -> np.ndarray:
    """A table of 256 truth values: these bytes and, if wanted, all of non-ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    table[128:] = non_ascii
    return table


#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
NOT_SPACE = byte_class(bytes(x for x in range(128) if x != 32 and not 9 <= x <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeded(n: int) -> np.uint64:
    """The n-th of a fixed series of odd constants."""
    return mix(np.array([n + 1], np.uint64) * np.uint64(BASE))[0] | np.uint64(1)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (BASE, INVERSE):
            table = np.full(max(n, 1 << 20), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_parts(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column between rows into parts of about `size` bytes.

    Yields the first row, the bytes and the row offsets of each part. NULL counts as empty.
    One text longer than `size` is a part of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of word bytes; no run goes over a row's end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_start[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_start[1:])) + 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return rows, starts, ends


class SpanHasher:
    """Hashes any span of a block of bytes in constant time."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word, A to Z read as a to z."""
    rows, starts, ends = find_words(data, offsets, word_bytes)
    return rows, SpanHasher(LOWER[data])(starts, ends)


def shingles(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of `size` words; a row of fewer words has one shingle of them all."""
    n = len(words)
    total = np.zeros(n, np.uint64)
    whole = np.ones(n, bool)
    for k in range(size):
        left = max(n - k, 0)
        same = np.zeros(n, bool)
        same[:left] = rows[k:] == rows[:left]
        shifted = np.zeros(n, np.uint64)
        shifted[:left] = words[k:] * seeded(k)
        total += np.where(same, shifted, np.uint64(0))
        whole &= same
    first = np.ones(n, bool)
    first[1:] = rows[1:] != rows[:-1]
    keep = whole | first
    return rows[keep], mix(total[keep])


def lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table; -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)
