"""Texts of Arrow batches as flat byte arrays, and their words as hashed numpy arrays.

A batch is handled in slices of about ``SLICE_BYTES``, so the memory of a task is bounded by that
size and by its longest single text.  Only A-Z are lower-cased; nulls count as empty texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes when words end at white space, and when they consist of letters, digits and non-ASCII.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class RollingHash:
    """Hashes of any substring of a byte array from running sums of a polynomial mod 2^64."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        n = len(data) + 1
        if n > len(self.powers):
            self.powers = np.cumprod(np.r_[1, np.full(n - 1, _BASE, np.uint64)].astype(np.uint64))
            self.inverses = np.cumprod(np.r_[1, np.full(n - 1, _BASE_INVERSE, np.uint64)].astype(np.uint64))
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= self.powers[:n - 1]
        out = np.zeros(n, np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.inverses[start])


@dataclass
class Words:
    """The words of some texts: byte ranges, 64-bit hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # words of text i are first[i]:first[i + 1]

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def give_back() -> None:
    """Return freed memory to the system: Python workers live on after a task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and only glibc needs it
    if trim:
        trim(0)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive runs of texts of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) \
        else pa.large_string()
    column = pc.fill_null(column.cast(kind), b"" if kind == pa.large_binary() else "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    give_back()


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, rolling: RollingHash) -> Words:
    """Maximal runs of ``word_bytes`` within each text, hashed with A-Z lower-cased."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    for flags, edge in ((begins, offsets[:-1][filled]), (ends, offsets[1:][filled] - 1)):
        flags[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, rolling.spans(rolling.sums(LOWER[data]), start, end), np.searchsorted(start, offsets))


class Lookup:
    """Positions of 64-bit keys in a sorted array of distinct, well-mixed keys; -1 where absent."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.r_[keys, np.zeros(1, np.uint64)]
        self.bits = max(1, int(len(keys)).bit_length())
        self.begin = np.searchsorted(keys, np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits))
        self.begin = np.r_[self.begin, len(keys)].astype(np.int64)

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        found = np.full(len(queries), -1, np.int64)
        slot = (queries >> np.uint64(64 - self.bits)).astype(np.int64)
        at, end, left = self.begin[slot], self.begin[slot + 1], np.arange(len(queries))
        while len(left):
            keep = at < end
            at, end, left = at[keep], end[keep], left[keep]
            hit = self.keys[at] == queries[left]
            found[left[hit]] = at[hit]
            at, end, left = at[~hit] + 1, end[~hit], left[~hit]
        return found


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text, zero for a text without words."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64 if values.dtype.kind in "bi" else np.float64))
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
