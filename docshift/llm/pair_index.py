"""Counts of 64-bit keys in dense vectors that a minimal perfect hash of the distinct keys addresses.

Keys are spread over ``BUCKETS`` buckets, each with a hash of its own: in every level, keys that are alone
in their slot set its bit, the others go on to the next level, and the number of set bits before a key's
slot is its place.  A key that the hash hasn't seen gets some place too, so the key stored there is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from docshift.llm.tables import materialize
from docshift.llm.text_arrays import mix

BUCKETS = 256
FAN_IN = 64  # partial vectors of a bucket in the first step of the sum
_HASH = pa.schema([("bucket", pa.int32()), ("sizes", pa.binary()), ("bits", pa.binary())])
_TABLE = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *list(_HASH)[1:], ("keys", pa.binary()), ("counts", pa.binary())])


def bucket_of(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) % np.uint64(BUCKETS)).astype(np.int64)


def _slots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) % sizes.astype(np.uint64)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the levels and their bits, in 64-bit words, of a minimal perfect hash of distinct ``keys``."""
    sizes, bits = [], [np.zeros(0, bool)]
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        slots = _slots(keys, len(sizes), np.array(size))
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[slots]]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(bits), bitorder="little").view(np.uint64)


class PairIndex:
    """Places and counts of keys by the hashes of some buckets; other keys have the count 0."""

    def __init__(self, rows: list[dict]) -> None:
        sizes = [np.frombuffer(r["sizes"], np.int64) for r in rows]
        self.bits = np.concatenate([np.frombuffer(r["bits"], np.uint64) for r in rows] + [np.zeros(1, np.uint64)])
        self.rank = np.r_[0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]
        self.sizes = np.zeros((max(map(len, sizes), default=0), BUCKETS), np.int64)
        self.starts, begin = np.zeros_like(self.sizes), 0
        for row, own in zip(rows, sizes, strict=True):
            self.sizes[:len(own), row["bucket"]] = own
            self.starts[:len(own), row["bucket"]] = begin + np.cumsum(own) - own
            begin += int(own.sum())
        self.keys = np.zeros(int(self.rank[-1]), np.uint64)
        self.counts = np.zeros(len(self.keys), np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for those that set no bit."""
        found, left, bucket = np.full(len(keys), -1, np.int64), np.arange(len(keys)), bucket_of(keys)
        for level, (starts, sizes) in enumerate(zip(self.starts, self.sizes, strict=True)):
            left = left[sizes[bucket[left]] > 0]
            own = bucket[left]
            slot = starts[own] + _slots(keys[left], level, sizes[own])
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = word >> bit & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.rank[slot >> 6] + before)[hit]
            left = left[~hit]
        return found

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add to the vector; every key must be one of those that were hashed, and occur once."""
        at = self.places(keys)
        self.keys[at] = keys
        self.counts[at] += counts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = self.places(keys)
        return np.where((at >= 0) & (self.keys[at] == keys), self.counts[at], 0)


def by_bucket(keys: np.ndarray, counts: np.ndarray, part: int) -> pa.RecordBatch:
    """Rows (bucket, part, keys, counts) of distinct keys with their counts."""
    bucket = bucket_of(keys)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    split = lambda values: pa.array([v.tobytes() for v in np.split(values[order], first[1:])[:len(found)]], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(np.full(len(found), part % FAN_IN, np.int32)), split(keys),
                                       split(counts)], ["bucket", "part", "keys", "counts"])


def _grouped(work: Callable[[Iterator[dict]], dict], by: list[str], schema: pa.Schema) -> Callable:
    """Apply ``work`` to each group of rows, one after the other; the rows come ordered by ``by``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for _, own in groupby(rows, key=itemgetter(*by)):
            yield pa.RecordBatch.from_pylist([work(own)], schema)
    return run


def _hash_keys(rows: Iterator[dict]) -> dict:
    keys, new, size = np.zeros(0, np.uint64), [], 0
    for row in rows:
        new.append(np.frombuffer(row["keys"], np.uint64))
        size += len(new[-1])
        if size > len(keys) + (1 << 20):
            keys, new, size = np.unique(np.concatenate([keys, *new])), [], 0
    sizes, bits = build_hash(np.unique(np.concatenate([keys, *new])))
    return {"bucket": row["bucket"], "sizes": sizes.tobytes(), "bits": bits.tobytes()}


def _sum_vectors(rows: Iterator[dict]) -> dict:
    total = None
    for row in rows:
        total = total or PairIndex([row])
        keys, counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
        total.add(keys[counts > 0], counts[counts > 0])
    return {c: row[c] for c in ("bucket", "part", "sizes", "bits")} | {"keys": total.keys.tobytes(), "counts": total.counts.tobytes()}


def sum_counts(spark: SparkSession, partial: DataFrame) -> DataFrame:
    """(bucket, part, sizes, bits, keys, counts): one row for each bucket, from the ``by_bucket`` rows of all tasks.

    The distinct keys are hashed first; then the tasks' counts are added up as vectors, in two steps.
    """
    def each(rows: DataFrame, work: Callable[[Iterator[dict]], dict], by: list[str], schema: pa.Schema) -> DataFrame:
        return rows.repartition(*by).sortWithinPartitions(*by).mapInArrow(_grouped(work, by, schema), from_arrow_schema(schema))

    hashed = materialize(spark, each(partial.select("bucket", "keys"), _hash_keys, ["bucket"], _HASH), "pairs")
    vectors = partial.join(hashed, "bucket").select(*_TABLE.names)
    for by in (["bucket", "part"], ["bucket"]):
        vectors = each(vectors, _sum_vectors, by, _TABLE)
    return materialize(spark, vectors, "pairs")
