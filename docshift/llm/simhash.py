"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a bit distance.

Two fingerprints that differ in at most ``distance`` bits agree on some choice of equal bit groups, so
only fingerprints that share such a choice are compared.  They are compared bit-sliced: plane b holds
bit b of every fingerprint, one machine word for 64 of them, and carry-save counters add up the
differing planes for all pairs at once until every pair of a block is beyond the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.tables import connected_groups, materialize

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_COUNTED_AT_ONCE = 1 << 16  # shingles


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of ``text`` as a long: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    Words end at ASCII white space and A-Z are lower-cased; repeated shingles count each time.  A text of
    fewer words is one shingle, and one without words, or null, has the fingerprint 0.
    """
    def shingles(words: list[bytes]) -> Iterator[bytes]:
        joined, digest = b" ".join(words), xxhash.xxh64_digest
        begins = [0]
        for word in words:
            begins.append(begins[-1] + len(word) + 1)
        last = max(1, len(words) - shingle_words + 1)
        for at in range(0, last, _COUNTED_AT_ONCE):
            some = slice(at, min(at + _COUNTED_AT_ONCE, last))
            yield b"".join([digest(joined[a:b - 1], seed) for a, b in zip(
                begins[some], begins[some.start + min(shingle_words, len(words)):], strict=False)][:some.stop - at])

    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = np.zeros(len(column), ">u8")
            for i, text in enumerate(column.cast(pa.binary())):
                words = (text.as_py() or b"").lower().split()
                if words:
                    ones, count = np.zeros(64, np.int64), 0
                    for digests in shingles(words):
                        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
                        ones += bits.sum(axis=0, dtype=np.int32)
                        count += len(bits)
                    out[i] = np.packbits(2 * ones > count).view(">u8")[0]
            yield pa.array(out.astype(np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 planes: bit j of word w of plane b is bit b of value 64 * w + j."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _moved(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes of the values ``by`` places further on."""
    words, bits = divmod(by, 64)
    planes = np.concatenate([planes[..., words:], np.zeros((*planes.shape[:-1], words + 1), np.uint64)], axis=-1)
    if not bits:
        return planes[..., :-1]
    return planes[..., :-1] >> np.uint64(bits) | planes[..., 1:] << np.uint64(64 - bits)


def near_pairs(planes: np.ndarray, by: int, wanted: np.ndarray, distance: int, block: int = 64) -> np.ndarray:
    """Places i, out of ``wanted`` (a plane), whose value differs from value i + by in ``distance`` bits or fewer."""
    counters = distance.bit_length()
    near = np.zeros_like(wanted)
    other = _moved(planes, by)
    for at in range(0, len(wanted), block):
        part = slice(at, at + block)
        beyond = ~wanted[part]
        count = np.zeros((counters, len(beyond)), np.uint64)
        for plane, moved in zip(planes[:, part], other[:, part], strict=True):
            if (beyond == _ALL).all():
                break
            carry = plane ^ moved
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            beyond |= carry
        else:
            larger, equal = np.zeros_like(beyond), np.full_like(beyond, _ALL)
            for k in reversed(range(counters)):  # count > distance, from the highest bit down
                if distance >> k & 1:
                    equal &= count[k]
                else:
                    larger |= equal & count[k]
                    equal &= ~count[k]
            near[part] = ~(beyond | larger)
    return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def _links(values: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """A spanning forest, as pairs of values, of the near pairs within each group of neighbouring rows."""
    planes, root = bit_planes(values), np.arange(len(values))
    for by in range(1, int(np.bincount(group - group[0]).max())):
        together = np.zeros(planes.shape[1] * 64, np.uint8)
        together[:len(group) - by] = group[:-by] == group[by:]
        a = near_pairs(planes, by, np.packbits(together, bitorder="little").view(np.uint64), distance)
        while len(a):
            while (root[root] != root).any():
                root = root[root]
            low, high = np.minimum(root[a], root[a + by]), np.maximum(root[a], root[a + by])
            a, low, high = a[low < high], low[low < high], high[low < high]
            np.minimum.at(root, high, low)
    while (root[root] != root).any():
        root = root[root]
    tied = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([values[tied], values[root[tied]]])


def near_links(fingerprints: DataFrame, distance: int = 3, groups: int = 6, tile: int = 2_048) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprints`` (fp) within ``distance`` bits of each other.

    With ``groups`` groups of bits, some ``groups - distance`` of them are equal in any near pair.  A crowd
    that shares a choice is cut into tiles, and every two tiles are compared apart.
    """
    edges = np.linspace(0, 64, groups + 1).astype(int)
    masks = [sum((1 << int(edges[g + 1])) - (1 << int(edges[g])) for g in chosen)
             for chosen in combinations(range(groups), groups - distance)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"))
    crowds = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / tile))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    tiled = (keyed.join(crowds, ["choice", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("fp", F.xxhash64("choice", "key", F.least("own", "other"), F.greatest("own", "other")).alias("crowd")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros((2, 0), np.int64)

        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if rows.shape[1]:
                group = np.cumsum(np.r_[0, rows[0][1:] != rows[0][:-1]])
                size = np.bincount(group)[group]
                for few in (True, False):  # crowds one by one, so that small groups aren't moved past them
                    for part in [np.flatnonzero(size <= 16)] if few else [np.flatnonzero(group == g) for g in np.unique(group[size > 16])]:
                        if len(part):
                            a, b = _links(rows[1][part].view(np.uint64), group[part], distance)
                            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([left, np.stack([batch.column(c).to_numpy() for c in ("crowd", "fp")])], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0  # the last group may go on
            yield from linked(rows[:, :whole])
            left = rows[:, whole:]
        yield from linked(left)

    return tiled.repartition("crowd").sortWithinPartitions("crowd").mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the
    smallest doc_id that can be reached over links.  A null doc_id takes part but names no component.
    """
    printed = materialize(spark, documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    distinct = materialize(spark, printed.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    roots = connected_groups(spark, near_links(distinct, distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    components = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return printed.join(components, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
