"""I-Match document fingerprints with randomised lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band: neither words that all
texts share nor misspellings.  Each of ``SUBSETS`` series of random lexicon subsets halves from one to the
next; a text is hashed over its sorted distinct terms in the smallest subset that has any of them.
So each part of a fingerprint rests on one or two terms, and edits change only some parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.text_arrays import ALPHANUMERIC, Lookup, RollingHash, mix, slices, split_words

SUBSETS = 64
_NO_ID = -(1 << 63)  # where rows without doc_id stand
_COMPARED_BYTES = 1 << 20
#: Odd factors that order the lexicon anew for each series.
_ORDERS = (mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _distinct_terms(data: np.ndarray, offsets: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term) of the distinct terms of each text, sorted; terms are hashes of 48 bits."""
    words = split_words(data, offsets, ALPHANUMERIC, rolling)
    texts, terms = [], []
    for base in range(0, len(offsets) - 1, 1 << 16):
        some = slice(words.first[base], words.first[min(base + (1 << 16), len(offsets) - 1)])
        packed = np.unique((words.text[some] - base).astype(np.uint64) << np.uint64(48) | words.hash[some] >> np.uint64(16))
        texts.append((packed >> np.uint64(48)).astype(np.int64) + base)
        terms.append(packed & np.uint64(0xFFFFFFFFFFFF))
    return np.concatenate(texts), np.concatenate(terms)


def build_lexicon(documents: DataFrame, lowest_idf: float = 2.3, highest_idf: float = 6.9) -> np.ndarray:
    """Sorted terms of ``documents`` (text) within the band of inverse document frequency (natural log).

    It counts every document.  With texts of d different words on average, at most d * exp(highest_idf)
    terms are frequent enough, however many documents there are, so the lexicon fits in a broadcast.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text"), 4 << 20):
                terms, n = np.unique(_distinct_terms(data, offsets, rolling)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n.astype(np.int32))], ["term", "n"])

    total = documents.count()
    frequency = documents.select("text").mapInArrow(count, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    within = frequency.where(F.col("n").between(float(total * np.exp(-highest_idf)), float(total * np.exp(-lowest_idf))))
    return np.sort(within.select("term").toArrow().to_pandas()["term"].to_numpy(np.int64)).view(np.uint64)


def fingerprints(texts: pa.Array, lexicon: Lookup, rolling: RollingHash) -> np.ndarray:
    """``SUBSETS`` numbers of 16 bits for each text; zeros for a text without words.

    A text that has no term of the lexicon is hashed over all its terms.
    """
    out = np.zeros((len(texts), SUBSETS), np.uint16)
    for start, end, data, offsets in slices(texts):
        text, term = _distinct_terms(data, offsets, rolling)
        known = lexicon(term << np.uint64(16)) >= 0
        known |= (np.bincount(text[known], minlength=end - start) == 0)[text]
        text, term = text[known], term[known]
        if not len(text):
            continue
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        size = np.diff(np.r_[first, len(text)])
        order = (mix(term) >> np.uint64(32)).astype(np.uint32)[:, None] * _ORDERS
        subset = np.frexp(np.minimum.reduceat(order, first, axis=0).astype(np.float64))[1]  # order < 2^subset
        limit = (np.uint64(1) << subset.astype(np.uint64)) - np.uint64(1)
        order *= order <= np.repeat(limit.astype(np.uint32), size, axis=0)
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x9E3779B1)
        out[start + text[first]] = np.add.reduceat(order, first, axis=0, dtype=np.uint32) >> np.uint32(16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal parts of two fingerprints."""
    return (a == b).mean(axis=-1)


def as_text(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints.astype(">u2")]


def compare_with_edits(spark: SparkSession, documents: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text), of edited texts, and how like they are.

    A text is edited by replacing its last half with the beginning of the next document's text, in
    descending order of doc_id; the last document takes from the first.  Null texts are empty.  Rows
    of the same doc_id follow each other by text hash, rows without one come last.

    Documents are sorted in ranges of doc_id.  Each range also gets the first document of the next.
    """
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("place"), F.xxhash64("text").alias("tie"))
    inner, last = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 100 * ranges), F.max("place")).first()
    ends = np.unique([*(inner or ()), last if last is not None else _NO_ID])  # the first document of each range

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress  # texts are shuffled once, at two fifths of their size
        for batch in batches:
            own = np.searchsorted(ends, batch.column("place").to_numpy())
            lent = np.flatnonzero(ends[own] == batch.column("place").to_numpy())
            packed = pa.array([pack((t or "").encode()) for t in batch.column("text").to_pylist()], pa.binary())
            columns = [*(batch.column(c) for c in ("doc_id", "place", "tie")), packed]
            for rows, to in ((np.arange(len(own)), own), (lent, (own[lent] + 1) % len(ends))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), pa.array(np.full(len(to), rows is lent)), *(c.take(pa.array(rows)) for c in columns)],
                    ["range", "borrowed", "doc_id", "place", "tie", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, known, unpack = RollingHash(), Lookup(lexicon << np.uint64(16)), zstandard.ZstdDecompressor().decompress
        left: list[tuple[int, bool, int | None, str]] = []
        for batch in batches:
            packed, at = batch.column("packed").to_pylist(), 0
            while at < len(packed):
                size, begin = 0, at
                while at < len(packed) and size < _COMPARED_BYTES:
                    size += len(packed[at])
                    at += 1
                keys = [batch.column(c)[begin:at].to_pylist() for c in ("range", "borrowed", "doc_id")]
                rows = left + list(zip(*keys, (unpack(p).decode() for p in packed[begin:at]), strict=True))
                left = rows[-1:]
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
                if not pairs:
                    continue
                texts = [r[3] for r in rows]
                edited = [texts[i][:-(-len(texts[i]) // 2)] + texts[i + 1][:len(texts[i]) // 2] for i in pairs]
                prints = fingerprints(pa.array(texts, pa.large_string()), known, rolling)
                changed = fingerprints(pa.array(edited, pa.large_string()), known, rolling)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[i][2] for i in pairs], pa.int64()), pa.array([len(texts[i]) for i in pairs], pa.int64()),
                     pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), pa.array(as_text(prints[pairs])),
                     pa.array(as_text(changed)), pa.array(likeness(prints[pairs], changed)),
                     pa.array(likeness(prints[pairs], prints[np.array(pairs) + 1]))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (rows.mapInArrow(deal, "range int, borrowed boolean, doc_id long, place long, tie long, packed binary")
            .repartition(F.col("range")).sortWithinPartitions("range", "borrowed", F.desc("place"), "tie")
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
