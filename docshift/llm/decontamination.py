"""Benchmark decontamination with a positional inverted index of the training documents.

The index is cut into segments of whole documents.  A segment lists for each term the positions where
it occurs.  A benchmark phrase is looked up from its rarest term: the positions of every further term,
less its place in the phrase, are intersected with those that are left.  The benchmark is searched for in
blocks of bounded size, one after the other in the same worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text_arrays import ALPHANUMERIC, RollingHash, slices, split_words

SEGMENT = "doc_id array<long>, first binary, terms binary, begin binary, positions binary"
FINDINGS = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
            "item_ids array<string>, near_item_ids array<string>")
SEGMENT_BYTES = 2 << 20  # of the texts in a segment


def _indexer(segment_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text"), segment_bytes):
                words = split_words(data, offsets, ALPHANUMERIC, rolling)
                positions = np.argsort(words.hash, kind="stable")
                terms, begin = np.unique(words.hash[positions], return_index=True)
                row = [words.first, terms, np.r_[begin, len(positions)], positions]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("doc_id")[start:end].to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([a.astype(t).tobytes()]) for a, t in zip(row, (np.int32, np.uint64, np.int32, np.int32), strict=True))],
                    ["doc_id", "first", "terms", "begin", "positions"])
    return index


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Segments of a positional index over ``documents`` (doc_id, text); may be stored and used again.

    A word is a run of letters, digits and non-ASCII characters with A-Z lower-cased; a null text has
    none.
    """
    return documents.select("doc_id", "text").mapInArrow(_indexer(segment_bytes), SEGMENT)


@dataclass
class Phrases:
    """Windows over the words of some benchmark items; ``words`` are numbers into ``terms``."""

    terms: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]


def _phrases(items: list[tuple[str | None, np.ndarray]], size: int) -> Phrases:
    """All windows of ``size`` words; an item of fewer words is a single window."""
    terms, words = np.unique(np.concatenate([w for _, w in items]), return_inverse=True)
    counts = np.array([len(w) for _, w in items])
    windows = np.maximum(counts - size + 1, 1)
    item = np.repeat(np.arange(len(items)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows - (np.cumsum(counts) - counts), windows)
    return Phrases(terms, np.r_[words, np.zeros(size, int)], start, np.minimum(counts, size)[item], item, [i for i, _ in items])


def phrase_blocks(items: DataFrame, size: int, block_words: int) -> Iterator[Phrases]:
    """The phrases of ``items`` (item_id, text), about ``block_words`` words at a time."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets, ALPHANUMERIC, rolling)
                found = [words.hash[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("item_id")[start:end], pa.array(found, pa.binary())],
                                                 ["item_id", "words"])

    words = (items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
             .mapInArrow(split, "item_id string, words binary").where(F.length("words") > 0))
    total = words.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    blocks = -(-int(total) // block_words)
    for block in range(blocks):
        rows = words.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        if rows:
            yield _phrases([(r.item_id, np.frombuffer(r.words, np.uint64)) for r in rows], size)


def _search(phrases: Phrases, first: np.ndarray, terms: np.ndarray, begin: np.ndarray, positions: np.ndarray,
            size: int, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(window, place, near) of matches: exact ones start at ``place``, near ones lie around it."""
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    count = np.where(terms[at] == phrases.terms, begin[at + 1] - begin[at], 0)
    columns = np.arange(size)
    words = phrases.words[phrases.start[:, None] + columns]
    counts = np.where(columns < phrases.length[:, None], count[words], np.iinfo(np.int32).max)
    window = np.flatnonzero(counts.min(axis=1) > 0)
    order = np.argsort(counts[window], axis=1, kind="stable")
    rarest = at[words[window, order[:, 0]]]
    found = begin[rarest + 1] - begin[rarest]
    row = np.repeat(np.arange(len(window)), found)
    anchor = positions[np.arange(len(row)) - np.repeat(np.cumsum(found) - found - begin[rarest], found)].astype(np.int64)
    listed = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(begin)) << 32 | positions  # sorted by term, position
    doc = np.searchsorted(first, anchor, "right") - 1
    low, high = first[doc].astype(np.int64), first[doc + 1].astype(np.int64)
    length = phrases.length[window][row]
    begins = anchor - order[row, 0]
    exact = (begins >= low) & (begins + length <= high)
    near = np.full(len(row), bool(within))
    for k in range(1, size):
        live = np.flatnonzero((exact | near) & (k < length))
        if not len(live):
            break
        place = order[row[live], k]
        term = at[words[window[row[live]], place]].astype(np.int64) << 32
        exact[live] &= _listed(listed, term | np.maximum(begins[live] + place, 0))
        live, term = live[near[live]], term[near[live]]
        after = np.searchsorted(listed, term | np.maximum(anchor[live] - within, low[live]))
        near[live] = listed[np.minimum(after, len(listed) - 1)] <= (term | np.minimum(anchor[live] + within, high[live] - 1))
        near[live] &= after < len(listed)
    return window[row], np.where(exact, begins, anchor), exact, near


def _listed(listed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def _finder(blocks: list[Phrases], size: int, within: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, begin, positions = (np.frombuffer(row[c], np.int32) for c in ("first", "begin", "positions"))
                covered, items = np.zeros(len(positions), bool), {True: {}, False: {}}
                for phrases in blocks if len(positions) else ():
                    window, place, exact, near = _search(phrases, first, np.frombuffer(row["terms"], np.uint64), begin,
                                                         positions, size, within)
                    change = np.bincount(place[exact], minlength=len(positions) + 1)
                    change -= np.bincount((place + phrases.length[window])[exact], minlength=len(positions) + 1)
                    covered |= np.cumsum(change)[:-1] > 0
                    hit = exact | near
                    doc = np.searchsorted(first, place[hit], "right") - 1
                    for i, d, e in np.unique(np.stack([phrases.item[window[hit]], doc, exact[hit]]), axis=1).T.tolist():
                        if phrases.item_ids[i] is not None:
                            items[bool(e)].setdefault(d, set()).add(phrases.item_ids[i])
                total = np.r_[0, np.cumsum(covered)]
                ids = [[sorted(items[e].get(d, ())) for d in range(len(first) - 1)] for e in (True, False)]
                digests = [hashlib.sha256(",".join(i).encode()).hexdigest() for i in ids[0]]
                hit = np.diff(total[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()), pa.array(np.diff(first).astype(np.int64)), pa.array(hit),
                     pa.array([len(i) for i in ids[0]], pa.int64()), pa.array(digests), pa.array(hit > 0),
                     pa.array(ids[0], pa.list_(pa.string())), pa.array(ids[1], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids", "near_item_ids"])
    return find


def find_contamination(index: DataFrame, items: DataFrame, size: int = 10, within: int = 20,
                       block_words: int = 500_000) -> DataFrame:
    """One row per indexed document with the benchmark ``items`` (item_id, text) that it repeats.

    A document word is hit if it lies in an occurrence of ``size`` successive words of an item.
    ``near_item_ids`` have all words of such a window, in any order, at most ``within`` words from its
    rarest one (0: none are sought).  Items without an id hit words but are in no list.
    """
    return index.mapInArrow(_finder(list(phrase_blocks(items, size, block_words)), size, within), FINDINGS)


def find_in_documents(documents: DataFrame, items: DataFrame, size: int = 10, within: int = 20,
                      block_words: int = 500_000, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """As ``find_contamination`` on an index of ``documents`` that is searched where it is built and not stored.

    Each task then has one Python worker. Spark keeps idle workers, so more of them would take memory from later steps.
    """
    index, find = _indexer(segment_bytes), _finder(list(phrase_blocks(items, size, block_words)), size, within)
    return documents.select("doc_id", "text").mapInArrow(lambda batches: find(index(batches)), FINDINGS)
