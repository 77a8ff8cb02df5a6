"""Alignment of the tokens that two tokenizers cut the same texts into, with corpus-wide counts of linked ids.

Documents are aligned once and stored with their links, the pairs of tokens that overlap.  From these links it is
counted how often a token of one vocabulary overlaps each token of the other, and the counts are looked up for them.
Both tokenizers treat a stretch that begins with a space after a non-space alike wherever it occurs, so a task
aligns each different stretch once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.pair_index import PairIndex, by_bucket, sum_counts
from docshift.llm.tables import materialize
from docshift.llm.text_arrays import give_back, sums_by_text

#: How a byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED = 200_000  # different stretches that a task keeps
BATCH = 1_000  # documents between two looks at the cache's size
LINKS = 1 << 20  # links that are counted or looked up at once, apart from those of one text
PAIRS = 1 << 22  # different pairs that a task counts before it hands them on
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
RESULT = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
_SPACE = re.compile(r"(?<=\S)(?= )")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def stretches(text: str) -> list[str]:
    """``text`` with a space before it, cut between a non-space and a space; a lone last space stays with its word."""
    parts = _SPACE.split(" " + text)
    return [*parts[:-2], parts[-2] + " "] if len(parts) > 1 and parts[-1] == " " else parts


@dataclass
class Aligned:
    """Links, groups and token counts of some stretches, which have ``links[i]:links[i + 1]`` each."""

    tokens_a: np.ndarray
    tokens_b: np.ndarray
    groups: np.ndarray
    whole: np.ndarray  # whether both tokenizers give the stretch back
    links: np.ndarray
    pairs: np.ndarray  # of each link: id of A in the upper half, of B in the lower one
    text: list[str]


class Aligner:
    """Byte-level BPE tokens (A) against sentence pieces (B), from the contents of their files."""

    def __init__(self, bytes_json: str, pieces_model: bytes) -> None:
        import sentencepiece
        import tiktoken

        definition, byte_of = json.loads(bytes_json), _byte_of_character()
        special = {t["content"] for t in definition["added_tokens"]}
        vocabulary = {bytes(byte_of[c] for c in entry): i for entry, i in definition["model"]["vocab"].items() if entry not in special}
        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.encode_b = lambda texts: pieces.encode(texts, num_threads=1)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.bytes_a[i] = entry
        self.bytes_b = [b"\xff" if pieces.is_unknown(i) or pieces.is_control(i)  # never part of a text
                        else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        self.names = np.array([f"{i}{end}" for end in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)

    def __call__(self, parts: list[str]) -> Aligned:
        """Align ``parts``, each of which begins with a space."""
        stops = [i for i, p in enumerate(parts, 1) if p[-1].isspace()]  # only a next part after a non-space changes nothing
        runs = ("".join(parts[i:j]) for i, j in zip([0, *stops], [*stops, len(parts)], strict=True))
        a = np.fromiter(chain.from_iterable(map(self.encode_a, runs)), np.int64)
        ids = self.encode_b([p[1:] for p in parts])
        tokens_b = np.array(list(map(len, ids)), np.int64)
        ids = list(chain.from_iterable(ids))
        b = np.array(ids, np.int64)

        raw = np.frombuffer("".join(parts).encode(), np.uint8)
        sizes = np.array([len(p.encode()) for p in parts], np.int64)
        tokens_a = np.diff(np.searchsorted(np.cumsum(self.length_a[a]), np.cumsum(sizes), "right"), prepend=0)  # A gives all bytes back
        given = np.frombuffer(b"".join(map(self.bytes_b.__getitem__, ids)), np.uint8)
        given_sizes = sums_by_text(self.length_b[b], np.r_[0, np.cumsum(tokens_b)])
        whole = given_sizes == sizes
        inside = np.repeat(whole, sizes)
        differ = raw[inside] != given[np.repeat(whole, given_sizes)]
        whole[np.repeat(np.arange(len(parts)), sizes)[inside][differ]] = False

        a, b = a[np.repeat(whole, tokens_a)], b[np.repeat(whole, tokens_b)]
        tokens_a, tokens_b, ends = tokens_a * whole, tokens_b * whole, np.cumsum(sizes * whole)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        in_a, in_b = np.zeros((2, 1 + sum(ends[-1:])), bool)
        in_a[end_a] = in_b[end_b] = True
        cuts = np.flatnonzero(in_a | in_b)  # each byte range between two cuts links one token of A with one of B
        of_a, of_b = ((np.cumsum(x) - x)[cuts] for x in (in_a, in_b))
        both = (in_a & in_b)[cuts]
        links = np.searchsorted(cuts, np.r_[0, ends], "right")
        groups = np.r_[0, np.cumsum(both)][links]
        return Aligned(tokens_a, tokens_b, np.diff(groups), whole, links, (a[of_a] << 32 | b[of_b]).astype(np.uint64),
                       self._texts(a, b, end_a, end_b, cuts[both], tokens_a + tokens_b))

    def _texts(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each stretch as ``a1,a2|b1;a3|b2;``."""
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        names, step = np.empty(len(a) + len(b), np.int64), len(self.names) // 3
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + step * np.isin(end_a, ends)
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * step * np.isin(end_b, ends)
        written, last = self.names[names].tolist(), np.cumsum(sizes).tolist()
        return ["".join(written[begin:end]) for begin, end in zip([0, *last], last)]


def _align(documents: DataFrame, bytes_json: str, pieces_model: bytes) -> DataFrame:
    """``documents`` (text and others) with the columns of ``RESULT`` that need no counts, and the compressed pairs of all links."""
    others = [c for c in documents.columns if c != "text"]
    kept = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in others)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pack = Aligner(bytes_json, pieces_model), zstandard.ZstdCompressor(level=1).compress
        known: dict[str, int] = {}
        written: list[str] = []
        numbers, pairs = np.zeros((0, 6), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.slice(at, BATCH)
                parts = [stretches(t) if t else [] for t in rows.column("text").to_pylist()]
                if len(known) > CACHED:
                    known.clear()
                    written.clear()
                    numbers, pairs = numbers[:0], pairs[:0]
                new = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in known]
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    found = aligner(new)
                    numbers = np.r_[numbers, np.c_[found.tokens_a, found.tokens_b, found.groups, np.diff(found.links), ~found.whole,
                                                   found.links[:-1] - found.links[0] + len(pairs)]]
                    pairs = np.r_[pairs, found.pairs]
                    written += found.text
                sums, digests, links = np.zeros((len(parts), 4), np.int64), [], []
                for i, own in enumerate(parts):
                    own = np.fromiter(map(known.__getitem__, own), np.int64, len(own))
                    each = numbers[own]
                    if not len(own) or each[:, 4].any():
                        digests.append("")
                        links.append(pack(b""))
                        continue
                    sums[i] = each[:, :4].sum(axis=0)
                    size, first = each[:, 3], each[:, 5]
                    places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(sums[i, 3])
                    digests.append(sha256("".join(map(written.__getitem__, own.tolist()))[:-1].encode()).hexdigest())
                    links.append(pack(pairs[places].tobytes()))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), *map(pa.array, sums.T), pa.array(digests, pa.string()),
                                                  pa.array(links, pa.binary())], [*others, *NUMBERS, "groups_sha256", "links"])
        give_back()

    return documents.mapInArrow(align, f"{kept}, {', '.join(f'{c} long' for c in NUMBERS)}, groups_sha256 string, links binary")


def _links(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batch with the pairs of each text's links, about ``LINKS`` at once."""
    unpack = zstandard.ZstdDecompressor().decompress
    begin, size, texts = 0, 0, []
    for end, packed in enumerate(batch.column("links"), 1):
        texts.append(np.frombuffer(unpack(packed.as_py()), np.uint64))
        size += len(texts[-1])
        if size >= LINKS or end == len(batch):
            yield batch.slice(begin, end - begin), texts
            begin, size, texts = end, 0, []


def count_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the documents that ``_align`` gave, as ``pair_index.sum_counts`` gives it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, keys, counts = TaskContext.get().partitionId(), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in _links(batch):
                new, times = np.unique(np.concatenate(texts), return_counts=True)
                at = np.searchsorted(keys, new)
                old = np.r_[keys, np.uint64(0)][at] == new
                old &= at < len(keys)
                counts[at[old]] += times[old]
                keys, counts = np.insert(keys, at[~old], new[~old]), np.insert(counts, at[~old], times[~old])
                if len(keys) > PAIRS:
                    yield by_bucket(keys, counts, part)
                    keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield by_bucket(keys, counts, part)
        give_back()

    partial = materialize(spark, aligned.select("links").mapInArrow(count, "bucket int, part int, keys binary, counts binary"), "pairs")
    return sum_counts(spark, partial)


def _score(aligned: DataFrame, index: PairIndex, best: np.ndarray) -> DataFrame:
    """The documents that ``_align`` gave with all columns of ``RESULT``, by the counts of ``index``."""
    shared = aligned.sparkSession.sparkContext.broadcast((index, best))
    names = [c.split()[0] for c in RESULT.split(", ")]
    others = [c for c in aligned.columns if c not in (*names, "links")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, best = shared.value
        for batch in batches:
            for rows, texts in _links(batch):
                pairs, first = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
                counts = index(pairs)
                of_b = np.minimum((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), len(best) - 1)
                new = {"n_best": pa.array(sums_by_text(counts == best[of_b], first)), "count_sum": pa.array(sums_by_text(counts, first))}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in (*others, *names)], [*others, *names])
        give_back()

    kept = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in others)
    return aligned.mapInArrow(score, f"{kept}, {RESULT}")


def align_documents(spark: SparkSession, documents: DataFrame, bytes_json: str, pieces_model: bytes, max_pairs: int = 1 << 24) -> DataFrame:
    """(doc_id and the columns of ``RESULT``) for each row of ``documents`` (doc_id, text and others).

    A text that is null, empty or not given back by both tokenizers has no tokens: all its numbers are 0.
    Up to ``max_pairs`` counts are sent to the tasks at once; if there are more, the links are looked up
    once for each such share of the counts, and their sums are added.
    """
    placed = documents.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    aligned = materialize(spark, _align(placed, bytes_json, pieces_model), "aligned")
    table = count_links(spark, aligned)
    highest = (table.mapInArrow(_highest, "b int, count long").groupBy("b").agg(F.max("count").alias("count")).collect())  # one row for each id of B
    best = np.full(2 + max((r.b for r in highest), default=0), -1, np.int64)
    for row in highest:
        best[row.b] = row["count"]
    shares, size = [[]], 0
    for row in table.select("bucket", (F.octet_length("keys") / 8).alias("pairs")).orderBy("bucket").collect():
        if size and size + row.pairs > max_pairs:
            shares.append([])
            size = 0
        shares[-1].append(row.bucket)
        size += row.pairs

    def index(buckets: list[int]) -> PairIndex:
        rows = [r.asDict() for r in table.where(F.col("bucket").isin(buckets)).collect()]
        found = PairIndex(rows)
        for row in rows:
            found.add(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64))
        return found

    if len(shares) == 1:
        return _score(aligned.drop("place"), index(shares[0]), best)
    every = [materialize(spark, _score(aligned, index(own), best), "aligned") for own in shares]
    total = every[0]
    for more in every[1:]:
        total = total.union(more)
    same = [c.split()[0] for c in RESULT.split(", ")]
    return (total.groupBy("place").agg(F.first("doc_id").alias("doc_id"), *(F.sum(c).alias(c) if c in ("n_best", "count_sum") else F.max(c).alias(c)
                                                                          for c in same)).drop("place"))


def _highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
            b, counts = np.frombuffer(keys.as_py(), np.uint64).astype(np.int64) & 0xFFFFFFFF, np.frombuffer(counts.as_py(), np.int64)
            order = np.lexsort((counts, b))
            last = order[np.r_[b[order][1:] != b[order][:-1], True][:len(order)]]
            yield pa.RecordBatch.from_arrays([pa.array(b[last].astype(np.int32)), pa.array(counts[last])], ["b", "count"])
