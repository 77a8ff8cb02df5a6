"""Phrases whose words occur together more often than their parts suggest.

Word ids are packed into n-grams and counted in quotient filters: an invertible permutation scatters the packed
bits, their first bits (the quotient) say where in the filter an n-gram stands, and the rest (the remainder) is
stored in full, so no two n-grams share a counter and the n-gram can be read back.  Every task fills filters of
its own; sorted by the same permutation, they are merged range by range.

An n-gram of three or four words is counted only if all its word pairs are frequent enough, which a bitmap of
fixed size tells: it may let others through, but holds back none, and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.llm.tables import materialize
from docshift.llm.text_arrays import RollingHash, mix, slices, split_words

_BYTES = np.arange(256)
BREAKS = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))  # no phrase runs on over these
WORD = ~BREAKS & (_BYTES != 32) & (_BYTES != 9)
SLICE = 2 << 20  # bytes of text with one list of words
ENTRIES = 1 << 20  # n-grams in a filter, and in one range of the merged filters
PAIR_BITS = 27  # of the bitmap of frequent pairs
LONGEST = 4


def _read_words(documents: DataFrame) -> DataFrame:
    """(lang, words, counts, text): the different words of some texts of one language, and the texts as their numbers.

    A text is an array of int32, packed; -1 stands between phrases that may not be joined.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, pack = RollingHash(), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column("text").filter(pc.equal(langs.indices, number))
                for _, _, data, offsets in slices(own, SLICE):
                    words = split_words(data, offsets, WORD, rolling)
                    if not len(words.start):
                        continue
                    found, first, places, counts = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
                    breaks = np.cumsum(BREAKS[data])[words.start] + words.text
                    new = np.flatnonzero(np.diff(breaks)) + 1
                    text = np.insert(places.astype(np.int32), new, -1)
                    raw = data.tobytes()
                    names = [raw[a:b].lower().decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
                    ends = pa.array([0, len(names)], pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.ListArray.from_arrays(ends, pa.array(names)),
                                                      pa.ListArray.from_arrays(ends, pa.array(counts)), pa.array([pack(text.tobytes())])],
                                                     ["lang", "words", "counts", "text"])

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        read, "lang string, words array<string>, counts array<long>, text binary")


def _scatter(left: np.ndarray, right: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A permutation of pairs of ``bits``-bit halves, or with ``back`` its inverse."""
    mask = np.uint64(2 ** bits - 1)
    for turn in ((3, 2, 1, 0) if back else (0, 1, 2, 3)):
        if turn % 2:
            right = right ^ mix(left + np.uint64(turn)) >> np.uint64(64 - bits) & mask
        else:
            left = left ^ mix(right + np.uint64(turn)) >> np.uint64(64 - bits) & mask
    return left, right


def _sum_equal(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in ascending order, with the counts of equal ones added up."""
    order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], counts[order]
    new = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][:len(left)])
    return left[new], right[new], np.add.reduceat(counts, new) if len(new) else counts


def pack_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A quotient filter of ascending entries whose left halves have ``bits`` bits."""
    quotient = min(bits, max(1, len(left).bit_length()))  # one slot for each entry or more
    rest = np.uint64(bits - quotient)
    runs = np.bincount((left >> rest).astype(np.int64), minlength=1 << quotient).astype(np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    narrow = lambda v: v.astype(np.min_scalar_type(int(v.max(initial=0))))
    columns = {"runs": narrow(runs), "rests": narrow(left & np.uint64((1 << int(rest)) - 1)), "rights": narrow(right), "counts": narrow(counts)}
    return {name: pack(bytes([v.dtype.itemsize]) + v.tobytes()) for name, v in columns.items()}


def unpack_filter(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ascending entries of a filter and their counts."""
    def column(name: str) -> np.ndarray:
        raw = zstandard.ZstdDecompressor().decompress(row[name])
        return np.frombuffer(raw, f"u{raw[0]}", offset=1).astype(np.uint64)

    runs, rests, rights, counts = map(column, ("runs", "rests", "rights", "counts"))
    quotient = (len(runs) - 1).bit_length()
    return np.repeat(np.arange(len(runs), dtype=np.uint64) << np.uint64(bits - quotient), runs.astype(np.int64)) | rests, rights, counts.astype(np.int64)


def _grams(text: np.ndarray, n: int, bits: int, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of ids (below 0: no word) as halves of one or two ids; with ``pairs``, those of frequent pairs."""
    size = max(0, len(text) - n + 1)
    good = np.ones(size, bool)
    for i in range(n):
        good &= text[i:i + size] >= 0
    if pairs is not None:
        for i in range(n - 1):
            at = np.flatnonzero(good)
            slot = pair_slot(text[at + i].astype(np.uint64), text[at + i + 1].astype(np.uint64))
            good[at] = pairs[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
    at = np.flatnonzero(good)
    ids = [text[at + i].astype(np.uint64) for i in range(n)]
    if n == 2:
        return ids[0], ids[1]
    wide = np.uint64(bits)
    return ids[0] << wide | ids[1], ids[2] << wide | (ids[3] if n == 4 else np.uint64(0))


def pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(first << np.uint64(32) | second) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _count_grams(spark: SparkSession, texts: DataFrame, words: int, n: int, bits: int, least: int, pairs: np.ndarray | None) -> DataFrame:
    """(ids, count) of the n-grams of ``texts`` (text, local, ids) that occur ``least`` times or more."""
    half = bits if n == 2 else 2 * bits
    ranges = max(1, min(half, (words // ENTRIES).bit_length()))  # bits of the range's number: a range has ENTRIES n-grams at most, on average
    rest = np.uint64(half - ranges)
    shared = spark.sparkContext.broadcast(pairs)
    columns = "runs binary, rests binary, rights binary, counts binary"
    schema = pa.schema([("range", pa.int32()), *((c.split()[0], pa.binary()) for c in columns.split(", "))])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, size, limit = [], 0, ENTRIES
        unpack = zstandard.ZstdDecompressor().decompress

        def filters() -> Iterator[pa.RecordBatch]:
            left, right, counts = entries[0]
            own = (left >> rest).astype(np.int64)
            found, first = np.unique(own, return_index=True)
            left &= (np.uint64(1) << rest) - np.uint64(1)
            rows = [{"range": r} | pack_filter(left[a:b], right[a:b], counts[a:b], int(rest))
                    for r, a, b in zip(found.tolist(), first, [*first[1:], len(own)], strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                local = np.frombuffer(unpack(row["text"]), np.int32)
                ids = np.full(int(local.max(initial=0)) + 2, -1, np.int64)  # the last one is that of -1
                ids[np.array(row["local"], np.int64)] = row["ids"]
                grams = _scatter(*_grams(ids[local], n, bits, shared.value), half)
                entries.append((*grams, np.ones(len(grams[0]), np.int64)))
                size += len(grams[0])
                if size > limit:
                    entries[:] = [_sum_equal(*map(np.concatenate, zip(*entries, strict=True)))]
                    size = len(entries[0][0])
                    limit = size + ENTRIES
                    if size > 2 * ENTRIES:
                        yield from filters()
                        entries.clear()
                        size, limit = 0, ENTRIES
        if size:
            entries[:] = [_sum_equal(*map(np.concatenate, zip(*entries, strict=True)))]
            yield from filters()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist())
        for number, own in groupby(rows, key=lambda r: r["range"]):
            entries, size, limit = [], 0, ENTRIES
            for row in own:
                entries.append(unpack_filter(row, int(rest)))
                size += len(entries[-1][0])
                if size > limit:
                    entries = [_sum_equal(*map(np.concatenate, zip(*entries, strict=True)))]
                    size = len(entries[0][0])
                    limit = 2 * size + ENTRIES
            left, right, counts = _sum_equal(*map(np.concatenate, zip(*entries, strict=True)))
            often = counts >= least
            left, right = _scatter(left[often] | np.uint64(number) << rest, right[often], half, back=True)
            low, wide = np.uint64(2 ** bits - 1), np.uint64(bits)
            ids = [left, right] if n == 2 else [left >> wide, left & low, right >> wide, right & low][:n]
            ids = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(ids, axis=1).astype(np.int64).ravel()), n).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts[often])], ["ids", "count"])

    parts = materialize(spark, texts.mapInArrow(fill, f"range int, {columns}"), "phrases")
    return materialize(spark, parts.repartition("range").sortWithinPartitions("range").mapInArrow(merge, "ids array<long>, count long"), "phrases")


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bit for the slot of each of ``pairs`` (ids): 2^PAIR_BITS bits, however many there are."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").flatten().to_numpy().astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(pair_slot(ids[::2], ids[1::2]))], ["slot"])

    found = (pairs.mapInArrow(slots, "slot long").groupBy((F.col("slot") / 32768).cast("int").alias("block"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")))
    bitmap = np.zeros(1 << PAIR_BITS - 3, np.uint8)
    for row in found.toLocalIterator():
        bitmap[row.block * 4096:(row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _sub_phrases(ids: Column, shortest: int, longest: Column) -> Column:
    """All stretches of an array of ``shortest`` to ``longest`` ids."""
    return F.flatten(F.transform(F.sequence(F.lit(shortest), longest), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(ids) - n + 1), lambda at: F.slice(ids, at, n))))


def mine_phrases(spark: SparkSession, documents: DataFrame, least: int = 30, top: int = 2_000, absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    ``documents`` has text and lang; null texts are empty and a null lang is ``und``.  a counts the phrase, l and
    r the two parts of its weakest cut, n all words; the score is 2,000,000 a / (l + r), without the fraction.
    Phrases occur ``least`` times or more.  One is left out if a longer one that holds it has at least ``absorbed``
    percent of its occurrences.
    """
    texts = materialize(spark, _read_words(documents).withColumn("chunk", F.monotonically_increasing_id()), "phrases")
    each = texts.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("local", "word"))
    counted = materialize(spark, each.groupBy("lang", F.col("word.words").alias("word")).agg(F.sum("word.counts").alias("count")), "phrases")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    share = F.pmod(F.xxhash64("lang", "word"), F.lit(256))  # numbered in shares, so that no task sorts all words
    number = F.row_number().over(Window.partitionBy("share").orderBy("lang", "word")) * F.lit(256) + F.col("share")
    words = materialize(spark, counted.where(F.col("count") >= least).withColumn("share", share).withColumn("id", number.cast("long")).drop("share"),
                        "phrases")
    last, all_words = words.agg(F.max("id")).first()[0] or 1, counted.agg(F.sum("count")).first()[0] or 0
    bits = int(last).bit_length()
    if bits > 32:
        raise ValueError("phrases can be made of up to 2^32 different frequent words")
    known = (each.select("chunk", "lang", "local", F.col("word.words").alias("word")).join(words, ["lang", "word"])
             .groupBy("chunk").agg(F.collect_list(F.struct("local", "id")).alias("found")))
    numbered = materialize(spark, texts.select("chunk", "text").join(known, "chunk")
                           .select("text", F.col("found.local").alias("local"), F.col("found.id").alias("ids")), "phrases")
    pairs = _count_grams(spark, numbered, all_words, 2, bits, least, None)
    frequent = _pair_bitmap(pairs)
    phrases = pairs
    for n in range(3, LONGEST + 1):
        phrases = phrases.union(_count_grams(spark, numbered, all_words, n, bits, least, frequent))
    return _rank(phrases, words, totals, top, absorbed)


def _rank(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int, absorbed: int) -> DataFrame:
    counts = phrases.union(words.select(F.array("id"), "count"))
    ids = F.col("ids")
    cuts = phrases.select("ids", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "ids", "a", "k", F.slice(ids, F.lit(1), F.col("k")).alias("left"), F.slice(ids, F.col("k") + 1, F.size(ids)).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(ids.alias(side), F.col("count").alias(name)), side)
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = (cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("ids", "a", "cut.score", "cut.l", "cut.r"))
    longer = (phrases.where(F.size("ids") > 2).select(F.explode(_sub_phrases(ids, 2, F.size(ids) - 1)).alias("ids"), "count")
              .groupBy("ids").agg(F.max("count").alias("longer")))
    kept = scored.join(longer, "ids", "left").where(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {absorbed}"))
    named = (kept.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
             .groupBy("ids", "a", "l", "r", "score", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .withColumn("phrase", F.concat_ws(" ", "words.word")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
