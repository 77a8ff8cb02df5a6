"""Language identification with Bloom filters whose slots hold one bit per language.

A filter slot is a bitmask of languages, so three lookups and two ANDs tell every language that has
a character sequence of four bytes.  A text goes to the language with the most hits after taking off
those that the filter's fill makes by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.text_arrays import ALPHANUMERIC, LOWER, slices

UNDETERMINED = "und"
_LETTERS = np.where(ALPHANUMERIC & ((np.arange(256) < 48) | (np.arange(256) > 57)), LOWER, 32).astype(np.uint8)
_BLANK = np.uint32(0x20202020)
_PAD = 3  # blanks around each text, so no sequence of four reaches into another text
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@dataclass
class LanguageFilters:
    """``words[w][slot]``: bit b is set if language 64 * w + b may have the sequences of the slot."""

    languages: list[str]
    bits: int
    words: np.ndarray
    by_chance: np.ndarray  # probability that a sequence is found in a language that lacks it


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of four bytes as a number, and where each text's sequences begin."""
    texts = len(offsets) - 1
    padded = np.full(len(data) + _PAD * (texts + 1), 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(_PAD * np.arange(1, texts + 1), np.diff(offsets))] = _LETTERS[data]
    wide = padded.astype(np.uint32)
    codes = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return codes, offsets + _PAD * np.arange(texts + 1)


def _slots(codes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for factor in _HASHES:
        yield ((codes ^ codes >> np.uint32(15)) * factor) >> np.uint32(32 - bits)


def train(examples: DataFrame, sequences_per_language: int = 20_000, clearly_rarer: float = 0.1,
          bits: int = 20) -> LanguageFilters:
    """Fill the filters from ``examples`` (text, lang); take a bounded sample of each language first.

    A language keeps its most frequent sequences, without those that are ``clearly_rarer`` in it than
    in some other language, as stray foreign passages bring them in.  Rows without lang are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for start, end, data, offsets in slices(batch.column("text")):
                codes, first = _sequences(data, offsets)
                order = {name: i for i, name in enumerate(dict.fromkeys(names[start:end]))}
                number = np.repeat([order[name] for name in names[start:end]], np.diff(first))
                pairs, n = np.unique(number.astype(np.uint64) << np.uint64(32) | codes[:len(number)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(list(order), object)[(pairs >> np.uint64(32)).astype(int)], pa.string()),
                     pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "code", "n"])

    counts = (examples.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, code long, n long")
              .where(F.col("code") != int(_BLANK)).groupBy("lang", "code").agg(F.sum("n").alias("n")))
    rows = counts.toArrow().to_pandas()  # bounded by the sample
    rows["rate"] = rows["n"] / rows.groupby("lang")["n"].transform("sum")
    rows = rows[rows["rate"] >= clearly_rarer * rows.groupby("code")["rate"].transform("max")]
    rows = rows.sort_values(["lang", "n", "code"], ascending=[True, False, True]).groupby("lang").head(sequences_per_language)
    languages = sorted(rows["lang"].unique())
    words = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
    fill = np.zeros(len(languages))
    for i, language in enumerate(languages):
        codes = rows.loc[rows["lang"] == language, "code"].to_numpy().astype(np.uint32)
        slots = np.unique(np.concatenate(list(_slots(codes, bits))))
        words[i // 64][slots] |= np.uint64(1 << i % 64)
        fill[i] = len(slots) / (1 << bits)
    return LanguageFilters(languages, bits, words, fill ** len(_HASHES))


def language(text: Column, filters: LanguageFilters) -> Column:
    """(lang_pred, score) of ``text``; the score is the share of its sequences found in that language.

    A null text, one without a letter, and every text when nothing was learned are ``und``, score 0.
    Equal counts go to the language that comes first in the alphabet.
    """
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*filters.languages, UNDETERMINED], object)
        words = filters.words.astype(np.uint8) if len(filters.languages) <= 8 else filters.words
        for column in columns:
            chosen, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for start, end, data, offsets in slices(column) if len(names) > 1 else ():
                codes, first = _sequences(data, offsets)
                real = codes != _BLANK
                first = np.r_[0, np.cumsum(real)][np.minimum(first, len(codes))]
                a, b, c = (words[:, slot] for slot in _slots(codes[real], filters.bits))
                found = a & b & c
                total = np.diff(first)
                hits = np.stack([np.diff(np.r_[0, np.cumsum(found[i // 64] >> found.dtype.type(i % 64) & found.dtype.type(1),
                                                            dtype=np.int64)][first]) for i in range(len(names) - 1)])
                real_hits = (hits - total * filters.by_chance[:, None]) / (1 - filters.by_chance[:, None])
                chosen[start:end] = real_hits.argmax(axis=0)
                score[start:end] = np.clip(real_hits.max(axis=0) / np.maximum(total, 1), 0, 1)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            chosen[~letters], score[~letters] = len(names) - 1, 0
            yield pa.StructArray.from_arrays([pa.array(names[chosen], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)
