"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks, so a task never holds the encoding of a whole one.  Two
neighbouring chunks are joined where a word begins in both encodings: a tokenizer splits a text into words
from left to right and looks at nothing before the word, so from a common beginning on, both encodings are
those of the whole text.  If the overlap has no such place, the earlier chunk grows until it has one or ends
with the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 300_000


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation and padding, for use by one task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Chunk:
    """The encoding of ``text[begin:end]``: ids, where each token begins, and which tokens begin a word."""

    def __init__(self, tokenizer, text: str, begin: int, end: int) -> None:
        found = tokenizer.encode(text[begin:end], add_special_tokens=False)
        self.begin, self.end, self.ids = begin, end, found.ids
        words, starts = found.word_ids, found.offsets
        self.words = {begin + starts[i][0]: i for i in range(1, len(words)) if words[i] is not None and words[i] != words[i - 1]}


def encode_long(tokenizer, text: str, chunk: int = 32_768, overlap: int = 512) -> Iterator[list[int]]:
    """The token ids of ``text`` as the tokenizer gives them for the whole, in consecutive parts."""
    edge = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)  # a cut may hide so much
    overlap = max(overlap, 4 * edge)
    chunk = max(chunk, 2 * overlap)
    left, done = _Chunk(tokenizer, text, 0, min(chunk, len(text))), 0
    while left.end < len(text):
        begin = left.end - overlap
        right = _Chunk(tokenizer, text, begin, min(begin + chunk, len(text)))
        while True:
            common = [at for at, i in left.words.items() if begin + edge <= at <= left.end - edge and i >= done and at in right.words]
            if common or left.end == len(text):
                break
            left = _Chunk(tokenizer, text, left.begin, min(len(text), left.end + max(overlap, left.end - left.begin)))
            if left.end > right.end:  # the overlap reaches as far as the later chunk
                right = _Chunk(tokenizer, text, begin, min(len(text), left.end + chunk))
        if not common:
            break
        at = max(common)
        yield left.ids[done:left.words[at]]
        left, done = right, right.words[at]
    yield left.ids[done:]


def token_counts(text: Column, definition: str, chunk: int = 32_768, overlap: int = 512, separate_words: bool = False) -> Column:
    """Struct (n_bytes, n_tokens): UTF-8 bytes and tokens of a text; null counts as empty.

    ``definition`` is the tokenizer's JSON text, which goes to the tasks, so executors need no such file.
    Special tokens are not added; their strings in a text count as the tokenizer's default has it.
    ``separate_words`` says that its tokens neither hold nor depend on white space: texts of up to ``chunk``
    characters are then encoded word by word, each different word once.
    """
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition)
        known: dict[bytes, int] = {}

        def short(texts: list[str]) -> list[int]:
            if not separate_words:
                return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            words = [t.encode().split() for t in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = [w for w in set().union(*words) if w not in known]
            encoded = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            known.update(zip(new, (len(e.ids) for e in encoded), strict=True))
            return [sum(map(known.__getitem__, w)) for w in words]

        for column in columns:
            counts = []
            for at in range(0, len(column), 128):
                texts = [t or "" for t in column[at:at + 128].to_pylist()]
                found = iter(short([t for t in texts if len(t) <= chunk]))
                counts += [next(found) if len(t) <= chunk else sum(map(len, encode_long(tokenizer, t, chunk, overlap))) for t in texts]
            yield pa.array(counts, pa.int64())

    tokens = F.arrow_udf(count, "long")
    return F.struct(F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))


def count_documents(documents: DataFrame, definition: str, limit: int, **options) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``documents`` (doc_id, text and others)."""
    counted = documents.select("doc_id", token_counts(F.col("text"), definition, **options).alias("found"))
    return counted.select("doc_id", "found.*", (F.col("found.n_tokens") > limit).alias("over_limit"))
