"""Token counts and alignments against the tokenizer libraries themselves, on invented texts with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

from docshift.llm import pair_index, token_alignment, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PARTS = ["a", "the", "wording", " ", "  ", "'s", "1", "22", "é", "é", "́", "<|endoftext|>", "<|startoftext|>", "<|end", "!!", "\n", "\t ",
         "日本語", "İ", " ", "'ll", " ", "\x1c", "🙂", "Σ ", "▁", "<0x41>", "<s>", "\r\n", "▁▁"]
SCHEMA = "doc_id long, text string, n_tokens string, place int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice(PARTS[:25] if rng.random() < 0.9 else PARTS) + rng.choice(["", " "]) for _ in range(n))
    out = [make(rng.choice([1, 5, 60, 400])) for _ in range(120)]
    return [*out, out[3], out[3], None, "", " ", "  ", "x ", "word " * 9000, "ab" * 9000, "a b  c "]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i % 9 else None, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_chunks_equal_the_whole_encoding(name):
    tokenizer = token_counts.load_tokenizer(Path(FOLDER, name).read_text())
    rng = random.Random(1)
    for _ in range(300):
        some = rng.sample(PARTS, rng.choice([2, len(PARTS)]))
        text = "".join(rng.choice(some) for _ in range(rng.choice([50, 900])))
        spliced = [i for part in token_counts.encode_long(tokenizer, text, 64, 8) for i in part]
        assert spliced == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk", [64, 32_768])
def test_counts_are_those_of_the_library(documents, texts, chunk):
    definition = Path(FOLDER, "word_bpe_49k.json").read_text()
    found = token_counts.count_documents(documents, definition, 50, chunk=chunk, overlap=16, separate_words=True).collect()
    tokenizer = token_counts.load_tokenizer(definition)
    want = [(len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted((n, c, c > 50) for n, c in want)
    assert token_counts.count_documents(documents.limit(0), definition, 50).count() == 0


def _align(texts, bytes_json, pieces_model):
    """Plain version: every token's byte range against every other's."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tokens, b_tokens = Tokenizer.from_str(bytes_json), sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
    a_tokens.encode_special_tokens = True
    byte_of = token_alignment._byte_of_character()
    every = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in a_tokens.id_to_token(i))) for i in a_tokens.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_tokens.encode(text or "") for p in [b_tokens.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            every.append(None)
            continue
        ranges, ends = [], []
        for tokens in (a, b):
            at, own = 0, []
            for i, t in tokens:
                own.append((i, at, at + len(t)))
                at += len(t)
            ranges.append(own)
            ends.append({end for _, _, end in own})
        links, first = [], 0
        for i, begin, end in ranges[0]:
            while ranges[1][first][2] <= begin:
                first += 1
            j = first
            while j < len(ranges[1]) and ranges[1][j][1] < end:
                links.append((i, ranges[1][j][0]))
                j += 1
        groups, begin = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for i, _, e in own if begin < e <= end) for own in ranges) if len(whole) < 5000 else "")
            begin = end
        every.append((len(a), len(b), groups, links))
    counts = Counter(link for found in every if found for link in found[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
             sha256(";".join(f[2]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "") for f in every]


@pytest.mark.parametrize("max_pairs", [1 << 24, 300])
def test_alignment_matches_plain_version(spark, documents, texts, max_pairs, monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED", 200)
    files = Path(FOLDER, "byte_bpe_50k.json").read_text(), Path(FOLDER, "piece_bpe_32k.model").read_bytes()
    found = token_alignment.align_documents(spark, documents, *files, max_pairs=max_pairs)
    long = lambda row: (*row[:6], "" if row[0] > 5000 else row[6])
    want = _align(texts, *files)
    assert sum(w[0] == 0 for w in want) < len(want) / 2
    assert sorted(long(tuple(r)[1:]) for r in found.collect()) == sorted(map(long, want))
    assert token_alignment.align_documents(spark, documents.limit(0), *files).count() == 0


def test_stretches_are_encoded_once(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "encoded")

    class Logged(token_alignment.Aligner):
        def __call__(self, parts):
            with open(log, "a") as file:
                file.writelines(f"{p}\n" for p in parts)
            return super().__call__(parts)

    monkeypatch.setattr(token_alignment, "Aligner", Logged)
    files = Path(FOLDER, "byte_bpe_50k.json").read_text(), Path(FOLDER, "piece_bpe_32k.model").read_bytes()
    documents = spark.createDataFrame([(1, "some words and some more words"), (2, "more words")], "doc_id long, text string").coalesce(1)
    assert token_alignment.align_documents(spark, documents, *files).count() == 2
    token_alignment.align_documents(spark, documents, *files, max_pairs=1).collect()
    assert sorted(Path(log).read_text().splitlines()) == sorted([" some", " words", " and", " more"] * 2)


def test_perfect_hash_places_every_key_once():
    import numpy as np

    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 20_000).astype(np.uint64))
    own = keys[pair_index.bucket_of(keys) == 7]
    sizes, bits = pair_index.build_hash(own)
    index = pair_index.PairIndex([{"bucket": 7, "sizes": sizes.tobytes(), "bits": bits.tobytes()}])
    assert sorted(index.places(own)) == list(range(len(own)))
    index.add(own, np.arange(len(own)) + 1)
    assert index(own).tolist() == list(range(1, len(own) + 1))
    assert not index(np.setdiff1d(keys, own)).any() and not index(own + np.uint64(1 << 50)).any()
