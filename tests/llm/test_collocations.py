"""Phrase mining against plain counting, on invented texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from docshift.llm import collocations

SCHEMA = "doc_id long, text string, lang string, word string, count int"


def _texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeimnst") for _ in range(rng.randint(1, 5))) for _ in range(60)] + ["Été", "été", "x\u000by", "\x1c"]
    phrases = [" ".join(rng.choice(words) for _ in range(n)) for n in (2, 3, 4, 4, 5, 6)]
    make = lambda n: "".join((rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words)).upper() * rng.choice([1, 1, 1, 2])
                             + rng.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n"]) for _ in range(n))
    rows = [(make(rng.choice([1, 30, 300])), rng.choice(["en", "en", "fr", None])) for _ in range(300)]
    return [*rows, (None, "en"), ("", None), (" .,", "de"), ("a " * 5000, "en"), rows[3], rows[3]]


def _plain(rows, least, top, absorbed):
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, total = Counter(), 0
        for text, own in rows:
            if (own or "und") == lang:
                for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
                    words = [w for w in re.split(rb"[ \t]+", piece) if w]
                    total += len(words)
                    counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, f in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * f >= absorbed * counts[p[i:j]]}
        ranked = []
        for p, a in chosen.items():
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, b" ".join(p), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [1 << 20, 500])
def test_phrases_match_plain_counting(spark, entries, monkeypatch):
    monkeypatch.setattr(collocations, "ENTRIES", entries)
    rows = _texts()
    documents = spark.createDataFrame([(i, t, lang, "clash", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    want = _plain(rows, 5, 200, 80)
    assert len(want) > 300
    assert sorted(map(tuple, collocations.mine_phrases(spark, documents, least=5, top=200).collect())) == want


def test_tables_without_phrases(spark):
    documents = spark.createDataFrame([(1, None, "en", "", 1), (2, "one two", None, "", 1)], SCHEMA)
    assert collocations.mine_phrases(spark, documents).count() == 0
    assert collocations.mine_phrases(spark, documents.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [3, 17, 40, 64])
def test_filters_give_entries_back(bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 2 ** bits, 3000, np.uint64, endpoint=bits < 64) % np.uint64(2 ** bits - 1) for _ in range(2)]
    left, right = collocations._scatter(*ids, bits)
    assert all(np.array_equal(a, b) for a, b in zip(collocations._scatter(left, right, bits, back=True), ids, strict=True))
    entries = collocations._sum_equal(left, right, np.arange(3000))
    found = collocations.unpack_filter(collocations.pack_filter(*entries, bits), bits)
    assert all(np.array_equal(a, b) for a, b in zip(found, entries, strict=True))
