"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from docshift.llm import (decontamination, imatch, language_id, maxent_lm, mixing, perspectives, simhash, toxicity,
                          url_filter)
from docshift.llm.tables import connected_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, row int"


def _lower(text):
    return (text or "").encode().lower()


@pytest.fixture(scope="module")
def texts():
    """Invented words: copies, near copies, shared passages, nulls, empty, blank and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["été", "Über", "x."]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = make(120)
    out = [make(rng.randint(3, 300)) for _ in range(40)]
    out += [out[0], out[0], out[1] + " more", make(40) + " " + shared + " " + make(30), make(9) + " " + shared, shared.upper()]
    out += [None, "", "  \n\t", "a", "Ä", "one two", make(9000), "=" * 900, out[5] + "\n" + out[5]]
    return list(enumerate(out)) + [(60, out[2]), (60, out[2]), (None, "no id " + out[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i and i % 2 else None, None if i and i % 5 == 0 else f"s{(i or 0) % 3}", None, "clash", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    prints = []
    for _, text in texts:
        words = _lower(text).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    first = defaultdict(list)
    for g, (doc_id, _) in zip(groups, texts, strict=True):
        first[g] += [doc_id] if doc_id is not None else []
    expected = Counter((d, f"{p:016x}", min(first[g], default=None)) for (d, _), p, g in zip(texts, prints, groups, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(spark, docs).collect())) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_bit_sliced_distances(distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values[1::3] = values[::3] ^ (np.uint64(1) << rng.integers(0, 60, 100).astype(np.uint64)) ^ np.uint64(5)
    for by in (1, 2, 70):
        wanted = np.packbits(np.arange(320) < 300 - by, bitorder="little").view(np.uint64)
        near = simhash.near_pairs(simhash.bit_planes(values), by, wanted, distance)
        assert near.tolist() == [i for i in range(300 - by) if int(values[i] ^ values[i + by]).bit_count() <= distance]


def test_crowds_are_compared_in_tiles(spark):
    values = [(v,) for v in range(64)]  # all within six bits of each other, neighbours within one
    links = simhash.near_links(spark.createDataFrame(values, "fp long"), distance=1, tile=5)
    roots = connected_groups(spark, links)
    assert {r.node for r in roots.collect()} == set(range(1, 64)) and {r.root for r in roots.collect()} == {0}


def test_fingerprints_and_edits(spark, docs, texts):
    lexicon = imatch.build_lexicon(docs, highest_idf=20)
    rows = imatch.compare_with_edits(spark, docs, lexicon).collect()
    order = sorted(((i if i is not None else -1, t or "") for i, t in texts), key=lambda r: -r[0])
    assert len(rows) == len(texts)
    found = {(r.doc_id, r.n_chars): r for r in rows}
    prints = defaultdict(set)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        row, half = found[None if i < 0 else i, len(text)], len(text) // 2
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest() or i == 60
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1) >= (half == 0)
        prints[text].add(row.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


@pytest.mark.parametrize("block_words", [10, 100_000])
def test_benchmark_phrases(spark, docs, texts, block_words):
    long = texts[3][1].split()
    items = [("a", " ".join(long[5:20])), ("b", texts[43][1][30:300].upper()), ("a", "one, TWO"), (None, "Ä"), ("z", None), ("e", " .. ")]
    words = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", _lower(t))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    expected = Counter()
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids - {None}
        expected[doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    index = decontamination.build_index(docs, segment_bytes=5_000)
    rows = decontamination.find_contamination(index, spark.createDataFrame(items, "item_id string, text string"), block_words=block_words)
    assert Counter(tuple(r)[:6] for r in rows.collect()) == expected


def test_short_items_drop_no_documents(spark, tmp_path):
    ten = "one two three four five six seven eight nine tén"
    spark.createDataFrame([("a", "Two, three"), ("b", ten), ("c", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "one two three"), (2, f"so {ten} on"), (3, ten[:-4])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_documents_are_indexed_and_searched_in_one_step(spark, docs, texts, tmp_path):
    items = spark.createDataFrame([("a", " ".join(texts[3][1].split()[5:20])), ("b", texts[43][1][30:300])], "item_id string, text string")
    stored = decontamination.find_contamination(decontamination.build_index(docs), items, block_words=10).collect()
    assert Counter(map(str, decontamination.find_in_documents(docs, items, block_words=10, segment_bytes=5_000).collect())) == Counter(map(str, stored))
    assert any(r.contaminated for r in stored)
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    plan = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # each takes a Python worker of its own


def test_near_phrases(spark):
    docs = spark.createDataFrame([(1, "red x green y blue"), (2, "blue green red"), (3, "red green" + " x" * 30 + " blue")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "red green blue")], "item_id string, text string")
    found = decontamination.find_contamination(decontamination.build_index(docs), items, size=3, within=4)
    assert {r.doc_id: (r.n_hit, r.near_item_ids) for r in found.collect()} == {1: (0, ["i"]), 2: (0, ["i"]), 3: (0, [])}


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, "ann", None),
             (2, 0, None, "?"), (None, 0, "ann", "lost"), (3, 70, "bob", "late"), (3, 1, "bob", "early")]  # made-up chat
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 5
    late, = (r for r in rows if r.conv_id == 3)  # numbers far apart don't part a dialogue
    assert late.text == "<|im_start|>assistant\nearly<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    ann, = (r for r in rows if r.conv_id == 1 and r.perspective == "ann")
    assert ann.text.startswith("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n")
    assert [ann.text[a:b] for a, b in zip(ann.loss_starts, ann.loss_ends, strict=True)] == ["Hi<|im_end|>", "<|im_end|>"]


def test_long_conversations_stay_whole(spark):
    said = [("system", "Be kind.")] + [("ann" if i % 3 else "bob", f"line {i}") for i in range(1, 150)] + [("eve", "late")]  # made-up chat
    turns = [(c, i * step, role, text) for c, step in ((1, 1), (2, 100)) for i, (role, text) in enumerate(said)]
    turns += [(3, 5, "ann", f"same {i:03}") for i in range(130)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    rows = sorted(perspectives.rotate_perspectives(frame).collect(), key=lambda r: r.part)
    assert Counter((r.conv_id, r.perspective) for r in rows) == {(c, p): 3 for c in (1, 2) for p in ("ann", "bob", "eve")} | {(3, "ann"): 3}
    opening = "<|im_start|>system\nBe kind.<|im_end|>\n"
    for conv_id, speaker in {(r.conv_id, r.perspective) for r in rows}:
        own = [r for r in rows if (r.conv_id, r.perspective) == (conv_id, speaker)]
        whole = said if conv_id < 3 else [("ann", f"same {i:03}") for i in range(130)]
        assert [r.n_turns for r in own] == [64, 64, len(whole) - 128]
        assert conv_id == 3 or all(r.text.startswith(opening) for r in own)
        joined = own[0].text + "".join(r.text.removeprefix(opening) for r in own[1:])
        assert joined == perspectives.render(whole, speaker)[0]


def test_language_model_counts_and_gain(spark, docs, texts):
    held = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    rows = maxent_lm.score_documents(spark, docs.withColumn("held_out", held), max_common=50).collect()
    tokens = lambda t: _lower(t).split() + [None]
    count = Counter(w for i, t in texts if i is None or i % 4 != 1 for w in tokens(t))
    total, norm = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    expected = Counter((i, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total,
                        round(sum(log10((count[w] + 0.5) / norm) for w in tokens(t)), 4)) for i, t in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)


def test_class_probabilities_sum_to_one():
    model = maxent_lm.ClassModel.untrained(np.full(256, 1 / 256))
    model.outer[:] = np.random.default_rng(0).normal(size=model.outer.shape)
    model.inner[:] = np.random.default_rng(1).normal(size=model.inner.shape)
    every = maxent_lm.Tokens(np.zeros(256, np.uint64), np.array([0, 256]), np.arange(256, dtype=np.int32), np.full((4, 256), 7, np.int32))
    assert (10 ** model.gain(every) / 256).sum() == pytest.approx(1, abs=1e-4)


def test_mixing_fills_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i < 900 else None if i < 1000 else "small") for i in range(1100)]
    mixed = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in mixed} == set(range(1100)) and max(r.epoch for r in mixed) <= 2
    used, own = Counter(), Counter()
    for r in mixed:
        used[r.source] += r.tokens
    for i, text, source in rows:
        own[source] += len(text.split())
    repeats = {s: used[s] / own[s] for s in own}
    assert repeats["big"] == 1 and 1.9 < repeats["small"] < 2.2 and 1.9 < repeats[None] < 2.2


def test_mixing_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    a = mixing.find_exponent(shares, mixing.MixingTarget(entropy=0.95))
    weights = np.array([0.7, 0.2, 0.1]) ** a
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.95, abs=1e-6)


def test_short_shared_passages_are_cut(spark):
    rng = random.Random(4)
    make = lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(3, 6))) for _ in range(n))
    shared, short, letters, unbroken = make(51), make(49), " ".join(rng.choice("abcdefghij") for _ in range(51)), "".join(rng.choice("abcdefghij") for _ in range(450))
    texts = [f"{make(80)}. {passage} .{make(80)}" for passage in (shared, short, letters, unbroken) for _ in range(2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(shared) < 400 and len(letters) == 101
    assert [p in kept[i] for i, p in enumerate(p for p in (shared, short, letters, unbroken) for _ in range(2))] == [False] * 2 + [True] * 2 + [False] * 4
    assert kept[2] == texts[2] and len(kept[0]) >= len(texts[0]) - len(shared) - 4


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(30))
    rows = [(plain() + (rng.choice([" Rotten.", " lout!"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    tests = [(plain() + " rotten lout", 1), (plain(), 0), (None, 0), ("", 0), (plain() * 500, 0)]
    found = spark.createDataFrame(tests, "text string, toxic int").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score"))
    assert [r.score >= 0.7 for r in found.collect()] == [bool(toxic) for _, toxic in tests]


def test_url_rules_and_terms(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    urls = {"http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://mynet/": ("mynet", "/", None, "allow"),
            "http://x.org/xxx/1": ("x.org", "/xxx/1", None, "block"), "http://x.org/sussexxx": ("x.org", "/sussexxx", None, "allow"),
            "http://free-casino.org/poker#a": ("free-casino.org", "/poker", None, "block"), "free casino": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://x.org?free": ("x.org", "", None, "allow")}
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.url_verdict(F.col("url"), rules).alias("v"))
    assert {r.url: tuple(r.v) for r in frame.collect()} == urls


def test_urls_with_one_or_two_terms(spark):
    urls = {"https://www.poker-bonus.example/": "block", "https://lucky.example/roulette/bets": "block", "https://ads.example/pixel/1.gif": "block",
            "https://shop.example/cheap-viagra": "block", "https://adult-dating.example/en": "block", "https://best-sportsbook.example/": "block",
            "https://city.example/adult-education": "allow", "https://news.example/casino-fire": "allow", "https://a.example/bet/bets": "allow",
            "https://news.example/story?click=1&ad=2#banner": "allow", "https://docs.example/track/changes": "allow",
            "https://a.example/alphabets/freedom": "allow"}  # made-up addresses
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.url_verdict(F.col("url"), ()).verdict.alias("v"))
    assert {r.url: r.v for r in frame.collect()} == urls


def test_languages(spark):
    rng = random.Random(2)
    say = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(2)) for _ in range(20))
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["zu", "ké", "ro"]}  # two made-up languages
    rows = [(say(p), lang) for lang, p in parts.items() for _ in range(50)] + [("zzz", None), (None, "aa")]
    filters = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(say(p), lang) for lang, p in parts.items()] + [(None, "und"), ("", "und"), ("12 %", "und"), (say(parts["aa"]) * 900, "aa")]
    frame = spark.createDataFrame(tests, "text string, lang string").select("lang", language_id.language(F.col("text"), filters).alias("f"))
    assert all(r.f.lang_pred == r.lang and 0 <= r.f.score <= 1 for r in frame.collect())


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    rng = random.Random(8)
    make = lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(5)) for _ in range(n))
    texts = [make(60) for _ in range(12)]
    shared = make(70)
    texts += [texts[0], f"{make(60)} {shared}", f"{make(60)} {shared}", make(40) + " rotten lout", None, None, ""]
    names = ["place", "kept_id", "_s", "_at", "kept", "_block", "row", "s", "block", "tokens_", "copy"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", texts[3])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i == 15)) for i in range(19)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert all(r[n] == f"{n}{i}" for i, r in found.items() for n in names)
    assert not {3, 12, 17} & set(found) and {0, 1, 2, 4, 13, 14} <= set(found)
    assert shared not in found[13].text and found[13].n_chars == len(found[13].text)


def test_blocks_of_a_source_follow_each_other(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", None])) for i in range(700)]
    mixed = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), block_documents=4).collect()
    for source in ("a", "b", None):
        blocks = defaultdict(int)
        for r in mixed:
            if r.source == source:
                blocks[r.epoch, r.position] += r.tokens
        ends, total = 0, None
        for (epoch, position), tokens in sorted(blocks.items()):  # each block begins where the tokens before it end
            total = total or (ends / position if position else None)
            assert abs(position * (total or 0) - ends) < 1e-6 * (total or 1)
            ends += tokens


def test_language_model_scores_stay_with_their_documents(spark):
    rows = [(i, "word " * (i % 97), i % 5 == 1) for i in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)
    found = maxent_lm.score_documents(spark, documents).collect()
    assert sorted((r.doc_id, r.n_tokens, r.held_out) for r in found) == [(i, i % 97 + 1, h) for i, _, h in rows]
