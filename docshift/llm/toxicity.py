"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, word pairs and pairs with one word between them.  They are learned
with FTRL-proximal: each coordinate has its own rate, and the L1 term leaves exact zeros, so a model
is a short list of weights that fits in a broadcast.  Shards of a bounded sample of labelled texts
are trained apart and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.text_arrays import ALPHANUMERIC, RollingHash, Lookup, Words, mix, slices, split_words

_BIAS = np.uint64(0)
_PAIR, _SKIP = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class ToxicityModel:
    """Weights by feature hash, sorted by hash; the bias is apart."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature hash) of every word, adjacent pair and skip pair."""
    text, h = words.text, words.hash
    yield text, h
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = text[gap:] == text[:-gap]
        yield text[gap:][same], mix(h[:-gap] * salt + h[gap:])[same]


def _train_shard(texts: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float,
                 l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over texts given as arrays of distinct features; returns features and weights."""
    features, seen = np.unique(np.concatenate([np.r_[_BIAS, t] for t in texts]), return_counts=True)
    features = features[seen >= 2]  # what a single text has teaches nothing about others
    known = Lookup(features)
    rows = [at[at >= 0] for at in (known(np.r_[_BIAS, t]) for t in texts)]
    z, n = np.zeros(len(features)), np.zeros(len(features))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        strong = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -strong / ((beta + np.sqrt(n[at])) / alpha + l2)

    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(labels > 0.5, 0.5 / share, 0.5 / (1 - share))  # both labels weigh the same
    for _ in range(epochs):
        for row, label, weight in zip(rows, labels, importance, strict=True):
            w = weights(row)
            gradient = weight * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
            step = (np.sqrt(n[row] + gradient ** 2) - np.sqrt(n[row])) / alpha
            z[row] += gradient - step * w
            n[row] += gradient ** 2
    w = weights(slice(None))
    return features[w != 0], w[w != 0]


def train(examples: DataFrame, shard_rows: int = 5_000, epochs: int = 8, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 6.0, l2: float = 0.0) -> ToxicityModel:
    """Fit a model to ``examples`` (text, label 0 or 1); take a bounded sample first.

    Rows without a label are left out and a null text is an empty one.  Without examples every
    score is 0.5.
    """
    def fit(shard: pa.Table) -> pa.Table:
        rolling, texts = RollingHash(), []
        for start, end, data, offsets in slices(shard.column("text")):
            found = list(_features(split_words(data, offsets, ALPHANUMERIC, rolling)))
            text, feature = (np.concatenate(x) for x in zip(*found, strict=True))
            feature = feature[np.argsort(text, kind="stable")]
            for own in np.split(feature, np.cumsum(np.bincount(text, minlength=end - start))[:-1]):
                texts.append(np.unique(own))
        features, weights = _train_shard(texts, shard.column("label").to_numpy(), epochs, alpha, beta, l1, l2)
        return pa.table({"feature": features.view(np.int64), "weight": weights})

    examples = examples.where("label is not null")
    shards = max(1, round(examples.count() / shard_rows))
    rows = (examples.select("text", F.col("label").cast("double").alias("label"),
                            F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInArrow(fit, "feature long, weight double")
            .groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toArrow().to_pandas())
    features = rows["feature"].to_numpy(np.int64).view(np.uint64)
    weights = rows["weight"].to_numpy(float)[np.argsort(features)]
    features = np.sort(features)
    bias = float(weights[features == _BIAS].sum())
    return ToxicityModel(features[features != _BIAS], weights[features != _BIAS], bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that ``text`` is toxic; a null or empty text scores the bias alone."""
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rolling, lookup = RollingHash(), Lookup(model.features)
        near = np.zeros(1 << 20, bool)  # most features have no weight: rule them out by their last bits
        near[model.features & np.uint64(0xFFFFF)] = True
        for column in columns:
            out = np.full(len(column), model.bias)
            for start, _, data, offsets in slices(column):
                for number, feature in _features(split_words(data, offsets, ALPHANUMERIC, rolling)):
                    maybe = near[feature & np.uint64(0xFFFFF)]
                    number, feature = number[maybe], feature[maybe]
                    at = lookup(feature)
                    pairs = np.unique(np.stack([number[at >= 0], at[at >= 0]]), axis=1)
                    np.add.at(out, start + pairs[0], model.weights[pairs[1]])
            yield pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return F.arrow_udf(score, "double")(text)
