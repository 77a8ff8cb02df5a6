"""A maximum-entropy language model over hashed n-gram and skip features.

A word's probability is that of its class given the words before it, times the word's share of its
class.  The class is found in two steps of 16, each a softmax over the summed weights of the hashed
features, so a word costs 32 outputs instead of one for each word.  Every training task takes gradient
steps over its own documents, and the weights are averaged.  Shares come from counts of all training words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.tables import materialize
from docshift.llm.text_arrays import LOWER, NOT_SPACE, Lookup, RollingHash, mix, slices, split_words, sums_by_text

_STEP = 16  # classes are numbered 16 * first step + second step
_BUCKETS = 1 << 12
_BATCH = 1 << 15
END = np.uint64(0x5851F42D4C957F2D)  # the hash of the end of a text


@dataclass
class Tokens:
    """Words and ends of some texts in order, with their class and the buckets of their features."""

    hash: np.ndarray
    first: np.ndarray
    classes: np.ndarray
    features: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray, rolling: RollingHash) -> Tokens:
    """Class 0 is the end of a text; the class of a word follows from its first two bytes."""
    words = split_words(data, offsets, NOT_SPACE, rolling)
    first = words.first + np.arange(len(offsets))
    place = np.arange(len(words.hash)) + words.text
    hashes, classes = np.full(first[-1], END), np.zeros(first[-1], np.uint64)
    hashes[place] = words.hash
    second = np.where(words.end - words.start > 1, LOWER[data[np.minimum(words.start + 1, len(data) - 1)]], 0)
    start = LOWER[data[words.start]].astype(np.uint64) << np.uint64(8) | second.astype(np.uint64)
    classes[place] = mix(start + np.uint64(1)) % np.uint64(_STEP * _STEP - 1) + np.uint64(1)
    since = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    features = np.zeros((4, len(hashes)), np.int32)

    def bucket(values: np.ndarray, kind: int) -> np.ndarray:
        return (mix(values * np.uint64(8) + np.uint64(kind)) >> np.uint64(52)).astype(np.int32)

    for back in (1, 2, 3):  # the last word, and the two before it by themselves
        features[back - 1, back:] = np.where(since[back:] >= back, bucket(hashes[:-back], back), back)
    features[3, 2:] = np.where(since[2:] >= 2, bucket(classes[:-2] << np.uint64(8) | classes[1:-1], 4), 0)
    return Tokens(hashes, first, classes.astype(np.int32), features)


@dataclass
class ClassModel:
    """Weights of the two softmaxes by feature bucket, and the classes' shares of all training tokens."""

    outer: np.ndarray  # [bucket, first step]
    inner: np.ndarray  # [bucket * 16 + first step, second step]
    share: np.ndarray

    @classmethod
    def untrained(cls, share: np.ndarray) -> ClassModel:
        return cls(np.zeros((_BUCKETS, _STEP), np.float32), np.zeros((_BUCKETS * _STEP, _STEP), np.float32), share)

    def parts(self, features: np.ndarray, outer_class: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(weights, their rows, probabilities) of either step."""
        shares = np.maximum(self.share, 1e-12).reshape(_STEP, _STEP)
        log_outer, log_share = np.log(shares.sum(axis=1)).astype(np.float32), np.log(shares).astype(np.float32)
        for weights, rows, prior in ((self.outer, features, log_outer),
                                     (self.inner, features * _STEP + outer_class, np.take(log_share, outer_class, axis=0))):
            scores = reduce(np.add, (np.take(weights, r, axis=0) for r in rows), prior)
            np.exp(np.minimum(scores, 60, out=scores), out=scores)
            scores /= (scores @ np.ones(_STEP, np.float32))[:, None]
            yield weights, rows, scores

    def gain(self, found: Tokens) -> np.ndarray:
        """log10 of how much likelier each token's class is here than on average."""
        out = np.empty(len(found.hash))
        for at in range(0, len(out), _BATCH):
            some = slice(at, at + _BATCH)
            outer, inner = np.divmod(found.classes[some], _STEP)
            each = np.arange(len(outer)) * _STEP
            (_, _, p), (_, _, q) = self.parts(found.features[:, some], outer)
            chance = np.maximum(p.ravel()[each + outer].astype(float) * q.ravel()[each + inner], 1e-30)
            out[some] = np.log10(chance / np.take(self.share, found.classes[some]))
        return out

    def learn(self, found: Tokens, squares: list[np.ndarray], rate: float) -> None:
        """A gradient step for every batch of tokens, with a rate of its own for each weight."""
        for at in range(0, len(found.hash), _BATCH):
            some = slice(at, at + _BATCH)
            steps = np.divmod(found.classes[some], _STEP)
            for (weights, rows, p), square, right in zip(self.parts(found.features[:, some], steps[0]), squares, steps, strict=True):
                p.ravel()[np.arange(len(right)) * _STEP + right] -= 1
                wrong = p.ravel().astype(float)
                gradient = sum(np.bincount((r[:, None] * _STEP + np.arange(_STEP)).ravel(), wrong, weights.size) for r in rows)
                gradient = gradient.astype(np.float32).reshape(weights.shape)
                square += gradient * gradient
                weights -= rate * gradient / np.sqrt(square)


def count_tokens(documents: DataFrame) -> DataFrame:
    """(token, class, n) for all different tokens of ``documents`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text"), 4 << 20):
                found = tokens(data, offsets, rolling)
                token, at, n = np.unique(found.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(found.classes[at]), pa.array(n)],
                                                 ["token", "class", "n"])

    return (documents.select("text").mapInArrow(count, "token long, class int, n long")
            .groupBy("token", "class").agg(F.sum("n").alias("n")))


def train(documents: DataFrame, share: np.ndarray, rounds: int = 2, rate: float = 0.2) -> ClassModel:
    """One pass over all ``documents`` (text) in ``rounds`` parts, with averaged weights after each."""
    model = ClassModel.untrained(share)
    context = documents.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for number in range(rounds):
        sent = context.broadcast((model.outer, model.inner))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rolling, seen = RollingHash(), 0
            old = sent.value
            own = ClassModel(old[0].copy(), old[1].copy(), share)
            squares = [np.full_like(own.outer, 1), np.full_like(own.inner, 1)]
            for batch in batches:
                for _, _, data, offsets in slices(batch.column("text")):
                    found = tokens(data, offsets, rolling)
                    own.learn(found, squares, rate)
                    seen += len(found.hash)
            if seen:
                change = np.concatenate([(own.outer - old[0]).ravel(), (own.inner - old[1]).ravel()])
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([change.astype(np.float16).tobytes()])], ["seen", "change"])

        def weighted(row: tuple[int, bytes]) -> tuple[int, np.ndarray]:
            return row[0], np.frombuffer(row[1], np.float16).astype(np.float32) * np.float32(row[0])

        changes = documents.select("text").where(F.coalesce(part, F.lit(0)) == number).mapInArrow(learn, "seen long, change binary")
        seen, change = changes.rdd.map(weighted).treeAggregate(
            (0, np.float32(0)), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if seen:
            outer, inner = np.split(change / np.float32(seen), [model.outer.size])
            model = ClassModel(model.outer + outer.reshape(model.outer.shape), model.inner + inner.reshape(model.inner.shape), share)
    return model


def score_documents(spark: SparkSession, documents: DataFrame, max_common: int = 1 << 21) -> DataFrame:
    """log10 probability of every text of ``documents`` (doc_id, text, held_out), learned from those not held out.

    n_tokens counts words and one end; n_known those seen in training, train_tokens all seen there.
    base_score uses smoothed word frequencies alone, score the model.  A word that training never saw has
    the same small probability in both.  Null texts are empty.

    Up to ``max_common`` of the most frequent words are looked up in a broadcast, all others in a join.
    """
    training = documents.where(~F.col("held_out"))
    vocabulary = materialize(spark, count_tokens(training), "language_model")
    sizes = {r.size: r.words for r in vocabulary.groupBy(F.floor(F.log2("n")).alias("size")).agg(F.count("*").alias("words")).collect()}
    total, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = total + 0.5 * (words + 1)
    common_from = 1 << max(sizes, default=0) + 1
    room = max_common
    while common_from > 1 and sizes.get(common_from.bit_length() - 2, 0) <= room:
        common_from //= 2
        room -= sizes.get(common_from.bit_length() - 1, 0)
    share = np.zeros(_STEP * _STEP)
    for row in vocabulary.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        share[row["class"]] = row["n"]
    share = np.maximum(share, 1e-9) / max(share.sum(), 1e-9)
    model = train(training, share)
    common = vocabulary.where(F.col("n") >= common_from).select("token", "n").toArrow().to_pandas()
    keys = common["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    sent = spark.sparkContext.broadcast((model.outer, model.inner, keys[order], np.log10((common["n"].to_numpy(float)[order] + 0.5) / norm)))
    unseen = float(np.log10(0.5 / norm))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, (outer, inner, keys, logs) = RollingHash(), sent.value
        model, lookup = ClassModel(outer, inner, share), Lookup(keys)
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                found = tokens(data, offsets, rolling)
                at, gain = lookup(found.hash), model.gain(found)
                known = at >= 0
                rare = np.flatnonzero(~known)
                base = np.where(known, logs[at] if len(logs) else 0, 0)
                row = batch.column("row")[start:end]
                text = np.searchsorted(found.first, rare, "right") - 1
                whole, none = np.diff(found.first), np.zeros(len(rare), np.int64)
                # a row for each text, under a key that no word has, and one for each rare word
                yield pa.RecordBatch.from_arrays(
                    [*(pa.concat_arrays([own, own.take(pa.array(text))]) for own in (batch.column(c)[start:end] for c in ("doc_id", "held_out", "row"))),
                     pa.array(np.r_[mix(row.to_numpy().astype(np.uint64)), found.hash[rare]].view(np.int64)),
                     pa.array(np.r_[whole, none]), pa.array(np.r_[sums_by_text(known, found.first), none]),
                     pa.array(np.r_[sums_by_text(base, found.first), none]),
                     pa.array(np.r_[sums_by_text(np.where(known, gain, 0), found.first), gain[rare]])],
                    ["doc_id", "held_out", "row", "token", "tokens", "known", "base", "gain"])

    numbered = documents.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row"))
    # the ids go along: numbered a second time, rows in another order would get other numbers
    parts = numbered.mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, row long, token long, "
                                       "tokens long, known long, base double, gain double")
    rare = vocabulary.where(F.col("n") < common_from).select("token", "n")
    word = F.col("tokens") == 0
    seen = word & F.col("n").isNotNull()
    scored = (parts.join(rare, "token", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"), F.sum("tokens").alias("n_tokens"), F.sum(F.when(seen, 1).otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.when(seen, F.log10((F.col("n") + 0.5) / norm)).when(word, unseen).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(seen | ~word, F.col("gain")).otherwise(0.0)).alias("gain")))
    return (scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).alias("train_tokens"), "base_score",
                          (F.col("base_score") + F.col("gain")).alias("score")))
