"""Temperature mixing: bring sources closer to equal weights, within a limit on repetition.

A source with token share p gets the weight p^a / sum(p^a).  At a = 1 sources keep their shares, at
a = 0 they are equal.  The exponent is searched, the weights become token budgets, and each source
fills its budget with shuffled blocks of its documents, over and over.  Only DataFrame functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.llm.tables import materialize


@dataclass
class MixingTarget:
    """What the exponent must reach; the entropy is a fraction of that of equal weights."""

    max_repeats: float | None = 2.0
    entropy: float | None = None


def find_exponent(shares: DataFrame, target: MixingTarget, passes: int = 6, points: int = 32) -> float:
    """The exponent nearest to 1 that reaches the entropy, or the one nearest to 0 within the repetition.

    Both change in one direction with the exponent, so each pass tests ``points`` exponents at once
    and goes on between the two that enclose the target.
    """
    low, high = 0.0, 1.0
    for _ in range(passes):
        step = (high - low) / points
        tested = (shares.select("share", F.explode(F.sequence(F.lit(0), F.lit(points))).alias("k"))
                  .withColumn("a", F.lit(low) + F.col("k") * F.lit(step))
                  .withColumn("power", F.pow("share", "a"))
                  .groupBy("k").agg((F.log(F.sum("power")) - F.sum(F.col("power") * F.col("a") * F.log("share"))
                                     / F.sum("power")).alias("entropy"),
                                    (F.max(F.pow("share", F.col("a") - 1)) / F.min(F.pow("share", F.col("a") - 1)))
                                    .alias("repeats"), F.log(F.count("*")).alias("most")))
        if target.entropy is not None:
            met = [r.k for r in tested.where(F.col("entropy") >= F.col("most") * target.entropy - 1e-12).collect()]
            k = max(met, default=0)
        else:
            met = [r.k for r in tested.where(F.col("repeats") <= target.max_repeats + 1e-12).collect()]
            k = min(met, default=points) - 1
        low, high = low + max(k, 0) * step, low + min(max(k, 0) + 1, points) * step
    return low if target.entropy is not None else high


def mix_sources(spark: SparkSession, documents: DataFrame, target: MixingTarget | None = None,
                budget_tokens: float | None = None, block_documents: int = 128, seed: int = 0) -> DataFrame:
    """``documents`` as a training mixture: a row for each time that a document is used.

    Needs doc_id, text and source; adds tokens, weight (of the source), epoch (0 for the first use) and
    position (0 to 1; sort by it to train on all sources in proportion), in place of columns of these
    names.  Without ``budget_tokens`` the mixture is the smallest that uses every document.  A source
    has at least 64 blocks if it can and goes over its budget by less than one.  Null sources are a source of their own, and an empty
    or null text counts as one token.
    """
    target = target or MixingTarget()
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = materialize(spark, documents.select(
        F.col("source").alias("s"), place.alias("place"), F.greatest(words, F.lit(1)).cast("long").alias("tokens")), "mixing")
    sources = sized.groupBy("s").agg(F.sum("tokens").alias("own"), F.count("*").alias("documents"))
    total = sources.agg(F.sum("own")).first()[0] or 1
    sources = materialize(spark, sources.withColumn("share", F.col("own") / F.lit(float(total))), "mixing")
    a = find_exponent(sources, target)
    power = F.pow("share", F.lit(a))
    norm, most = sources.agg(F.sum(power), F.max(F.pow("share", F.lit(1 - a)))).first()
    tokens = budget_tokens or total * (most or 1) * (norm or 1)
    sources = (sources.withColumn("weight", power / F.lit(float(norm or 1)))
               .withColumn("budget", F.col("weight") * F.lit(float(tokens)))
               .withColumn("blocks", F.greatest(F.ceil(F.col("documents") / block_documents), F.least("documents", F.lit(64)))))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (rows.join(sources.select(F.col("s").alias("own_source"), "blocks"), F.col("s").eqNullSafe(F.col("own_source")))
                .withColumn("block", F.pmod("place", "blocks")).drop("own_source", "blocks"))

    uses = (in_blocks(sized).groupBy("s", "block").agg(F.sum("tokens").alias("size"))
            .join(sources.withColumnRenamed("s", "own_source"), F.col("s").eqNullSafe(F.col("own_source"))).drop("own_source")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("own")).cast("int"))))
            .withColumn("turn", F.xxhash64(F.lit(seed), "s", "epoch", "block")))
    schedule = (_begins(uses).where(F.col("begin") < F.col("budget") - 0.5)
                .select(F.col("s").alias("its_source"), F.col("block").alias("its_block"), "weight", "epoch",
                        (F.col("begin") / F.col("budget")).alias("position")))
    kept = [c for c in documents.columns if c not in ("tokens", "weight", "epoch", "position")]
    rows = documents.select(F.col("source").alias("s"), place.alias("place"), words.cast("long").alias("tokens"), F.struct(*kept).alias("row"))
    return (in_blocks(rows).join(schedule, F.col("s").eqNullSafe(F.col("its_source")) & (F.col("block") == F.col("its_block")))
            .select("row.*", "tokens", "weight", "epoch", "position"))


def _begins(uses: DataFrame) -> DataFrame:
    """``uses`` of blocks with begin, the tokens of those before them in their source, by epoch and turn.

    They are added up within 4,096 stretches of each epoch, so no task orders all blocks of a source.
    """
    uses = uses.withColumn("stretch", F.shiftright("turn", 52))
    before = lambda keys, *order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = uses.groupBy("s", "epoch", "stretch").agg(F.sum("size").alias("whole"))
    sums = sums.select(F.col("s").alias("s_"), F.col("epoch").alias("epoch_"), F.col("stretch").alias("stretch_"),
                       (F.sum("whole").over(before(["s"], "epoch", "stretch")) - F.col("whole")).alias("earlier"))
    within = F.sum("size").over(before(["s", "epoch", "stretch"], "turn", "block")) - F.col("size")
    same = F.col("s").eqNullSafe(F.col("s_")) & (F.col("epoch") == F.col("epoch_")) & (F.col("stretch") == F.col("stretch_"))
    return uses.withColumn("within", within).join(sums, same).withColumn("begin", F.col("earlier") + F.col("within"))
