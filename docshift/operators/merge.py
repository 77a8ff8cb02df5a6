"""Keyed merges of a change batch into a target table: replace, insert-if-absent, append.

Design for scale:

* "one row per key" is an aggregate of ``max``/``min`` over a struct whose leading fields
  are the ordering columns.  It has a partial (map-side) phase, so a key holding a third of
  the batch reaches the final phase as one row per task, unlike a window sort over that key.
* target/batch conflicts are anti/semi joins on the key.  Spark broadcasts the batch side at
  run time only when AQE measures it under ``spark.sql.autoBroadcastJoinThreshold``; otherwise
  both sides shuffle on the key and skewed partitions are split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.operators.mapping import col_of
from docshift.spec import SpecError


def keep_one_per_key(df: DataFrame, key: list[str], order: list[str], pick: str = "last",
                     count_as: str | None = None) -> DataFrame:
    """One row per key: the greatest (``last``) or smallest (``first``) by ``order``.

    Ordering compares the ``order`` columns left to right with nulls lowest; the remaining
    columns break any tie left, so the result is deterministic.  ``count_as`` names a further
    column with the number of rows that the key has.
    """
    if pick not in ("last", "first"):
        raise SpecError(f"unknown pick: {pick}")
    rest = [c for c in df.columns if c not in key and c not in order]
    ordered = F.struct(*[col_of(c).alias(f"o{i}") for i, c in enumerate(order)],
                       *[col_of(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = F.max(ordered) if pick == "last" else F.min(ordered)
    counted = [count_as] if count_as else []
    picked = df.groupBy(*[col_of(k) for k in key]).agg(agg.alias("_w"), F.count(F.lit(1)).alias("_n"))
    return picked.select(*[col_of(k) for k in key],
                         *[F.col("_w").getField(f"o{i}").alias(c) for i, c in enumerate(order)],
                         *[F.col("_w").getField(f"r{i}").alias(c) for i, c in enumerate(rest)],
                         *[F.col("_n").alias(c) for c in counted]
                         ).select(*df.columns, *counted)


def replace_merge(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row (one per key)."""
    survivors = target.join(batch.select(*key), on=key, how="left_anti")
    return survivors.unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Target rows unchanged, plus batch rows (one per key) whose key is not in the target."""
    fresh = batch.join(target.select(*key), on=key, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def key_conflicts(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Keys that block a plain append: present in the target or repeated within the batch.

    Columns: the key, ``batch_rows`` and ``in_target``.  Empty means the append is safe.
    """
    counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("batch_rows"))
    # Inner join first: either side may be broadcast, and its output is bounded by the batch.
    present = (target.select(*key).join(counts.select(*key), on=key, how="inner")
               .distinct().withColumn("in_target", F.lit(True)))
    hits = counts.join(present, on=key, how="left")
    hits = hits.withColumn("in_target", F.coalesce(F.col("in_target"), F.lit(False)))
    return hits.filter(F.col("in_target") | (F.col("batch_rows") > 1))


class ConflictError(RuntimeError):
    """A checked append found keys that already exist or repeat."""

    def __init__(self, conflicts: int, path: str):
        super().__init__(f"append refused: {conflicts} conflicting keys, listed in {path}")
        self.conflicts = conflicts
        self.path = path


def append_rows(target: DataFrame, batch: DataFrame, origin_col: str | None = "origin") -> DataFrame:
    """Plain append: every target row and every batch row, no deduplication."""
    if origin_col is None:
        return target.unionByName(batch.select(*target.columns))
    return (target.withColumn(origin_col, F.lit("target"))
            .unionByName(batch.select(*target.columns).withColumn(origin_col, F.lit("batch"))))


def null_safe_differs(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def merge_actions(target: DataFrame, kept: DataFrame, key: list[str], compare: list[str],
                  carry: list[str] | None = None) -> DataFrame:
    """What a replace-mode load does per batch key: 'insert', 'update' or 'unchanged'.

    ``carry`` names columns of ``kept`` to return as well.
    """
    t = target.select(*key, *[col_of(c).alias(f"_t_{c}") for c in compare]) \
        .withColumn("_in_target", F.lit(True))
    joined = kept.join(t, on=key, how="left")
    changed = None
    for c in compare:
        d = null_safe_differs(col_of(c), F.col(f"_t_{c}"))
        changed = d if changed is None else (changed | d)
    action = (F.when(F.col("_in_target").isNull(), F.lit("insert"))
              .when(changed, F.lit("update")).otherwise(F.lit("unchanged")))
    return joined.select(*key, action.alias("action"), *(carry or []))
