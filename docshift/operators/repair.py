"""Bringing a target table back in line with its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.operators.mapping import col_of


def repair_rows(source: DataFrame, target: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Every row of either side with what a repair does to it: kept, updated, inserted or removed.

    ``source`` has the target's columns.  A kept or removed row is the target's, the others are the source's; null
    equals only null.  Keys are unique on each side.
    """
    columns = [c for c in target.columns if c != key]
    sides = source.select(col_of(key), F.struct(*map(col_of, columns)).alias("_new")).join(
        target.select(col_of(key), F.struct(*map(col_of, columns)).alias("_old")), key, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col("_new")[c].eqNullSafe(F.col("_old")[c])
    action = (F.when(F.col("_new").isNull(), "removed").when(F.col("_old").isNull(), "inserted").when(same, "kept").otherwise("updated"))
    own = sides.select(key, action.alias("action"), "_new", "_old")
    row = F.when(F.col("action").isin("kept", "removed"), F.col("_old")).otherwise(F.col("_new"))
    return own.select(key, row.alias("_row"), "action").select(key, *[F.col("_row")[c].alias(c) for c in columns], "action").select(*target.columns, "action")


def table_digest(rows: DataFrame, columns: list[str]) -> Column:
    """(rows, checksum) of a table's ``columns``, whatever the order of its rows; for ``DataFrame.agg``."""
    return F.struct(F.count("*").alias("rows"), F.sum(F.xxhash64(*map(col_of, columns)).cast("decimal(38,0)")).alias("checksum"))
