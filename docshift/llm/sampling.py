"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: Column, max_rows_per_label: int) -> DataFrame:
    """About ``max_rows_per_label`` rows of each non-null label, or all where there are fewer.

    Rows are chosen by the hash of ``key``, so a retried task chooses the same ones.  The counts, one row for
    each class that the classifier tells apart, go to the rows, so no text is shuffled.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (rows.join(F.broadcast(counts), label).where(chance * F.col("_rows") < F.lit(max_rows_per_label)).drop("_rows"))
