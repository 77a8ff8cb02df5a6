"""Intermediate tables in the shared folder, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.session import new_run_folder


def materialize(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back: computed once, safe from lost executors."""
    path = new_run_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the group's smallest node.

    Each pass ties a node's larger neighbours, then its smaller ones, to the smallest node that it
    knows, until every node points straight at its root.  A hub costs no task more than its share:
    minima are taken before the shuffle and the joins may be split.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    pairs, before = materialize(spark, pairs, "groups"), None
    while True:
        both = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        larger = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                  .distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        pairs = materialize(spark, larger.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                            .where("node <> root").union(least).distinct(), "groups")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before = now
