"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept and returns them with the same columns; the
last one adds how often and where a document is used.  ``run`` applies all stages to a folder's table.

Null and empty texts are kept as they are.  Of rows that repeat an id and its text one stays, of equal documents the
one with the smallest doc_id.  Documents may have further columns of any name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import decontamination, mixing, passages, simhash, toxicity
from docshift.llm.queries import toxicity_model
from docshift.llm.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, by a model of the folder's labels."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates; repeated rows count once."""
    groups = simhash.near_duplicates(spark, docs.select("doc_id", "text"))
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words, or of 400 bytes and more, that occur twice."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = passages.remove_repeats(spark, rows, length=101, as_text=True, min_words=51)  # 51 words have 101 bytes at least
    length = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("kept"), "n_chars": length}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten successive words with a benchmark item."""
    place = F.xxhash64("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    phrases = items.where(F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")) >= 10)  # a shorter item would match as a whole
    found = decontamination.find_in_documents(docs.select(place.alias("doc_id"), "text"), phrases, within=0)
    copies = found.where("contaminated").select(F.col("doc_id").alias("copy")).distinct()
    rows = docs.select(place.alias("place"), F.struct(*docs.columns).alias("row"))
    return rows.join(copies, F.col("place") == F.col("copy"), "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: every document at least once, those of small sources up to twice."""
    return mixing.mix_sources(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture of all documents of ``sf_dir``; every stage but the last is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
