"""The operators applied to the tables of a folder, each with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import (collocations, decontamination, imatch, language_id, maxent_lm, mixing, perspectives, simhash,
                          token_alignment, token_counts, toxicity, url_filter)
from docshift.llm.sampling import labelled_sample

#: Host and path rules of the URL filter, with their verdicts.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_model(documents: DataFrame, labels: DataFrame, max_rows_per_label: int = 5_000) -> toxicity.ToxicityModel:
    """A model learned from a sample of the labelled documents outside the held-out third."""
    marked = labels.where(_fold(3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sample = labelled_sample(marked, "label", F.col("doc_id"), max_rows_per_label)
    return toxicity.train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = _table(spark, folder, "documents")
    model = toxicity_model(documents, _table(spark, folder, "labels"))
    return (documents.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
                             toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def identify_languages(spark: SparkSession, folder: str, max_rows_per_language: int = 5_000) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    documents = _table(spark, folder, "documents")
    sample = labelled_sample(documents.where(_fold(4) != 2).select("doc_id", "text", "lang"), "lang", F.col("doc_id"),
                             max_rows_per_language)
    filters = language_id.train(sample)
    return documents.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                            language_id.language(F.col("text"), filters).alias("found")).select("doc_id", "held_out", "found.*")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return (_table(spark, folder, "pages")
            .select("page_id", url_filter.url_verdict(F.col("url"), URL_RULES).alias("found")).select("page_id", "found.*"))


def rotate_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of all documents: which are used, how often and in which order."""
    mixed = mixing.mix_sources(spark, _table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "tokens", "weight", "epoch", "position")


def find_benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and which items."""
    index = decontamination.build_index(_table(spark, folder, "documents"))
    return decontamination.find_contamination(index, _table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, _table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited copy, and their likeness."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return imatch.compare_with_edits(spark, documents, imatch.build_lexicon(documents))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learned outside the held-out fifth."""
    documents = _table(spark, folder, "documents")
    return maxent_lm.score_documents(spark, documents.select("doc_id", "text", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out")))


def _tokenizer_file(name: str) -> bytes:
    """A file of public tokenizers, from the folder that TOKENIZER_DIR names; tasks get its contents."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in a lower-case word vocabulary, and whether they exceed a context of 2,048."""
    return token_counts.count_documents(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json").decode(), limit=2_048,
                                        separate_words=True)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    return token_alignment.align_documents(spark, _table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json").decode(),
                                           _tokenizer_file("piece_bpe_32k.model"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations.mine_phrases(spark, _table(spark, folder, "documents").select("text", "lang"))
