"""Corpus jobs over a data folder that holds ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import (
    benchmark_leaks,
    fill_in_middle,
    importance_sampling,
    kd_shards,
    page_text,
    piece_transducer,
    quality_rules,
    quality_votes,
    repeated_spans,
    shingle_join,
    token_grammar,
    toxicity,
    window_packing,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, from how a public vocabulary splits it."""
    return quality_rules.quality_verdicts(read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes, near others of its language, source and size."""
    return kd_shards.document_shards(read(spark, folder, "documents"), shards=16)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component: links at 90 % of shared 3-word shingles."""
    return shingle_join.similar_documents(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by vote of the most similar labelled documents."""
    return quality_votes.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxic severity of every document."""
    return toxicity.severity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.main_text(read(spark, folder, "pages"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in training documents, with the documents that hold them."""
    return benchmark_leaks.leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the compressed token files of the corpus."""
    return token_grammar.token_index(read(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the ids of its cheapest segmentation into SentencePiece pieces."""
    return piece_transducer.encode_documents(read(spark, folder, "documents"))


def removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 400 bytes that occur twice are gone."""
    return repeated_spans.removal_report(read(spark, folder, "documents"))


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark; all with weight and score."""
    return importance_sampling.draw_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the training windows of 1,024 tokens."""
    return window_packing.pack_documents(read(spark, folder, "documents")).drop("ids")


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its cuts, and hashes of the output and of the text restored from it."""
    transformed = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    restored = fill_in_middle.restore_documents(transformed)
    return restored.withColumn("restored_sha256", F.sha2("text", 256)).drop("output", "text")
