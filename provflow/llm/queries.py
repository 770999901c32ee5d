"""Corpus jobs over a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from provflow.llm import byte_bpe, contamination, line_quality, near_duplicates, quality_model, repeated_text, similar_vectors, token_counts, token_files, toxicity
from provflow.session import ensure_checkpoint_dir, scratch_path
from provflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    ensure_checkpoint_dir(spark)
    return quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line rules of every document and whether it is kept."""
    ensure_checkpoint_dir(spark)
    return line_quality.quality_report(read_table(spark, data_dir, "documents"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and check what they hold."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.checksums(token_files.read_token_files(spark, path))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token cost of every line of every document."""
    return token_counts.section_token_counts(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    return byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks).drop("decoded")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included."""
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels``."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without text that stands earlier."""
    ensure_checkpoint_dir(spark)
    return repeated_text.remove_repeated(read_table(spark, data_dir, "documents")).drop("text_key", "kept")


def similar_vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and class of every embedding."""
    ensure_checkpoint_dir(spark)
    return similar_vectors.similar_vectors(read_table(spark, data_dir, "embeddings"))
