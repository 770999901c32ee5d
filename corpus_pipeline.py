"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
works on all documents that the step before has left; all but the last return
the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provflow.llm import byte_bpe, contamination, line_quality, near_duplicates, repeated_text
from provflow.session import ensure_checkpoint_dir, scratch_path
from provflow.sources.tables import read_table


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the character count of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*like.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop poor documents, and common lines from the others."""
    ensure_checkpoint_dir(spark)
    judged = line_quality.judge_documents(docs).filter("kept")
    return _with_text(judged.withColumn("text", F.col("clean_text")), docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut text that stands earlier in the corpus."""
    ensure_checkpoint_dir(spark)
    return _with_text(repeated_text.drop_repeated_text(docs), docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return contamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts and check that they decode."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_join),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
