"""Flush jobs over a stored notification log: what local reducers keyed by
the envelope partition emit on count and idle flushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provflow.operators import flushes
from provflow.sources.tables import prov_log


def count_window_reduce(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """Reduced graph of every ``limit`` notifications per partition."""
    return flushes.count_window_reduce(prov_log(spark, data_dir), limit).select("partition", "chunk", "src", "dst")


def idle_window_reduce(spark: SparkSession, data_dir: str, gap_ms: int = 2_000) -> DataFrame:
    """Reduced graph of every idle-gap session per partition."""
    return flushes.idle_window_reduce(prov_log(spark, data_dir), gap_ms).select("partition", "session", "src", "dst")


def flush_counts(spark: SparkSession, data_dir: str, limit: int = 10_000, gap_ms: int = 2_000) -> DataFrame:
    """Size of every count or idle flush per partition."""
    return flushes.flush_counts(prov_log(spark, data_dir), limit, gap_ms)


def count_on_idle(spark: SparkSession, data_dir: str, gap_ms: int = 5_000) -> DataFrame:
    """Cumulative notification count per partition at the end of each idle-gap session."""
    return flushes.count_on_idle(prov_log(spark, data_dir), gap_ms)


def partition_edge_stats(spark: SparkSession, data_dir: str, limit: int = 10_000, gap_ms: int = 2_000) -> DataFrame:
    """Per partition: flushes, pairs emitted and pairs pruned as idle map calls."""
    return flushes.partition_edge_stats(prov_log(spark, data_dir), limit, gap_ms)
