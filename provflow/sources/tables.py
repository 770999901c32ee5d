"""Readers for the stored tables of a capture system.

Every table is one Parquet dataset named after the table inside a data
folder: ``text_lines``, ``prov_log``, ``pair_log`` and ``capture_jobs``.
Reads are lazy, so filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, offset, line``: input text, one row per line."""
    return read_table(spark, data_dir, "text_lines")


def prov_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, kafka_partition, position, ts, msg_key, value``: notifications."""
    return read_table(spark, data_dir, "prov_log")


def pair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, origin, ts, line``: reduced edges written by local reducers."""
    return read_table(spark, data_dir, "pair_log")


def capture_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of capture jobs and their routing settings."""
    return read_table(spark, data_dir, "capture_jobs")
