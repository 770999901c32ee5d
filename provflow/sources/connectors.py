"""Live sources: a topic (Kafka) and a text socket.

Both return streaming DataFrames in the shapes the other readers use, so
every job runs unchanged on live input: a topic gives raw notifications
(``source, kafka_partition, position, ts, msg_key, value``), a socket gives
lines (``line``).  Reading a topic needs Spark's Kafka connector on the
class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records_to_raw(records: DataFrame) -> DataFrame:
    """Map Kafka source rows (``key, value`` binary, ``topic, partition,
    offset, timestamp``) to raw notifications."""
    return records.select(
        F.col("topic").alias("source"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("position"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Raw notifications from a topic, as a stream or (``streaming=False``) a batch."""
    reader = spark.readStream if streaming else spark.read
    records = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_records_to_raw(records)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines from a socket, one row per line (column ``line``)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
        .select(F.col("value").alias("line"))
    )
