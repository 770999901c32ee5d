"""Writers for notifications, reduced pairs and counts.

All writers are plain DataFrame writes: output files are produced by Spark's
commit protocol, so a retried task or job never leaves partial or doubled
files behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provflow.sources.notifications import EDGE_STRUCT

RECORD_KEY = "line"


def edge_json(src: Column, dst: Column, edge_type: Column, partition: Column) -> Column:
    """One edge notification as compact, escaped JSON."""
    return F.to_json(
        F.struct(
            src.alias("sourceId"),
            dst.alias("destId"),
            edge_type.alias("edgeType"),
            partition.cast("string").alias("partition"),
        )
    )


def notification_json(messages: DataFrame) -> Column:
    """JSON text of packed messages (see ``group_notifications``).

    A one-edge message is a plain edge; a longer one is a group whose members
    carry the message's edge type and partition.
    """
    part = F.col("partition").cast("string")
    members = F.transform(
        F.col("members"),
        lambda m: F.struct(
            m["sourceId"].alias("sourceId"),
            m["destId"].alias("destId"),
            F.col("edge_type").alias("edgeType"),
            part.alias("partition"),
        ).cast(EDGE_STRUCT),
    )
    single = edge_json(
        F.col("members")[0]["sourceId"], F.col("members")[0]["destId"], F.col("edge_type"), F.col("partition")
    )
    group = F.to_json(
        F.struct(members.alias("group"), F.col("edge_type").alias("edgeType"), part.alias("partition"))
    )
    return F.when(F.col("shape") == "edge", single).otherwise(group)


def write_notifications(messages: DataFrame, path: str) -> None:
    """Append one JSON notification per line to a log folder, in gzip files.

    Ids repeat throughout a log, so it takes a small part of its plain size.
    """
    messages.select(notification_json(messages).alias("value")).write.mode("append").option("compression", "gzip").text(path)


def kafka_records(messages: DataFrame) -> DataFrame:
    """Records for a Kafka sink: constant key ``line``, JSON value, chosen partition."""
    return messages.select(
        F.lit(RECORD_KEY).alias("key"),
        notification_json(messages).alias("value"),
        F.col("partition").cast("int").alias("partition"),
    )


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish notifications to a topic (needs the Spark Kafka connector)."""
    (
        kafka_records(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.batch.size", "50000")
        .option("kafka.buffer.memory", str(1024 * 1024 * 1024))
        .save()
    )


def pair_text(src: Column, dst: Column) -> Column:
    """``<src, dst>``: the text form of one reduced edge."""
    return F.format_string("<%s, %s>", src, dst)


def pair_json(src: Column, dst: Column) -> Column:
    """``{"sourceId":…,"destId":…}``: the JSON form of one reduced edge."""
    return F.to_json(F.struct(src.alias("sourceId"), dst.alias("destId")))


def write_pairs_text(pairs: DataFrame, path: str, mode: str = "overwrite") -> None:
    pairs.select(pair_text(F.col("src"), F.col("dst")).alias("value")).write.mode(mode).text(path)


def write_pairs_json(pairs: DataFrame, path: str, mode: str = "append") -> None:
    pairs.select(pair_json(F.col("src"), F.col("dst")).alias("value")).write.mode(mode).text(path)


def count_lines(counts: DataFrame, key: str, n: str = "n", data_id: str | None = None) -> DataFrame:
    """``key<TAB>n`` or ``key<TAB>n:%%:data_id`` lines, sorted by key within each file.

    Sorting compares the key's UTF-8 bytes, as a shuffle-sort reducer would.
    """
    value = F.col(n).cast("string")
    if data_id is not None:
        value = F.concat(value, F.lit(":%%:"), F.col(data_id))
    return counts.select(
        F.concat(F.col(key), F.lit("\t"), value).alias("value"), F.encode(F.col(key), "UTF-8").alias("_k")
    ).sortWithinPartitions("_k").drop("_k")


def write_counts(counts: DataFrame, path: str, key: str, n: str = "n", data_id: str | None = None) -> None:
    """Write counts as text, one sorted run of ``key<TAB>value`` lines per file."""
    count_lines(counts, key, n, data_id).write.mode("overwrite").text(path)
