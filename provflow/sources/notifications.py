"""Provenance notifications: parsing, classification and flattening.

A notification is one JSON object in one of three shapes:

* edge: ``{"sourceId", "destId", "edgeType", "partition"}``, all strings;
* group: ``{"group": [edges...], "edgeType", "partition"}``;
* node: ``{"id", "nodeType", "type", "attributes"?}``.

Notifications are parsed with one declared, fully nullable schema; nothing
is inferred per record and a malformed record never fails a job.  To demand
exactly one JSON object per record (JSON readers stop after the first value
and ignore trailing text), the text is parsed wrapped in ``[`` ``]`` as an
array: trailing text then makes the array invalid, and a second object makes
it longer than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provflow.sources.text_files import located_lines

EDGE_TYPES = ("used", "wasGeneratedBy")

EDGE_STRUCT = T.StructType(
    [
        T.StructField("sourceId", T.StringType()),
        T.StructField("destId", T.StringType()),
        T.StructField("edgeType", T.StringType()),
        T.StructField("partition", T.StringType()),
    ]
)

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("sourceId", T.StringType()),
        T.StructField("destId", T.StringType()),
        T.StructField("edgeType", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("group", T.ArrayType(EDGE_STRUCT)),
        T.StructField("id", T.StringType()),
        T.StructField("nodeType", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Columns of a raw notification table (a topic read or a log file read).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("position", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def strict_object(value: Column, fields: T.StructType, name: str) -> Column:
    """The parsed object, or null unless ``value`` is exactly one JSON object.

    A second element, which no text of ``value`` can contain in advance, shows
    that the array around both was read to its end.  Ids that are not strings
    count as missing; ``name`` is any string field of ``fields``.
    """
    # Ids are nearly always strings; plain searches tell which texts need the slower pattern.
    other = F.contains(F.replace(F.replace(value, F.lit('Id": "'), F.lit("")), F.lit('Id":"'), F.lit("")), F.lit('Id"'))
    no_strings = F.regexp_replace(value, r'("(?:sourceId|destId)"\s*:\s*)(?:-?[0-9][^,}\]\s]*|true|false)', "$1null")
    ids = F.when(other, no_strings).otherwise(value)
    mark = F.sha2(value, 256)
    text = F.concat(F.lit("["), ids, F.lit(f', {{"{name}":"'), mark, F.lit('"}]'))
    both = F.from_json(text, T.ArrayType(fields), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Inside transform() the parsed array has a name, so the text is parsed once for all its uses.
    return F.get(F.transform(F.array(both), lambda b: F.when((F.size(b) == 2) & (F.get(b, 1)[name] == mark), F.get(b, 0))), 0)


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the column ``name``, computed once a row however often later filters and columns use it.

    A filter on a plain column would be moved below it, with a copy of its expression.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))


def parse_value(value: Column) -> Column:
    """The parsed notification, or null unless ``value`` is exactly one JSON object."""
    return strict_object(value, NOTIFICATION_SCHEMA, "id")


def with_parsed(raw: DataFrame, value: str = "value") -> DataFrame:
    """Add ``j`` (the parsed object) and ``shape`` / ``reject_reason`` columns.

    ``shape`` is ``group`` when the object has a ``group`` array, else
    ``node`` when it has ``id`` and ``nodeType``, else ``edge`` when it has
    ``sourceId``, ``destId`` and ``edgeType``, else ``reject``.  Reject
    reasons: ``null``, ``blank`` (empty or white space only), ``bad_json``
    (not exactly one JSON object) and ``missing_field``.
    """
    v = F.col(value)
    j = F.col("j")
    df = with_once(raw, "j", parse_value(v))
    shape = (
        F.when(j["group"].isNotNull(), F.lit("group"))
        .when(j["id"].isNotNull() & j["nodeType"].isNotNull(), F.lit("node"))
        .when(
            j["sourceId"].isNotNull() & j["destId"].isNotNull() & j["edgeType"].isNotNull(), F.lit("edge")
        )
        .otherwise(F.lit("reject"))
    )
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.trim(v, F.lit(" \t\n\r\f\u000b")) == "", F.lit("blank"))
        .when(j.isNull(), F.lit("bad_json"))
        .when(shape == "reject", F.lit("missing_field"))
    )
    return df.withColumn("shape", F.when(j.isNull(), F.lit("reject")).otherwise(shape)).withColumn(
        "reject_reason", reason
    )


def parse_notifications(raw: DataFrame) -> DataFrame:
    """One classified row per raw record, repeated records included."""
    df = with_parsed(raw)
    j = F.col("j")
    is_env = F.col("shape").isin("edge", "group")
    return df.select(
        "source",
        "kafka_partition",
        "position",
        "ts",
        "shape",
        F.when(F.col("shape") == "edge", j["sourceId"]).alias("source_id"),
        F.when(F.col("shape") == "edge", j["destId"]).alias("dest_id"),
        F.when(is_env, j["edgeType"]).alias("edge_type"),
        F.when(is_env, j["partition"]).alias("partition"),
        F.when(F.col("shape") == "group", F.size(j["group"])).cast("int").alias("n_members"),
        F.when(F.col("shape") == "node", j["id"]).alias("node_id"),
        "reject_reason",
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Records that are not usable notifications, with their raw text."""
    return with_parsed(raw).where(F.col("shape") == "reject").select(
        "source", "kafka_partition", "position", "ts", "reject_reason", "value"
    )


def quarantine(raw: DataFrame, path: str) -> None:
    """Write unusable records, with their raw text and reason, as Parquet."""
    rejects(raw).write.mode("overwrite").parquet(path)


def judged(raw: DataFrame, types: tuple[str, ...] = EDGE_TYPES) -> DataFrame:
    """``with_parsed`` and the ``reason`` to put a record aside; null for accepted notifications.

    Reasons are ``node`` (a node message), ``edge_type`` (none of ``types``) and the
    reject reasons.
    """
    aside = F.when(F.col("shape") == "node", F.lit("node")).otherwise(F.coalesce("reject_reason", F.lit("edge_type")))
    return with_parsed(raw).withColumn("reason", F.when(~has_edge_type(F.col("j"), types), aside))


def has_edge_type(j: Column, types: tuple[str, ...] = EDGE_TYPES) -> Column:
    """Envelope test: the object's top-level ``edgeType`` is one of ``types``.

    Case-sensitive; group members are not inspected.
    """
    return F.coalesce(j["edgeType"].isin(*types), F.lit(False))


def filter_edge_types(raw: DataFrame, types: tuple[str, ...] = EDGE_TYPES) -> DataFrame:
    """Raw records whose value is one JSON object with an accepted edge type."""
    return raw.where(has_edge_type(parse_value(F.col("value")), types))


def flatten_notifications(raw: DataFrame, types: tuple[str, ...] = EDGE_TYPES) -> DataFrame:
    """One row per edge of the accepted notifications.

    A plain edge is member 0; a group gives one row per member (0-based), an
    empty group none.  Members lacking ``sourceId`` or ``destId`` give no
    row.  ``edge_type`` is the member's own, ``partition`` the envelope's.
    """
    j = F.col("j")
    df = with_once(raw, "j", parse_value(F.col("value"))).where(has_edge_type(j, types))
    single = F.array(F.struct(j["sourceId"], j["destId"], j["edgeType"], j["partition"]))
    members = F.when(j["group"].isNotNull(), j["group"]).otherwise(single.cast(T.ArrayType(EDGE_STRUCT)))
    flat = df.select(
        *[c for c in raw.columns if c != "value"],
        F.col("j.partition").alias("partition"),
        F.posexplode(members).alias("member", "m"),
    )
    return flat.where(F.col("m.sourceId").isNotNull() & F.col("m.destId").isNotNull()).select(
        *[c for c in raw.columns if c != "value"],
        F.col("member").cast("int").alias("member"),
        F.col("m.sourceId").alias("src"),
        F.col("m.destId").alias("dst"),
        F.col("m.edgeType").alias("edge_type"),
        "partition",
    )


def notification_edges(raw: DataFrame, types: tuple[str, ...] = EDGE_TYPES) -> DataFrame:
    """``(src, dst, edge_type, partition)`` of every accepted edge, for reductions."""
    return flatten_notifications(raw, types).select("src", "dst", "edge_type", "partition")


def accepted_notifications(raw: DataFrame, types: tuple[str, ...] = EDGE_TYPES) -> DataFrame:
    """Accepted notifications, exact repeats once, with envelope fields.

    Repeats are rows equal in ``(source, kafka_partition, position)``.
    Adds ``partition`` (the envelope partition), ``j`` (the parsed object).
    """
    df = raw.dropDuplicates(["source", "kafka_partition", "position"])
    df = with_once(df, "j", parse_value(F.col("value"))).where(has_edge_type(F.col("j"), types))
    return df.withColumn("partition", F.col("j.partition"))


def members_of(j: Column) -> Column:
    """Edges of a parsed notification: its group, or itself as a one-edge array."""
    single = F.array(F.struct(j["sourceId"], j["destId"], j["edgeType"], j["partition"]))
    return F.when(j["group"].isNotNull(), j["group"]).otherwise(single.cast(T.ArrayType(EDGE_STRUCT)))


def read_notification_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read JSON-lines notification logs as raw notifications.

    ``source`` is the file path, ``position`` the byte offset of the line in its
    file, ``ts`` the file's modification time and ``value`` the line text.  Lines are
    parsed later with the declared schema, so a malformed line is a reject, never a
    failure.  New files of a folder are followed by
    :func:`provflow.streaming.log_files.start_read_logs`.
    """
    return located_lines(spark, path).select(
        F.col("path").alias("source"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.col("offset").alias("position"),
        F.col("modified").alias("ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("line").alias("value"),
    )
