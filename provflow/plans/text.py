"""Jobs over the input text (``text_lines``): counts, tokens, traced counts
with their provenance sinks, and lineage lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provflow.functions import text as tx
from provflow.functions.ids import line_id, token_id
from provflow.operators import routing
from provflow.operators.capture import Capture, activity_nodes, distinct_lines, entity_nodes, traced_count
from provflow.operators.ordered import ordered_scan
from provflow.plans.lineage import hashtag_lineage
from provflow.session import scratch_path, stored
from provflow.sinks.writers import kafka_records, notification_json, write_counts, write_kafka, write_notifications
from provflow.sources.tables import text_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(text_lines(spark, data_dir))


def _count(tokens: DataFrame, name: str) -> DataFrame:
    return tokens.groupBy(F.col("t").alias(name)).agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace tokens, case and punctuation kept; written as sorted ``word<TAB>n`` text."""
    counts = _count(_lines(spark, data_dir).select(F.explode(tx.whitespace_tokens("line")).alias("t")), "word")
    write_counts(counts, out_dir or scratch_path(spark, "word-count"), "word")
    return counts


def hashtag_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashtags lowercased, not sanitized; written as sorted ``tag<TAB>n`` text."""
    counts = _count(_lines(spark, data_dir).select(F.explode(tx.hashtags("line", sanitized=False)).alias("t")), "tag")
    write_counts(counts, out_dir or scratch_path(spark, "hashtag-count"), "tag")
    return counts


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased ASCII word pieces."""
    return _count(_lines(spark, data_dir).select(F.explode(tx.normalized_words("line")).alias("t")), "word")


def _positioned(df: DataFrame, arr, name: str) -> DataFrame:
    return df.select("file", "offset", F.posexplode(arr).alias("pos", name)).select(
        "file", "offset", F.col("pos").cast("int"), name
    )


def whitespace_tokens(spark: SparkSession, data_dir: str, sanitize: bool = False) -> DataFrame:
    return _positioned(_lines(spark, data_dir), tx.whitespace_tokens("line", sanitized=sanitize), "token")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positioned(_lines(spark, data_dir), tx.normalized_words("line"), "word")


def hashtag_tokens(spark: SparkSession, data_dir: str, sanitize: bool = True) -> DataFrame:
    return _positioned(_lines(spark, data_dir), tx.hashtags("line", sanitized=sanitize), "tag")


def token_entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured hashtag token as an entity node with key and value attributes."""
    tags = hashtag_tokens(spark, data_dir).withColumn(
        "tid", token_id(line_id(F.col("file"), F.col("offset")), F.col("pos"))
    )
    return entity_nodes(tags, "tid", key=F.col("tag"), value=F.lit(1))


# The function each stage of a traced count runs, as recorded on its activity nodes.
STAGE_FUNCTIONS = {"map": "tokenize", "partial": "partial_sum", "final": "final_sum"}


def hashtag_activity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity of the traced hashtag count (map call, partial or final sum)
    as an activity node whose ``function`` attribute names what it ran."""
    capture = traced_count(text_lines(spark, data_dir), "hashtag")
    acts = capture.edges.select("activity", "stage").distinct()
    parts = [
        activity_nodes(acts.where(F.col("stage") == stage), "activity", function)
        for stage, function in STAGE_FUNCTIONS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _messages(capture: Capture, strategy: str, n_partitions: int, fixed_partition: int) -> DataFrame:
    routed = routing.route(capture.edges, strategy, n_partitions, fixed_partition)
    return routing.group_notifications(routed, extra=("partition",))


def _capture(spark: SparkSession, data_dir: str, kind: str, strategy: str) -> Capture:
    return traced_count(text_lines(spark, data_dir), kind, call_numbers=strategy == "random")


def _topic_run(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    strategy: str,
    n_partitions: int,
    fixed_partition: int,
    servers: str | None,
    topic: str,
    out_dir: str | None,
) -> DataFrame:
    capture = _capture(spark, data_dir, kind, strategy if fixed_partition < 0 else "fixed")
    messages = _messages(capture, strategy, n_partitions, fixed_partition)
    out = out_dir or scratch_path(spark, f"traced-{kind}-topic")
    if servers:
        write_kafka(messages, servers, topic)
    else:
        # Without a broker the topic is a folder of records, one subfolder per partition.
        kafka_records(messages).write.mode("overwrite").partitionBy("partition").parquet(f"{out}/topic")
    name = "tag" if kind == "hashtag" else "word"
    counts = stored(capture.counts.withColumnRenamed("key", name), scratch_path(spark, "traced-counts"))
    write_counts(counts, f"{out}/counts", name, "n", "result_id")
    return counts


def traced_hashtag_count_topic(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "random",
    n_partitions: int = 3,
    fixed_partition: int = -1,
    servers: str | None = None,
    topic: str = "lineage.capture",
    out_dir: str | None = None,
) -> DataFrame:
    """Traced hashtag count publishing notifications to a topic; returns ``tag, n, result_id``."""
    return _topic_run(spark, data_dir, "hashtag", strategy, n_partitions, fixed_partition, servers, topic, out_dir)


def traced_word_count_topic(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "random",
    n_partitions: int = 3,
    fixed_partition: int = -1,
    servers: str | None = None,
    topic: str = "lineage.capture",
    out_dir: str | None = None,
) -> DataFrame:
    """Traced word count publishing notifications; fixed or round-robin routing only."""
    if strategy not in ("random", "round_robin") and fixed_partition < 0:
        raise ValueError("the traced word count routes by fixed partition or round robin only")
    return _topic_run(spark, data_dir, "word", strategy, n_partitions, fixed_partition, servers, topic, out_dir)


def traced_hashtag_count_file(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "random",
    n_partitions: int = 3,
    fixed_partition: int = -1,
    out_dir: str | None = None,
) -> DataFrame:
    """Traced hashtag count appending its notifications to a JSON-lines log folder."""
    capture = _capture(spark, data_dir, "hashtag", strategy)
    messages = _messages(capture, strategy, n_partitions, fixed_partition)
    out = out_dir or scratch_path(spark, "traced-hashtag-file")
    write_notifications(messages, f"{out}/log")
    counts = stored(capture.counts.withColumnRenamed("key", "tag"), scratch_path(spark, "traced-counts"))
    write_counts(counts, f"{out}/counts", "tag", "n", "result_id")
    return counts


def hashtag_capture_messages(
    spark: SparkSession, data_dir: str, strategy: str = "random", n_partitions: int = 3, fixed_partition: int = -1
) -> DataFrame:
    """The notifications the traced hashtag count emits, one row per message."""
    capture = _capture(spark, data_dir, "hashtag", strategy)
    messages = _messages(capture, strategy, n_partitions, fixed_partition)
    return messages.select(
        "activity", "edge_type", "shape", "n_edges", "partition", notification_json(messages).alias("value")
    )


def traced_vs_plain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traced counts against plain counts, and lineage lines against direct lines, per tag."""
    lines = text_lines(spark, data_dir)
    capture = traced_count(lines, "hashtag")
    traced = capture.counts.select(F.col("key").alias("tag"), F.col("n").alias("traced_n"))
    tokens = distinct_lines(lines).select("file", "offset", F.explode(tx.hashtags("line")).alias("tag"))
    plain = tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("plain_n"))
    direct = tokens.select("tag", "file", "offset").distinct().groupBy("tag").agg(
        F.count(F.lit(1)).alias("direct_lines")
    )
    lineage = hashtag_lineage(spark, data_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("lineage_lines"))
    out = traced.join(plain, "tag", "full_outer").join(lineage, "tag", "full_outer").join(direct, "tag", "full_outer")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "tag",
        F.coalesce("traced_n", zero).alias("traced_n"),
        F.coalesce("plain_n", zero).alias("plain_n"),
        F.coalesce("lineage_lines", zero).alias("lineage_lines"),
        F.coalesce("direct_lines", zero).alias("direct_lines"),
    )
    return out.withColumn(
        "ok", (F.col("traced_n") == F.col("plain_n")) & (F.col("lineage_lines") == F.col("direct_lines"))
    )


def trace_result(spark: SparkSession, data_dir: str, tag: str = "#halren") -> DataFrame:
    """The input lines, with their text, behind one hashtag result."""
    wanted = F.lower(F.lit(tag))
    rows = hashtag_lineage(spark, data_dir).where(F.col("tag") == wanted).select("file", "offset").distinct()
    return rows.join(_lines(spark, data_dir), ["file", "offset"]).select("file", "offset", "line")


def lineage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file: lines, tags and lineage pairs it feeds."""
    lin = hashtag_lineage(spark, data_dir)
    return lin.groupBy("file").agg(
        F.count_distinct("offset").alias("lines"),
        F.count_distinct("tag").alias("tags"),
        F.count(F.lit(1)).alias("pairs"),
    )


def route_round_robin(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per-file call numbers (lines in ascending offset) and their partition ``call_no mod n``.

    A file is one task; a file may be huge, so call numbers come from an
    ordered scan rather than a window over the whole file.
    """
    lines = _lines(spark, data_dir).select("file", "offset")
    numbered = ordered_scan(lines, ["file"], ["offset"])
    call_no = (F.col("_rn") - 1).cast("bigint")
    return numbered.select("file", "offset", call_no.alias("call_no"), F.pmod(call_no, F.lit(n)).cast("int").alias("partition"))


def approx_top_hashtags(spark: SparkSession, data_dir: str, support: float = 0.0075) -> DataFrame:
    """Hashtags whose count is at least ``support`` of all tag occurrences.

    Counts come from a grouped count with map-side partial aggregation, so
    they are exact; the threshold sits between the 0.5 % that must be left
    out and the 1 % that must be kept.
    """
    tags = _lines(spark, data_dir).select(F.explode(tx.hashtags("line", sanitized=False)).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # The total is a scalar subquery, evaluated once.
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(support)).select(
        "tag", F.col("n").cast("double").alias("n_est")
    )
