"""Local flushes of a notification stream, replayed over a stored log.

A local reducer keyed by the envelope partition emits and clears its graph
when it has seen ``limit`` notifications (a group counts as one) or when the
key falls silent for more than ``gap``.  Over a stored log the same flushes
follow from numbering each key's notifications in ``(ts, source, position)``
order and splitting them into idle-gap sessions; both come from an ordered
scan that spreads a busy key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provflow.operators.graph import reduce_graph
from provflow.operators.ordered import ordered_scan
from provflow.sources.notifications import accepted_notifications, members_of

ORDER = ["_t", "source", "position", "kafka_partition"]


def edges_of(j: Column) -> Column:
    """The edges of a parsed notification as ``src, dst`` alone."""
    return F.transform(members_of(j), lambda m: F.struct(m["sourceId"].alias("src"), m["destId"].alias("dst")))


def sequenced(raw: DataFrame, gap_ms: int | None = None, edges: bool = True) -> DataFrame:
    """Accepted notifications, exact repeats once, numbered within their key.

    Adds ``_rn`` (1-based) and, with ``gap_ms``, ``_session`` (0-based) and
    ``_session_rn``.  A row more than ``gap_ms`` after the previous one of
    its key starts a new session; exactly ``gap_ms`` stays in it.  Without
    ``edges``, only places are sorted and numbered.
    """
    notifs = accepted_notifications(raw)
    return numbered_places(notifs.withColumn("edges", edges_of(F.col("j"))) if edges else notifs, gap_ms)


def numbered_places(notifs: DataFrame, gap_ms: int | None = None) -> DataFrame:
    """The numbers of :func:`sequenced` for accepted notifications without repeats; only ``edges`` may come along."""
    more = [c for c in notifs.columns if c == "edges"]
    places = notifs.select("source", "kafka_partition", "position", F.unix_micros("ts").alias("_t"), "partition", *more)
    if gap_ms is None:
        return ordered_scan(places, ["partition"], ORDER)
    return ordered_scan(places, ["partition"], ORDER, ts_col="_t", gap=gap_ms * 1000)


def flush_edges(numbered: DataFrame, keys: list[str]) -> DataFrame:
    """Edges (both ids present) of numbered notifications, tagged with ``keys``."""
    return (
        numbered.select(*keys, F.explode("edges").alias("m"))
        .select(*keys, "m.src", "m.dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def count_window_reduce(raw: DataFrame, limit: int = 10_000) -> DataFrame:
    """Reduced graph of every run of ``limit`` notifications per key."""
    numbered = sequenced(raw).withColumn("chunk", F.floor((F.col("_rn") - 1) / F.lit(limit)).cast("bigint"))
    return reduce_graph(flush_edges(numbered, ["partition", "chunk"]), ["partition", "chunk"])


def idle_window_reduce(raw: DataFrame, gap_ms: int = 2_000) -> DataFrame:
    """Reduced graph of every idle-gap session per key."""
    numbered = sequenced(raw, gap_ms).withColumn("session", F.col("_session").cast("bigint"))
    return reduce_graph(flush_edges(numbered, ["partition", "session"]), ["partition", "session"])


def flush_counts(raw: DataFrame, limit: int = 10_000, gap_ms: int = 2_000) -> DataFrame:
    """Size of every flush: ``floor(s / limit)`` full ones, then an idle one of ``s mod limit``."""
    return flush_sizes(sequenced(raw, gap_ms, edges=False), limit)


def flush_sizes(numbered: DataFrame, limit: int = 10_000) -> DataFrame:
    """Size of every flush of notifications numbered with a gap."""
    sizes = numbered.groupBy("partition", F.col("_session").alias("session")).agg(
        F.count(F.lit(1)).alias("s")
    )
    full = F.floor(F.col("s") / F.lit(limit))
    exploded = sizes.select("partition", "session", "s", F.explode(F.sequence(F.lit(0).cast("bigint"), full.cast("bigint"))).alias("chunk"))
    n = F.when(F.col("chunk") < full, F.lit(limit)).otherwise(F.pmod(F.col("s"), F.lit(limit)))
    return exploded.select(
        "partition", F.col("session").cast("bigint"), F.col("chunk").cast("bigint"), n.cast("bigint").alias("n")
    )


def count_on_idle(raw: DataFrame, gap_ms: int = 5_000) -> DataFrame:
    """Cumulative count of a key's notifications at the end of each of its sessions."""
    numbered = sequenced(raw, gap_ms, edges=False)
    return numbered.groupBy("partition", F.col("_session").cast("bigint").alias("session")).agg(
        F.max("_rn").cast("bigint").alias("n")
    )


def partition_edge_stats(raw: DataFrame, limit: int = 10_000, gap_ms: int = 2_000, is_map_call=None) -> DataFrame:
    """Per key: non-empty flushes, pairs emitted and pairs idle-map pruning removes.

    A flush is a chunk of ``limit`` notifications within an idle-gap session.
    """
    from provflow.functions.ids import is_map_call as default_map_call

    pred = is_map_call or default_map_call
    numbered = sequenced(raw, gap_ms).withColumn(
        "chunk", F.floor((F.col("_session_rn") - 1) / F.lit(limit)).cast("bigint")
    ).withColumnRenamed("_session", "session")
    keys = ["partition", "session", "chunk"]
    flushes = numbered.select(*keys).distinct().groupBy("partition").agg(F.count(F.lit(1)).alias("flushes"))
    pairs = reduce_graph(flush_edges(numbered, keys), keys)
    counted = pairs.groupBy("partition").agg(
        F.count_if(~pred(F.col("src"))).alias("emitted"), F.count_if(pred(F.col("src"))).alias("filtered")
    )
    joined = flushes.alias("f").join(
        counted.alias("c"), F.col("f.partition").eqNullSafe(F.col("c.partition")), "left"
    )
    return joined.select(
        F.col("f.partition").alias("partition"),
        F.col("flushes").cast("bigint"),
        F.coalesce("emitted", F.lit(0)).cast("bigint").alias("emitted"),
        F.coalesce("filtered", F.lit(0)).cast("bigint").alias("filtered"),
    )
