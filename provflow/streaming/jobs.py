"""Structured Streaming jobs over notification, pair and text streams.

Each ``start_*`` function takes a streaming DataFrame (from Kafka, a socket
or a folder of files) plus an output folder and a checkpoint folder, and
returns the running :class:`~pyspark.sql.streaming.StreamingQuery`.  Each
``read_*`` function reads the current result back as a batch DataFrame.

* Counters (running counts, per-minute rates, word counts) are built-in
  streaming aggregations in update mode; their state lives in the state
  store and their changed rows go to a :class:`DeltaStore`.
* Graph reductions and flushes depend on the whole graph, which a new edge
  can change anywhere (a root can become interior).  Each micro-batch
  stores its distinct accepted edges or notifications under its batch id
  and then publishes a complete snapshot version, recomputed with the batch
  operators over everything stored.  The latest finished version is the
  answer; it does not depend on arrival order, batch boundaries, repeats or
  restarts.

No watermark is set anywhere: the jobs drop nothing for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provflow.functions.ids import is_input_default
from provflow.functions.text import normalized_words
from provflow.operators import graph
from provflow.operators.flushes import ORDER, edges_of, flush_edges, flush_sizes, numbered_places
from provflow.operators.ordered import ordered_scan
from provflow.sinks.store import PairStore
from provflow.sinks.writers import pair_json, write_pairs_text
from provflow.sources.notifications import (
    EDGE_TYPES,
    has_edge_type,
    judged,
    members_of,
    parse_value,
    with_once,
)
from provflow.sources.pairs import parse_pair
from provflow.streaming.stores import BatchStore, DeltaStore

DEDUP_KEYS = ["source", "kafka_partition", "position"]


def _accepted(stream: DataFrame) -> DataFrame:
    """Accepted notifications of a raw stream, with ``partition`` and ``j``."""
    return with_once(stream, "j", parse_value(F.col("value"))).where(has_edge_type(F.col("j"), EDGE_TYPES)).withColumn(
        "partition", F.col("j.partition")
    )


def _start(df: DataFrame, checkpoint: str, fn, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait until a query over finite input (``availableNow``) has finished."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ---------------------------------------------------------------- counters


def start_running_count(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of accepted notifications per envelope partition."""
    counts = (
        _accepted(stream)
        .dropDuplicates(DEDUP_KEYS)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    store = DeltaStore(stream.sparkSession, out)
    return _start(counts, checkpoint, lambda df, bid: store.write(bid, df), trigger, "update")


def read_running_count(spark: SparkSession, out: str) -> DataFrame:
    """Current counts per partition, plus the total under a null partition."""
    cur = DeltaStore(spark, out).current(["partition"])
    total = cur.agg(F.sum("n").cast("bigint").alias("n")).select(F.lit(None).cast("string").alias("partition"), "n")
    return cur.where("partition is not null").select("partition", F.col("n").cast("bigint")).unionByName(total)


def start_rate_meter(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Accepted notifications per 60-second tumbling window of ``ts``."""
    counts = (
        _accepted(stream)
        .dropDuplicates(DEDUP_KEYS)
        .groupBy(F.window("ts", "60 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "n")
    )
    store = DeltaStore(stream.sparkSession, out)
    return _start(counts, checkpoint, lambda df, bid: store.write(bid, df), trigger, "update")


def read_rate_meter(spark: SparkSession, out: str) -> DataFrame:
    cur = DeltaStore(spark, out).current(["window_start"])
    return cur.select("window_start", F.col("n").cast("bigint"), (F.col("n") / F.lit(60.0)).alias("per_second"))


def start_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of lowercased words; a line arriving again counts once."""
    counts = (
        lines.dropDuplicates(["file", "offset"])
        .select(F.explode(normalized_words(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    store = DeltaStore(lines.sparkSession, out)
    return _start(counts, checkpoint, lambda df, bid: store.write(bid, df), trigger, "update")


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    cur = DeltaStore(spark, out).current(["word"])
    return cur.select("word", F.col("n").cast("bigint"))


# -------------------------------------------------------------------- taps

TAP_PREFIX = "Stream Value: "


def tap_raw(stream: DataFrame) -> DataFrame:
    """``Stream Value: `` and the raw message (``null`` for a null value)."""
    return stream.select(
        "source", "kafka_partition", "position",
        F.concat(F.lit(TAP_PREFIX), F.coalesce(F.col("value"), F.lit("null"))).alias("line"),
    )


def tap_fields(stream: DataFrame) -> DataFrame:
    """``Stream Value: S,D,T`` with each field as compact JSON or ``null``.

    Records whose value is not exactly one JSON object are skipped.
    """
    v = F.try_parse_json(F.col("value"))

    def field(name: str):
        return F.coalesce(F.to_json(F.try_variant_get(v, f"$.{name}", "variant")), F.lit("null"))

    line = F.concat(
        F.lit(TAP_PREFIX), field("sourceId"), F.lit(","), field("destId"), F.lit(","), field("edgeType")
    )
    return stream.where(parse_value(F.col("value")).isNotNull()).select(
        "source", "kafka_partition", "position", line.alias("line")
    )


def start_tap(tapped: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, console: bool = False) -> StreamingQuery:
    """Print tapped lines (console) or keep them, exactly once, in a file sink."""
    if console:
        return tapped.writeStream.format("console").option("truncate", "false").start()
    writer = tapped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------ graph reductions


def _notification_edges(batch: DataFrame) -> DataFrame:
    return (
        batch.select("partition", F.explode(members_of(F.col("j"))).alias("m"))
        .select("partition", F.col("m.sourceId").alias("src"), F.col("m.destId").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


class SnapshotJob:
    """Store every micro-batch's rows, then publish a recomputed snapshot.

    ``prepare`` turns a micro-batch into the rows to store; ``snapshot``
    turns everything stored into the published table.  Both run as batch
    jobs inside ``foreachBatch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        prepare: Callable[[DataFrame], DataFrame],
        snapshot: Callable[[DataFrame], DataFrame],
        text_pairs: bool = False,
    ):
        self.spark = spark
        self.out = out.rstrip("/")
        self.inbox = BatchStore(spark, f"{self.out}/ingested")
        self.versions = PairStore(spark, f"{self.out}/snapshots")
        self.prepare, self.snapshot, self.text_pairs = prepare, snapshot, text_pairs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch)
        self.inbox.write(batch_id, rows)
        stored = self.inbox.read()
        snap = self.snapshot(stored)
        self.versions.write_version(batch_id, snap)
        if self.text_pairs:
            write_pairs_text(self.versions.read_version(batch_id), f"{self.out}/text/v={batch_id:012d}")

    def latest(self) -> DataFrame | None:
        return self.versions.latest()


class FoldingJob:
    """Fold every micro-batch's distinct edges into the stored reduced graph.

    The reduced graph is versioned by batch.  A batch looks up what its new
    edges touch in the edges and the version before it
    (:func:`graph.fold_edges`), or reduces all edges at once if it is large beside them.
    ``finish`` (idle-map pruning, an input test) shapes the published
    snapshot.  A retried batch recomputes the same versions from the same
    stored inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        prepare: Callable[[DataFrame], DataFrame],
        keys: tuple[str, ...] = (),
        finish: Callable[[DataFrame], DataFrame] | None = None,
        text_pairs: bool = False,
    ):
        self.spark = spark
        self.out = out.rstrip("/")
        self.inbox = BatchStore(spark, f"{self.out}/ingested")
        self.reduced = PairStore(spark, f"{self.out}/reduced")
        self.versions = PairStore(spark, f"{self.out}/snapshots")
        self.prepare, self.keys, self.text_pairs = prepare, list(keys), text_pairs
        self.finish = finish or (lambda pairs: pairs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cols = [*self.keys, "src", "dst"]
        self.inbox.write(batch_id, self.prepare(batch).select(*cols).distinct())
        earlier = [v for v in self.reduced.versions() if v < batch_id]
        base = earlier[-1] if earlier else None
        new = self.inbox.read(after=base, upto=batch_id)
        if base is None:
            pairs = graph.reduce_graph(new, self.keys)
        else:
            pairs = graph.fold_edges(
                self.inbox.read(upto=base), self.reduced.read_version(base), new, self.keys,
            )
        self.reduced.write_version(batch_id, pairs)
        self.versions.write_version(batch_id, self.finish(self.reduced.read_version(batch_id)))
        if self.text_pairs:
            write_pairs_text(self.versions.read_version(batch_id), f"{self.out}/text/v={batch_id:012d}")

    def latest(self) -> DataFrame | None:
        return self.versions.latest()


def start_reduce_parallel(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    atomic_groups: bool = False,
) -> StreamingQuery:
    """Main job: accepted edges keyed by partition, merged, reduced, pruned.

    Node messages and malformed records are put aside in ``<out>/quarantine`` with
    their text and the reason.
    Per micro-batch it records, per partition, the pairs a local reduction
    of that batch emits and the idle-map pairs it would prune.  The snapshot
    merges the forwarded, deduplicated edges of all partitions and reduces
    them once; with ``atomic_groups`` (every interior node's edges arrive in
    one message, none repeated) it reduces per partition first, keeping the
    nodes partitions share, and then merges.  Both give the same pairs.
    """
    spark = stream.sparkSession
    stats, aside = (BatchStore(spark, f"{out.rstrip('/')}/{name}") for name in ("local_stats", "quarantine"))

    if atomic_groups:

        def snapshot(stored: DataFrame) -> DataFrame:
            edges = stored.select("partition", "src", "dst").distinct()
            return graph.reduce_two_level(edges, "partition")

        job = SnapshotJob(spark, out, lambda edges: edges, snapshot, text_pairs=True)
    else:
        job = FoldingJob(spark, out, lambda edges: edges, finish=graph.prune_idle_maps, text_pairs=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Each record is parsed once, for the quarantine, the graph and the statistics.
        parsed = judged(batch).persist()
        aside.write(batch_id, parsed.where("reason is not null").select("source", "kafka_partition", "position", "ts", "reason", "value"))
        edges = _notification_edges(parsed.where("reason is null").withColumn("partition", F.col("j.partition"))).persist()
        edges.count()
        parsed.unpersist()
        job(edges, batch_id)
        local = graph.reduce_graph(edges, ["partition"])
        mc = graph.is_map_call(F.col("src"))
        stats.write(
            batch_id,
            local.groupBy("partition").agg(
                F.count_if(~mc).alias("emitted"), F.count_if(mc).alias("pruned")
            ).withColumn("batch_id", F.lit(batch_id)),
        )
        edges.unpersist()

    return _start(stream, checkpoint, each, trigger)


def start_reduce_serial(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, inputs_only: bool = False,
    is_input: Callable = is_input_default,
) -> StreamingQuery:
    """One never-cleared graph per partition; pruned, or kept to paths ending at inputs."""
    spark = stream.sparkSession

    def finish(pairs: DataFrame) -> DataFrame:
        return pairs.where(is_input(F.col("dst"))) if inputs_only else graph.prune_idle_maps(pairs)

    job = FoldingJob(spark, out, _notification_edges, keys=("partition",), finish=finish)
    return _start(stream, checkpoint, lambda b, i: job(_accepted(b), i), trigger)


def start_queued_local(
    stream: DataFrame, handoff: str, checkpoint: str, limit: int = 11, trigger: dict | None = None,
    atomic_groups: bool = False,
) -> StreamingQuery:
    """First queued job: chunks of ``limit`` notifications, pairs handed off as JSON.

    A final short chunk of a micro-batch is flushed, not held back.  Without
    ``atomic_groups`` (the default) each chunk's distinct edges are handed off
    as they are, since a chunk cannot know which of its nodes later chunks
    share; with it, each chunk is reduced first.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        acc = _accepted(batch).withColumn("_t", F.unix_micros("ts")).withColumn("k", F.lit("all"))
        acc = acc.select("k", "source", "kafka_partition", "position", "_t", edges_of(F.col("j")).alias("edges"))
        numbered = ordered_scan(acc, ["k"], ORDER).withColumn(
            "chunk", F.floor((F.col("_rn") - 1) / F.lit(limit))
        )
        edges = flush_edges(numbered, ["chunk"]).distinct()
        pairs = graph.reduce_graph(edges, ["chunk"]) if atomic_groups else edges
        pairs.select(pair_json(F.col("src"), F.col("dst")).alias("value")).write.mode("overwrite").text(
            f"{handoff.rstrip('/')}/batch={batch_id:012d}"
        )

    return _start(stream, checkpoint, each, trigger)


def start_global_reduce(
    pair_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, prune: bool = True
) -> StreamingQuery:
    """Merge a stream of reduced pairs; publish the whole reduced graph per trigger.

    ``pair_stream`` has a ``line`` (or ``value``) column in ``<src, dst>`` or
    JSON form; unparsable lines are skipped.
    """
    spark = pair_stream.sparkSession

    def prepare(batch: DataFrame) -> DataFrame:
        col = "line" if "line" in batch.columns else "value"
        return batch.select(F.explode(F.array(parse_pair(F.col(col)))).alias("p")).where("p.ok").select("p.src", "p.dst").distinct()

    finish = graph.prune_idle_maps if prune else None
    job = FoldingJob(spark, out, prepare, finish=finish, text_pairs=True)
    return _start(pair_stream, checkpoint, job, trigger)


def start_flush_counts(
    stream: DataFrame, out: str, checkpoint: str, limit: int = 10_000, gap_ms: int = 2_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Size of every count or idle flush per partition, republished per trigger."""
    spark = stream.sparkSession
    # Sizes need places only, so texts are parsed once and not stored.
    cols = [*DEDUP_KEYS, "ts", "partition"]

    def snapshot(stored: DataFrame) -> DataFrame:
        return flush_sizes(numbered_places(stored.dropDuplicates(DEDUP_KEYS), gap_ms), limit)

    job = SnapshotJob(spark, out, lambda b: b.select(*cols), snapshot)
    return _start(stream, checkpoint, lambda b, i: job(_accepted(b).select(*cols), i), trigger)


def read_latest(spark: SparkSession, out: str) -> DataFrame | None:
    """Latest finished snapshot version of a snapshot job."""
    return PairStore(spark, f"{out.rstrip('/')}/snapshots").latest()
