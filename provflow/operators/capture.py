"""Provenance capture for counting jobs.

A traced count is a word or hashtag count that also reports, as graph edges,
which record every step used and generated.  Results and edges are two
DataFrames over the same input; nothing happens as a side effect inside a
task, so retries and speculative tasks cannot duplicate or lose edges.

Steps and the edges they report (effect -> cause):

* map call, one per traced line: ``used`` map call -> input line, and one
  ``wasGeneratedBy`` token -> map call per emitted token;
* partial sum per (task, key), the combiner: ``used`` partial sum -> token
  for every token, then ``wasGeneratedBy`` partial output -> partial sum;
* final sum per key: ``used`` final sum -> partial output, then
  ``wasGeneratedBy`` result -> final sum.

A task is a split of one input file: lines whose offsets fall into the same
``split_bytes`` range, as in a map task over a file split.  That bounds the
size of every per-task group (partial sums, call counters) however large a
single file grows.  Sums use built-in aggregation with map-side partial
aggregation, so a key that holds a third of all tokens costs one row per map
task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provflow.functions import ids
from provflow.functions.text import hashtags, whitespace_tokens
from provflow.sources.notifications import with_once

DEFAULT_RUN_ID = "20260101_0001"
DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024

EDGE_COLUMNS = ["src", "dst", "edge_type", "activity", "stage", "task", "call_no"]


@dataclass
class Capture:
    """Output of a traced count: per-key counts and the captured edges."""

    counts: DataFrame  # key, n, result_id
    edges: DataFrame  # src, dst, edge_type, activity, stage, task, call_no
    run_id: str
    id_style: str


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, offset)``; rows equal in those are copies."""
    return lines.select("file", "offset", "line").dropDuplicates(["file", "offset"])


def with_task(lines: DataFrame, split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """Add the task number of each line: a hash of its file and split."""
    split = F.floor(F.col("offset") / F.lit(split_bytes))
    return lines.withColumn("task", ids.task_number(F.col("file"), split))


def traced_explode(
    lines: DataFrame, tokens: Column, run_id: str, *, partial_sums: bool = True
) -> DataFrame:
    """Line-level edges of a traced map step.

    Each line yields one ``used`` edge even if it emits nothing, and per
    emitted token a ``wasGeneratedBy`` edge from the token to the map call
    and (with ``partial_sums``) a ``used`` edge from the task's partial sum
    of that key to the token.  One generator per line: the line is tokenized
    once for all its edges.
    """
    input_id = ids.line_id(F.col("file"), F.col("offset"))
    call = ids.map_call_id(run_id, F.col("task"), input_id)

    def edge(src: Column, dst: Column, etype: str, activity: Column, stage: str) -> Column:
        return F.struct(
            src.alias("src"),
            dst.alias("dst"),
            F.lit(etype).alias("edge_type"),
            activity.alias("activity"),
            F.lit(stage).alias("stage"),
        )

    def per_token(key: Column, i: Column) -> Column:
        tok = ids.token_id(input_id, i)
        out = [edge(tok, call, "wasGeneratedBy", call, "map")]
        if partial_sums:
            psum = ids.partial_sum_id(run_id, F.col("task"), key)
            out.append(edge(psum, tok, "used", psum, "partial"))
        return F.array(*out)

    all_edges = F.concat(
        F.array(edge(call, input_id, "used", call, "map")),
        F.flatten(F.transform(tokens, per_token)),
    )
    return lines.select("task", "call_no", F.explode(all_edges).alias("e")).select(
        "e.src", "e.dst", "e.edge_type", "e.activity", "e.stage", "task",
        F.when(F.col("e.stage") == "map", F.col("call_no")).alias("call_no"),
    )


def traced_sum(
    tokens: DataFrame, run_id: str, *, n_reducers: int = 1, id_style: str = "safe"
) -> tuple[DataFrame, DataFrame]:
    """Partial sums per (task, key), then final sums per key, with their edges.

    ``tokens`` has one row per emitted token: ``task``, ``key``.
    Returns ``(counts, edges)``; counts are ``key, n, result_id``.
    """
    partial = tokens.groupBy("task", "key").agg(F.count(F.lit(1)).alias("pn"))
    psum = ids.partial_sum_id(run_id, F.col("task"), F.col("key"))
    pout = ids.output_id(psum, id_style)
    fsum = ids.final_sum_id(run_id, ids.reducer_number(F.col("key"), n_reducers), F.col("key"))
    partial_edges = partial.select(
        "task",
        F.explode(
            F.array(
                F.struct(pout.alias("src"), psum.alias("dst"), F.lit("wasGeneratedBy").alias("edge_type"),
                         psum.alias("activity"), F.lit("partial").alias("stage")),
                F.struct(fsum.alias("src"), pout.alias("dst"), F.lit("used").alias("edge_type"),
                         fsum.alias("activity"), F.lit("final").alias("stage")),
            )
        ).alias("e"),
    ).select("e.*", "task", F.lit(None).cast("bigint").alias("call_no"))

    final = partial.groupBy("key").agg(F.sum("pn").cast("bigint").alias("n"))
    fsum_k = ids.final_sum_id(run_id, ids.reducer_number(F.col("key"), n_reducers), F.col("key"))
    result = ids.output_id(fsum_k, id_style)
    counts = final.select("key", "n", result.alias("result_id"))
    final_edges = final.select(
        result.alias("src"),
        fsum_k.alias("dst"),
        F.lit("wasGeneratedBy").alias("edge_type"),
        fsum_k.alias("activity"),
        F.lit("final").alias("stage"),
        ids.reducer_number(F.col("key"), n_reducers).alias("task"),
        F.lit(None).cast("bigint").alias("call_no"),
    )
    return counts, partial_edges.unionByName(final_edges)


def _call_numbers(lines: DataFrame) -> DataFrame:
    # Calls of one task are its lines in ascending offset.  A task is one
    # split, so each window partition is bounded by the split size.
    w = Window.partitionBy("task").orderBy("offset")
    return lines.withColumn("call_no", (F.row_number().over(w) - 1).cast("bigint"))


def traced_count(
    lines: DataFrame,
    kind: str,
    *,
    run_id: str = DEFAULT_RUN_ID,
    n_reducers: int = 1,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
    id_style: str = "safe",
    call_numbers: bool = False,
) -> Capture:
    """Traced word count (``kind="word"``) or hashtag count (``kind="hashtag"``).

    Hashtag count traces every line; word count skips lines equal to the
    empty string and traces whitespace-only lines, which emit nothing.  Keys
    are sanitized tokens: quotes and backslashes deleted, hashtags lowercased,
    words keep their case and an emptied token is the word ``''``.
    """
    if kind == "hashtag":
        # Hashtags are a small part of a text, so only they are shuffled to drop copies of lines.
        tagged = with_once(lines.select("file", "offset", "line"), "tags", hashtags(F.col("line"), sanitized=True))
        token_expr = F.col("tags")
        base = tagged.select("file", "offset", "tags").dropDuplicates(["file", "offset"])
    elif kind == "word":
        token_expr = whitespace_tokens(F.col("line"), sanitized=True)
        base = distinct_lines(lines).where(F.col("line") != "")
    else:
        raise ValueError(f"kind must be 'word' or 'hashtag', not {kind!r}")
    base = with_task(base, split_bytes)
    if call_numbers:
        base = _call_numbers(base)
    else:
        base = base.withColumn("call_no", F.lit(None).cast("bigint"))

    line_edges = traced_explode(base, token_expr, run_id)
    tokens = base.select("task", F.explode(token_expr).alias("key"))
    counts, sum_edges = traced_sum(tokens, run_id, n_reducers=n_reducers, id_style=id_style)
    edges = line_edges.select(*EDGE_COLUMNS).unionByName(sum_edges.select(*EDGE_COLUMNS))
    return Capture(counts=counts, edges=edges, run_id=run_id, id_style=id_style)


def lineage_pairs(capture: Capture, pairs: DataFrame) -> DataFrame:
    """Read reduced pairs back as ``(key, file, offset)``."""
    return pairs.select(
        ids.result_key(F.col("src"), capture.run_id, capture.id_style).alias("key"),
        ids.input_file(F.col("dst")).alias("file"),
        ids.input_offset(F.col("dst")).alias("offset"),
    )


def activity_nodes(df: DataFrame, id_col: str, function: str) -> DataFrame:
    """Activity node descriptions with a ``function`` attribute."""
    return df.select(
        F.col(id_col).alias("id"),
        F.lit("ACTIVITY").alias("node_type"),
        F.lit("activity").alias("type"),
        F.create_map(F.lit("function"), F.lit(function)).alias("attributes"),
    )


def entity_nodes(df: DataFrame, id_col: str, key: Column | None = None, value: Column | None = None,
                 entity_type: str = "token") -> DataFrame:
    """Entity node descriptions, with ``key`` and ``value`` attributes when given."""
    if key is None:
        attrs = F.create_map().cast("map<string,string>")
    else:
        attrs = F.create_map(F.lit("key"), key, F.lit("value"), value.cast("string"))
    return df.select(
        F.col(id_col).alias("id"),
        F.lit("ENTITY").alias("node_type"),
        F.lit(entity_type).alias("type"),
        attrs.alias("attributes"),
    )
