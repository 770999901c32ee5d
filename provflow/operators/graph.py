"""Provenance graph reduction: from a graph of effect -> cause edges to the
direct pairs that join each root (a result, never a destination) to each leaf
(an original input, never a source).

The reduction is a breadth-first walk from every root, written as a loop of
equi-joins: each round left-joins the frontier ``(root, node)`` to the edges
that leave ``node``; a node without such edges is a leaf and yields a pair,
the others carry the walk on.  Per-round ``distinct`` keeps diamonds from
multiplying paths; a reliable checkpoint per round cuts the lineage.

Scale measures:

* Co-location.  The edge table is partitioned and sorted once on
  ``(src, salt)`` and cached; every round shuffles and sorts only the
  frontier, and the sort-merge join reads the edge table as it lies.
* Narrow rows.  The walk runs on 64-bit codes, each for an id and its keys, so
  a graph with keys costs no more than one without.  The degree aggregation
  counts what lies behind each code, and a collision makes the walk run on the
  ids themselves.  Codes are decoded at the end from the node table's roots and
  leaves.
* Small files.  Each round is kept as compressed columns, and all rounds are
  removed once the pairs are stored.
* Hot sources.  One node may own a third of all edges (the sum of a frequent
  key).  Every node whose out-degree exceeds ``fanout`` gets its edges spread
  over ``ceil(out_degree / fanout)`` salt buckets, and frontier rows for that
  node are replicated once per bucket, so no task joins more than ``fanout``
  edges of one node.  ``fanout`` is raised to ``ceil(|E| / max_hot_keys)``,
  so at most ``max_hot_keys`` nodes are hot and their broadcast table is
  bounded.
* Increments.  :func:`pair_changes` adds edges to a reduced graph by looking up
  only what they touch.

The result does not depend on arrival order, grouping, duplicates or
partitioning.  A cycle that a root reaches keeps the frontier alive forever;
the walk stops with :class:`ReachableCycleError`.
Cycles that no root reaches add nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provflow.functions.ids import is_input_default, is_map_call
from provflow.session import ensure_checkpoint_dir, remove_folder, scratch_path, shuffle_partitions, stored


class ReachableCycleError(RuntimeError):
    """A directed cycle is reachable from a root."""


def _keys_equal(left: str, right: str, keys: Sequence[str]) -> list[Column]:
    # Key values may be null (a null partition is its own group): null-safe.
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


def _distinct_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        edges.select(*keys, "src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def node_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, node, out_deg, in_deg)`` over distinct edges.

    One aggregation with map-side partial sums, so a hot node costs one row
    per map task, not one row per edge, in the shuffle.
    """
    ends = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e"),
    )
    return ends.groupBy(*keys, F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("bigint").alias("out_deg"), F.sum("e.i").cast("bigint").alias("in_deg")
    )


# Walks deeper than this are watched for cycles.
WATCH_FROM = 32


def reduce_graph(
    edges: DataFrame,
    keys: Sequence[str] = (),
    *,
    boundary: DataFrame | None = None,
    fanout: int = 100_000,
    max_hot_keys: int = 100_000,
    id_codes: bool = True,
) -> DataFrame:
    """Root-to-leaf pairs of ``edges`` (columns ``src``, ``dst`` and ``keys``).

    With ``keys``, every key value is its own graph (paths never cross keys).
    ``boundary`` is an optional one-column table ``node`` of ids that must
    survive: they count as leaves where a walk reaches them and as roots
    where edges leave them, so partial results of different keys can be
    merged and reduced again without losing pairs.

    The walk runs on 64-bit codes of ids and keys, so shuffles
    move two longs per frontier row instead of two long strings and the keys, and
    codes are decoded at the end.  They are checked: if two nodes share a
    code, the walk runs on the keys and ids themselves, as it does without
    ``id_codes``.  Returns ``(keys..., src, dst)`` with ``src`` the root and
    ``dst`` the leaf.

    Paths may be of any length.  A walk that a cycle would keep going for
    ever is found exactly: the nodes reached after 32, 64, 128, ... hops are
    followed until one comes back to itself, which only a cycle allows.
    """
    keys = list(keys)
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = shuffle_partitions(spark)
    raw = (
        edges.select(*keys, "src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def hashed(node_id: str) -> Column:
        # A null key leaves the hash as it was, so its place is hashed as well.
        return F.xxhash64(*[c for k in keys for c in (F.col(k), F.col(k).isNull())], F.col(node_id))

    # One row per node: its code, its keys and id, and its degrees.  Degrees over the
    # raw rows: repeats only overstate a degree, which can only add salt
    # buckets, never change the answer.  Partial aggregation keeps a hot
    # node at one row per map task in the shuffle.
    ends = raw.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e"),
    ).select(*keys, "e.id", "e.o", "e.i")
    # Codes are added behind the shuffle, as they do not compress.
    nodes = ends.groupBy(*keys, "id").agg(
        F.sum("o").cast("bigint").alias("out_deg"), F.sum("i").cast("bigint").alias("in_deg")
    ).withColumn("code", hashed("id"))
    if boundary is not None:
        marks = boundary.select(F.col("node").alias("b_node")).distinct().withColumn("stop", F.lit(True))
        nodes = nodes.join(marks, nodes["id"] == marks["b_node"], "left").drop("b_node")
        nodes = nodes.withColumn("stop", F.coalesce("stop", F.lit(False)))
    else:
        nodes = nodes.withColumn("stop", F.lit(False))
    nodes = nodes.persist(StorageLevel.MEMORY_AND_DISK)
    # One job: the edge count and the largest number of ids behind one code.
    stats = (
        nodes.groupBy("code")
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("out_deg").alias("o"))
        .agg(F.max("ids").alias("ids"), F.sum("o").alias("o"))
        .first()
    )
    n_edges = stats["o"] or 0
    collision = (stats["ids"] or 0) > 1
    coded = id_codes and not collision

    def code(node_id: str) -> Column:
        if coded:
            return hashed(node_id)
        return F.struct(*keys, F.col(node_id).alias("id")) if keys else F.col(node_id)

    nodes = nodes.withColumn("c", F.col("code") if coded else code("id"))

    hot_limit = max(fanout, math.ceil(n_edges / max_hot_keys))

    # Hot sources (at most max_hot_keys of them) and boundary nodes are the
    # only nodes whose edges need more than a plain lookup; both come from
    # this small table.  Without a boundary it holds at most max_hot_keys
    # rows (see hot_limit) and is broadcast; boundary nodes can be many, and
    # then it is shuffle-joined unless it proves small.
    nsalt = F.when(F.col("out_deg") > hot_limit, F.ceil(F.col("out_deg") / F.lit(hot_limit))).otherwise(F.lit(1))
    special = (
        nodes.where((F.col("out_deg") > hot_limit) | F.col("stop"))
        .select(F.col("c").alias("h_node"), nsalt.cast("int").alias("h_nsalt"), F.col("stop").alias("h_stop"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if boundary is None or special.count() <= max_hot_keys:
        lookup = F.broadcast(special)
    else:
        lookup = special

    # Edges spread over salt buckets of their source, partitioned and sorted
    # once on (src, salt), so every round shuffles and sorts only the
    # frontier.  The distinct runs on that same partitioning: the salt is a
    # function of dst, so no second shuffle is needed.
    salted = (
        raw.select(code("src").alias("src"), code("dst").alias("dst"))
        .alias("e")
        .join(lookup.alias("h"), F.col("e.src") == F.col("h.h_node"), "left")
        .select(
            F.col("e.src").alias("src"),
            F.col("e.dst").alias("dst"),
            F.pmod(F.xxhash64(F.col("e.dst")), F.coalesce(F.col("h.h_nsalt"), F.lit(1))).alias("salt"),
            F.coalesce(F.col("h.h_stop"), F.lit(False)).alias("from_stop"),
        )
        .repartition(n_parts, "src", "salt")
        .distinct()
        .sortWithinPartitions("src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    starts = ((F.col("in_deg") == 0) | F.col("stop")) & (F.col("out_deg") > 0)
    frontier = nodes.where(starts).select(F.col("c").alias("root"), F.col("c").alias("node"))

    found: list[DataFrame] = []
    walk = scratch_path(spark, "walk")
    depth = 0
    while True:
        depth += 1
        # Past the first hop a boundary node is a leaf: its edges are not walked.
        walkable = salted if depth == 1 else salted.where(~F.col("from_stop"))
        if depth >= WATCH_FROM:
            if depth & (depth - 1) == 0:
                watched = frontier.select(F.col("node").alias("start"), "node").distinct()
            watched = (
                watched.alias("w")
                .join(walkable.alias("s"), F.col("w.node") == F.col("s.src"))
                .select(F.col("w.start").alias("start"), F.col("s.dst").alias("node"))
                .distinct()
                .checkpoint(eager=True)
            )
            if not watched.where(F.col("start") == F.col("node")).isEmpty():
                for cached in (salted, special, nodes, raw):
                    cached.unpersist()
                remove_folder(spark, walk)
                raise ReachableCycleError("a root reaches a cycle")
        info = frontier.alias("f").join(lookup.alias("h"), F.col("f.node") == F.col("h.h_node"), "left")
        stops_here = F.coalesce(F.col("h.h_stop"), F.lit(False)) & F.lit(depth > 1)
        buckets = F.when(stops_here, F.lit(1)).otherwise(F.coalesce(F.col("h.h_nsalt"), F.lit(1)))
        expanded = info.select(
            F.col("f.root").alias("root"),
            F.col("f.node").alias("node"),
            (buckets > 1).alias("hot"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), (buckets - 1).cast("bigint"))).alias("salt"),
        )
        joined = expanded.alias("x").join(
            walkable.alias("s"),
            [F.col("x.node") == F.col("s.src"), F.col("x.salt") == F.col("s.salt")],
            "left",
        )
        # No edge out of a single-bucket node: it is a leaf.  An empty bucket
        # of a hot node says nothing, as the node has edges in other buckets.
        leaf = F.col("s.src").isNull()
        step = stored(
            joined.where(~(leaf & F.col("x.hot")))
            .select(
                F.col("x.root").alias("root"),
                F.when(leaf, F.col("x.node")).otherwise(F.col("s.dst")).alias("node"),
                leaf.alias("terminal"),
            )
            .distinct(),
            f"{walk}/{depth}",
        )
        if depth > 1:
            found.append(step.where("terminal").select(F.col("root").alias("src"), F.col("node").alias("dst")))
        frontier = step.where(~F.col("terminal")).select("root", "node")
        if frontier.isEmpty():
            break

    if found:
        result = found[0]
        for part in found[1:]:
            result = result.unionByName(part)
        result = result.distinct()
    else:
        result = frontier.select(F.col("root").alias("src"), F.col("node").alias("dst"))
    if coded:
        # Decode: roots and leaves are small slices of the node table.
        roots = nodes.where(starts).select(*keys, F.col("c").alias("r_c"), F.col("id").alias("r_id"))
        leaves = nodes.where((F.col("out_deg") == 0) | F.col("stop")).select(F.col("c").alias("l_c"), F.col("id").alias("l_id"))
        result = (
            result.alias("p")
            .join(roots.alias("r"), F.col("p.src") == F.col("r.r_c"))
            .join(leaves.alias("l"), F.col("p.dst") == F.col("l.l_c"))
            .select(*[F.col(f"r.{k}") for k in keys], F.col("r.r_id").alias("src"), F.col("l.l_id").alias("dst"))
        )
    elif keys:
        result = result.select(*[F.col("src")[k].alias(k) for k in keys], F.col("src")["id"].alias("src"), F.col("dst")["id"].alias("dst"))
    result = stored(result, scratch_path(spark, "reduced"))
    remove_folder(spark, walk)
    salted.unpersist()
    special.unpersist()
    nodes.unpersist()
    raw.unpersist()
    return result


def merge_edges(*pair_tables: DataFrame) -> DataFrame:
    """Set union of ``(src, dst)`` pair tables."""
    out = pair_tables[0].select("src", "dst")
    for t in pair_tables[1:]:
        out = out.unionByName(t.select("src", "dst"))
    return out.distinct()


def prune_idle_maps(pairs: DataFrame, predicate: Callable[[Column], Column] = is_map_call) -> DataFrame:
    """Drop pairs whose source is a map call.

    After a full reduction the only roots that are map calls are calls that
    emitted nothing, so their pairs carry no result.
    """
    return pairs.where(~predicate(F.col("src")))


def boundary_nodes(edges: DataFrame, key: str) -> DataFrame:
    """Ids that occur in the edges of more than one key value (column ``node``)."""
    ends = edges.select(key, F.explode(F.array("src", "dst")).alias("node")).distinct()
    # Two-level aggregation keeps a hot node's many (key, node) rows partial.
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_keys")).where("n_keys > 1").select("node")


def reduce_two_level(
    edges: DataFrame,
    key: str = "partition",
    *,
    prune: bool = True,
    local_result: list | None = None,
) -> DataFrame:
    """Reduce within each key value, then merge and reduce the union.

    Nodes shared by several key values survive the first level, so the second
    level reconnects paths that cross keys: the answer equals one global
    reduction.  ``local_result``, if given, receives the first-level table.
    """
    flat = edges.select(key, "src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    local = reduce_graph(flat, [key], boundary=boundary_nodes(flat, key))
    if local_result is not None:
        local_result.append(local)
    merged = local.select("src", "dst").distinct()
    result = reduce_graph(merged)
    return prune_idle_maps(result) if prune else result


def reduce_to_inputs(
    edges: DataFrame,
    keys: Sequence[str] = (),
    *,
    is_input: Callable[[Column], Column] = is_input_default,
) -> DataFrame:
    """Root-to-leaf pairs whose leaf passes the input test.

    The walk is the full reduction, so an edge that arrives before its cause
    still counts; leaves that fail the test give no row.
    """
    return reduce_graph(edges, keys).where(is_input(F.col("dst")))


def reduce_incremental(old_pairs: DataFrame, new_pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Changes ``(op, keys, src, dst)`` that turn one reduced graph into another.

    ``+`` for a pair only in ``new_pairs``, ``-`` for a pair only in
    ``old_pairs``; one full outer join on both ids.
    """
    cols = [*keys, "src", "dst"]
    o = old_pairs.select(*cols).distinct().withColumn("in_old", F.lit(True))
    n = new_pairs.select(*cols).distinct().withColumn("in_new", F.lit(True))
    both = o.join(n, cols, "full_outer")
    return both.where(F.col("in_old").isNull() | F.col("in_new").isNull()).select(
        F.when(F.col("in_new"), F.lit("+")).otherwise(F.lit("-")).alias("op"), *cols
    )


def _reach(edges: DataFrame, seeds: DataFrame, keys: Sequence[str], forward: bool) -> DataFrame:
    """``(keys, node)`` of every node reachable from ``seeds`` (seeds included),
    following edges forward (src -> dst) or backward (dst -> src).

    Breadth-first over nodes, not paths: each round joins the newly reached
    nodes to their edges and drops those already reached.
    """
    keys = list(keys)
    here, there = ("src", "dst") if forward else ("dst", "src")
    steps = edges.select(*keys, F.col(here).alias("node"), F.col(there).alias("next"))
    reached = seeds.select(*keys, "node").distinct().checkpoint(eager=True)
    frontier = reached
    while True:
        nxt = (
            frontier.alias("f")
            .join(steps.alias("e"), _keys_equal("f", "e", keys) + [F.col("f.node") == F.col("e.node")])
            .select(*[F.col(f"f.{k}") for k in keys], F.col("e.next").alias("node"))
            .distinct()
            .alias("n")
            .join(reached.alias("r"), _keys_equal("n", "r", keys) + [F.col("n.node") == F.col("r.node")], "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            return reached
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt


def distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(node, distance)``: the smallest number of edges from any of ``seeds`` (column
    ``node``) to each node that they reach, themselves included."""
    steps = edges.select(F.col("src").alias("from"), F.col("dst").alias("node"))
    reached = frontier = seeds.select("node", F.lit(0).cast("long").alias("distance")).distinct().checkpoint(eager=True)
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        further = frontier.select(F.col("node").alias("from")).join(steps, "from").select("node").distinct()
        frontier = further.join(reached, "node", "left_anti").withColumn("distance", F.lit(distance).cast("long")).checkpoint(eager=True)
        reached = reached.union(frontier)
    return reached


def reached_from(edges: DataFrame, starts: DataFrame, goals: DataFrame) -> DataFrame:
    """``(start, node)`` for each of ``starts`` and each of ``goals`` that a path joins; cycles are no error.

    Edges that lead to no goal are left out first, by one walk back from all goals.
    """
    useful = _reach(edges, goals, (), forward=False)
    steps = edges.join(useful.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), F.col("dst").alias("next")).checkpoint(eager=True)
    frontier = starts.select(F.col("node").alias("start"), "node").checkpoint(eager=True)
    seen = frontier
    while not frontier.isEmpty():
        further = frontier.join(steps, "node").select("start", F.col("next").alias("node")).distinct()
        frontier = further.join(seen, ["start", "node"], "left_anti").checkpoint(eager=True)
        seen = seen.union(frontier)
    return seen.join(goals, "node", "left_semi").select("start", "node")


def _among(rows: DataFrame, nodes: DataFrame, keys: Sequence[str], end: str) -> DataFrame:
    """Rows whose ``end`` is one of ``nodes``; only the nodes are moved if they are few."""
    return rows.alias("r").join(nodes.alias("n"), _keys_equal("r", "n", keys) + [F.col(f"r.{end}") == F.col("n.node")], "left_semi")


def _fresh(old_edges: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``new`` (distinct edges) that ``old_edges`` lacks."""
    known = _among_edges(old_edges.select(*keys, "src", "dst"), new, keys).distinct()
    return new.alias("n").join(known.alias("k"), _same_edge("n", "k", keys), "left_anti").checkpoint(eager=True)


def _same_edge(left: str, right: str, keys: Sequence[str]) -> list[Column]:
    return _keys_equal(left, right, keys) + [F.col(f"{left}.{c}") == F.col(f"{right}.{c}") for c in ("src", "dst")]


def _among_edges(rows: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.alias("o").join(edges.alias("n"), _same_edge("o", "n", keys), "left_semi")


def _met(old_edges: DataFrame, old_pairs: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the old graph knows of the ends of ``fresh`` edges.

    Returns the old pairs that go, the old edges around ends that were interior, and
    for each end whether it had outgoing and incoming edges.
    """
    cols = [*keys, "src", "dst"]
    sources, targets = (fresh.select(*keys, F.col(c).alias("node")).distinct() for c in ("src", "dst"))
    touched = sources.unionByName(targets).distinct()

    def ends(here: str, there: str) -> DataFrame:
        return _among(old_edges, touched, keys, here).select(*keys, F.col(here).alias("node"), F.lit(there == "dst").alias("out"))

    had = ends("src", "dst").unionByName(ends("dst", "src")).groupBy(*keys, "node").agg(F.max("out").alias("had_out"), F.max(~F.col("out")).alias("had_in")).checkpoint(eager=True)

    def those(nodes: DataFrame, condition: str) -> DataFrame:
        return _among(had.where(condition), nodes, keys, "node").select(*keys, "node")

    lost_leaves, lost_roots = those(sources, "had_in and not had_out"), those(targets, "had_out and not had_in")
    gone = _among(old_pairs.select(*cols), lost_leaves, keys, "dst").unionByName(_among(old_pairs.select(*cols), lost_roots, keys, "src")).distinct().checkpoint(eager=True)

    # An old leaf without pairs hangs below a cycle that no root reaches.
    told = gone.select(*keys, F.col("dst").alias("node")).distinct()
    unknown = lost_leaves.alias("l").join(told.alias("t"), _keys_equal("l", "t", keys) + [F.col("l.node") == F.col("t.node")], "left_anti")
    around = old_edges.select(*cols).limit(0)
    above = those(sources, "had_in and had_out").unionByName(unknown)
    below = those(targets, "had_in and had_out")
    for seeds, forward in ((above, False), (below, True)):
        if not seeds.isEmpty():
            around = around.unionByName(_among(old_edges.select(*cols), _reach(old_edges, seeds, keys, forward), keys, "src" if forward else "dst"))
    return gone, around, had


def pair_changes(old_edges: DataFrame, old_pairs: DataFrame, new_edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(op, keys, src, dst)``: pairs that ``new_edges`` add to (``+``) or take from (``-``)
    ``old_pairs``, the reduced graph of ``old_edges``.

    A pair goes if its root gains an incoming edge or its leaf an outgoing one.  A
    pair comes if a path through a new edge joins its ends.  Such paths are found in
    a small graph: the new edges, and for their ends what the old graph knows.  The
    old pairs tell which roots lead to an old leaf and where an old root leads;
    only nodes that were interior before are walked through the old edges.

    The old tables are scanned for the nodes that the new edges touch, without
    being shuffled, so the work follows the new edges.  Repeats in both edge tables
    don't matter.
    """
    keys = list(keys)
    ensure_checkpoint_dir(new_edges.sparkSession)
    cols = [*keys, "src", "dst"]
    fresh = _fresh(old_edges, _distinct_edges(new_edges, keys), keys)
    gone, around, _ = _met(old_edges, old_pairs, fresh, keys)
    through = reduce_graph(fresh.select(*cols).unionByName(gone).unionByName(around), keys)
    stayed = _among_edges(old_pairs.select(*cols), through, keys)
    come = through.select(*cols).alias("t").join(stayed.alias("s"), _same_edge("t", "s", keys), "left_anti")
    return come.select(F.lit("+").alias("op"), *cols).unionByName(gone.select(F.lit("-").alias("op"), *cols)).checkpoint(eager=True)


#: The time of edges and pairs that were there before all others.
BEFORE = -(1 << 63)


def _lasting_pairs(edges: DataFrame, had: DataFrame | None) -> DataFrame:
    """``(src, dst, since, until)``: when each root-to-leaf pair holds while edges (``src, dst, at``) are added.

    A pair holds from the time when some path between its ends is complete until its
    root gains an incoming edge or its leaf an outgoing one (null: it stays).  So one
    walk finds the pairs of all times: it carries the latest edge of each path, and
    starts from every node that is a root for a while.  ``had`` names nodes with edges
    from before that ``edges`` lacks.
    """
    spark = edges.sparkSession
    never = F.lit((1 << 63) - 1)
    none = F.lit(None).cast("long")
    ends = edges.select(F.col("src").alias("node"), F.col("at").alias("out"), none.alias("in"))
    ends = ends.union(edges.select("dst", none, "at"))
    if had is not None:
        ends = ends.union(had.select("node", F.when(F.col("had_out"), F.lit(BEFORE)), F.when(F.col("had_in"), F.lit(BEFORE))))
    walk = scratch_path(spark, "lasting")
    nodes = stored(ends.groupBy("node").agg(F.min("out").alias("out"), F.min("in").alias("in")), f"{walk}/nodes")
    leaving = nodes.select(F.col("node").alias("dst"), F.col("out").alias("next_out"))
    steps = stored(edges.groupBy("src", "dst").agg(F.min("at").alias("at")).join(leaving, "dst").select(F.col("src").alias("node"), "dst", "at", "next_out"), f"{walk}/steps")

    def further(paths: DataFrame, *more: str) -> DataFrame:
        since = F.greatest("since", "at")
        reached = paths.join(steps, "node").where(since < F.coalesce("until", never))
        return reached.groupBy("root", "until", *more, F.col("dst").alias("node"), "next_out").agg(F.min(since).alias("since"))

    paths = nodes.where(F.col("out") < F.coalesce("in", never)).select(F.col("node").alias("root"), F.col("in").alias("until"), "node", F.lit(BEFORE).alias("since"))
    found, depth = [], 0
    while not paths.isEmpty():
        depth += 1
        if depth >= WATCH_FROM:
            if depth & (depth - 1) == 0:
                watched = paths.withColumn("start", F.col("node"))
            watched = stored(further(watched, "start").drop("next_out"), f"{walk}/watched-{depth}")
            if not watched.where(F.col("start") == F.col("node")).isEmpty():
                remove_folder(spark, walk)
                raise ReachableCycleError("a root reaches a cycle")
        reached = stored(further(paths), f"{walk}/{depth}")
        found.append(reached.where(F.col("since") < F.coalesce("next_out", never)).select(F.col("root").alias("src"), F.col("node").alias("dst"), "since", F.least("until", "next_out").alias("until")))
        paths = reached.where(F.col("next_out") < F.coalesce("until", never)).select("root", "until", "node", "since")
    every = reduce(DataFrame.union, found) if found else edges.select("src", "dst", F.col("at").alias("since"), none.alias("until")).limit(0)
    pairs = stored(every.groupBy("src", "dst").agg(F.min("since").alias("since"), F.min("until").alias("until")), scratch_path(spark, "lasting-pairs"))
    remove_folder(spark, walk)
    return pairs


def timed_changes(old_edges: DataFrame | None, old_pairs: DataFrame | None, new_edges: DataFrame) -> DataFrame:
    """``(at, op, src, dst)``: like :func:`pair_changes` after each time ``at`` of ``new_edges`` in turn.

    ``new_edges`` has columns ``at`` (a number), ``src`` and ``dst``.  All times are found
    in one walk, however many there are.
    """
    ensure_checkpoint_dir(new_edges.sparkSession)
    graph = new_edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.min("at").alias("at"))
    had = None
    if old_edges is not None and old_pairs is not None:
        graph = _fresh(old_edges, graph, ())
        gone, around, had = _met(old_edges, old_pairs, graph, ())
        graph = graph.unionByName(gone.unionByName(around).withColumn("at", F.lit(BEFORE)))
    pairs = _lasting_pairs(graph, had)
    come = pairs.where(F.col("since") > BEFORE)
    if old_pairs is not None:
        # A path of new edges may join what an old path joins already.
        come = come.join(_among_edges(old_pairs.select("src", "dst"), come, ()), ["src", "dst"], "left_anti")
    return come.select(F.col("since").alias("at"), F.lit("+").alias("op"), "src", "dst").union(pairs.where("until is not null").select("until", F.lit("-"), "src", "dst"))


def apply_changes(pairs: DataFrame, changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``pairs`` with the changes of :func:`pair_changes` made."""
    cols = [*keys, "src", "dst"]
    gone = changes.where("op = '-'")
    same = _keys_equal("p", "g", keys) + [F.col(f"p.{c}") == F.col(f"g.{c}") for c in ("src", "dst")]
    return pairs.select(*cols).alias("p").join(gone.alias("g"), same, "left_anti").unionByName(changes.where("op = '+'").select(*cols))


#: New edges are many if the old ones are at most so many times as many.
LARGE_SHARE = 4


def fold_edges(
    old_edges: DataFrame,
    old_pairs: DataFrame,
    new_edges: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The reduced graph of ``old_edges`` plus ``new_edges``, given
    ``old_pairs``, the reduced graph of ``old_edges``.

    Many new edges touch most of the graph, and one walk of the whole is then cheaper
    than looking up what they touch.  Either way the work follows the new edges.
    """
    if old_edges.count() <= LARGE_SHARE * new_edges.count():
        cols = [*keys, "src", "dst"]
        return reduce_graph(old_edges.select(*cols).unionByName(new_edges.select(*cols)), keys)
    return apply_changes(old_pairs, pair_changes(old_edges, old_pairs, new_edges, keys), keys)


def _peel(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing nodes without incoming or outgoing edges.

    What remains is every cycle plus the paths between cycles; on a DAG it is
    empty.  Each round is one aggregation and two semi-joins.
    """
    current = edges
    while True:
        deg = node_degrees(current)
        keep = deg.where((F.col("out_deg") > 0) & (F.col("in_deg") > 0)).select("node")
        nxt = (
            current.join(keep.withColumnRenamed("node", "src"), "src", "left_semi")
            .join(keep.withColumnRenamed("node", "dst"), "dst", "left_semi")
            .select("src", "dst")
            .checkpoint(eager=True)
        )
        if nxt.count() == current.count():
            return nxt
        current = nxt


def reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every node reachable from ``seeds`` (column ``node``), seeds included.

    Breadth-first over nodes, not paths: each round joins the newly reached
    nodes to their edges and removes those already reached.
    """
    reached = seeds.select("node").distinct().checkpoint(eager=True)
    frontier = reached
    while True:
        nxt = (
            frontier.join(edges.withColumnRenamed("src", "node"), "node")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            return reached
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt


def cycle_nodes(edges: DataFrame) -> DataFrame:
    """``(node, reachable)`` for every node on a directed cycle (self-loops count).

    Peeling leaves a small core on provenance graphs; inside it, a walk from
    each core node finds the nodes that return to themselves.  ``reachable``
    is true when some root (a node that is never a destination) has a path
    to the node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    dedup = _distinct_edges(edges, []).checkpoint(eager=True)
    core = _peel(dedup)
    # Walk from every core node inside the core; (start, node) pairs seen
    # before are not walked again, so the loop ends.
    seen = core.select(F.col("src").alias("start"), F.col("dst").alias("node")).distinct().checkpoint(eager=True)
    frontier = seen
    while True:
        nxt = (
            frontier.join(core.withColumnRenamed("src", "node"), "node")
            .select("start", F.col("dst").alias("node"))
            .distinct()
            .join(seen, ["start", "node"], "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        seen = seen.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    on_cycle = seen.where(F.col("start") == F.col("node")).select("node").distinct()
    deg = node_degrees(dedup)
    roots = deg.where(F.col("in_deg") == 0).select("node")
    reach = reachable_nodes(dedup, roots).withColumn("reachable", F.lit(True))
    return on_cycle.join(reach, "node", "left").select(
        "node", F.coalesce("reachable", F.lit(False)).alias("reachable")
    )
