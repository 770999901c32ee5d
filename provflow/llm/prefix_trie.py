"""Prefix trie of conversations: which openings they share, and what sharing saves.

Each different sequence of first turns is a node.  Conversations are written as
strings of turn digests, equal ones joined, and sorted; so each subtree is a run of
neighbours.  A task encodes its stretch of them, a shard, as balanced parentheses:

* The parenthesis that closes a node delimits its subtree.  Blocks of the
  sequence keep the lowest excess of opened over closed ones, in a tree of
  minima, which finds it without reading what lies between.
* An opening one followed by a closing one is a leaf; their rank counts leaves.
* Everything else about a subtree is a difference of two cumulative sums.

Only nodes on the first and last path of a shard can go on in another one.  These
two spines keep what hangs off them as sums and are sorted and encoded again, in
far fewer shards each time, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches
from provflow.session import shuffle_partitions

#: Turns of a shard; at least PATHS paths, whatever their length.
SHARD, PATHS = 500_000, 16
#: Parentheses in one block, and opened ones looked up at once.
BLOCK, ASKED = 64, 1 << 15
#: Ids of equal conversations that are joined to one piece of text before they are sent on.
PIECE = 10_000
NO_ID = np.iinfo(np.int64).max
DIGEST = 16

MARK = "depth long, n long, first long, ends string, children long, leaves long, saved long"
PATH = f"path binary, sizes array<long>, marks array<struct<{MARK}>>"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node_key binary, parent_key binary"


class Excess:
    """Opened minus closed parentheses after each position, with minima of blocks."""

    def __init__(self, opens: np.ndarray):
        self.values = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
        blocks = 1 << max(0, int(np.ceil(len(opens) / BLOCK)) - 1).bit_length()
        self.padded = np.full(blocks * BLOCK, np.iinfo(np.int32).max, np.int32)
        self.padded[: len(opens)] = self.values
        self.levels = [self.padded.reshape(-1, BLOCK).min(1)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].reshape(-1, 2).min(1))

    def _within(self, block: np.ndarray, after: np.ndarray, below: np.ndarray) -> np.ndarray:
        """First position of each block, behind ``after``, with an excess under ``below``; -1 without one."""
        at = block[:, None] * BLOCK + np.arange(BLOCK)
        low = (self.padded[at] < below[:, None]) & (at > after[:, None])
        return np.where(low.any(1), at[:, 0] + low.argmax(1), -1)

    def closes(self, opened: np.ndarray) -> np.ndarray:
        """Position of the parenthesis that closes each opened one."""
        return np.concatenate([self._closes(opened[i : i + ASKED]) for i in range(0, len(opened), ASKED)])

    def _closes(self, opened: np.ndarray) -> np.ndarray:
        below, out = self.values[opened], self._within(opened // BLOCK, opened, self.values[opened])
        rest = np.flatnonzero(out < 0)
        node, below, level = opened[rest] // BLOCK, below[rest], np.zeros(len(rest), np.int64)
        climbing = np.ones(len(rest), bool)
        for height, minima in enumerate(self.levels):
            # The next block to the right holds it, or the search goes up.
            right = climbing & (node % 2 == 0) & (minima[np.minimum(node + 1, len(minima) - 1)] < below) & (node + 1 < len(minima))
            node, level, climbing = np.where(right, node + 1, np.where(climbing, node // 2, node)), np.where(right, height, level), climbing & ~right
        for height in range(len(self.levels) - 1, 0, -1):
            down = level == height
            left = self.levels[height - 1][np.where(down, 2 * node, 0)] < below
            node, level = np.where(down, 2 * node + ~left, node), np.where(down, height - 1, level)
        out[rest] = self._within(node, np.full(len(rest), -1), below)
        return out


def lowest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest of values[start:stop] for each range, none of them empty."""
    power = np.frexp(stop - start)[1] - 1
    out, table = np.empty(len(start), values.dtype), values
    for k in range(int(power.max()) + 1):
        asked = np.flatnonzero(power == k)
        out[asked] = np.minimum(table[start[asked]], table[stop[asked] - (1 << k)])
        if len(table) > 1 << k:
            table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def _spread(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each item of lists with these boundaries."""
    size = np.diff(ends)
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(ends[-1]) - np.repeat(ends[:-1], size)


def encode_shard(rows: pa.Table, merged: bool, last: bool) -> tuple[list, list]:
    """Nodes and spines of one shard, from paths in ascending order.

    Every path starts at the root.  The first and the last path are handed on as
    spines, unless this is the ``last`` shard.  Paths of ``merged`` shards are spines
    of earlier ones.
    """
    rows = rows.combine_chunks()
    path, sizes, marks = (rows.column(c).combine_chunks() for c in ("path", "sizes", "marks"))
    ends = sizes.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    length = np.diff(ends)
    text = np.frombuffer(b"".join(path.to_pylist()), np.uint64).reshape(-1, 2)
    row, depth = _spread(ends)

    # Turns shared with the path before, and so the nodes that each path adds.
    above = ends[row - 1] + depth
    same = (row > 0) & (depth < length[row - 1])
    same[same] = (text[same] == text[above[same]]).all(1)
    shared = np.minimum.reduceat(np.where(same, length[row], depth), ends[:-1])
    created = depth >= shared[row]
    level = depth[created]
    count = len(level)
    added = np.cumsum(length - shared)
    by_level = np.argsort(level, kind="stable")
    keys = level[by_level] * (count + 1) + by_level

    def node_at(wanted: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """The latest node of a level among the first ones."""
        return by_level[np.searchsorted(keys, wanted * (count + 1) + upto, "right") - 1]

    size = sizes.flatten().to_numpy()[created]
    parent = np.where(level > 0, node_at(np.maximum(level - 1, 0), np.arange(count)), -1)
    nodes_of_last = node_at(np.arange(length[-1]), np.full(length[-1], count - 1))

    # What the marks say about their nodes.
    mark_ends = marks.offsets.to_numpy().astype(np.int64)
    mark_row, _ = _spread(mark_ends - mark_ends[0])
    mark = marks.flatten()
    fields = {name: mark.field(name) for name in ("depth", "n", "first", "ends", "children", "leaves", "saved")}
    marked = node_at(fields["depth"].to_numpy().astype(np.int64), added[mark_row] - 1)
    total = {name: np.zeros(count, np.int64) for name in ("n", "children", "leaves", "saved")}
    for name, sums in total.items():
        np.add.at(sums, marked, fields[name].to_numpy())
    first = np.full(count, NO_ID)
    np.minimum.at(first, marked, fields["first"].to_numpy())
    digest: dict[int, str] = {int(marked[i]): fields["ends"][int(i)].as_py() for i in np.flatnonzero(fields["ends"].is_valid().to_numpy(zero_copy_only=False))}

    # Balanced parentheses: close what is no longer shared, then open the new nodes.
    left = np.append(0, length[:-1]) - shared
    left[0] = 0
    opened = np.arange(count) + np.repeat(np.cumsum(left), length - shared)
    opens = np.zeros(2 * count, bool)
    opens[opened] = True
    stop = np.arange(count) + (Excess(opens).closes(opened) - opened + 1) // 2
    leaf_pairs = opens & ~np.append(opens[1:], True)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over whole subtrees."""
        sums = np.append(0, np.cumsum(values))
        return sums[stop] - sums[:-1]

    convs, smallest = below(total["n"]), lowest(first, np.arange(count), stop)
    leaves = below((leaf_pairs[opened] & (total["children"] == 0)) + total["leaves"])
    saved = below((convs - 1) * size + total["saved"])
    children = np.bincount(parent[1:], minlength=count) + total["children"]

    open_ended = np.zeros(count, bool)
    nodes_of_first = np.arange(length[0])
    if not last:
        open_ended[nodes_of_first] = open_ended[nodes_of_last] = True
    # Children in other shards know a node by this key.
    key: dict[int, bytes] = {}
    turn = text[created]
    for node in range(count) if merged else np.union1d(nodes_of_first, nodes_of_last).tolist():
        key[node] = hashlib.blake2b(key.get(int(parent[node]), b"") + turn[node].tobytes(), digest_size=DIGEST).digest()

    final = np.flatnonzero(~open_ended)
    no_ends = hashlib.sha256().hexdigest()
    above_final = parent[final]
    hanging = (above_final >= 0) & open_ended[above_final]
    nodes = [
        smallest[final], level[final],
        pa.array(np.where(above_final >= 0, smallest[above_final], 0), mask=(above_final < 0) | hanging),
        convs[final], children[final], leaves[final], saved[final],
        pa.array([digest.get(v, no_ends) for v in final.tolist()], pa.string()),
        pa.array([key[v] if merged else None for v in final.tolist()], pa.binary()),
        pa.array([key[p] if h else None for p, h in zip(above_final.tolist(), hanging.tolist(), strict=True)], pa.binary()),
    ]
    if last:
        return nodes, []

    # What hangs off the spines, summed into their nodes.
    off = np.flatnonzero(~open_ended & (parent >= 0) & open_ended[np.maximum(parent, 0)])
    np.add.at(total["n"], parent[off], convs[off])
    np.add.at(total["leaves"], parent[off], leaves[off])
    np.add.at(total["saved"], parent[off], saved[off])
    np.add.at(total["children"], parent[off], 1)
    np.minimum.at(first, parent[off], smallest[off])
    spines, told = [], set()
    for i, on_path in ((0, nodes_of_first), (len(length) - 1, nodes_of_last)):
        spine = []
        for d, node in enumerate(on_path.tolist()):
            if node not in told and (total["n"][node] or total["children"][node]):
                spine.append({"depth": d, "first": int(first[node]), "ends": digest.get(node), **{k: int(v[node]) for k, v in total.items()}})
            told.add(node)
        spines.append((path[i].as_py(), size[on_path].tolist(), spine))
    return nodes, spines


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted paths into shards of about SHARD turns."""
    held: list[pa.RecordBatch] = []
    turns = paths = 0
    for batch in batches:
        lengths = batch.column("sizes").value_lengths().to_numpy(zero_copy_only=False)
        first = 0
        for i, length in enumerate(lengths.tolist()):
            turns, paths = turns + length, paths + 1
            if turns >= SHARD and paths >= PATHS:
                yield pa.Table.from_batches([*held, batch.slice(first, i + 1 - first)])
                held, first, turns, paths = [], i + 1, 0, 0
        if first < batch.num_rows:
            held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def _encode(paths: DataFrame, merged: bool, last: bool) -> DataFrame:
    """Final nodes, and spines to merge, from paths sorted within their partitions."""
    columns = [part.split()[0] for part in f"{NODE}, {PATH.split(', marks')[0]}, marks".split(", ")]
    spine_type = pa.list_(pa.struct([(m.split()[0], pa.string() if m.endswith("string") else pa.int64()) for m in MARK.split(", ")]))
    types = [pa.string() if c == "ends_sha256" else pa.binary() if c in ("node_key", "parent_key", "path") else spine_type if c == "marks" else pa.list_(pa.int64()) if c == "sizes" else pa.int64() for c in columns]

    def rows_of(given: dict) -> pa.RecordBatch:
        count = len(next(iter(given.values())))
        return pa.RecordBatch.from_arrays([pa.array(given[c], t) if c in given else pa.nulls(count, t) for c, t in zip(columns, types, strict=True)], names=columns)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            nodes, spines = encode_shard(shard, merged, last)
            yield rows_of(dict(zip(columns, nodes)))
            if spines:
                yield rows_of(dict(zip(("path", "sizes", "marks"), zip(*spines, strict=True), strict=True)))

    return map_batches(paths, step, f"{NODE}, {PATH}").checkpoint()


def _ends(paths: DataFrame) -> DataFrame:
    """``n, first, ends`` of each different path: how many have it, the smallest id, and a digest of all ids.

    Ids of one path are sorted by many tasks and joined to pieces of text, so that
    the task that computes the digest reads few rows, one after the other.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, ids = batch.column("same").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(ids)) if not i or same[i] != same[i - 1] or i % PIECE == 0]
            runs = list(zip(cuts, [*cuts[1:], len(ids)], strict=True))
            texts = [",".join(map(str, ids[a:b])) for a, b in runs]
            yield pa.RecordBatch.from_arrays([pa.array([same[a] for a in cuts], pa.binary()), pa.array([ids[a] for a in cuts], pa.int64()), pa.array([b - a for a, b in runs], pa.int64()), pa.array(texts, pa.large_string()).cast(pa.string())], names=["same", "first", "n", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, n, whole = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for same, start, count, ids in zip(*(batch.column(c).to_pylist() for c in ("same", "first", "n", "ids")), strict=True):
                if same == current:
                    whole.update(b"," + ids.encode())
                    n += count
                    continue
                if current is not None:
                    done.append((n, first, whole.hexdigest()))
                current, first, n, whole = same, start, count, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("n", "first", "ends"), d, strict=True)) for d in done], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"n": n, "first": first, "ends": whole.hexdigest()}], schema)

    schema = pa.schema([("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])
    n_tasks = shuffle_partitions(paths.sparkSession)
    ids = paths.select(F.md5("path").cast("binary").alias("same"), "conv_id").repartitionByRange(n_tasks, "same", "conv_id").sortWithinPartitions("same", "conv_id")
    told = map_batches(ids, pieces, "same binary, first long, n long, ids string").repartition(n_tasks, "same").sortWithinPartitions("same", "first")
    return map_batches(told, digests, "n long, first long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: digests and lengths of all turns of each conversation, from the root on."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    told = turns.filter("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("size"))
    paths = told.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "size"))).alias("turns"))
    if conversations is not None:
        paths = conversations.filter("conv_id is not null").select("conv_id").union(paths.select("conv_id")).distinct().join(paths, "conv_id", "left")
    known = F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType))
    root = F.lit("00" * DIGEST)
    return paths.select(
        "conv_id",
        F.unhex(F.concat(root, F.array_join(F.transform(known, lambda t: t.digest), ""))).alias("path"),
        F.concat(F.array(F.lit(0).cast("long")), F.transform(known, lambda t: t["size"])).alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns, the empty one (the root) included.

    ============== ============================================================
    conv_id        smallest id of the conversations that start with it
    depth          its number of turns; with ``conv_id`` it identifies the node
    parent_conv_id ``conv_id`` of the node without the last turn; null for the root
    n_convs        conversations that start with it
    n_children     nodes with one turn more that start with it
    n_leaves       nodes without children among it and all that start with it
    saved_tokens   characters not stored again when all that start with it share
                   their turns: for each such node, the length of its last text
                   times its conversations but one
    ends_sha256    digest of the ids, ascending and comma-joined, of the
                   conversations that end with it
    ============== ============================================================

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, null
    first; those with the same number by a digest of role and text.  A null role or
    text is empty.  Turns without ``conv_id`` belong to no conversation.  Ids in
    ``conversations`` without any turn end at the root.  Without conversations there
    are no nodes.  The digests of one conversation, 24 bytes a turn, are held in a row.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    zero = F.lit(0).cast("long")
    mark = F.struct((F.size("sizes") - 1).cast("long").alias("depth"), "n", "first", "ends", zero.alias("children"), zero.alias("leaves"), zero.alias("saved"))
    level = paths.join(_ends(paths), F.col("conv_id") == F.col("first")).select("path", "sizes", F.array(mark).alias("marks"))
    n_tasks, found, last = shuffle_partitions(turns.sparkSession), [], False
    while not last:
        if found:
            size = level.agg(F.count("*").alias("paths"), F.coalesce(F.sum(F.size("sizes")), zero).alias("turns")).first()
            last = size["turns"] <= SHARD or size["paths"] < PATHS
            n_tasks = 1 if last else min(n_tasks, size["paths"] // 8)
        ordered = level.repartitionByRange(n_tasks, "path").sortWithinPartitions("path")
        encoded = _encode(ordered, merged=bool(found), last=last)
        found.append(encoded.filter("path is null").drop("path", "sizes", "marks"))
        level = encoded.filter("path is not null").select("path", "sizes", "marks")

    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    parents = nodes.filter("node_key is not null").select(F.col("node_key").alias("key"), F.col("conv_id").alias("found_parent"))
    joined = nodes.filter("parent_key is not null").join(parents, F.col("parent_key") == F.col("key")).withColumn("parent_conv_id", F.col("found_parent"))
    return joined.select(*nodes.columns).union(nodes.filter("parent_key is null")).drop("node_key", "parent_key")
