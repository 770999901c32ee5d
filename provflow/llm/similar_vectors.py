"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors of length one with a cosine of at least 0.95 are at most 0.32 apart.
Each table projects them on some random directions and cuts each projection
into steps of equal width; vectors with all steps in common share a bucket.
Close vectors seldom fall apart, distant ones seldom stay together, and several
tables make up for the close ones that one table separates.  All vectors of a
bucket are then compared exactly, in double precision.

With the default settings a pair with a cosine of exactly 0.95 shares a bucket
with a chance of 0.991, and one with 0.97 with a chance of 0.999.  A bucket holds
about one in 1,300 unrelated vectors.  For many more than 10 million different
vectors take more ``projections``, and more ``tables`` to keep the chance.

Equal vectors are compared once.  Results are counts and one link for each
vector and tile, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches
from provflow.llm.components import components
from provflow.session import shuffle_partitions

#: Vectors of one bucket in one part; more are dealt over tiles of two parts.
PART = 2000


def usable(values: np.ndarray) -> np.ndarray:
    """Which rows have a direction: finite, and not all zero."""
    return np.isfinite(values).all(1) & (values != 0).any(1)


def unit(values: np.ndarray) -> np.ndarray:
    """Rows of length one; scaling by the largest value first keeps squares in range."""
    values = values.astype(np.float64)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def bucket_codes(units: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One 32-bit bucket number for each row and table."""
    rng = np.random.default_rng([seed, units.shape[1]])
    directions = rng.standard_normal((units.shape[1], tables * projections))
    steps = np.floor(units @ directions / width + rng.random(tables * projections)).astype(np.int64)
    factors = rng.integers(1, 1 << 62, (tables, projections), dtype=np.int64) | 1
    mixed = (steps.reshape(-1, tables, projections) * factors).sum(2)
    return (mixed >> 32).astype(np.int32)


def _by_dimension(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and values of the vectors without nulls, for each length."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        values = column.take(pa.array(rows)).flatten()
        known = values.is_valid().to_numpy(zero_copy_only=False).reshape(-1, size).all(1)
        if known.any():
            yield rows[known], values.fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, size)[known]


def _marked(vectors: DataFrame) -> DataFrame:
    """``vec_id, node, embedding``: equal vectors have equal nodes, those without a direction none."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes: list[bytes | None] = [None] * batch.num_rows
            for rows, values in _by_dimension(batch.column("embedding")):
                good = usable(values)
                for row, value in zip(rows[good], values[good] + 0, strict=True):
                    nodes[row] = hashlib.blake2b(value.tobytes(), digest_size=16).digest()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nodes, pa.binary()), batch.column("embedding")], names=["vec_id", "node", "embedding"])

    return map_batches(vectors.select("vec_id", "embedding"), step, f"vec_id long, node binary, embedding {kind}")


def _coded(nodes: DataFrame, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """``node, size, codes``: the bucket of each different vector in each table."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int32)
            sizes = batch.column("embedding").value_lengths()
            for rows, values in _by_dimension(batch.column("embedding")):
                codes[rows] = bucket_codes(unit(values), tables, projections, width, seed)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), tables).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), batch.column("embedding"), sizes, lists], names=["node", "copies", "embedding", "size", "codes"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    return map_batches(nodes, step, f"node binary, copies long, embedding {kind}, size int, codes array<int>")


def linked_in_tile(units: np.ndarray, codes: np.ndarray, table: int, part: np.ndarray, whole: bool, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a tile: vectors linked with it, and the first row of its group here.

    A pair that an earlier table has in one bucket is counted there, not here.
    """
    m = len(units)
    counts, label = np.zeros(m, np.int64), np.arange(m)
    near = np.zeros((m, m), bool)
    for start in range(0, m, 256):
        rows = slice(start, start + 256)
        near[rows] = units[rows] @ units.T >= least
        if not whole:
            near[rows] &= part[rows, None] != part[None, :]
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    if len(a):
        new = np.ones(len(a), bool)
        for earlier in range(table):
            new &= codes[a, earlier] != codes[b, earlier]
        np.add.at(counts, a[new], copies[b[new]])
        while True:
            lower = label.copy()
            np.minimum.at(lower, a, label[b])
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
    return counts, label


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """``a, b, links`` of every vector with links in its tile, from rows sorted by tile."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        embedding, codes = (rows.column(c).combine_chunks() for c in ("embedding", "codes"))
        m = rows.num_rows
        units = unit(embedding.flatten().to_numpy().reshape(m, -1))
        parts, copies = rows.column("part").to_numpy(), rows.column("copies").to_numpy()
        counts, label = linked_in_tile(units, codes.flatten().to_numpy().reshape(m, -1), rows.column("table")[0].as_py(), parts, rows.column("whole")[0].as_py(), copies, least)
        linked = np.flatnonzero((counts > 0) | (label != np.arange(m)))
        node = rows.column("node").combine_chunks()
        return pa.RecordBatch.from_arrays([node.take(pa.array(linked)), node.take(pa.array(label[linked])), pa.array(counts[linked])], names=["a", "b", "links"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile_key").to_numpy()
        starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            if held and held[-1].column("tile_key")[-1].as_py() != tile[start]:
                if sum(h.num_rows for h in held) > 1:
                    yield compared(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, stop - start))
    if sum(h.num_rows for h in held) > 1:
        yield compared(pa.Table.from_batches(held))


def similar_vectors(vectors: DataFrame, least: float = 0.95, tables: int = 16, projections: int = 10, width: float = 2.0, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    ``n_links`` counts the other rows whose cosine with this one is found to be at
    least ``least``; ``component_id`` is the smallest ``vec_id`` that links lead to,
    and the row with that id is ``kept``.  Vectors that are null, empty or zero, or
    hold a null or a value that is not finite, link with nothing, and vectors of
    different lengths never link.  Repeated rows are copies of each other: they
    link, and all rows with the smallest id are kept.  An empty table gives no rows.
    Other columns are not read.
    """
    marks = _marked(vectors).checkpoint()
    nodes = marks.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    coded = _coded(nodes, tables, projections, width, seed).checkpoint()

    keys = ["size", "table", "code"]
    meets = coded.select("node", "size", F.posexplode("codes").alias("table", "code"))
    buckets = meets.groupBy(*keys).agg(F.count("*").alias("held")).filter("held > 1")
    parts = F.ceil(F.col("held") / PART).cast("int")
    placed = meets.join(buckets.select(*keys, parts.alias("parts")), keys)
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    tiled = placed.withColumn("part", part).withColumn("tile", F.explode(tiles))
    dealt = tiled.select("node", "size", "table", "code", "part", (F.col("tile.low") == F.col("tile.high")).alias("whole"), F.xxhash64(*keys, "tile").alias("tile_key"))
    ordered = dealt.join(coded.select("node", "copies", "embedding", "codes"), "node").repartition(shuffle_partitions(vectors.sparkSession), "tile_key").sortWithinPartitions("size", "table", "code", "tile_key")
    found = map_batches(ordered.select("node", "copies", "embedding", "codes", "table", "part", "whole", "tile_key"), lambda b: _compare(b, least), "a binary, b binary, links long").checkpoint()

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = components(found.filter("a != b"))
    known = nodes.select("node", "copies").join(links, "node", "left").join(classes, "node", "left")
    joined = marks.select("vec_id", "node").join(known, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = joined.filter("class is not null").groupBy("class").agg(F.min("vec_id").alias("smallest"))
    own = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return joined.join(smallest, "class", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"), own.alias("component_id"), (F.col("vec_id") == own).alias("kept")
    )
