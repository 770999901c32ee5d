"""Classes of near-duplicate texts: an exact similarity join on word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Texts with equal sets are joined first, so copies
cost nothing further.  Then:

* The smallest shingle hashes of a set are its keys.  A linked pair shares at
  least 80 % of the shingles of both, each of the smallest ones with that
  chance on its own, so it shares none of 24 keys with a chance of 0.2 ** 24.
  Keys of passages that very many texts hold are left out where 12 others
  remain (0.2 ** 12).
* Sets with a common key meet in tiles, sorted by size, since linked sets differ
  little in size.  A bitmap of hashed shingles comes along: bits that one has
  and the other lacks bound their overlap from above.
* What passes that bound is decided by intersecting the exact sorted arrays.

A class of thousands of similar texts would have millions of links.  The first
pass therefore compares each text with a few leaders only.  The second compares
all pairs that are still in different classes, so no class stays split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches, slices
from provflow.llm.components import components
from provflow.llm.words import hashed_words, ngrams
from provflow.session import shuffle_partitions

SHINGLE_WORDS = 5
KEYS = 24
#: Sets with one key that are compared in one tile; more are dealt over several.
TILE = 500
#: A set with so many keys of at most TILE sets meets others by these alone.
ENOUGH_KEYS = 12


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words = hashed_words(texts)
    whole = ngrams(words.hashes, SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.ends[:-1], words.ends[1:], strict=True):
        short = ngrams(words.hashes[a:b], b - a) if 0 < b - a < SHINGLE_WORDS else None
        sets.append(np.unique(whole[a : b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else short if short is not None else whole[:0]))
    return sets


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each hash, in at least twice as many bits as hashes."""
    size = max(64, 1 << int(2 * len(hashes) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(hashes >> np.uint64(20)) & np.uint64(size - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def most_similar(n: int, bits: np.ndarray, others: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """The highest similarity that other sets can have with a set of n, by sizes and bit counts; 0 if that is too low to link."""
    both = np.bitwise_count(bits & other_bits).sum(1, dtype=np.int64)
    lacks = np.bitwise_count(bits).sum(dtype=np.int64) - both
    lacked = np.bitwise_count(other_bits).sum(1, dtype=np.int64) - both
    common = np.minimum(n - lacks, others - lacked)
    return np.where(100 * common >= 80 * (n + others - common), common / (n + others - common), 0)


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """A bitmap as it would be with fewer bits."""
    while len(bits) > width:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


class _Held:
    """Sets of one tile whose bitmaps have one width, in ascending size."""

    def __init__(self, width: int):
        self.nodes: list[bytes] = []
        self.sizes, self.labels, self.bits = np.empty(4, np.int64), np.empty(4, np.int64), np.empty((4, width), np.uint64)

    def add(self, node: bytes, n: int, bits: np.ndarray, label: int) -> None:
        at = len(self.nodes)
        if at == len(self.sizes):
            self.sizes, self.labels, self.bits = (np.concatenate([x, np.empty_like(x)]) for x in (self.sizes, self.labels, self.bits))
        self.nodes.append(node)
        self.sizes[at], self.labels[at], self.bits[at] = n, label, bits

    def fitting(self, n: int, bits: np.ndarray, label: int) -> list[tuple[float, bytes]]:
        """The sets of other labels that may link with a set of n, which is no smaller than they are, and how similar they can be."""
        last = len(self.nodes)
        first = int(np.searchsorted(self.sizes[:last], -(-80 * n // 100)))
        near = first + np.flatnonzero(self.labels[first:last] != label)
        if not len(near):
            return []
        similar = most_similar(n, _fold(bits, self.bits.shape[1]), self.sizes[near], self.bits[near])
        return [(similar[i], self.nodes[near[i]]) for i in np.flatnonzero(similar)]


def tile_pairs(batches: Iterator[pa.RecordBatch], everyone: bool) -> Iterator[pa.RecordBatch]:
    """Pairs that may link, from rows sorted by tile and size.

    Without ``everyone`` a set is paired with one other of its tile: the leader that
    can be most similar, or else another set, and then it leads itself.  Leaders that
    were passed over are paired with themselves once.  So rows follow the number of
    sets, and each set that may link with any other is in some pair.  With
    ``everyone``, all pairs of different classes are compared, each under the first
    key that both have.
    """
    met: dict[bytes, set[int]] = {}
    tile: tuple[int, int] | None = None
    leaders: dict[int, _Held] = {}
    others: dict[int, _Held] = {}
    paired: set[bytes] = set()
    for batch in batches:
        pairs: list[tuple[bytes, bytes]] = []
        for key, part, node, n, bits, label, keys in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "node", "n", "bits", "label", "keys")), strict=True):
            bits = np.frombuffer(bits, np.uint64)
            if tile != (key, part):
                tile, leaders, others, paired, met = (key, part), {}, {}, set(), {}
            fits = [x for held in leaders.values() for x in held.fitting(n, bits, label)]
            group = others if fits and not everyone else leaders
            if not fits:
                fits = [x for held in others.values() for x in held.fitting(n, bits, label)]
            if everyone:
                earlier = met[node] = {k for k in keys if k < key}
                pairs += [(node, other) for _, other in fits if earlier.isdisjoint(met[other])]
            elif fits:
                best = max(fits)[1]
                passed = {other for _, other in fits} - paired - {best}
                pairs += [(node, best), *((other, other) for other in passed)]
                paired |= passed | {node, best}
            group.setdefault(len(bits), _Held(len(bits))).add(node, n, bits, label)
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], names=["a", "b"])


def _sets_of(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, node, n, keys, bits`` of every row; equal sets have equal nodes."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            sets = shingle_sets(batch.column("text"))
            columns = [
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([bitmap(s) if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *columns], names=["doc_id", "text_hash", "node", "n", "keys", "bits"])

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, step, "doc_id long, text_hash long, node binary, n long, keys array<long>, bits binary")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose exact sets reach the similarity."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                x, y = (batch.column(c)[i].values.to_numpy() for c in ("set_a", "set_b"))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= 80 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    return map_batches(pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b"), step, "a binary, b binary")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text
    without words is linked with nothing and is its own class.  Rows with one
    ``doc_id`` and different texts are told apart by ``text_hash``; a class of
    rows without ids has none.
    """
    marks = _sets_of(documents).checkpoint()
    nodes = marks.filter("n > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("home"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("bits").alias("bits"))
    keyed = nodes.select("node", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    signatures = nodes.select("node", "n", "bits")
    shared = keyed.groupBy("key").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    meets = keyed.join(shared, "key").checkpoint()
    common = meets.filter(F.col("sharing") > TILE).groupBy("node").agg(F.count("*").alias("n_common"))
    needed = (F.col("sharing") <= TILE) | (F.col("n_keys") - F.col("n_common") < ENOUGH_KEYS)
    meets = meets.join(common, "node", "left").filter(needed).select("node", "key", "sharing").checkpoint()
    n_tasks = shuffle_partitions(documents.sparkSession)

    def pairs(rows: DataFrame, everyone: bool) -> DataFrame:
        dealt = rows.join(signatures, "node").select("key", "part", "node", "n", "bits", F.xxhash64("label").alias("label"), "keys").repartition(n_tasks, "key", "part").sortWithinPartitions("key", "part", "n")
        return map_batches(dealt, lambda b: tile_pairs(b, everyone), "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    # A large group meets in random parts, others for each of its common keys.
    part = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("sharing") / TILE))
    first = pairs(meets.select("*", part.alias("part"), F.col("node").alias("label"), F.lit(None).cast("array<long>").alias("keys")), everyone=False).checkpoint()
    # In a group that meets in parts, a set may have missed its only partner so far.
    active = first.select(F.col("a").alias("node")).union(first.select("b")).union(meets.filter(F.col("sharing") > TILE).select("node")).distinct().checkpoint()
    sets = exact_sets(documents, nodes.join(active, "node").select("node", "home.*")).checkpoint()
    links = _linked(first.filter("a != b"), sets).checkpoint()
    classes = components(links)

    labelled = meets.join(active, "node", "left_semi").join(classes, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    by_class = labelled.groupBy("key", "label").agg(F.count("*").alias("size"))
    largest = by_class.groupBy("key").agg(F.max(F.struct("size", "label")).alias("main"), F.count("*").alias("classes")).filter("classes > 1")
    # The largest class of a key is dealt over tiles; the others go to each of them.
    tiles = F.ceil(F.col("main.size") / TILE)
    mixed = labelled.join(largest, "key").withColumn("part", F.explode(F.when(F.col("label") == F.col("main.label"), F.array(F.pmod(F.xxhash64("node"), tiles))).otherwise(F.sequence(F.lit(0).cast("long"), tiles - 1))))
    mixed = mixed.join(mixed.groupBy("node").agg(F.collect_set("key").alias("keys")), "node")
    # Each set's link to the first of its class stands for all links found so far.
    known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
    classes = components(known.union(_linked(pairs(mixed, everyone=True), sets)))

    joined = marks.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = joined.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return joined.join(smallest, "class", "left").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def exact_sets(documents: DataFrame, homes: DataFrame) -> DataFrame:
    """``node, set``: the sorted shingle hashes of one text for each node."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "set"])

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    found = texts.join(homes, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash"))).select("node", "text")
    return map_batches(found, step, "node binary, set array<long>").dropDuplicates(["node"])


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest ``doc_id``, whole.

    Repeated rows are one document and leave one row.  Texts without words all stay.
    """
    classes = near_duplicate_classes(documents).select("doc_id", "text_hash", "n_shingles", "component_id")
    best = classes.filter("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")).select("best.doc_id", "best.text_hash")
    stay = best.union(classes.filter("n_shingles = 0").select("doc_id", "text_hash")).distinct().withColumnsRenamed({"doc_id": "stay_id", "text_hash": "stay_hash"})
    keyed = documents.withColumn("text_hash", F.xxhash64("text"))
    joined = keyed.join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("text_hash") == F.col("stay_hash")), "left_semi")
    return joined.dropDuplicates(["doc_id", "text_hash"]).select(*documents.columns)
