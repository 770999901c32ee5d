"""Spelling variants: words that differ by one character, and the usual form of each.

All words of a corpus are counted first.  Two words are near if one inserted,
deleted or replaced character turns one into the other.  Near words have nearly
the same letters, so they are found from letter counts:

* Words meet in blocks by length; a block holds two adjacent lengths.  One edit
  leaves the first or the last half of a word as it was, so a block is split by
  either half, and no pair is missed.
* The matrix product of a block's letter counts (its Gram matrix) gives all
  squared distances at once.  One edit changes them by two at most.
* What is left is decided by comparing the words character by character.

Blocks that many words share are dealt over tiles, each compared by one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches, slices
from provflow.session import shuffle_partitions

LETTERS = "A-Za-zÀ-ÿ"
#: Letter counts have this many columns; letters that share one only look closer than they are.
COLUMNS = 64
#: Different words that a task counts before it hands them on.
COUNTED = 200_000
#: Words of one block in one tile.
TILE = 4096
#: Rows whose distances are computed at once, and code points compared at once.
ROWS, POINTS = 256, 1 << 22


def count_words(documents: DataFrame, min_length: int) -> DataFrame:
    """``word, n``: runs of letters in whole texts, only A-Z lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                # Bytes lower-case A-Z alone.
                counts.update(run.findall(text.encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, step, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row of code points; 0 is no letter."""
    rows, at = np.nonzero(points)
    flat = np.bincount(rows * COLUMNS + points[rows, at] % COLUMNS, minlength=len(points) * COLUMNS)
    # Squares of longer words need more digits than single precision has.
    return flat.reshape(-1, COLUMNS).astype(np.float32 if points.shape[1] < 4096 else np.float64)


def one_edit(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of different words are one edit apart, and where they first differ.

    The words of ``a`` are as long as those of ``b``, or one shorter; rows end in
    at least one 0.
    """
    other = a != b
    first = other.argmax(1)
    behind = np.arange(a.shape[1] - 1) >= first[:, None]
    inserted = ~((a[:, :-1] != b[:, 1:]) & behind).any(1)
    longer = (b != 0).sum(1) > (a != 0).sum(1)
    return np.where(longer, inserted, other.sum(1) == 1), first


def near_pairs(points: np.ndarray, group: np.ndarray, part: np.ndarray, band: np.ndarray, tail: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of near words within each group.

    ``band`` is the shorter length of a block, ``tail`` tells that its words share
    their last half.  Rows of a tile that is not ``whole`` are compared only with
    those of the other part.
    """
    size = (points != 0).sum(1)
    counts = letter_counts(points)
    square = (counts * counts).sum(1)
    found_a, found_b = [], []
    for start in range(0, len(points), ROWS):
        stop = min(start + ROWS, len(points))
        # Groups are runs of rows, so later rows of the last group are the last to compare.
        end = int(np.searchsorted(group, group[stop - 1], "right"))
        distance = square[start:stop, None] + square[None, start:end] - 2 * (counts[start:stop] @ counts[start:end].T)
        x, y = np.nonzero(distance <= 2.5)
        x, y = x + start, y + start
        good = (x < y) & (group[x] == group[y]) & (whole[x] | (part[x] != part[y])) & (np.minimum(size[x], size[y]) == band[x])
        x, y = x[good], y[good]
        swap = size[x] > size[y]
        x, y = np.where(swap, y, x), np.where(swap, x, y)
        step = max(1, POINTS // points.shape[1])
        for i in range(0, len(x), step):
            a, b = x[i : i + step], y[i : i + step]
            near, first = one_edit(points[a], points[b])
            # Words that share both halves are found by the first one.
            near &= ~tail[a] | (first < band[a] // 2)
            found_a.append(a[near])
            found_b.append(b[near])
    return np.concatenate(found_a or [np.zeros(0, np.int64)]), np.concatenate(found_b or [np.zeros(0, np.int64)])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in both directions, from rows sorted by block and tile."""

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        # Words of one matrix differ in length by a factor of two at most.
        scale = np.frexp(rows.column("band").to_numpy())[1]
        cuts = np.flatnonzero(np.append(True, scale[1:] != scale[:-1]))
        for start, stop in zip(cuts, [*cuts[1:], rows.num_rows], strict=True):
            yield pairs_of(rows.slice(start, stop - start))

    def pairs_of(rows: pa.Table) -> pa.RecordBatch:
        words = np.array(rows.column("word").to_pylist(), dtype=np.str_)
        points = words.view(np.uint32).reshape(len(words), -1)
        points = np.concatenate([points, np.zeros((len(words), 1), np.uint32)], 1)
        part, band, tail, whole, n = (rows.column(c).to_numpy() for c in ("part", "band", "tail", "whole", "n"))
        block = rows.column("block").to_numpy()
        group = np.cumsum(np.append(0, block[1:] != block[:-1]))
        a, b = near_pairs(points, group, part, band, tail, whole)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.RecordBatch.from_arrays([pa.array(words[a].tolist(), pa.string()), pa.array(words[b].tolist(), pa.string()), pa.array(n[b])], names=["word", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        last = int(np.flatnonzero(np.append(True, block[1:] != block[:-1]))[-1])
        # The last block of a batch may go on in the next one.
        if last or (held and held[-1].column("block")[-1].as_py() != block[0]):
            held.append(batch.slice(0, last))
            yield from compared(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from compared(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each two words of ``word, n`` that are one edit apart, in both directions."""
    length = F.length("word")
    bands = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("band")).filter("band > 0")
    half = F.floor(F.col("band") / 2).cast("int")
    sides = bands.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    piece = F.when(F.col("tail"), F.expr("right(word, cast(floor(band / 2) as int))")).otherwise(F.substring(F.col("word"), F.lit(1), half))
    keyed = sides.withColumn("piece", piece)
    keys = ["band", "tail", "piece"]
    # Blocks without two words to compare are left out.
    sizes = keyed.groupBy(*keys).agg(F.count("*").alias("size"), F.min(F.length("word")).alias("shortest"))
    parts = F.ceil(F.col("size") / TILE).cast("int")
    meets = keyed.join(sizes.filter("size > 1 and shortest = band").select(*keys, parts.alias("parts")), keys)
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    dealt = meets.withColumn("part", part).withColumn("tile", F.explode(tiles))
    ordered = (
        dealt.select("word", "n", "band", "tail", "piece", "tile", "part", (F.col("tile.low") == F.col("tile.high")).alias("whole"), F.xxhash64(*keys, "tile").alias("block"))
        .repartition(shuffle_partitions(words.sparkSession), "block")
        .sortWithinPartitions("band", "block", "piece")
        .select("word", "n", "band", "tail", "part", "whole", "block")
    )
    return map_batches(ordered, _compare, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of whole texts.

    Words are runs of at least ``min_length`` letters that occur ``min_count``
    times.  ``form`` is the most frequent near word (the first in code-point order
    among equals) if it is at least ``dominance`` times as frequent as the word;
    ``root`` follows forms to the last one and is the word itself without any.

    Texts that are null or empty hold no words; an empty table gives no rows.
    Repeated rows count each time.  Only the column ``text`` is read.
    """
    words = count_words(documents, min_length).filter(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = words.join(around, "word", "left")
    usual = -F.col("best.rank") >= dominance * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")).checkpoint()

    # Each form is far more frequent than its word, so chains are short and end.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        moved = roots.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
