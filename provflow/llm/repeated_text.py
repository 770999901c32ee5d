"""Remove every stretch of 100 bytes that stands earlier in the corpus.

Two equal windows of 100 bytes hold the same runs of 24 bytes, and so the same
run with the smallest hash: their anchor.  Consecutive windows with one anchor
form a segment.  Segments are dealt by anchor, equal ones are counted once, and
only where one anchor has different segments is there anything left to compare.

These are laid over each other at the anchor and a sorted order of their
suffixes is built from right to left.  Each round puts one more symbol before
every text and updates the order (a Burrows-Wheeler transform over all texts of
the block) and the length of the prefix that neighbours share.  Neighbours that
share 100 symbols are equal windows; all but the first in the corpus go.

A passage that very many texts hold has too many different segments for one
block.  Their windows are told apart by digests, and the first place of each
digest is found by an aggregation, so no task holds all places of a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches, slices, text_bytes
from provflow.llm.words import mix
from provflow.session import shuffle_partitions

WINDOW, ANCHOR = 100, 24
#: Anchor positions in a window.
PLACES = WINDOW - ANCHOR + 1
#: Different segments that are compared in one block; an anchor with more is refined to single windows.
BLOCK = 20_000
#: Stands for no symbol; never a byte of UTF-8.
NOTHING = 255
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hashes of any stretch of some bytes, from sums of their prefixes."""

    def __init__(self, raw: np.ndarray):
        powers, self.inverse = np.full(len(raw), _BASE), np.full(len(raw) + 1, _INVERSE)
        powers[:1], self.inverse[0] = 1, 1
        self.inverse = np.multiply.accumulate(self.inverse)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUE[raw] * np.multiply.accumulate(powers), out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        sums = self.sums[ends] - self.sums[starts]
        return mix(sums * self.inverse[starts][: len(sums)])


def segments(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, segment hash, start, windows, anchor place) of all segments of several texts."""
    nothing = np.zeros(0, np.int64)
    if len(raw) < WINDOW:
        return nothing.view(np.uint64), nothing.view(np.uint64), nothing, nothing, nothing
    hashes, n = _Hashes(raw), len(raw) - ANCHOR + 1
    grams = hashes.of(slice(0, n), slice(ANCHOR, None))
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | (np.arange(n, dtype=np.uint64) & low)  # of equal hashes, the leftmost
    width = 1
    while 2 * width <= PLACES:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: n - PLACES + 1], least[PLACES - width : PLACES - width + n - PLACES + 1])
    start = np.flatnonzero(np.repeat(np.diff(bounds) >= WINDOW, np.diff(bounds))[: len(least)])
    until = np.repeat(bounds[1:], np.diff(bounds))[start]
    start = start[start + WINDOW <= until]
    if not len(start):
        return nothing.view(np.uint64), nothing.view(np.uint64), nothing, nothing, nothing
    place = ((least[start] - start.astype(np.uint64)) & low).astype(np.int64)
    opens = np.flatnonzero(np.append(True, np.diff(start + place) != 0))
    count = np.diff(np.append(opens, len(start)))
    first, place = start[opens], place[opens]
    return grams[first + place], hashes.of(first, first + count + WINDOW - 1) + place.astype(np.uint64), first, count, place


def _segment_rows(documents: DataFrame) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            raw, bounds = text_bytes(batch.column("text"))
            anchor, whole, start, count, place = segments(raw, bounds)
            of = np.searchsorted(bounds, start, "right") - 1
            ids = [batch.column(c).take(pa.array(of)) for c in ("doc_id", "text_key")]
            numbers = [pa.array(x.astype(np.int32)) for x in (start - bounds[of], count, place)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), *ids, *numbers], names=["anchor", "whole", "doc_id", "text_key", "start", "n", "place"])

    return map_batches(documents, step, "anchor long, whole long, doc_id long, text_key int, start int, n int, place int")


def _texts_to_compare(joined: DataFrame) -> DataFrame:
    """Cut the segments named in ``compare`` out of their texts.

    Of an anchor with more than a block of them, single windows are given
    instead, with no anchor and a digest as ``bytes``.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20):
            rows = []
            for doc_id, key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "compare")), strict=True):
                raw = text.encode()
                for p in parts:
                    a, n = p["start"], p["n"]
                    if p["texts"] <= BLOCK:
                        rows.append((p["anchor"], doc_id, key, a, n, p["place"], raw[a : a + n + WINDOW - 1]))
                    else:
                        own = (raw[i : i + WINDOW] for i in range(a, a + n))
                        rows += [(None, doc_id, key, a + i, 1, 0, hashlib.blake2b(w, digest_size=16).digest()) for i, w in enumerate(own)]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["anchor", "doc_id", "text_key", "start", "n", "place", "bytes"])

    return map_batches(joined, step, "anchor long, doc_id long, text_key int, start int, n int, place int, bytes binary")


def repeated_windows(texts: list[bytes], counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, window) of all windows that an earlier text has at the same distance from its anchor.

    The anchors are laid over each other; ``counts`` are windows per text,
    ``places`` the anchor's distance from the start of the first one.
    """
    size = np.array([len(t) for t in texts])
    columns = np.full((PLACES - 1 + WINDOW, len(texts)), NOTHING, np.uint8)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    columns[np.repeat(PLACES - 1 - places, size) + inner, np.repeat(np.arange(len(texts)), size)] = np.frombuffer(b"".join(texts), np.uint8)
    order = np.arange(len(texts))
    shared = np.zeros(len(texts), np.int64)  # symbols that each suffix shares with the one before it
    found = []
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        # Neighbours with one symbol share one more than the least between their old places.
        same = np.flatnonzero(symbols[moved[1:]] == symbols[moved[:-1]]) + 1
        new = np.zeros_like(shared)
        if len(same):
            pairs = np.column_stack([moved[same - 1] + 1, moved[same] + 1]).ravel()
            new[same] = np.minimum.reduceat(np.append(shared, 0), pairs)[::2] + 1
        order, shared = order[moved], new
        if column < PLACES:
            opens = np.flatnonzero(shared < WINDOW)
            earliest = np.repeat(np.minimum.reduceat(order, opens), np.diff(np.append(opens, len(order))))
            window = column - (PLACES - 1 - places[order])
            late = (order != earliest) & (window >= 0) & (window < counts[order])
            found.append(np.column_stack([order[late], window[late]]))
    text, window = np.concatenate(found).T
    return text, window


def _compare(rows: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end`` of repeated bytes, from segments sorted by anchor and place in the corpus."""

    def block(table: pa.Table) -> pa.RecordBatch:
        text, window = repeated_windows(table.column("bytes").to_pylist(), *(table.column(c).to_numpy() for c in ("n", "place")))
        order = np.lexsort((window, text))
        text, window = text[order], window[order]
        opens = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(window) != 1))[: len(text)])
        last = np.append(opens[1:], len(text))[: len(opens)] - 1
        start = table.column("start").to_numpy()[text[opens]]
        some = table.select(["doc_id", "text_key"]).take(pa.array(text[opens])).combine_chunks()
        ends = [pa.array((start + window[i] + more).astype(np.int32)) for i, more in ((opens, 0), (last, WINDOW))]
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in some.columns), *ends], names=["doc_id", "text_key", "start", "end"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.num_rows > BLOCK:
                anchors = held.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield block(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield block(held)

    return map_batches(rows, step, "doc_id long, text_key int, start int, end int")


def _later_windows(windows: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end`` of all windows whose digest stands earlier in the corpus."""
    here = F.struct("doc_id", "text_key", "start")
    first = windows.groupBy("bytes").agg(F.min(here).alias("first"), F.count("*").alias("seen")).filter("seen > 1").select("bytes", "first")
    return windows.join(first, "bytes").filter(~F.col("first").eqNullSafe(here)).select("doc_id", "text_key", "start", (F.col("start") + WINDOW).alias("end"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.shiftright(F.xxhash64("text"), 32).cast("int").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def _same_text(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and ``text_key``, null ids included, with the left names kept."""
    right = right.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return left.join(right, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key")), how).drop("_id", "_key")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: the byte ranges of each text that stand earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same text and an earlier start; a
    null ``doc_id`` is the smallest.  Rows that repeat a document whole, id
    included, are one document.  Texts without repeated bytes have no row.
    """
    texts = _keyed(documents)
    # Dealt by anchor once; both windows below keep to it.
    rows = _segment_rows(texts).repartition(shuffle_partitions(documents.sparkSession), "anchor")
    here = F.struct("doc_id", "text_key", "start")
    rows = rows.withColumn("first", F.min(here).over(Window.partitionBy("anchor", "whole")) == here)
    anchor = Window.partitionBy("anchor")
    rows = rows.withColumns({"seen": F.count("*").over(anchor), "texts": F.sum(F.col("first").cast("int")).over(anchor)})
    told = rows.filter((F.col("seen") > 1) & (~F.col("first") | (F.col("texts") > 1)))
    copied = F.struct("start", (F.col("start") + F.col("n") + WINDOW - 1).alias("end"))
    compare = F.struct("anchor", "start", "n", "place", "texts")
    by_text = told.groupBy("doc_id", "text_key").agg(F.collect_set(F.when(~F.col("first"), copied)).alias("copied"), F.collect_set(F.when(F.col("first"), compare)).alias("compare")).checkpoint()

    joined = _same_text(texts, by_text.filter(F.size("compare") > 0).select("doc_id", "text_key", "compare"), "inner")
    cut = _texts_to_compare(joined.select("doc_id", "text_key", "text", "compare"))
    dealt = cut.filter("anchor is not null").repartition(shuffle_partitions(documents.sparkSession), "anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
    found = _compare(dealt)
    if not by_text.filter(F.exists("compare", lambda c: c.texts > BLOCK)).isEmpty():
        found = found.unionByName(_later_windows(cut.filter("anchor is null")))
    spans = found.select("doc_id", "text_key", F.array(F.struct("start", "end")).alias("spans"))
    return by_text.select("doc_id", "text_key", F.col("copied").alias("spans")).unionByName(spans).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Every row with ``n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the bytes that stay.

    Spans are judged on the texts as given, not on what is left of others.
    ``n_spans`` counts removed runs after joining those that touch.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, kept, at, n = text.encode(), [], 0, 0
                for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                    n += not n or a > at
                    if a > at:
                        kept.append(raw[at:a])
                    at = max(at, b)
                rest = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(rest), n, hashlib.sha256(rest).hexdigest(), rest))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *(pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds))], names=["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = _same_text(_keyed(documents), repeated_spans(documents), "left").select("doc_id", "text_key", "text", "spans")
    return map_batches(joined, step, "doc_id long, text_key int, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def drop_repeated_text(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` with the repeated bytes cut out of its text.

    A character of which only some bytes are cut goes whole.  A null text stays null.
    """
    names = documents.columns

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                if spans:
                    raw, kept, at = text.encode(), [], 0
                    for a, b in sorted((s["start"], s["end"]) for s in spans):
                        kept.append(raw[at : max(a, at)])
                        at = max(at, b)
                    text = b"".join([*kept, raw[at:]]).decode(errors="ignore")
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    keyed = documents.withColumn("_text_key", F.shiftright(F.xxhash64("text"), 32).cast("int"))
    spans = repeated_spans(documents).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_text_key").eqNullSafe(F.col("_key")), "left")
    return joined.select(*documents.columns, "_spans").mapInArrow(step, documents.schema)
