"""Find benchmark passages in training texts, edited copies included.

Runs of three words of the test items are seeds.  Edits may leave any single one
of them, so each seed found in a text starts a search there: the stretch around
it is aligned with the item by Smith-Waterman on words, which allows for words
replaced, left out or put in.  Common phrases start many searches in vain; most
end at once, where the stretch holds too few of the item's words for the score.

Items are handled in blocks of a fixed number, each small enough to be sent to
all tasks; the texts are read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import map_batches, slices
from provflow.llm.words import Words, hashed_words, ngrams

SEED_WORDS = 3
ITEMS_PER_BLOCK = 5_000
MATCH, MISMATCH, GAP = 2, -1, -1


class Seeds(NamedTuple):
    values: np.ndarray  # sorted seed hashes, one for each (seed, item)
    items: np.ndarray  # the item of each
    places: np.ndarray  # the word of the item where it starts
    seen: np.ndarray  # quick test: False at a hash's low bits means it is no seed


def item_seeds(items: list[np.ndarray]) -> Seeds:
    """All seeds of the items' words; an item shorter than a seed has none."""
    grams = [ngrams(words, SEED_WORDS) for words in items]
    values = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    seen = np.zeros(1 << 22, bool)
    seen[values & np.uint64(len(seen) - 1)] = True
    return Seeds(values[order], np.repeat(np.arange(len(items)), [len(g) for g in grams])[order], np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])[order], seen)


def seed_hits(words: Words, seeds: Seeds) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where some seed starts, and the seed's first index in ``seeds``."""
    grams = ngrams(words.hashes, SEED_WORDS)
    at = np.flatnonzero(seeds.seen[grams & np.uint64(len(seeds.seen) - 1)])
    index = np.searchsorted(seeds.values, grams[at])
    good = index < len(seeds.values)
    good[good] = seeds.values[index[good]] == grams[at[good]]
    at, index = at[good], index[good]
    inside = np.searchsorted(words.ends, at, "right") == np.searchsorted(words.ends, at + SEED_WORDS - 1, "right")
    return at[inside], index[inside]


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of an item's words with a stretch of text.

    Returns its score as a share of a perfect copy's, and where it starts and
    ends in the text.
    """
    steps = np.arange(len(text) + 1) * -GAP
    row, begin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = (0, 0, 0)
    for word in item:
        step = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        new, start = np.zeros_like(row), np.arange(len(text) + 1)
        for value, origin in ((step, begin[:-1]), (row[1:] + GAP, begin[1:])):
            better = value > new[1:]
            new[1:][better], start[1:][better] = value[better], origin[better]
        # Gaps in the item: the best earlier cell, less one gap for each word between.
        lifted = new + steps
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), np.arange(len(lifted)), 0))
        row, begin = new[source] - (steps - steps[source]), start[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(begin[top]), top)
    return best[0] / (MATCH * max(len(item), 1)), best[1], best[2]


def search(words: Words, items: list[np.ndarray], seeds: Seeds, min_score: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end word) of each item found in each text, best place only."""
    at, index = seed_hits(words, seeds)
    last = np.searchsorted(seeds.values, seeds.values[index], "right") if len(index) else index
    size = last - index
    at, index = np.repeat(at, size), np.repeat(index, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    text, item = np.searchsorted(words.ends, at, "right") - 1, seeds.items[index]
    begin = at - seeds.places[index]  # where the item would start
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    slack = np.array([len(items[i]) for i in item], np.int64) // 2 + 2
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > slack[1:])
    opens = np.flatnonzero(new)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(opens, np.append(opens[1:], len(text))[: len(opens)], strict=True):
        t, i = int(text[a]), int(item[a])
        low, high = int(words.ends[t]), int(words.ends[t + 1])
        first, end = max(low, int(begin[a] - slack[a])), min(high, int(begin[b - 1] + len(items[i]) + slack[a]))
        if np.isin(items[i], words.hashes[first:end]).mean() < min_score:  # no alignment scores above this share
            continue
        score, x, y = align(items[i], words.hashes[first:end])
        if score >= min_score and score > best.get((t, i), (0.0,))[0]:
            best[t, i] = (score, first - low + x, first - low + y)
    for (t, i), (score, x, y) in best.items():
        yield t, i, score, x, y


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``doc_id, text_hash, item_id, score, first_word, end_word``: items found in texts.

    ``score`` is 1 for an exact copy; case, punctuation and spacing don't count.
    Each item is reported once for each text, at its best place.  Items of
    under three words can't be told from ordinary phrases and match nothing;
    null texts hold nothing.  Repeated rows are reported each.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text")).filter("text is not null")
    items = benchmark.select("item_id", F.lower("text").alias("text")).filter("text is not null").distinct()
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        some = _leaks_of_block(texts, rows, spark, min_score)
        found = some if found is None else found.union(some)
    schema = "doc_id long, text_hash long, item_id long, score double, first_word long, end_word long"
    return spark.createDataFrame([], schema) if found is None else found


def _leaks_of_block(texts: DataFrame, rows: pa.Table, spark, min_score: float) -> DataFrame:
    words = hashed_words(rows.column("text").combine_chunks(), only_letters=True)
    items = [words.hashes[a:b] for a, b in zip(words.ends[:-1], words.ends[1:], strict=True)]
    ids = rows.column("item_id").to_pylist()
    shared = spark.sparkContext.broadcast((items, item_seeds(items)))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, seeds = shared.value
        for batch in slices(batches, max_bytes=2 << 20):
            hits = list(search(hashed_words(batch.column("text"), only_letters=True), items, seeds, min_score))
            at = pa.array([h[0] for h in hits], pa.int64())
            columns = [pa.array([ids[h[1]] for h in hits], pa.int64()), *(pa.array([h[k] for h in hits], kind) for k, kind in ((2, pa.float64()), (3, pa.int64()), (4, pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_hash").take(at), *columns], names=["doc_id", "text_hash", "item_id", "score", "first_word", "end_word"])

    return map_batches(texts, step, "doc_id long, text_hash long, item_id long, score double, first_word long, end_word long")


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, unchanged."""
    leaks = find_leaks(documents, benchmark).select(F.col("doc_id").alias("leak_id"), "text_hash").distinct()
    return documents.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64(documents["text"]) == F.col("text_hash")), "left_anti")
