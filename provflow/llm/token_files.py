"""Token-id files: documents encoded once and stored for training readers.

The format is a Parquet folder, one file per range of ``doc_id``, rows in
ascending ``doc_id`` order:

========== ============ ====================================================
column     type         content and encoding
========== ============ ====================================================
doc_id     long         delta encoded
part       int          number of the file in ``doc_id`` order
part_start long         token ids of the file before this document; delta
n_tokens   int          ids of this document with its end id; delta
tokens     array<int>   the ids; dictionary encoded
========== ============ ====================================================

Row groups are small enough to be read on their own, and page indexes let a
reader fetch a few documents, or only the counts, without the other pages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provflow.llm.arrow import id_and_text, int_lists, list_values, map_batches, slices
from provflow.session import shuffle_partitions

#: When a worker has met so many words, it forgets those it has not met since the last time.
#: Longer ones are not kept.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40
#: Words that go through the tokenizer at once, and bytes of text that are split at once.
AT_ONCE, SLICE = 5_000, 1 << 20


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[Any, list[dict[bytes, bytes]]]:
    """One tokenizer for all tasks of a worker, without threads of its own, and the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json), [{}, {}]


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode whole texts word by word with a tokenizer that never joins across white space.

    Each distinct word goes through the tokenizer once, as long as the worker
    remembers it.
    """
    tokenizer, memory = _encoder(tokenizer_json)
    end = np.int32(end_id).tobytes()
    part, before = TaskContext.get().partitionId() if TaskContext.get() else 0, 0
    for batch in slices(batches, max_bytes=SLICE):
        words = [text.encode().split() for text in batch.column("text").to_pylist()]
        if len(memory[0]) > REMEMBERED_WORDS:
            memory[:] = [{}, memory[0]]
        known, older = memory
        missing = {w for row in words for w in row if w not in known}
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in known]
        for first in range(0, len(new), AT_ONCE):
            some = new[first : first + AT_ONCE]
            coded = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            known.update((w, np.array(c.ids, np.int32).tobytes()) for w, c in zip(some, coded, strict=True))
        rows = [b"".join(map(known.__getitem__, row)) + end for row in words]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        counts = np.array([len(r) // 4 for r in rows], np.int64)
        ends = before + np.cumsum(counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(ends - counts), pa.array(counts.astype(np.int32)), int_lists(rows)],
            names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
        )
        before = int(ends[-1])


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, row_group_mb: int = 32, page_kb: int = 256) -> None:
    """Encode every whole text and write the files described above to ``path``.

    A null text counts as empty: its document holds the end id alone.  Rows
    with the same ``doc_id`` stay side by side, in the order of their texts;
    a null ``doc_id`` comes first.  An empty table gives an empty folder.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    ordered = id_and_text(documents).repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    coded = map_batches(ordered, lambda batches: encode_batches(batches, tokenizer.value, end_id), "doc_id long, part int, part_start long, n_tokens int, tokens array<int>")
    writer = coded.write.option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", row_group_mb << 20).option("parquet.page.size", page_kb << 10)
    for column in ("doc_id", "part", "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of stored documents.

    ``start`` counts the ids of all documents before this one.  It comes from
    one total per file, read from the count columns alone.  Selecting fewer
    columns leaves the others unread.
    """
    stored = spark.read.schema("doc_id long, part int, part_start long, n_tokens int, tokens array<int>").parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    # One row for each file, of which there are as many as tasks wrote them.
    return stored.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: one checksum over each document's ids."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = list_values(batch.column("tokens"))
            crc = [zlib.crc32(np.ascontiguousarray(values[a:b], "<u4")) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(tokens, step, "doc_id long, start long, n_tokens long, ids_crc32 long")
