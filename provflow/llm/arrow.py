"""Small helpers to run numpy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` only, a null text read as empty; other columns are dropped."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` at most, one row at least.

    Memory then follows the longest text, not the number of rows in a batch.
    """
    for batch in batches:
        if batch.num_rows:
            _, ends = text_bytes(batch.column(column))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
                yield batch.slice(first, last - first)
                first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column without nulls, and the row boundaries in them."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def int_lists(rows: list[bytes]) -> pa.Array:
    """A list<int32> column from each row's little-endian 32-bit integers."""
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list<int32> column and the row boundaries in them."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` that never hands an empty batch on."""
    return df.mapInArrow(lambda batches: (b for b in step(batches) if b.num_rows), schema)
