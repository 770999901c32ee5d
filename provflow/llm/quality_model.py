"""Text quality by a regularised quadratic discriminant.

Each text is summed up in a few statistics: shares of character kinds, word
length and how well it compresses, transformed to be roughly bell-shaped.
Clean and poor texts each get a mean and a covariance, the covariance shrunk
towards the common one and towards its own diagonal.  The score of a text is
the difference of its two log densities, from Mahalanobis distances with the
Cholesky factors that are computed once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import id_and_text, map_batches, slices, text_bytes
from provflow.llm.labels import held_out

KINDS = ("upper", "lower", "digit", "space", "line_end", "stop", "shout", "bar", "symbol", "other")
STATISTICS = ("length", *KINDS[:-1], "word_length", "squeezed")


def _kind_table() -> np.ndarray:
    kinds = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "space": b" \t\r", "line_end": b"\n", "stop": b".,;:'\"-?", "shout": b"!", "bar": b"|", "symbol": b"#*$%&<>~^_=+\\/@{}[]"}
    table = np.full(256, len(KINDS) - 1, np.int64)
    for i, name in enumerate(KINDS[:-1]):
        table[list(kinds[name])] = i
    return table


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; all defined for empty texts."""
    raw, ends = text_bytes(texts)
    size, n = np.diff(ends), len(ends) - 1
    kinds = _kind_table()[raw]
    counts = np.bincount(np.repeat(np.arange(n) * len(KINDS), size) + kinds, minlength=n * len(KINDS)).reshape(n, -1).astype(float)
    words = counts[:, 3] + counts[:, 4] + 1
    squeezed = np.array([len(zlib.compress(raw[a:b], 1)) for a, b in zip(ends[:-1], ends[1:], strict=True)], float)
    shares = np.log((counts[:, :-1] + 0.5) / (size + 5.0)[:, None])
    return np.column_stack([np.log1p(size), shares, np.log1p(size / words), np.log((squeezed + 20) / (size + 20))])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and one double column per statistic, for every row."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, statistics(batch.column("text")).T.copy())], names=["doc_id", *STATISTICS])

    return map_batches(id_and_text(documents), step, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class Discriminant:
    """Means and Cholesky factors of class 0 and 1, and the log of their odds."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z**2).sum(0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -50, 50)))


def fit(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], towards_common: float = 0.1, towards_diagonal: float = 0.05) -> Discriminant:
    """Fit from each class's row count, sums and sums of products."""
    if set(moments) != {0, 1}:
        raise ValueError("labels of both classes are needed")
    total = sum(n for n, _, _ in moments.values())
    means = {k: s / n for k, (n, s, _) in moments.items()}
    own = {k: p / n - np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
    common = sum(own[k] * moments[k][0] for k in own) / total
    factors = []
    for k in (0, 1):
        shrunk = (1 - towards_common) * own[k] + towards_common * common
        shrunk = (1 - towards_diagonal) * shrunk + towards_diagonal * np.diag(np.diag(shrunk)) + 1e-4 * np.eye(len(shrunk))
        factors.append(np.linalg.cholesky(shrunk))
    return Discriminant(np.array([means[0], means[1]]), np.array(factors), float(np.log(moments[1][0] / moments[0][0])))


def class_moments(rows: DataFrame, label: Column) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Counts, sums and sums of products by label, added up by Spark over all rows."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = rows.groupBy(label.alias("label")).agg(F.count("*"), F.array(*(F.sum(s) for s in STATISTICS)), F.array(*(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)))
    out = {}
    for k, n, s, p in sums.collect():  # one row for each class
        products = np.zeros((d, d))
        for (i, j), v in zip(pairs, p, strict=True):
            products[i, j] = products[j, i] = v
        out[k] = (n, np.array(s), products)
    return out


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; 1 means a clean text.

    All labelled rows that are not held out are learned from; a null or other
    label is ignored.  An empty or null text has statistics, and so a score,
    like any other.
    """
    found = document_statistics(documents).checkpoint()
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)").filter(~held_out("doc_id"))
    model = documents.sparkSession.sparkContext.broadcast(fit(class_moments(found.join(known, "doc_id"), F.col("quality"))))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(s).to_numpy() for s in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(x))], names=["doc_id", "score"])

    scored = map_batches(found, step, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
