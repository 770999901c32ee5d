"""Toxicity of texts by a small recurrent network.

A word enters as the mean of learned vectors for the word itself and for its
runs of four characters, so an unseen form of a known word is
recognised.  A gated recurrent layer reads each window of words forwards,
another backwards, and attention picks the places that decide.  Windows overlap
by a quarter, all windows of a text are scored, and the worst one counts.

Labels are given for whole texts.  Training therefore takes, of each
toxic text, the window whose words are most one-sided, and of clean texts the
windows that the network so far thinks worst, besides random ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provflow.llm.arrow import id_and_text, map_batches, slices
from provflow.llm.labels import held_out
from provflow.llm.words import hashed_words, mix

WINDOW, STEP = 32, 24
BUCKETS, INPUT, STATE = 1 << 15, 12, 8
CHARACTER_RUNS = (4,)
#: Standard deviations by which counts may differ between the classes without meaning anything.
CHANCE = 2
#: Weight of such a difference in the vectors that training starts from.
START = 4


class Texts(NamedTuple):
    """Texts as numbers of distinct words, cut into windows."""

    windows: np.ndarray  # (WINDOW, windows) word numbers; the last number stands for no word
    owner: np.ndarray  # the text of each window
    features: np.ndarray  # hashed features of all distinct words, one word after the other
    begins: np.ndarray  # where the features of each distinct word start
    n_texts: int


def read_texts(column: pa.Array) -> Texts:
    """Number the words and cut each text into windows, one at least."""
    words = hashed_words(column, only_letters=True)
    distinct, first, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
    # Copy each distinct word between two marks, then hash its runs of characters.
    gaps = np.append(np.flatnonzero(words.raw == 0), len(words.raw))
    at = words.starts[first]
    size = gaps[np.searchsorted(gaps, at)] - at if len(at) else at
    place = np.cumsum(size + 2) - (size + 2)
    marked = np.ones(int((size + 2).sum()), np.uint64)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    marked[np.repeat(place + 1, size) + inner] = words.raw[np.repeat(at, size) + inner]
    owner = np.repeat(np.arange(len(distinct)), size + 2)
    hashes, owners = [distinct], [np.arange(len(distinct))]
    for n in CHARACTER_RUNS:
        if len(marked) >= n:
            runs = np.zeros(len(marked) - n + 1, np.uint64)
            for i in range(n):
                runs = runs * np.uint64(257) + marked[i : len(marked) - n + 1 + i]
            inside = owner[: len(runs)] == owner[n - 1 :]
            hashes.append(mix(runs[inside] + np.uint64(n)))
            owners.append(owner[: len(runs)][inside])
    owners_all = np.concatenate(owners)
    order = np.argsort(owners_all, kind="stable")
    features = (np.concatenate(hashes)[order] % np.uint64(BUCKETS)).astype(np.int64)
    begins = np.searchsorted(owners_all[order], np.arange(len(distinct)))

    n_words = np.diff(words.ends)
    n_windows = np.maximum(1, -(-(n_words - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(n_words)), n_windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    start = np.minimum(number * STEP, np.maximum(n_words[text] - WINDOW, 0))
    inside = start + np.arange(WINDOW)[:, None]
    codes = np.append(codes, len(distinct))
    position = np.where(inside < n_words[text], words.ends[:-1][text] + inside, len(codes) - 1)
    return Texts(codes[position], text, features, begins, len(n_words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 80)))


def _tanh(x: np.ndarray) -> np.ndarray:
    """As np.tanh, several times faster on 32-bit numbers."""
    return 2 * _sigmoid(2 * x) - 1


class Network:
    """Parameters by name, the forward pass, and gradients written out by hand."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.p = {"embed": draw(0, 0.5, (BUCKETS, INPUT)), "attend": draw(0, 0.3, 2 * STATE), "out": draw(0, 0.3, 2 * STATE), "bias": np.zeros(1)}
        for way in ("f", "b"):
            self.p |= {f"in_{way}": draw(0, 0.4, (3 * STATE, INPUT)), f"state_{way}": draw(0, 0.3, (3 * STATE, STATE)), f"add_{way}": np.zeros((3 * STATE, 1))}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def vectors(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """(INPUT, words + 1): the mean of each word's feature vectors; zeros for no word."""
        out = np.zeros((len(begins) + 1, INPUT), np.float32)
        if len(begins):
            out[:-1] = np.add.reduceat(self.p["embed"][features], begins) / np.diff(np.append(begins, len(features)))[:, None]
        return out.T

    def layer(self, way: str, vectors: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (WINDOW, STATE, windows) of one direction."""
        entered = np.ascontiguousarray((self.p[f"in_{way}"] @ vectors + self.p[f"add_{way}"]).T)
        weights, state = self.p[f"state_{way}"], np.zeros((STATE, windows.shape[1]), np.float32)
        states = np.empty((WINDOW, *state.shape), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            given, passed = np.take(entered, windows[t], axis=0).T, weights @ state
            gates = _sigmoid(given[: 2 * STATE] + passed[: 2 * STATE])
            new = _tanh(given[2 * STATE :] + gates[STATE:] * passed[2 * STATE :])
            if keep is not None:
                keep.append((t, state, gates, new, passed[2 * STATE :]))
            state = new + gates[:STATE] * (state - new)
            states[t] = state
        return states

    def scores(self, texts: Texts, chunk: int = 4096) -> np.ndarray:
        """The score of every window."""
        vectors, out = self.vectors(texts.features, texts.begins), []
        for i in range(0, texts.windows.shape[1], chunk):
            part = texts.windows[:, i : i + chunk]
            out.append(self.pool(np.concatenate([self.layer(way, vectors, part) for way in "fb"], axis=1))[0])
        return _sigmoid(np.concatenate(out))

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.einsum("k,tkn->tn", self.p["attend"], states)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tkn->kn", weight, states)
        return self.p["out"] @ pooled + self.p["bias"], weight, pooled

    def gradients(self, texts: Texts, chosen: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the chosen windows."""
        used, windows = np.unique(texts.windows[:, chosen], return_inverse=True)
        windows = windows.reshape(WINDOW, -1)
        real = used[used < len(texts.begins)]
        size = np.append(texts.begins, len(texts.features))[real + 1] - texts.begins[real]
        features = texts.features[np.repeat(texts.begins[real], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)]
        vectors = self.vectors(features, np.cumsum(size) - size)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.layer(way, vectors, windows, kept[way]) for way in "fb"], axis=1)
        logit, weight, pooled = self.pool(states)
        d_logit = (_sigmoid(logit) - labels).astype(np.float32) / len(labels)
        g = {"out": pooled @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * d_logit
        d_weight = np.einsum("kn,tkn->tn", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = np.einsum("tn,tkn->k", d_weight, states)
        d_states = weight[:, None] * d_pooled + self.p["attend"][:, None] * d_weight[:, None]
        d_vectors = np.zeros_like(vectors)
        for way, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            weights = self.p[f"state_{way}"]
            g[f"state_{way}"], carried = np.zeros_like(weights), 0
            d_given = np.empty((3 * STATE, WINDOW, windows.shape[1]), np.float32)
            for t, before, gates, new, passed in reversed(kept[way]):
                d = d_states[t, part] + carried
                hold, let = gates[:STATE], gates[STATE:]
                d_new = d * (1 - hold) * (1 - new**2)
                d_gates = np.concatenate([d * (before - new), d_new * passed]) * gates * (1 - gates)
                d_given[:, t] = np.concatenate([d_gates, d_new])
                d_passed = np.concatenate([d_gates, d_new * let])
                g[f"state_{way}"] += d_passed @ before.T
                carried = d * hold + weights.T @ d_passed
            g[f"add_{way}"] = d_given.sum((1, 2))[:, None]
            entered = np.stack([np.bincount(windows.ravel(), row.ravel(), vectors.shape[1]) for row in d_given]).astype(np.float32)
            g[f"in_{way}"] = entered @ vectors.T
            d_vectors += self.p[f"in_{way}"].T @ entered
        share = np.repeat(d_vectors[:, : len(real)] / size, size, axis=1)
        g["embed"] = np.stack([np.bincount(features, row, BUCKETS) for row in share], axis=1)
        return g


def telling_features(texts: Texts, labels: np.ndarray) -> np.ndarray:
    """How far each feature stands in more texts of label 1 than chance explains, 0 for most."""
    size = np.diff(np.append(texts.begins, len(texts.features)))
    pairs = np.unique(np.column_stack([np.tile(texts.owner, WINDOW), texts.windows.ravel()]), axis=0)
    pairs = pairs[pairs[:, 1] < len(size)]
    n = size[pairs[:, 1]]
    feature = texts.features[np.repeat(texts.begins[pairs[:, 1]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    held = np.unique(np.repeat(pairs[:, 0], n) * BUCKETS + feature)
    seen = np.bincount(held % BUCKETS, minlength=BUCKETS)
    toxic = np.bincount((held % BUCKETS)[labels[held // BUCKETS] == 1], minlength=BUCKETS)
    expected = seen * labels.mean()
    return np.log1p(np.maximum((toxic - expected) / np.sqrt(expected + 1) - CHANCE, 0))


def one_sided(texts: Texts, telling: np.ndarray) -> np.ndarray:
    """The weight of the most telling word of each window."""
    if not len(texts.begins):
        return np.zeros(texts.windows.shape[1])
    size = np.diff(np.append(texts.begins, len(texts.features)))
    return np.append(np.add.reduceat(telling[texts.features], texts.begins) / size, 0)[texts.windows].max(0)


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, steps: int = 100, batch: int = 256, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit by Adam; each round first finds the clean windows that still look toxic."""
    rng, net, data = np.random.default_rng(seed), Network(seed), read_texts(texts)
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    weight, step = telling_features(data, labels), 0
    telling = one_sided(data, weight)
    net.p["embed"][:, 0] += START * weight
    highest = lambda score: (order := np.lexsort((score, data.owner)))[np.append(np.flatnonzero(np.diff(data.owner[order])), len(order) - 1)]
    toxic = (top := highest(telling))[labels[data.owner[top]] == 1]
    clean = np.flatnonzero(labels[data.owner] == 0)
    for done in range(rounds):
        top = highest(net.scores(data) if done else telling)
        hard = top[labels[data.owner[top]] == 0]
        for _ in range(steps):
            step += 1
            parts = [rng.choice(x, n) for x, n in ((toxic, batch // 3), (hard, batch // 3), (clean, batch - 2 * (batch // 3)))]
            chosen = np.concatenate(parts)
            for k, g in net.gradients(data, chosen, labels[data.owner[chosen]]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                net.p[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def training_rows(documents: DataFrame, labels: DataFrame, per_class: int, max_chars: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of the id."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)").filter(~held_out("doc_id")).distinct()
    some = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return id_and_text(documents).filter(F.length("text") <= max_chars).join(F.broadcast(some[0].union(some[1])), "doc_id").select(F.lower("text").alias("text"), "toxic")


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 1_500, max_chars: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; 1 means toxic.

    The network learns from at most ``per_class`` texts of each class, none
    longer than ``max_chars``; every text is scored whole.  An empty or null
    text is one window without words.
    """
    rows = training_rows(documents, labels, per_class, max_chars).toArrow()
    if len(set(rows.column("toxic").to_pylist())) < 2:
        raise ValueError("labels of both classes are needed")
    net = documents.sparkSession.sparkContext.broadcast(train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy()))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            texts = read_texts(batch.column("text"))
            worst = np.zeros(texts.n_texts, np.float64)
            np.maximum.at(worst, texts.owner, net.value.scores(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(worst)], names=["doc_id", "score"])

    texts = id_and_text(documents).withColumn("text", F.lower("text"))
    scored = map_batches(texts, step, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
