"""Edited benchmark passages are found, clean texts are not; toxicity is measured on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from provflow.llm import contamination, toxicity


def made_up_words(n: int) -> list[str]:
    return ["".join(random.choices("abcdefghiklmnoprstu", k=random.randint(2, 8))) for _ in range(n)]


def test_edited_copies_are_found(spark):
    random.seed(2)
    items = [(i, made_up_words(random.randint(15, 50))) for i in range(40)]
    rows, want = [], set()
    for n in range(300):
        words = made_up_words(400)
        if n % 3 == 0:
            item, copy = items[n % len(items)]
            copy = list(copy)
            for _ in range(len(copy) // 10):  # one word in ten replaced, left out or put in
                at = random.randrange(len(copy))
                copy[at : at + 1] = random.choice([made_up_words(1), [], [copy[at], *made_up_words(1)]])
            words[100:100] = [w.upper() + "," for w in copy]
            want.add((n, item))
        rows.append((n, " ".join(words), 5))
    documents = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1), (None, " ".join(items[0][1]), 1)], "doc_id long, text string, score long").repartition(4)
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (77, None), (78, "two words"), (0, " ".join(items[0][1]))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(documents, benchmark).collect()}
    assert got == want | {(None, 0)}
    clean = contamination.drop_leaking(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == 202
    assert contamination.drop_leaking(documents, benchmark.limit(0)).count() == 303
    assert contamination.find_leaks(documents.limit(0), benchmark).count() == 0


def test_any_seed_that_edits_leave_finds_the_copy(spark):
    """Heavily edited copies of made-up items, with no whole copy in the corpus."""
    random.seed(5)
    items = [(i, made_up_words(40)) for i in range(60)]
    rows = []
    for i, item in items:
        copy = list(item)
        for at in range(i % 3, 40, 4) if i % 2 else random.sample(range(40), 8):
            copy[at] = "edited" + copy[at]
        rows.append((i, " ".join([*made_up_words(100), *copy, *made_up_words(100)])))
    one_seed = [w if k % 3 or k == 21 else "edited" + w for k, w in enumerate(items[0][1])]
    rows.append((100, " ".join([*made_up_words(100), *one_seed, *made_up_words(100)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(documents, benchmark, min_score=0.45).collect()}
    assert got == {(i, i) for i, _ in items} | {(100, 0)}


def brute_align(a: list, b: list) -> int:
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
    return int(table.max())


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 30))
        score, start, end = contamination.align(a, b)
        assert round(score * 2 * len(a)) == brute_align(a, b) == brute_align(a, b[start:end])


def test_toxic_texts_on_held_out_rows(spark):
    """Labels of a made-up language in which words with one stem are toxic."""
    random.seed(8)
    rows, labels, vocabulary = [], [], made_up_words(1500)
    for i in range(1500):
        words, toxic = random.choices(vocabulary, k=random.randint(0, 300) if i % 50 else 2_000), i % 4 == 0
        if toxic:
            words.insert(random.randint(0, len(words)), "zquiv" + random.choice(vocabulary))
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame([*rows, (None, None, None), (3, "", None)], "doc_id long, text string, score string").repartition(4)
    scored = toxicity.score_toxicity(documents, spark.createDataFrame([*labels, (5000, None)], "doc_id long, toxic long")).collect()
    assert len(scored) == 1502 and all(0 <= r.score <= 1 for r in scored)
    tested = [(r.predicted, labels[r.doc_id][1]) for r in scored if r.held_out]
    assert sum(p == t for p, t in tested) / len(tested) > 0.95


def test_gradients_equal_differences():
    texts = toxicity.read_texts(pa.array(["some vile words here " * 9, "", "short", "x " * 50]))
    net, chosen = toxicity.Network(3), np.arange(texts.windows.shape[1])
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    labels = chosen % 2

    def loss() -> float:
        score = net.scores(texts)
        return -float(np.mean(np.where(labels == 1, np.log(score), np.log(1 - score))))

    for name, slope in net.gradients(texts, chosen, labels).items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        old, near = net.p[name][at], []
        for step in (0.01, -0.01):
            net.p[name][at] = old + step
            near.append(loss())
        net.p[name][at] = old
        assert abs((near[0] - near[1]) / 0.02 - slope[at]) < 1e-2 * abs(slope[at]) + 1e-5, name
