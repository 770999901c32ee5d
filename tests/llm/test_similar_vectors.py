"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from provflow.llm import similar_vectors


def made_up_vectors() -> list[tuple]:
    """Groups of close vectors, a chain, copies, scaled copies and odd rows."""
    rng = np.random.default_rng(5)
    rows = [rng.standard_normal(24) for _ in range(200)]
    for centre in list(rows[:6]):
        rows += [centre + rng.standard_normal(24) * 0.1 for _ in range(60)]
    for _ in range(12):
        rows.append(rows[-1] + rng.standard_normal(24) * 0.2)
    rows += [rows[0], rows[0], rows[3] * 1e-30, rows[3] * 1e30, -rows[5]]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [float("inf")] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0], [2.0, 4.1]]
    return [(i * 7 % 1009, v) for i, v in enumerate([*(r.astype(np.float32).tolist() for r in rows), *odd])]


def plain_links(rows: list[tuple], least: float = 0.95) -> dict:
    def direction(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        v = np.array(v, np.float64) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = [(i, direction(v)) for i, v in rows]
    links = {i: [j for j, v in units if i != j and u is not None and v is not None and len(u) == len(v) and u @ v >= least] for i, u in units}
    label = {i: i for i in links}
    while any(label[j] < label[i] for i in links for j in links[i]):
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), label[i], label[i] == i) for i in links}


@pytest.mark.parametrize("part", [2000, 7])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(similar_vectors, "PART", part)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, node string").repartition(5)
    # Enough tables that no pair of this test is missed.
    got = {r[0]: tuple(r)[1:] for r in similar_vectors.similar_vectors(table, tables=40).collect()}
    assert got == plain_links(rows)


def test_share_of_links_found():
    rng = np.random.default_rng(1)
    a = similar_vectors.unit(rng.standard_normal((20_000, 64)))
    away = rng.standard_normal(a.shape)
    away = similar_vectors.unit(away - (away * a).sum(1, keepdims=True) * a)
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * away
    codes = [similar_vectors.bucket_codes(x, 16, 10, 2.0, 7) for x in (a, b)]
    assert (codes[0] == codes[1]).any(1).mean() > 0.985
    assert (codes[0][1:] == codes[0][:-1]).mean() < 0.002


def test_no_vectors(spark):
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
