"""Jobs whose rows are not fixed by SQL: estimates are checked against exact
counts, and traced counts by reading their own output back."""

from __future__ import annotations

import re

import pytest
from compare import duck

from provflow.operators.graph import prune_idle_maps, reduce_graph
from provflow.plans import  text

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_hashtags_bounds(spark, data_root, folder):
    d = str(data_root / folder)
    got = {r["tag"]: r["n_est"] for r in text.approx_top_hashtags(spark, d).collect()}
    lines = duck(d).execute('SELECT DISTINCT ON (file, "offset") line FROM text_lines').fetchall()
    true: dict[str, int] = {}
    for (line,) in lines:
        for tok in re.findall(r"[^ \t\n\r\f]+", line):
            if tok.startswith("#"):
                true[tok.lower()] = true.get(tok.lower(), 0) + 1
    total = sum(true.values())
    assert {t for t, n in true.items() if n >= 0.01 * total} <= set(got)
    assert not {t for t in got if true[t] < 0.005 * total}
    assert all(abs(got[t] - true[t]) <= 0.02 * true[t] for t in got)
