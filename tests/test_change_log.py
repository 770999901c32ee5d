"""The change log of a streamed reduced graph against full reductions, over a restart and merges."""

from __future__ import annotations

import random

import pytest

from test_graph import brute_reduce, random_dag

from provflow.operators import graph

BATCHES = 5


def test_one_call_finds_the_changes_of_every_interval(spark):
    rng = random.Random(5)
    edges = random_dag(rng, 14, 36)
    timed = [(rng.randrange(1, 9), *e) for e in edges] + [(9, *edges[0])]
    first, then = ([t for t in timed if (t[0] < 4) == early] for early in (True, False))
    frame = lambda rows: spark.createDataFrame(rows, "at long, src string, dst string")
    start = graph.timed_changes(None, None, frame(first)).collect()
    held = frame([(0, *p) for p in brute_reduce([t[1:] for t in first])]).select("src", "dst")
    log = start + graph.timed_changes(frame(first).select("src", "dst"), held, frame(then)).collect()
    pairs: set = set()
    for at in range(1, 10):
        for r in (r for r in log if r["at"] == at):
            assert ((r["src"], r["dst"]) in pairs) == (r["op"] == "-")
            pairs ^= {(r["src"], r["dst"])}
        assert pairs == brute_reduce([t[1:] for t in timed if t[0] <= at])


def test_a_cycle_that_a_result_reaches_for_a_while_fails(spark):
    rows = [(1, "r", "a"), (1, "a", "b"), (2, "b", "a"), (3, "x", "r")]
    with pytest.raises(graph.ReachableCycleError):
        graph.timed_changes(None, None, spark.createDataFrame(rows, "at long, src string, dst string"))
