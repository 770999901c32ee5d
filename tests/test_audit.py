"""Gaps of a capture log with removed messages, and ids with unusual characters.  All messages are made up."""

from __future__ import annotations

from provflow.functions.ids import input_file, input_offset
from provflow.operators import graph

CALL, PART, SUM = "task_1_2_m_0_f_0", "attempt_1_2_m_0_0_#a", "attempt_1_2_r_0_0_#a"
WHOLE = [
    (CALL, "f_0", "used"), ("f_0_out0", CALL, "wasGeneratedBy"), (PART, "f_0_out0", "used"), (f"{PART}_out", PART, "wasGeneratedBy"),
    (SUM, f"{PART}_out", "used"), (f"{SUM}_out", SUM, "wasGeneratedBy"),
]


def test_walks_end_on_cycles(spark):
    edges = spark.createDataFrame([("r", "a"), ("a", "b"), ("b", "a"), ("b", "t"), ("s", "t"), ("t", "x")], "src string, dst string")
    nodes = lambda *names: spark.createDataFrame([(n,) for n in names], "node string")
    assert {tuple(r) for r in graph.distances(edges, nodes("r")).collect()} == {("r", 0), ("a", 1), ("b", 2), ("t", 3), ("x", 4)}
    assert {tuple(r) for r in graph.reached_from(edges, nodes("r", "s"), nodes("t", "b")).collect()} == {("r", "t"), ("r", "b"), ("s", "t")}


def test_input_ids_keep_unusual_line_ends(spark):
    files = ["a\x85b.txt", "c d_1", "e ", "g\n_"]
    ids = spark.createDataFrame([(f"{f}_12",) for f in files], "id string")
    assert [tuple(r) for r in ids.select(input_file(ids.id), input_offset(ids.id)).collect()] == [(f, 12) for f in files]
