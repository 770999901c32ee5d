"""Graph reduction: hand-traced small graphs, random DAGs against a
brute-force walk, and the variants (per key, two levels, inputs only,
incremental, cycles)."""

from __future__ import annotations

import random

import pytest
from edge_frames import edge_frame, pairs

from provflow.operators import graph


def brute_reduce(edges) -> set:
    """(root, leaf) pairs joined by a path, by depth-first search."""
    edges = set(edges)
    out_of, srcs, dsts = {}, set(), set()
    for s, d in edges:
        out_of.setdefault(s, set()).add(d)
        srcs.add(s)
        dsts.add(d)
    roots = srcs - dsts
    result = set()
    for r in roots:
        stack, seen = [r], {r}
        while stack:
            n = stack.pop()
            for m in out_of.get(n, ()):
                if m in seen:
                    continue
                seen.add(m)
                if m in out_of:
                    stack.append(m)
                else:
                    result.add((r, m))
    return result


def parse(text: str):
    """``"a>b, [c>d, e>f]"`` -> list of edges (brackets only mark groups)."""
    out = []
    for part in text.replace("[", "").replace("]", "").split(","):
        part = part.strip()
        if part:
            s, d = part.split(">")
            out.append((s, d))
    return out


# Small graphs: messages arrive left to right; the answer is the set of
# root-to-leaf pairs, whatever the order, grouping or repetition.
SMALL = [
    ("b>c, a>b", "a>c"),
    ("a>b, c>d, b>c", "a>d"),
    ("m>i, [p>m, q>m]", "p>i, q>i"),
    ("[r>i, r>j], o>r", "o>i, o>j"),
    ("x>i, y>i, [o>x, o>y]", "o>i"),
    ("a>b, a>b", "a>b"),
    ("m>i, p>m, q>m", "p>i, q>i"),
    ("o>r, r>i, r>j", "o>i, o>j"),
    ("m>i, o>m, o>m", "o>i"),
    ("a>b, b>a", ""),
]


@pytest.mark.parametrize("given,expected", SMALL)
@pytest.mark.parametrize("id_codes", [False, True])
def test_small_graphs(spark, given, expected, id_codes):
    got = pairs(graph.reduce_graph(edge_frame(spark, parse(given)), id_codes=id_codes))
    assert got == set(parse(expected))


def test_reachable_self_loop_raises(spark):
    edges = edge_frame(spark, parse("a>a, r>a, a>x"))
    with pytest.raises(graph.ReachableCycleError):
        graph.reduce_graph(edges)


def test_cycles_are_told_from_long_paths(spark, monkeypatch):
    monkeypatch.setattr(graph, "WATCH_FROM", 4)
    chain = [(f"n{i}", f"n{i + 1}") for i in range(20)]
    assert pairs(graph.reduce_graph(edge_frame(spark, chain))) == {("n0", "n20")}
    with pytest.raises(graph.ReachableCycleError):
        graph.reduce_graph(edge_frame(spark, [*chain, ("n9", "n3")]))


def test_reduce_to_inputs_is_order_free(spark):
    for given in ("m>f_0, o>m", "o>m, m>f_0"):
        assert pairs(graph.reduce_to_inputs(edge_frame(spark, parse(given)))) == {("o", "f_0")}
    # A file name with '_' fails the default input test ...
    assert pairs(graph.reduce_to_inputs(edge_frame(spark, parse("m>my_f_0")))) == set()
    # ... unless the caller supplies one.
    custom = graph.reduce_to_inputs(edge_frame(spark, parse("m>my_f_0")), is_input=lambda c: c.endswith("_0"))
    assert pairs(custom) == {("m", "my_f_0")}


def random_dag(rng: random.Random, n_nodes: int, n_edges: int):
    edges = set()
    while len(edges) < n_edges:
        a, b = sorted(rng.sample(range(n_nodes), 2))
        edges.add((f"n{a}", f"n{b}"))
    return sorted(edges)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_dags_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = random_dag(rng, 40, 90)
    want = brute_reduce(edges)
    # Shuffled, with repeats, over several partitions.
    noisy = edges + rng.sample(edges, 20)
    rng.shuffle(noisy)
    df = edge_frame(spark, noisy).repartition(5)
    assert pairs(graph.reduce_graph(df)) == want
    # The walk on 64-bit codes of the ids gives the same answer.
    assert pairs(graph.reduce_graph(df, id_codes=True)) == want
    # Heavy salting (every node with more than one out-edge is split) gives the same answer.
    assert pairs(graph.reduce_graph(df, fanout=1, max_hot_keys=1_000_000, id_codes=True)) == want
    # So does the walk on the ids themselves instead of their 64-bit codes.
    assert pairs(graph.reduce_graph(df, fanout=2, id_codes=False)) == want


@pytest.mark.parametrize("seed", [4, 5])
def test_two_level_equals_global(spark, seed):
    rng = random.Random(seed)
    edges = random_dag(rng, 40, 100)
    keyed = [(s, d, str(rng.randrange(3))) for s, d in edges]
    df = edge_frame(spark, keyed, extra=["partition"])
    got = pairs(graph.reduce_two_level(df, "partition", prune=False))
    assert got == brute_reduce(edges)
    keyed_uncoded = graph.reduce_graph(df, ["partition"], id_codes=False)
    keyed_coded = graph.reduce_graph(df, ["partition"], id_codes=True)
    assert pairs(keyed_uncoded, ("partition", "src", "dst")) == pairs(keyed_coded, ("partition", "src", "dst"))


def test_reduce_by_key_keeps_keys_apart(spark):
    df = edge_frame(spark, [("a", "b", "0"), ("b", "c", "1"), ("x", "y", "0"), ("y", "z", "0")], extra=["partition"])
    got = pairs(graph.reduce_graph(df, ["partition"]), ("partition", "src", "dst"))
    assert got == {("0", "a", "b"), ("1", "b", "c"), ("0", "x", "z")}


def test_incremental_changes_apply(spark):
    rng = random.Random(7)
    edges = random_dag(rng, 30, 70)
    old_edges = edges[:40]
    old = graph.reduce_graph(edge_frame(spark, old_edges))
    new = graph.reduce_graph(edge_frame(spark, edges))
    changes = graph.reduce_incremental(old, new).collect()
    state = brute_reduce(old_edges)
    for r in changes:
        if r["op"] == "+":
            assert (r["src"], r["dst"]) not in state
            state.add((r["src"], r["dst"]))
        else:
            state.remove((r["src"], r["dst"]))
    assert state == brute_reduce(edges)


def test_prune_idle_maps_uses_plain_prefix(spark):
    df = edge_frame(spark, [("task_j_m_0_f_0", "f_0"), ("taskXj_m_0", "f_1"), ("out_r", "f_0")])
    # '_' is not a wildcard: only the first pair starts with 'task_' and contains '_m_'.
    assert pairs(graph.prune_idle_maps(df)) == {("taskXj_m_0", "f_1"), ("out_r", "f_0")}


def test_cycle_nodes(spark):
    edges = parse("r>a, a>b, b>a, c>d, d>c, e>e, r>x")
    # r is the only root; it reaches the a-b cycle but not c-d; e is a self-loop no root reaches.
    got = {(row["node"], row["reachable"]) for row in graph.cycle_nodes(edge_frame(spark, edges)).collect()}
    assert got == {("a", True), ("b", True), ("c", False), ("d", False), ("e", False)}
    assert graph.cycle_nodes(edge_frame(spark, parse("a>b, b>c"))).count() == 0


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_fold_edges_equals_full_reduction(spark, seed):
    rng = random.Random(seed)
    edges = random_dag(rng, 35, 80)
    rng.shuffle(edges)
    cut = rng.randrange(20, 60)
    old_edges, new_edges = edges[:cut], edges[cut:] + edges[:5]  # some new rows repeat old ones
    old_pairs = graph.reduce_graph(edge_frame(spark, old_edges))
    want = brute_reduce(edges)
    folded = graph.fold_edges(edge_frame(spark, old_edges), old_pairs, edge_frame(spark, new_edges))
    assert pairs(folded) == want


def test_fold_edges_per_key(spark):
    old = [("a", "b", "0"), ("b", "c", "0"), ("x", "y", "1")]
    new = [("r", "a", "0"), ("c", "d", "0"), ("y", "z", "0")]
    old_pairs = graph.reduce_graph(edge_frame(spark, old, extra=["partition"]), ["partition"])
    folded = graph.fold_edges(
        edge_frame(spark, old, extra=["partition"]), old_pairs, edge_frame(spark, new, extra=["partition"]), ["partition"],
    )
    got = pairs(folded, ("partition", "src", "dst"))
    assert got == {("0", "r", "d"), ("1", "x", "y"), ("0", "y", "z")}


def test_reduction_keeps_only_its_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "scratch_path", lambda _, label: str(tmp_path / label))
    got = graph.reduce_graph(edge_frame(spark, [("a", "b"), ("b", "c"), ("c", "d")]))
    assert pairs(got) == {("a", "d")}
    assert [p.name for p in tmp_path.iterdir()] == ["reduced"]


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_few_new_edges_are_looked_up(spark, seed, monkeypatch):
    monkeypatch.setattr(graph, "LARGE_SHARE", 0)
    test_fold_edges_equals_full_reduction(spark, seed)


def test_few_new_edges_are_looked_up_per_key(spark, monkeypatch):
    monkeypatch.setattr(graph, "LARGE_SHARE", 0)
    test_fold_edges_per_key(spark)


def test_many_new_edges_take_one_walk(spark, monkeypatch):
    def looked_up(*_):
        raise AssertionError("a large batch was looked up edge by edge")

    monkeypatch.setattr(graph, "pair_changes", looked_up)
    old = edge_frame(spark, [("r", "a"), ("a", "x")])
    folded = graph.fold_edges(old, graph.reduce_graph(old), edge_frame(spark, [("x", "y"), ("q", "a")]))
    assert pairs(folded) == {("r", "y"), ("q", "y")}


@pytest.mark.parametrize("id_codes", [True, False])
def test_keys_with_nulls_stay_apart(spark, id_codes):
    rows = [(None, "x", "r", "a"), ("x", None, "a", "b"), (None, "x", "a", "c"), (None, None, "r", "b"), ("x", None, "b", "d")]
    edges = spark.createDataFrame(rows, "k string, l string, src string, dst string")
    reduced = graph.reduce_graph(edges, ["k", "l"], id_codes=id_codes)
    assert pairs(reduced, ("k", "l", "src", "dst")) == {("x", None, "a", "d"), (None, "x", "r", "c"), (None, None, "r", "b")}
