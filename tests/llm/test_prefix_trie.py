"""The prefix trie against plain dictionaries of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from provflow.llm import prefix_trie

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_turns() -> list[tuple]:
    """Made-up conversations: shared openings, copies, a long chain and odd rows."""
    rng = random.Random(3)
    rows, told = [], [[("user", "hello")]]
    for conv in range(300):
        known = rng.choice(told)
        turns = known[: rng.randint(0, len(known))] + [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None, "c" * 50])) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        told.append(turns)
        rows += [(conv, i if i else None, *t, "clash") for i, t in enumerate(turns)]
    rows += [(1000 + c, i, "user", str(i), "") for c in range(2) for i in range(400 + c)]
    return rows


def plain_trie(turns: dict) -> set:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, told in turns.items():
        path = tuple((r or "", t or "") for r, t in told)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p], sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize(("shard", "paths", "piece"), [(500_000, 16, 10_000), (60, 4, 3)])
def test_equals_plain_dictionaries(spark, monkeypatch, shard, paths, piece):
    for name, value in (("SHARD", shard), ("PATHS", paths), ("PIECE", piece)):
        monkeypatch.setattr(prefix_trie, name, value)
    rows = made_up_turns()
    turns = defaultdict(list, {5000: [], 3: []})
    for conv, _, role, text, _ in rows:
        turns[conv].append((role, text))
    shuffled = spark.createDataFrame([*rows, (None, 0, "user", "lost", "")], SCHEMA).repartition(6)
    everyone = spark.createDataFrame([(5000,), (3,), (None,)], "conv_id long")
    got = {tuple(r) for r in prefix_trie.prefix_trie(shuffled, everyone).select(*COLUMNS).collect()}
    assert got == plain_trie(turns)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_closing_parentheses():
    rng = np.random.default_rng(2)
    for size in (1, 31, 32, 33, 5000):
        opens, depth, left = [], 0, size
        while left or depth:
            up = left > 0 and (depth == 0 or rng.random() < 0.6)
            opens.append(up)
            depth, left = depth + (1 if up else -1), left - up
        waiting, want = [], {}
        for i, up in enumerate(opens):
            if up:
                waiting.append(i)
            else:
                want[waiting.pop()] = i
        asked = np.flatnonzero(opens)
        assert prefix_trie.Excess(np.array(opens)).closes(asked).tolist() == [want[i] for i in asked.tolist()]
