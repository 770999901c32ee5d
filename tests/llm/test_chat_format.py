"""Formatted conversations read back exactly, within the budget, each target once."""

from __future__ import annotations

import hashlib
import random

from provflow.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up_turns():
    """Chat turns made up for the test, with control strings, escapes, nulls and equal turn numbers."""
    random.seed(5)
    bits = ["<|im_end|>\n", "<|im_start|>assistant\n", "\\", "\\c", "\\\\s", "<", "|", "<|", "word ", "é🙂 ", "\n"]
    rows = [(c, t, random.choice(["user", "assistant", "system", "a\nb<|"]), "".join(random.choices(bits, k=random.randint(0, 30))), "x") for c in range(6) for t in range(random.randint(1, 200))]
    return [*rows, (7, 0, None, None, None), (7, None, "assistant", "first", "x"), (7, 0, "user", "tie", "x"), (7, 0, "user", "tie", "x"), (None, 3, "assistant", "no id", "x")]


def test_digests_equal_the_input(spark):
    rows = made_up_turns()
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        turns = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        turns = sorted(turns, key=lambda x: (x[0], x[1].encode(), x[2].encode()))
        told, learned = "".join(f"{r}\n{x}\n" for _, r, x in turns), "".join(x for _, r, x in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(told.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_keep_the_budget_and_the_system_turn(spark):
    rows = [(1, 0, "system", "be kind", "")] + [(1, t, ["user", "assistant"][t % 2], "word " * 40, "") for t in range(1, 300)]
    windows = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA), budget=400, history_turns=2, history_tokens=100).orderBy("window").collect()
    assert len(windows) > 10
    for w in windows:
        assert w.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n")
        assert w.text.count("word") + 4 * w.text.count("<|im_start|>") <= 400 + 10
        assert all(w.text[s.start : s.start + s.length] == "word " * 40 for s in w.targets)
    assert all(w.n_repeated == 3 for w in windows[1:])
    assert sum(len(w.targets) for w in windows) == sum(r[2] == "assistant" for r in rows)


def test_no_turns(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
