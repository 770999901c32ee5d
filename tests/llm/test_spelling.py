"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from provflow.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length=7, min_count=2, dominance=10):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = [r.translate(lower) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if c >= min_count and len(w) >= min_length}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= dominance * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def variants(spark, texts, **options):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {tuple(r) for r in spelling.spelling_variants(documents, **options).select("word", "form", "root", "n", "n_near", "form_n").collect()}


def edited(rng: random.Random, word: str) -> str:
    """A word with one random edit; the words are made up for the test."""
    i, c = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :]])


@pytest.mark.parametrize("tile", [4096, 20])
def test_equals_plain_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(tile)
    texts = [None, "", "short words only", "x" * 40_000 + " " + "x" * 39_999, "x" * 40_000 + "-" + "x" * 39_999 + "!"]
    for _ in range(60):
        word = "".join(rng.choice("abcéÉ") for _ in range(rng.randint(6, 12)))
        other = edited(rng, word)
        texts += [f"{word} " * rng.choice([1, 3, 30, 300]), f"{other}, {other.upper()} {other}; " * rng.choice([1, 3]), f"{edited(rng, other)} " * 2]
    assert variants(spark, texts) == plain_variants(texts)


def test_chains_of_forms_end_at_the_last(spark):
    texts = ["abcdefgh " * 2000, "abcdefghi " * 200, "abcdefghij " * 20, "abcdefghijk " * 2]
    assert variants(spark, texts) == plain_variants(texts)
    assert {r[2] for r in variants(spark, texts)} == {"abcdefgh"}


def test_no_documents(spark):
    assert variants(spark, []) == set()
