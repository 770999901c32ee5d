"""Near-duplicate classes and repeated text against brute force on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from provflow.llm import near_duplicates, repeated_text

SCHEMA = "doc_id long, text string, node string, spans long"


def made_up_documents() -> list[tuple]:
    """Copies, edited copies, a passage in many texts, runs of one letter, and odd rows."""
    random.seed(11)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage, texts = [text(120) for _ in range(4)], text(40), []
    for b in base:
        for edits in (0, 0, 1, 2, 4, 8, 16):
            words = b.split()
            for _ in range(edits):
                words[random.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(25)]
    texts += ["a" * 900, "b " * 300, "a" * 450 + text(20), "One two", "one TWO ", "x", "", None, " \n ", text(5)]
    rows = [(i * 3 % 97 + 100 * (i // 97), t, "clash", 0) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[1], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_documents()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def brute_classes(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
        sets[doc_id, text] = grams
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for x, a in sets.items():
            for y, b in sets.items():
                if a and b and label[x] != label[y] and 100 * len(a & b) >= 80 * len(a | b):
                    old, new = label[x], label[y]
                    label = {k: new if v == old else v for k, v in label.items()}
                    changed = True
    smallest = {}
    for (doc_id, _), v in label.items():
        if doc_id is not None:
            smallest[v] = min(doc_id, smallest.get(v, doc_id))
    return {(k[0], len(sets[k]), smallest.get(v)) for k, v in label.items()}


@pytest.mark.parametrize("tile", [2_000, 3])
def test_classes_equal_brute_force(corpus, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rows, documents = corpus
    got = near_duplicates.near_duplicate_classes(documents).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_classes(rows)


def test_one_document_of_each_class_stays(corpus):
    rows, documents = corpus
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    classes = {c for _, n, c in brute_classes(rows) if n}
    assert sorted(r.doc_id for r in left.collect() if (r.text or "").strip()) == sorted(classes)


def brute_repeats(rows: list[tuple]) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            window = raw[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out.setdefault(doc_id, set()).add((len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("block", [20_000, 4])
def test_repeated_bytes_equal_brute_force(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(repeated_text, "BLOCK", block)
    rows, documents = corpus
    want, got = brute_repeats(rows), repeated_text.remove_repeated(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) in want[r.doc_id]
    assert any(r.n_removed for r in got)


def test_no_block_gathers_a_passage_of_many_texts(spark, monkeypatch):
    random.seed(12)
    text = lambda n: "".join(random.choices("abcdefgh ", k=n))
    passage = text(200)
    rows = [(i or None, text(150) + passage + text(150)) for i in range(60)]
    monkeypatch.setattr(repeated_text, "BLOCK", 20)
    compare, largest = repeated_text._compare, []

    def watched(dealt):
        largest.extend(r["count"] for r in dealt.groupBy("anchor").count().collect())
        return compare(dealt)

    monkeypatch.setattr(repeated_text, "_compare", watched)
    want = brute_repeats(rows)
    for r in repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) in want[r.doc_id]
    assert max(largest, default=0) <= 20


def test_cut_texts_keep_their_columns(corpus):
    rows, documents = corpus
    cut = repeated_text.drop_repeated_text(documents)
    assert cut.schema == documents.schema and cut.count() == len(rows)


def test_empty_tables(corpus):
    none = corpus[1].limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_text.remove_repeated(none).count() == 0
