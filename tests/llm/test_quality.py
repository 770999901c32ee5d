"""Text rules against plain Python, common lines on made-up sites, held-out accuracy of the quality model."""

from __future__ import annotations

import random
import re
from collections import Counter

from provflow.llm import line_quality, quality_model


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    random.seed(3)
    texts = ["".join(random.choices(["a", "b ", "c\n", " ", "\t", "é#", "\x0b", "|\r", " ", "\x85"], k=random.randint(0, 300))) for _ in range(150)]
    texts += [None, "", "a a a a", "a b c a b c", "x " * 3000, "\n\n"]
    rows = [(i, t, "s", 5, "clash") for i, t in enumerate(texts)]
    got = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, windows string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id] or ""), texts[r.doc_id]


def test_lines_that_a_host_repeats_are_removed(spark):
    random.seed(4)
    body = lambda n: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))
    menu = "Home  About 12 Contact " + "menu words here " * 3
    rows = [(i, f"{body(80)}\n{menu.replace('12', str(i))}", "site") for i in range(30)]
    rows += [(100 + i, f"{body(20)}\n" + "\n".join([menu] * 9), "site") for i in range(3)]  # hardly anything else
    rows += [(200, f"{body(80)}\n{menu}", "other"), (201, f"{body(80)}\n{menu}", None)]
    copied = "\n".join(body(30) for _ in range(4))
    rows += [(300 + i, copied, "site") for i in range(40)] + [(None, copied, "site")]
    got = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20).collect()}
    assert all(got[i].kept and got[i].clean_text == rows[i][1].split("\n")[0] for i in range(30))
    assert not any(got[100 + i].kept for i in range(3))
    assert got[200].clean_text == rows[33][1] and got[201].kept
    assert all(got[300 + i].kept and got[300 + i].clean_text == copied for i in range(40))  # copies are one document
    assert got[None].kept


def test_pages_that_are_mostly_menu_count_each(spark):
    menu = "\n".join(f"{a}{b} entry {b}{a} of {a}{a}{b}" for a in "abcdef" for b in "vwxyz")
    pages = [(i, f"{menu}\nown" + "".join("abcdefghij"[int(d)] for d in str(i)), "site") for i in range(300)]
    judged = line_quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert judged.filter("not base_failed").count() == 300 and judged.filter("kept").count() <= 1


def test_one_of_many_edited_copies_stays_whole(spark):
    random.seed(6)
    line = lambda: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(12))
    text, rows = [line() for _ in range(8)], []
    for i in range(500):
        copy = list(text)
        copy[i % 8] = line()
        rows.append((i, "\n".join(copy), "site"))
    quotes = "\n".join([*text, *(line() for _ in range(20))])  # long enough to be kept without the common lines
    failing = "\n".join(text * 2)  # rejected for its repetitions
    rows += [(-1, quotes, "site"), (-2, failing, "site"), (-2, failing, "site")]
    judged = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id: r.clean_text for r in judged if r.kept} == {0: rows[0][1], -1: "\n".join(quotes.split("\n")[8:])}


def test_quality_model_on_held_out_rows(spark, data_root):
    documents, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality_model.score_quality(documents, labels)
    assert scored.count() == documents.count() and scored.filter("score is null or isnan(score)").count() == 0
    rows = scored.join(labels, "doc_id").filter("held_out").collect()
    poor, clean = [r.predicted for r in rows if r.quality == 0], [r.predicted for r in rows if r.quality == 1]
    assert sum(clean) / len(clean) > 0.97 and 1 - sum(poor) / len(poor) > 0.9


def test_statistics_of_odd_texts(spark):
    documents = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (2, "", 1.0), (None, "x" * 100_000, 1.0)], "doc_id long, text string, length double")
    rows = quality_model.document_statistics(documents).collect()
    assert len(rows) == 4 and all(abs(v) < 100 for r in rows for v in r[1:])
    assert quality_model.document_statistics(documents.limit(0)).count() == 0
