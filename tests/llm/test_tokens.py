"""Token files, byte-level BPE and section counts against the plain libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from provflow.llm import byte_bpe, token_counts, token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made up for the tests: odd spacing, control strings, joined signs, long runs.
TEXTS = [
    None, "", " ", "\n\n", "Plain words, and more words.", "Ünḯcode      x\x1cy İΣΣ ς", "<|endoftext|> don't <|startoftext|>'s", "日本語テキスト 🙂🙂\r\n\tend ",
    "a" * 30_000 + " " * 3_000 + "!?" * 500, "one\n\ntwo  \n three\n", "Plain words, and more words.",
]  # a repeated text last


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(3, "same id again", 7, "x"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, tokens string").repartition(3)


def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(RANKS, "rb"))}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, WORDS, end_id=2)
    rows = sorted(token_files.checksums(token_files.read_token_files(spark, path)).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(WORDS)
    want, at = [], 0
    for doc_id, text in sorted([(-1, "no id"), (3, "same id again"), *((i, t or "") for i, t in enumerate(TEXTS))]):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        want.append((None if doc_id < 0 else doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert [tuple(r) for r in rows] == want


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    token_files.write_token_files(documents.limit(0), str(tmp_path / "none"), WORDS, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_counts_are_read_without_tokens(spark, documents, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "t"), WORDS, end_id=2)
    plan = token_files.read_token_files(spark, str(tmp_path / "t")).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan


def test_byte_bpe_equals_plain_merging(documents):
    coder, seen = reference(), defaultdict(list)
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(documents, RANKS), RANKS).collect():
        seen[r.doc_id].append((r.n_tokens, r.ids_sha256, bytes(r.decoded), r.decoded_sha256))
    for i, text in enumerate(TEXTS):
        ids, raw = coder.encode_ordinary(text or ""), (text or "").encode()
        assert (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), raw, hashlib.sha256(raw).hexdigest()) in seen[i]
    assert len(seen[3]) == 2 and len(seen[None]) == 1


def test_section_counts_add_up(documents):
    coder, total, sections = reference(), defaultdict(int), defaultdict(list)
    for r in token_counts.section_token_counts(documents.filter("doc_id != 3"), RANKS).orderBy("doc_id", "section").collect():
        total[r.doc_id] += r.n_tokens
        sections[r.doc_id].append((r.start, r.end))
    for i, text in enumerate(TEXTS):
        if i != 3:
            assert total[i] == len(coder.encode_ordinary(text or ""))
            assert "".join((text or "")[a:b] for a, b in sections[i]) == (text or "")
            assert len(sections[i]) == max(1, len((text or "").splitlines()) if " " not in (text or "") and "\x1c" not in (text or "") else 1)


def test_border_tokens_follow_the_rule():
    ends, sections = np.array([3, 8, 9]), np.array([0, 4, 4, 7])
    assert token_counts.allocate(ends, sections, "start").tolist() == [0, 0, 3]
    assert token_counts.allocate(ends, sections, "most").tolist() == [0, 2, 3]
    assert token_counts.allocate(np.array([2]), np.array([0, 1]), "most").tolist() == [0]
