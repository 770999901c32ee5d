"""Tokenizers and the text-file reader, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from provflow.functions import text as tx


def tokens(spark, line, expr):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(expr(F.col("line")).alias("t")).first()["t"]


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    assert tokens(spark, 'Go go, "go"', tx.whitespace_tokens) == ["Go", "go,", '"go"']


def test_whitespace_split_chars(spark):
    # Space, tab, LF, CR and form feed split; vertical tab and a no-break space do not.
    line = "a\tb\nc\rd\fe\u000bf g  h"
    assert tokens(spark, line, tx.whitespace_tokens) == ["a", "b", "c", "d", "e\u000bf g", "h"]


def test_sanitized_tokens_keep_empty_string(spark):
    got = tokens(spark, '"go" ""', lambda c: tx.whitespace_tokens(c, sanitized=True))
    assert got == ["go", ""]
    assert tokens(spark, r"a\b", lambda c: tx.whitespace_tokens(c, sanitized=True)) == ["ab"]


def test_normalized_words(spark):
    assert tokens(spark, "It's a_b--Café", tx.normalized_words) == ["it", "s", "a_b", "caf"]
    assert tokens(spark, "  ", tx.normalized_words) == []


def test_hashtags_sanitized(spark):
    got = tokens(spark, 'x #A "#b #c" # #d,', tx.hashtags)
    assert got == ["#a", "#c", "#", "#d,"]


def test_hashtags_unsanitized_and_unicode_lowercase(spark):
    got = tokens(spark, '#ÉTÉ #Σ #"q" x#y', lambda c: tx.hashtags(c, sanitized=False))
    assert got == ["#été", "#σ", '#"q"']
