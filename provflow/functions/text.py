"""Tokenizer expressions.  All of them are built-in Spark expressions, so they
run inside whole-stage code generation and never leave the JVM.

Three tokenizers exist, each with the exact rules of the jobs that use it:

* whitespace tokens: maximal runs of characters other than space, tab, LF,
  CR and form feed (vertical tab and Unicode spaces are token characters);
* normalized words: the line lowercased with the full Unicode mapping, split
  at every run of characters outside ASCII ``[a-z0-9_]``, empty pieces dropped;
* hashtags: whitespace tokens whose first character is ``#``, optionally with
  every double quote and backslash deleted, then lowercased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Runs of characters that are not ASCII word characters.
NON_WORD = r"[^a-z0-9_]+"
# Characters that sanitizing deletes from a token: double quote and backslash.
SANITIZE_FROM = '"\\'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(token: Column) -> Column:
    """Delete every double quote and backslash."""
    return F.translate(token, SANITIZE_FROM, "")


def whitespace_tokens(line: str | Column, sanitized: bool = False) -> Column:
    """Array of the line's whitespace tokens, in order.

    Sanitizing deletes quotes and backslashes inside each token and keeps a
    token that becomes empty as the empty string.
    """
    tokens = F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN), 0)
    if sanitized:
        tokens = F.transform(tokens, sanitize)
    return tokens


def normalized_words(line: str | Column) -> Column:
    """Array of the lowercased line's ASCII word pieces, empties dropped."""
    pieces = F.split(F.lower(_col(line)), NON_WORD)
    return F.filter(pieces, lambda w: w != F.lit(""))


def hashtags(line: str | Column, sanitized: bool = True) -> Column:
    """Array of the line's hashtags, in order.

    The ``#`` test runs on the raw token, before any deletion, so ``"#b`` is
    not a tag.  A lone ``#`` and trailing punctuation stay.
    """
    tags = F.filter(whitespace_tokens(line), lambda t: t.startswith("#"))
    if sanitized:
        return F.transform(tags, lambda t: F.lower(sanitize(t)))
    return F.transform(tags, F.lower)
