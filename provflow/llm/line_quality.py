"""Quality rules on words and lines, and removal of lines that whole sites repeat.

Menus, notices and licence lines stand in many documents of one host.  Lines are
normalised and hashed, the distinct documents of each host that hold a line are
counted, and lines above a limit are removed.  A document that loses most of
its text this way is rejected.

Copies of one document do not make its lines common: documents with the same
text count as one.  Edited copies do, and would all be rejected.  So a common
line stays in the first document of its host that would be rejected for the loss
of such lines alone; one member of a group of edited copies is left whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: So many document keys are sent to all tasks at most.
FEW_KEYS = 100_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(documents: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of every whole text (null: empty).

    ``n_repeat_words`` counts the words that lie in a three-word window found
    twice or more in the same text.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.drop(*COUNTS).withColumns(
        {
            "words": F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""),
            "n_symbols": (F.size(F.split(text, SYMBOL)) - 1).cast("long"),
            "full_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = split.withColumns({"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"), "n_dup_lines": (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"), "windows": windows}).drop("words", "full_lines")
    # Most texts repeat no window; only the others are sorted by window.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn("windows", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("windows", lambda w, k: F.coalesce(F.get("windows", k + 1)["h"] == w.h, F.lit(False)) | ((k > 0) & F.coalesce(F.get("windows", F.greatest(k - 1, F.lit(0)))["h"] == w.h, F.lit(False))))
    found = placed.withColumn("windows", F.sort_array(F.transform(twice, lambda w: w.i)))
    covered = F.transform("windows", lambda at, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), at - F.get("windows", F.greatest(k - 1, F.lit(0))))))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))
    counts = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"))
    # As the output of a generator the counts are computed once, also under a filter on them.
    return found.select(*(c for c in documents.columns if c not in COUNTS), F.inline(F.array(counts)))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _line_hashes(text: Column) -> Column:
    """Hash of each line without case, digits, outer and repeated white space; null if nothing is left."""

    def one(line: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(line), r"[\s0-9]+", " "))
        return F.when(plain != "", F.xxhash64(plain))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), one)


def _host() -> Column:
    """The site of a document; a null source is a host of its own."""
    return F.coalesce("source", F.lit(""))


def _lost(removed: Column) -> Column:
    return F.aggregate(removed, F.lit(0).cast("long"), lambda a, x: a + x.chars)


def _enough_left(whole: Column, lost: Column, min_share: float) -> Column:
    return whole - lost >= min_share * whole


def _same_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join documents with ``line_host, line_id, line_hash`` of others; these names are dropped."""
    same = (_host() == F.col("line_host")) & F.col("doc_id").eqNullSafe(F.col("line_id")) & (F.xxhash64("text") == F.col("line_hash"))
    return left.join(right, same, how).drop("line_host", "line_id", "line_hash")


def common_lines(documents: DataFrame, max_documents: int = 100, min_share: float = 0.4) -> DataFrame:
    """``line_host, line_id, line_hash, removed``: per document the (line, place, characters) that its host repeats too often.

    The first three are its host, ``doc_id`` and text hash.  Documents without
    such lines have no row.  Repeated rows of a document share one result row.
    """
    key = ["line_host", "line_id", "line_hash"]
    hashes = documents.select(_host().alias("line_host"), F.col("doc_id").alias("line_id"), F.xxhash64("text").alias("line_hash"), F.length("text").cast("long").alias("whole"), "text", _line_hashes(F.col("text")).alias("hashes"))
    lines = hashes.select(
        *key, "whole",
        F.explode(F.arrays_zip(F.col("hashes").alias("line"), F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.cast("long").alias("place"), F.length(line).cast("long").alias("chars"))).alias("at"))).alias("l"),
    ).select(*key, "whole", "l.line", "l.at").filter("line is not null")
    counts = lines.select("line_host", "line", "line_hash").distinct().groupBy("line_host", "line").count().filter(F.col("count") > max_documents)
    common = lines.join(counts, ["line_host", "line"]).groupBy(*key).agg(F.first("whole").alias("whole"), F.collect_set(F.struct("line", "at.place", "at.chars")).alias("removed")).checkpoint()

    depleted = common.filter(~_enough_left(F.col("whole"), _lost(F.col("removed")), min_share))
    keys = depleted.select(*key)
    # With few of them, their texts are picked out without a shuffle of all texts.
    texts = _same_document(documents.select("source", "doc_id", "text"), F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, "left_semi")
    sound = text_counts(texts).filter(~base_failed()).select(_host().alias("h"), F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"))
    same = (F.col("line_host") == F.col("h")) & F.col("line_id").eqNullSafe(F.col("d")) & (F.col("line_hash") == F.col("t"))
    held = depleted.join(sound, same, "left_semi").select("line_host", F.struct("line_id", "line_hash").alias("document"), F.explode("removed.line").alias("line"))
    first = held.groupBy("line_host", "line").agg(F.min("document").alias("document"))
    stays = first.groupBy("line_host", "document").agg(F.collect_set("line").alias("stays")).select(F.col("line_host").alias("h"), F.col("document.line_id").alias("d"), F.col("document.line_hash").alias("t"), "stays")
    removed = F.when(F.col("stays").isNull(), F.col("removed")).otherwise(F.filter("removed", lambda x: ~F.array_contains("stays", x.line)))
    return common.join(stays, same, "left").select(*key, removed.alias("removed"))


def judge_documents(documents: DataFrame, max_documents: int = 100, min_share: float = 0.4) -> DataFrame:
    """Every row of ``documents`` with its counts, ``base_failed``, ``kept`` and ``clean_text``.

    ``clean_text`` is the text without common lines.  ``kept`` is false if the
    base rules fail or less than ``min_share`` of the characters are left.
    Columns of ``documents`` that clash with the added names are replaced.
    """
    joined = _same_document(text_counts(documents.drop("removed")), common_lines(documents, max_documents, min_share), "left")
    lost = _lost(F.coalesce("removed", F.array().cast("array<struct<line:long,place:long,chars:long>>")))
    whole = F.length(F.coalesce("text", F.lit(""))).cast("long")
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed.place", i.cast("long"))), "\n")
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & _enough_left(whole, lost, min_share))
        .withColumn("clean_text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(clean))
        .drop("removed")
    )


def quality_report(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document, without its text."""
    return judge_documents(documents.select("doc_id", "source", "text")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
