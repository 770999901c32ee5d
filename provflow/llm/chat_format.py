"""Conversations as training text, cut into windows that fit a token budget.

Each turn is written as ``<|im_start|>role\\n text <|im_end|>\\n`` (without the
spaces).  Control strings inside roles and texts are escaped, so what a user
typed can't open or close a turn, and reading gives back the exact input.

A conversation longer than the budget becomes several windows.  Running sums of
the turns' tokens decide where one ends, always between turns.  Later windows
repeat the system turn and the last few turns for context.  Only the assistant
texts that a window shows for the first time are training targets, so each is
learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Turns of one conversation that are summed together before the running sum over all.
TURNS_PER_BLOCK = 64


def escape(text: Column) -> Column:
    """Write the escape sign, control openers and line ends as two plain characters each."""
    out = F.replace(text, F.lit("\\"), F.lit("\\s"))
    return F.replace(out, F.lit("<|"), F.lit("\\c"))


def unescape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\c"), F.lit("<|"))
    out = F.replace(out, F.lit("\\n"), F.lit("\n"))
    return F.replace(out, F.lit("\\s"), F.lit("\\"))


def estimated_tokens(text: Column) -> Column:
    """Words, numbers and signs of a text, and four for the marks of its turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]")).cast("long") + 4


def _placed(turns: DataFrame, tokens: Column | None) -> DataFrame:
    """Add each turn's place in its conversation and the tokens before it.

    Sums are taken in blocks of turns first, so that a very long conversation
    is not sorted by one task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), *([] if tokens is None else [tokens.cast("long").alias("tokens")]))
    if tokens is None:
        rows = rows.withColumn("tokens", estimated_tokens(F.col("text")))
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(2**60))))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("tokens"))
    blocks = blocks.select(
        F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before")
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"place": F.count("*").over(inside), "before": F.coalesce(F.sum("tokens").over(inside), F.lit(0))})
    joined = rows.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    return joined.select("conv_id", "role", "text", "tokens", (F.col("turns_before") + F.col("place")).alias("place"), (F.col("tokens_before") + F.col("before")).alias("before"))


def format_conversations(turns: DataFrame, budget: int = 4096, history_turns: int = 2, history_tokens: int = 512, tokens: Column | None = None) -> DataFrame:
    """``conv_id, window, n_repeated, text, targets``: one row for each window.

    ``budget`` bounds the tokens of a window, apart from the system turn; a
    single turn longer than that has a window of its own.  ``history_turns``
    and ``history_tokens`` bound what is repeated.  ``tokens`` may name exact
    token counts; without it they are estimated.  ``targets`` are character
    spans (from 0) of the texts to learn.

    A null role or text is empty, a null ``conv_id`` is a conversation of its
    own, and a null turn comes first.  Turns with equal numbers are all kept,
    ordered by role and text.
    """
    stretch = budget - history_tokens
    placed = _placed(turns, tokens)
    first, last = F.floor(F.col("before") / stretch), F.floor((F.col("before") + F.greatest("tokens", F.lit(1)) - 1) / stretch)
    # A turn across the end of a stretch stands alone, so the others fit.
    placed = placed.withColumn("window", 2 * first + F.when(last > first, 1).otherwise(0))
    opens = placed.groupBy("conv_id", "window").agg(F.min("place").alias("opens"), F.min("before").alias("opens_at")).filter("opens > 0")
    wanted = opens.select(
        F.col("conv_id").alias("c"), F.col("window").alias("w"), "opens", "opens_at",
        F.explode(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), F.sequence(F.greatest(F.col("opens") - history_turns, F.lit(0)), F.col("opens") - 1)))).alias("p"),
    )
    near = (F.col("place") >= F.col("opens") - history_turns) & (F.col("opens_at") - F.col("before") <= history_tokens)
    system = (F.col("place") == 0) & (F.col("role") == "system")
    repeated = placed.join(wanted, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p"))).filter(near | system)
    rows = placed.select("conv_id", "window", "place", "role", "text", F.lit(False).alias("again")).unionByName(
        repeated.select("conv_id", F.col("w").alias("window"), "place", "role", "text", F.lit(True).alias("again"))
    )
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    rows = rows.select("conv_id", "window", "place", "again", (~F.col("again") & (F.col("role") == "assistant")).alias("target"), head.alias("head"), escape(F.col("text")).alias("body"))
    rows = rows.withColumn("size", F.length("head") + F.length("body") + len(END))
    inside = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.length("head"))
    parts = F.sort_array(F.collect_list(F.struct("place", "again", "target", "start", F.length("body").cast("long").alias("length"), F.concat("head", "body", F.lit(END)).alias("part"))))
    return rows.groupBy("conv_id", "window").agg(parts.alias("parts")).select(
        "conv_id", "window",
        F.size(F.filter("parts", lambda p: p.again)).alias("n_repeated"),
        F.array_join(F.transform("parts", lambda p: p.part), "").alias("text"),
        F.transform(F.filter("parts", lambda p: p.target), lambda p: F.struct(p.start.alias("start"), p.length.alias("length"))).alias("targets"),
    )


def read_windows(formatted: DataFrame) -> DataFrame:
    """Read windows back: ``conv_id, window, turns, learned``.

    ``turns`` are the (role, text) pairs that the window shows for the first
    time, ``learned`` the texts under its loss mask.
    """
    parts = F.split("text", r"<\|im_end\|>\n")
    shown = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    def turn(part: Column) -> Column:
        part = F.substring(part, len(START) + 1, 2**31 - 1)
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, F.length(role) + 2, F.lit(2**31 - 1))).alias("text"))

    learned = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), (t.start + 1).cast("int"), t.length.cast("int"))))
    return formatted.select("conv_id", "window", F.length("text").alias("chars"), F.transform(shown, turn).alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and sum up each one.

    ``turns_sha256`` digests role, line end, text, line end of every turn in
    order; ``loss_chars`` and ``loss_sha256`` cover all texts under the loss
    mask; ``formatted_chars`` is the length of all windows together.
    """
    read = read_windows(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    windows = read.select("conv_id", "window", "chars", F.size("turns").alias("n"), told.alias("told"), F.array_join("learned", "").alias("learned"))
    gathered = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list(F.struct("window", "told", "learned"))).alias("w")
    )
    gathered = gathered.select("conv_id", "n_turns", F.array_join("w.told", "").alias("told"), F.array_join("w.learned", "").alias("learned"), "formatted_chars")
    return gathered.select("conv_id", "n_turns", F.sha2("told", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
