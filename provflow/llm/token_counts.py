"""How many tokens each section of a document costs.

A document is encoded once, as a whole, because tokens depend on what stands
around them.  The character span of every token is then matched with the
spans of the sections, and a token that crosses a border is given to one
section by a stated rule, so the counts always add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from provflow.llm.arrow import id_and_text, map_batches, slices
from provflow.llm.byte_bpe import SPLIT_PATTERN, read_ranks

Rule = Literal["start", "most"]


def allocate(token_ends: np.ndarray, section_starts: np.ndarray, rule: Rule = "most") -> np.ndarray:
    """The section of each token.

    Tokens and sections both cover the text from 0 without gaps; sections may
    be empty.  ``start``: the section that holds the token's first character.
    ``most``: the one that holds most of its characters, the earlier of equals.
    A token without a character of its own (the inner bytes of one character)
    goes where the next character belongs.
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_starts, starts, "right") - 1
    if rule == "start":
        return first
    last = np.searchsorted(section_starts, np.maximum(token_ends - 1, starts), "right") - 1
    for i in np.flatnonzero(last > first):  # few tokens cross a border
        borders = np.r_[starts[i], section_starts[first[i] + 1 : last[i] + 1], token_ends[i]]
        first[i] += int(np.argmax(np.diff(borders)))
    return first


def section_token_counts(documents: DataFrame, ranks_file: str, rule: Rule = "most") -> DataFrame:
    """``doc_id, section, start, end, n_tokens``: token cost of every line of every text.

    A section is a line with its line end; ``start`` and ``end`` are character
    positions.  An empty or null text is one empty section without tokens.
    Repeated rows are counted each on their own.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        width = np.zeros(max(ranks.value.values()) + 1, np.int64)
        width[list(ranks.value.values())] = [len(token) for token in ranks.value]
        for batch in slices(batches):
            doc, section, start, end, count = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                ends = np.cumsum(width[coder.encode_to_numpy(text, disallowed_special=())]) if text else np.zeros(0, np.int64)
                chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters begun before each byte
                borders = np.flatnonzero(raw == 10) + 1
                starts = chars[np.concatenate([[0], borders[borders < len(raw)]])]
                of = allocate(chars[ends], starts, rule)
                doc += [doc_id] * len(starts)
                section.append(np.arange(len(starts)))
                start.append(starts)
                end.append(np.append(starts[1:], chars[-1]))
                count.append(np.bincount(of, minlength=len(starts)))
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (section, start, end, count))], names=["doc_id", "section", "start", "end", "n_tokens"])

    return map_batches(id_and_text(documents), step, "doc_id long, section long, start long, end long, n_tokens long")
