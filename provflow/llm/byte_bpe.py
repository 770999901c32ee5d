"""Byte-level BPE encoding and decoding in time linear in the text.

The merges of BPE have one outcome, and a token sequence is that outcome
exactly when every two neighbours, encoded on their own, stay these two
tokens.  So a piece of text is covered from the left with the longest tokens
that fit, stepping back to shorter ones where two neighbours would not stay
apart.  An Aho-Corasick automaton over the vocabulary, with bytes written as
Latin-1 characters, finds all candidate tokens in one pass, and the verdict on
each pair of neighbours is remembered.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from provflow.llm.arrow import id_and_text, int_lists, list_values, map_batches, slices

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a worker remembers of pieces and of neighbours.  When full, neighbours are
#: forgotten, and pieces once they have not been met for as many new ones.
REMEMBERED = 150_000


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of the file at ``path``."""
    return parse_ranks(Path(path).read_bytes())


class ByteBpe:
    """Encoder and decoder for one rank table, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Plain BPE: merge the neighbours of lowest rank until none can merge."""
        rank, never = self.ranks.get, len(self.ranks) * 2
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what BPE makes of their bytes."""
        if (known := self.pairs.get((left, right))) is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            a, b = self.token[left], self.token[right]
            known = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return known

    def next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``; -1 for a single byte."""
        if (found := self.shorter.get(token)) is None:
            text = self.token[token]
            found = self.shorter[token] = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest = [-1] * len(piece)
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = rank  # ends only grow, so the last is the longest
        out: list[int] = []
        dead = bytearray(len(piece) + 1)  # places from which the rest can't be covered
        at, token, pairs, tokens = 0, longest[0], self.pairs, self.token
        while True:
            while token >= 0:
                end = at + len(tokens[token])
                if not dead[end]:
                    if not out:
                        break
                    apart = pairs.get((out[-1], token))
                    if self.stay_apart(out[-1], token) if apart is None else apart:
                        break
                token = self.next_shorter(token)
            if token >= 0:
                out.append(token)
                at = end
                if at == len(piece):
                    return out
                token = longest[at]
            else:
                dead[at] = 1
                token = out.pop()
                at -= len(self.token[token])
                token = self.next_shorter(token)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        known, rows = self.pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.older_pieces.get(piece) or array("i", self.encode_piece(piece.encode())).tobytes()
                if len(piece) < 64:
                    if len(known) > REMEMBERED:
                        self.older_pieces, self.pieces = known, {}
                        known = self.pieces
                    known[piece] = ids
            rows.append(ids)
        return b"".join(rows)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def coder_of(rank_file: bytes) -> ByteBpe:
    """One encoder for all tasks of a worker, so that each finds what earlier ones remember."""
    return ByteBpe(parse_ranks(rank_file))


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, tokens``: every whole text as token ids; a null text has none.

    One row for each input row, repeated ids included.
    """
    rank_file = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(rank_file.value)
        for batch in slices(batches, max_bytes=2 << 20):
            tokens = int_lists([coder.encode(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], names=["doc_id", "tokens"])

    return map_batches(id_and_text(documents), step, "doc_id long, tokens array<int>")


def decode_documents(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded, decoded_sha256`` from stored ids.

    ``decoded`` are the bytes that the ids stand for.  ``ids_sha256`` is the
    digest of the decimal ids joined by one space.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(ranks.value.values()) + 1
        token, number = [b""] * size, [str(i).encode() for i in range(size)]
        for text, rank in ranks.value.items():
            token[rank] = text
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                values, ends = list_values(some.column("tokens"))
                rows = [values[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                texts = [b"".join(map(token.__getitem__, row)) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array([len(row) for row in rows], pa.int64()),
                        pa.array([hashlib.sha256(b" ".join(map(number.__getitem__, row))).hexdigest() for row in rows], pa.string()),
                        pa.array(texts, pa.binary()),
                        pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded", "decoded_sha256"],
                )

    return map_batches(tokens, step, "doc_id long, n_tokens long, ids_sha256 string, decoded binary, decoded_sha256 string")
