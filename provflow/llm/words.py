"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from provflow.llm.arrow import text_bytes

_WHITE = np.zeros(256, bool)
_WHITE[list(b" \t\n\x0b\f\r")] = True
#: Bytes that end a word when only letters, digits and non-ASCII characters count.
_SIGNS = np.ones(256, bool)
_SIGNS[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = False
_SIGNS[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    hashes: np.ndarray  # one for each word
    starts: np.ndarray  # byte position of each word in raw
    ends: np.ndarray  # word boundaries of the texts: text i has words ends[i] to ends[i + 1]
    raw: np.ndarray  # bytes of all texts, A-Z lower-cased, separators 0


def hashed_words(texts: pa.Array, only_letters: bool = False) -> Words:
    """Lower-case A-Z and hash the words between white space, or between all signs."""
    raw, bounds = text_bytes(texts)
    raw = _LOWER[raw]
    inside = ~(_SIGNS if only_letters else _WHITE)[raw]
    raw = raw * inside
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < len(raw)]
    begins[opens] = inside[opens]
    starts = np.flatnonzero(begins)
    ends = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, raw)
    first = starts[0]
    size = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw) - first) - np.repeat(starts - first, size)
    powers = np.full(int(size.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    # Separators are 0 and add nothing; word bytes are 1 or more.
    return Words(mix(np.add.reduceat(raw[first:] * powers[place], starts - first)), starts, ends, raw)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; runs across texts are for the caller to drop."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + hashes[i : len(hashes) - n + 1 + i])
    return out
