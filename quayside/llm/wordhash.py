"""Words of a batch of texts as 64-bit hashes, computed on the Arrow buffers.

A word is a run of bytes other than ASCII white space (space, U+0009 to
U+000D); A-Z count as a-z. No Python object is made per word, and the working
memory depends on the slice size, not on the length of a text (a single word
longer than a slice is hashed alone).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's bounds in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """``hashes``, ``starts`` and ``ends`` (byte positions) of all words; text i has words ``bounds[i]:bounds[i+1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(column: pa.Array) -> Words:
    data, bounds = text_bytes(column)
    n = len(data)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if n else inside
    after = np.concatenate([inside[1:], [False]]) if n else inside
    starts = np.flatnonzero(inside & (~before | cut[:n]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        lengths = ends[at:upto] - starts[at:upto]
        first = np.cumsum(lengths) - lengths
        span = slice(starts[at], ends[upto - 1])
        letters = data[span][inside[span]]
        powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        hashes[at:upto] = np.add.reduceat(_BYTE[letters] * powers[place], first) + lengths.astype(np.uint64)
        at = upto
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))


def shingles_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; fewer words give one run of them all, none give none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + words[i:len(words) - size + 1 + i])
    return out
