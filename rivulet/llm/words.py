"""Word hashing on Arrow string columns, vectorised over the raw UTF-8 bytes.

Words are runs of bytes other than space and the controls tab to carriage return, or runs of letters.  Every byte of a
multi-byte character is above 127, so cutting bytes gives the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text hashed at once; a longer text makes a chunk of its own

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER = np.arange(256) < 128
_NO_LETTER[65:91] = _NO_LETTER[97:123] = False
_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept and grown as needed."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by differences of one running sum."""
    n = len(values)
    if n < size:
        return np.empty(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(_INVERSE, n - size + 1))


class Words(NamedTuple):
    """Words of some consecutive rows: ``first[i]:first[i + 1]`` are those of row ``row + i``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, letters: bool = False) -> Iterator[Words]:
    """Yield the hashed words of all rows, a chunk of rows at a time.  A null text has no words.

    ``fold_case`` treats A-Z as a-z; ``letters`` also cuts at ASCII digits, marks and controls.  ``begin`` and ``end`` are byte positions in ``data``.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    table = _FOLDED if fold_case else _VALUES
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        data = everything[offsets[row]:offsets[last]]
        edges = offsets[row:last + 1] - offsets[row]
        solid = np.zeros(len(data) + 1, bool)
        solid[:-1] = ~(_NO_LETTER if letters else _SPACE)[data]
        opens, closes = solid.copy(), np.zeros(len(data) + 1, bool)
        opens[1:] &= ~solid[:-1]
        closes[1:] = solid[:-1] & ~solid[1:]
        inner = edges[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        touching = inner[solid[inner] & solid[inner - 1]]  # a word that ends a row right before another row's word
        opens[touching] = closes[touching] = True
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(_BASE, len(data)), out=total[1:])
        hashes = mix((total[end] - total[begin]) * powers(_INVERSE, len(data) + 1)[begin]
                     + (end - begin).astype(np.uint64))
        yield Words(row, np.searchsorted(begin, edges), hashes, begin, end, data)
        row = last
