"""Word hashes of whole texts as NumPy arrays.

Words are runs of letters and digits in lower case; every other ASCII
character separates them. A word is hashed as a polynomial in its bytes, which
prefix sums give for all words of a text at once.
"""

from __future__ import annotations

import functools

import numpy as np

# Bytes hashed at a time, which bounds the arrays of a very long text. A single
# word longer than this counts as several words.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LETTERS = np.zeros(256, dtype=np.uint64)
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _LETTERS[_c] = _c
_LETTERS[128:] = np.arange(128, 256)


@functools.cache
def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE_BYTES + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slices(data: bytes) -> list[bytes]:
    out, at = [], 0
    while len(data) - at > SLICE_BYTES:
        between = np.flatnonzero(_LETTERS[np.frombuffer(data, np.uint8, SLICE_BYTES - 1, at + 1)] == 0)
        cut = at + 1 + int(between[-1]) if len(between) else at + SLICE_BYTES
        out.append(data[at:cut])
        at = cut
    return [*out, data[at:]]


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of text in order; none for a null or empty text."""
    parts = []
    for piece in _slices((text or "").lower().encode("utf-8", "replace")):
        chars = _LETTERS[np.frombuffer(piece, dtype=np.uint8)]
        inside = np.zeros(len(chars) + 2, dtype=bool)
        inside[1:-1] = chars != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum(chars * _powers(_BASE)[: len(chars)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        parts.append(mix((sums[ends] - sums[starts]) * _powers(_INVERSE)[starts]))
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of size successive words; fewer words make one shingle."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return mix(total)
