"""Word shingles of a text as hashes, computed on whole arrays of bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Words of a shingle.
WORDS = 5

U = np.uint64
BASE = 0x100000001B3
#: Whether a byte belongs to a word: ASCII letters and digits, and all of a longer character.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.full(size, b, U)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word, regardless of case and of what stands between words."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = WORD_BYTES[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    power, inverse = powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(data * power[: len(data)], out=sums[1:])
    # A word's part of the polynomial, shifted back to the origin.
    return mix((sums[end] - sums[start]) * inverse[start])


def shingle_hashes(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = np.full(count, size, U)
    for k in range(size):
        hashes = hashes * U(BASE) + words[k : k + count]
        hashes ^= hashes >> U(32)
    return mix(hashes)
