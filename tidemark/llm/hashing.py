"""Hashes of all words of a text at once."""

from __future__ import annotations

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal bytes have equal hashes wherever they lie."""
    if len(data) >= len(_powers[0]):
        n = 2 * len(data) + 1024
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers[0][:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; words lie between ASCII white space."""
    data = text.encode("utf-8", "replace").translate(LOWER)
    word = np.concatenate([[False], ~_SPACE[np.frombuffer(data, np.uint8)], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return range_hashes(data, edges[::2], edges[1::2])


def shingles(text: str, width: int) -> np.ndarray:
    """The distinct hashed shingles in ascending order; a text with fewer words has one of them all."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _BASE + words[i:len(words) - width + 1 + i])
    return np.unique(total)
