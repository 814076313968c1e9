"""Hashed words and word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(data: np.ndarray, word_byte: np.ndarray = _WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the line number of each word, in order. ``word_byte`` says which bytes belong to words.

    A word's hash is a polynomial in its bytes, taken from running sums over the whole text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_byte[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    powers = np.cumprod(np.full(len(data), _STEP))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
    shift = np.cumprod(np.full(len(data), _BACK))[starts]
    return mix((sums[ends] - sums[starts]) * shift), np.searchsorted(np.flatnonzero(data == 10), starts)


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word. Words are lower-cased runs of letters, digits and non-ASCII signs."""
    return _words(text)[0]


def joined(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words."""
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = mix(runs * _STEP + words[k:len(words) - width + 1 + k])
    return runs


def shingles(text: str, width: int = 5) -> np.ndarray:
    """Distinct hashes of ``width`` consecutive words, sorted; of all words if there are fewer, empty if none."""
    words = word_hashes(text)
    width = min(width, len(words))
    return np.unique(joined(words, width)) if width else words


def paragraph_shingles(text: str, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive words of one line, repeated ones too."""
    words, lines = _words(text)
    if len(words) < width:
        return words[:0]
    return joined(words, width)[lines[width - 1:] == lines[:len(lines) - width + 1]]
