"""Hashes of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64
# Odd multipliers for the places of bytes in a word and of words in a sequence.
_PLACES = (np.random.default_rng(11).integers(1, 2**63, 1024, dtype="u8") << _U(1)) | _U(1)

# What a byte stands for inside a word; 0 separates words.
BETWEEN_SPACES = np.array([0 if b in b" \t\n\r\x0b\x0c" else b + 1 for b in range(256)], "u8")
LETTERS_AND_DIGITS = np.array([b + 1 if b > 127 or chr(b).isalnum() else 0 for b in range(256)], "u8")


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the finalizer of a common random generator)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(text: str, symbols: np.ndarray = BETWEEN_SPACES) -> np.ndarray:
    """One 64-bit hash for each word."""
    values = symbols[np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1")]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, "u8")
    values, starts = values[starts[0]:], starts - starts[0]
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return scrambled(np.add.reduceat(values * _PLACES[place & 1023], starts))


def word_sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every `n` words in a row; fewer than `n` words count as one sequence."""
    if not len(words):
        return words
    n = min(n, len(words))
    length = len(words) - n + 1
    total = np.zeros(length, "u8")
    for i in range(n):
        total += words[i:i + length] * _PLACES[i]
    return scrambled(total)
