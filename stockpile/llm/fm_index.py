"""A compressed full-text index over integer symbols, searched for many patterns at once.

The Burrows-Wheeler transform of the text is held in a wavelet tree of bit
vectors; a backward step narrows the range of suffixes that start with a
pattern by one more symbol to its left. All steps are numpy operations over
whole arrays of patterns.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with a running count per word of 64, so ones before a position take two lookups."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        self.ones = int(self._before[-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self._before[word] + np.bitwise_count(self._words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FmIndex:
    """Index of ``text`` (symbols from 0), exact for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = _suffix_order(text, depth)
        transform = text[self.order - 1]
        self._levels = max(1, int(text.max()).bit_length())
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self._levels))])
        self._bits, self._zeros = [], []
        for level in reversed(range(self._levels)):  # the most significant bit splits first
            bit = (transform >> level) & 1
            self._bits.append(BitVector(bit))
            self._zeros.append(len(text) - self._bits[-1].ones)
            transform = np.concatenate([transform[bit == 0], transform[bit == 1]])

    def _occurrences(self, symbols: np.ndarray, at: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow each symbol down the tree from the positions ``base`` and ``at``."""
        for i, (bits, zeros) in enumerate(zip(self._bits, self._zeros)):
            one = ((symbols >> (self._levels - 1 - i)) & 1).astype(bool)
            ones_at, ones_base = bits.rank(at), bits.rank(base)
            at = np.where(one, zeros + ones_at, at - ones_at)
            base = np.where(one, zeros + ones_base, base - ones_base)
        return at, base

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the range of ``order`` whose suffixes start with it."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.order), np.int64)
        origin = np.zeros(len(patterns), np.int64)
        for symbols in patterns.T[::-1]:
            down_low, start = self._occurrences(symbols, low, origin)
            down_high, _ = self._occurrences(symbols, high, origin)
            low, high = self._starts[symbols] + down_low - start, self._starts[symbols] + down_high - start
        return low, high


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes (of the text read as a ring) sorted by at least their first ``depth`` symbols, by doubling."""
    rank, known = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (rank.max() + 1) + np.roll(rank, -known)
        order = np.argsort(key, kind="stable")
        known *= 2
        if known >= depth:
            return order
        new = np.empty(len(text), np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        rank = new
