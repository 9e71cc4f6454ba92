"""A compressed full-text index over word sequences, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, at: np.ndarray) -> np.ndarray:
        part = self.words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(part)


class WaveletTree:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time.

    The nodes of a level lie side by side: all symbols with a zero bit move before those with a one.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            ones = symbols >> bit & 1 == 1
            self.levels.append((bit, BitRanks(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each ``symbol`` before ``low`` and before ``high``."""
        start = np.zeros_like(low)
        for bit, ranks, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start, low, high = (np.where(one, zeros + r, p - r) for p in (start, low, high) for r in (ranks.ones(p),))
        return low - start, high - start


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` or more symbols that follow them."""
    rank, length = text.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if length >= depth:
            return order
        follows = np.zeros_like(rank)
        follows[:-length] = rank[length:] + 1
        key = rank * (int(follows.max(initial=0)) + 1) + follows
        rank, length = np.unique(key, return_inverse=True)[1], 2 * length


class FmIndex:
    """Finds where patterns of up to ``depth`` symbols occur in ``text`` (symbols above 0; 0 separates)."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = suffix_order(text, depth)
        self.tree = WaveletTree(text[self.order - 1])  # the symbol before each suffix
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range in ``order`` of the suffixes that start with each row of ``patterns``.

        Extends all matches leftwards by one symbol at a time; an empty range means no match.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order), np.int64)
        for symbol in patterns.T[::-1]:
            low, high = (self.smaller[symbol] + n for n in self.tree.count(symbol, low, high))
        return low, high
