"""A compressed full-text index over words, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, in one step per bit of the symbol.

    Each level keeps one bit per place, packed, with a running count per 64 of them.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.bits, self.words, self.counts, self.zeros = bits, [], [], []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view("<u8")
            self.words.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[level][word] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.counts[level][word] + np.bitwise_count(below)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        start = np.zeros_like(at)
        for level in range(self.bits):
            one = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            ones_start, ones_at = self.ones_before(level, start), self.ones_before(level, at)
            start = np.where(one, self.zeros[level] + ones_start, start - ones_start)
            at = np.where(one, self.zeros[level] + ones_at, at - ones_at)
        return at - start


class FmIndex:
    """Burrows-Wheeler transform of a word sequence, for patterns of up to ``depth`` words.

    ``symbols`` are whole numbers from 0; suffixes are sorted by their first
    ``depth`` words only, which is all that such patterns need.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        order, rank, length = np.argsort(symbols, kind="stable"), symbols.astype(np.int64), 1
        while length < depth:
            later = np.r_[rank[length:] + 1, np.zeros(min(length, len(rank)), np.int64)][: len(rank)]
            both = rank * (len(rank) + int(rank.max(initial=0)) + 2) + later
            order = np.argsort(both, kind="stable")
            new = np.r_[False, both[order][1:] != both[order][:-1]]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new)
            length *= 2
        self.places = order
        self.size = len(symbols)
        top = int(symbols.max(initial=0)) + 1
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=top))]
        # The word before the first suffix is a symbol that no pattern has.
        previous = np.where(order > 0, symbols[order - 1], top)
        self.wavelet = WaveletMatrix(previous, int(top).bit_length())

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the sorted suffixes that start with each pattern (one a row); empty where there is none."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for word in patterns.T[::-1]:
            low = self.starts[word] + self.wavelet.rank(word, low)
            high = self.starts[word] + self.wavelet.rank(word, high)
        return low, high
