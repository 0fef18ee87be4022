"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet matrix.

Built for one question: where did a run of ``depth`` words first occur? The
text is sorted by the next ``depth`` words only, which is all that backward
search to that depth needs. Searches run for many passages side by side.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, by one bitmap per binary digit."""

    def __init__(self, symbols: np.ndarray, count: int) -> None:
        self.levels = max(1, int(count - 1).bit_length())
        self.words, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            packed = np.packbits(np.concatenate([bit, np.zeros(64 - len(bit) % 64, bit.dtype)]).astype(np.uint8), bitorder="little").view(np.uint64)
            self.words.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.start = self._walk(np.arange(count), np.zeros(count, np.int64))

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.levels))):
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[k][at >> 6] + np.bitwise_count(self.words[k][at >> 6] & below)
            at = np.where((symbols >> level) & 1, self.zeros[k] + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._walk(symbols, at) - self.start[symbols]


def prefix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every position by its next ``depth`` symbols (0 past the end); equal runs share a rank."""
    ranks, known = symbols, 1
    while known < depth:
        step = min(known, depth - known)
        ahead = np.concatenate([ranks[step:], np.zeros(step, ranks.dtype)])
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + ahead, return_inverse=True)[1].astype(np.int64)
        known += step
    return ranks


class FMIndex:
    """Index of a text of symbols from 0; 0 separates passages and is never searched."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int) -> None:
        self.depth, self.size = depth, len(text)
        ranks = prefix_ranks(text, depth)
        order = np.argsort(ranks, kind="stable")
        self.wavelet = WaveletMatrix(text[order - 1], symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # The first occurrence of each row's run, and the rows that agree in all but its last symbol.
        self.first = self._group(ranks[order], order)[2]
        self.low, self.high, _ = self._group(prefix_ranks(text, depth - 1)[order], order)

    @staticmethod
    def _group(sorted_ranks: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.concatenate([[True], sorted_ranks[1:] != sorted_ranks[:-1]]))
        sizes = np.diff(np.append(starts, len(order)))
        return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes), np.repeat(np.minimum.reduceat(order, starts), sizes)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows of (symbol + run) from the rows of each run."""
        base = self.before[symbols]
        return base + self.wavelet.rank(symbols, low), base + self.wavelet.rank(symbols, high)

    def first_occurrences(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``depth`` symbols inside the passages text[start:end]: its position
        and the position in the indexed text where it first occurs (-1 if nowhere).

        Passages are read backwards. From one run to the next the last symbol is
        dropped, then the one before is added, so each costs one search step.
        """
        at = ends - self.depth
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        for i in range(self.depth - 1, -1, -1):
            low, high = self.extend(text[at + i], low, high)
        found_at, found = [], []
        while len(at):
            there = low < high
            found_at.append(at)
            found.append(np.where(there, self.first[np.minimum(low, self.size - 1)], -1))
            going = at > starts
            if not (there | ~going).all():
                raise ValueError("passages must be part of the indexed text")
            at, starts, low = at[going] - 1, starts[going], low[going]
            low, high = self.extend(text[at], self.low[low], self.high[low])
        return np.concatenate(found_at or [at]), np.concatenate(found or [at])
