"""An FM-index over sequences of numbers, searched for many patterns at once.

The index holds the Burrows-Wheeler transform of the sequences in a wavelet
matrix of packed bits.  Backward search extends a pattern to the left and keeps
the range of places where it occurs; one call here takes that step for a
whole array of patterns.
"""

from __future__ import annotations

import numpy as np


class Ranks:
    """A bit vector that counts the ones before any place: packed bits and a running count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """``text`` holds symbols 0 .. ``symbols`` - 1; patterns of up to ``longest`` symbols can be searched."""

    def __init__(self, text: np.ndarray, symbols: int, longest: int):
        self.size = len(text)
        order = self._sorted_suffixes(text.astype(np.int64), longest)
        last, self.levels = text[order - 1], []
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        starts = np.zeros(symbols, np.int64)
        every = np.arange(symbols)
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            level = Ranks((last >> bit) & 1 == 1)
            starts = self._down(level, (every >> bit) & 1 == 1, starts)
            last = np.concatenate([last[(last >> bit) & 1 == 0], last[(last >> bit) & 1 == 1]])
            self.levels.append((bit, level))
        self.shift = self.smaller[:-1] - starts

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
        """Start places in the order of what follows, over ``longest`` symbols at least, by doubling the length compared."""
        rank, length = text + 1, 1
        while True:
            key = rank * (rank.max(initial=0) + 1)
            key[:-length] += rank[length:]
            order = np.argsort(key, kind="stable")
            length *= 2
            if length >= longest:
                return order
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))

    @staticmethod
    def _down(level: Ranks, one: np.ndarray, i: np.ndarray) -> np.ndarray:
        ones = level.ones(i)
        return np.where(one, level.zeros + ones, i - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the patterns at [low, high) with one more symbol before each."""
        places, symbols = np.concatenate([low, high]), np.concatenate([symbols, symbols])
        for bit, level in self.levels:
            places = self._down(level, (symbols >> bit) & 1 == 1, places)
        places = places + self.shift[symbols]
        return places[: len(low)], places[len(low) :]
