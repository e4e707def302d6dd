"""A compressed index of a word sequence that finds every occurrence of many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts of a symbol before any position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            high = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(high), int(len(high) - high.sum())))
            symbols = np.concatenate([symbols[~high], symbols[high]])
        every = np.arange(size)
        self.start = self._descend(every, np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._descend(symbol, at) - self.start[symbol]


class FmIndex:
    """Backward search over a sequence of symbols from 0 to size - 1, for patterns of up to `depth` symbols.

    The sequence must end in 0, which no pattern holds. Suffixes are sorted by
    their first `depth` symbols at least, which is as far as patterns reach.
    """

    def __init__(self, sequence: np.ndarray, size: int, depth: int):
        rank, reach = sequence.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while reach < depth:
            after = np.zeros(len(rank), np.int64)
            after[:-reach] = rank[reach:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
            reach *= 2
        self.tree = WaveletTree(sequence[order - 1], size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=size))])

    def repeated(self, sequence: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the patterns sequence[start : start + length], those that occur more than once.

        Returns their numbers and, for each, where its interval of suffixes
        begins, which is the same for equal patterns only. All patterns grow
        backward from their last symbol together; one that no longer has two
        occurrences is given up.
        """
        live = np.arange(len(starts))
        symbol = sequence[starts + length - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        for back in range(length - 2, -1, -1):
            several = high - low > 1
            live, low, high = live[several], low[several], high[several]
            symbol = sequence[starts[live] + back]
            low, high = (self.first[symbol] + self.tree.count(symbol, at) for at in (low, high))
        several = high - low > 1
        return live[several], low[several]
