"""A compressed index of word sequences: FM-index over a wavelet tree."""

from __future__ import annotations

import numpy as np


class RankBits:
    """Packed bits that count the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before.take(at >> 6) + np.bitwise_count(self.words.take(at >> 6) & below)


class WaveletTree:
    """Occurrences of a symbol before a position, in one step per bit of a symbol.
    At each level symbols are stably sorted by the bit shown there."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, RankBits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges [low, high) narrowed to a symbol, as places in the sorted sequence."""
        for bit, bits, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = bits.ones(low), bits.ones(high)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return low, high


class FmIndex:
    """Finds sequences of at most ``depth`` symbols, and where each occurs first.

    Suffixes are sorted by their first ``depth`` symbols and then by position, so
    the first row of a found range is the earliest occurrence. Symbol 0 separates
    sequences and must not be searched for."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.depth, n = depth, len(symbols)
        rank, size = symbols.astype(np.int64), 1
        while size < depth:
            more = min(size, depth - size)     # ranks of so many symbols are joined; they overlap at the end
            following = np.zeros(n, np.int64)
            following[:n - more] = rank[more:] + 1
            _, rank = np.unique(rank * (int(rank.max()) + 2) + following, return_inverse=True)
            size += more
        self.first = np.argsort(rank, kind="stable")
        before = symbols[self.first - 1]       # the row of position 0 wraps around to the last separator
        self.tree = WaveletTree(before)
        # The tree's last level has the symbols in order of their bits from the top, that
        # is, sorted by reversed bits; rows are sorted by symbol.
        counts = np.bincount(symbols, minlength=int(symbols.max()) + 1)
        self.row = np.cumsum(counts) - counts
        everywhere = np.arange(len(counts))
        self.place = self.tree.step(everywhere, np.zeros(len(counts), np.int64), np.full(len(counts), n))[0]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``symbol`` followed by what the rows [low, high) begin with."""
        low, high = self.tree.step(symbol, low, high)
        shift = self.row[symbol] - self.place[symbol]
        return low + shift, high + shift

    def earliest(self, text: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Where the ``depth`` symbols of ``text`` from each ``start`` occur first; -1:
        nowhere. The search goes backwards and ends where no match is long enough."""
        found = np.full(len(start), -1)
        live, low, high = np.arange(len(start)), np.zeros(len(start), np.int64), np.full(len(start), len(self.first))
        for k in range(self.depth - 1, -1, -1):
            low, high = self.extend(text[start[live] + k], low, high)
            on = low < high
            live, low, high = live[on], low[on], high[on]
        found[live] = self.first[low]
        return found
