"""An FM-index over integer texts: counts and locates phrases."""

from __future__ import annotations

import numpy as np

from .wavelet import BitPlane, WaveletMatrix


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        width *= 2
        if rank[order[-1]] == len(text) - 1 or width >= len(text):
            return order


class FMIndex:
    """``text`` holds symbols from 1 up; every ``sample``-th suffix position is kept."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = np.append(np.asarray(text, np.uint32), np.uint32(0))
        order = suffix_array(text)
        self.size = len(text)
        self.last = WaveletMatrix.build(text[order - 1])
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        marked = order % sample == 0
        self.marked, self.kept = BitPlane.pack(marked), order[marked]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range [low, high) of each phrase; ``phrases`` is a matrix with a
        phrase of known symbols in each row.  Searched from the last symbol back."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column].astype(np.int64)
            known = symbol < len(self.first) - 1
            low[alive[~known]] = high[alive[~known]] = 0
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.first[symbol] + self.last.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.last.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row: steps back to the next kept position."""
        out, steps = np.zeros(len(rows), np.int64), 0
        todo, rows = np.arange(len(rows)), np.array(rows, np.int64)
        while len(todo):
            found = self.marked.get(rows)
            out[todo[found]] = self.kept[self.marked.rank(rows[found])] + steps
            todo, rows, steps = todo[~found], rows[~found], steps + 1
            symbol = self.last.access(rows).astype(np.int64)
            rows = self.first[symbol] + self.last.rank(symbol, rows)
        return out
