"""An FM-index over a sequence of small integers: find and locate many patterns at once."""

from __future__ import annotations

import numpy as np

_SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order; a suffix sorts before its extensions.

    The first symbols of every suffix are packed into one number and sorted. Then only
    suffixes that are still equal are sorted again, by the rank of what follows, which
    doubles the compared length each time.
    """
    n = len(text)
    bits = int(text.max(initial=0) + 1).bit_length()
    depth = 63 // bits
    padded = np.concatenate([text + 1, np.zeros(depth, text.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(depth):
        key = key << bits | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))  # first place of each one's equals
    rank = np.zeros(n + 1, np.int64)  # the empty suffix comes first
    rank[order] = group + 1
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        suffixes = order[tied]
        key = group[tied] * (n + 2) + rank[np.minimum(suffixes + depth, n)]
        by = np.argsort(key, kind="stable")
        key, suffixes = key[by], suffixes[by]
        order[tied] = suffixes
        new = np.append(True, key[1:] != key[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[suffixes] = group[tied] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


class FmIndex:
    """Count and locate patterns in ``text``, whose symbols are from 1 to ``symbols - 1``."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.append(text, 0)  # an end mark that occurs once
        suffixes = suffix_array(text)
        self.size = len(text)
        self.last = text[suffixes - 1]  # Burrows-Wheeler transform
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        sampled = suffixes % _SAMPLE == 0
        self.samples, self.sampled_before = suffixes[sampled], np.append(0, np.cumsum(sampled))
        # wavelet tree: per bit of the symbols, how many zeros come before each place
        self.levels, rest = [], self.last
        for bit in reversed(range(int(symbols - 1).bit_length())):
            zero = (rest >> bit & 1) == 0
            self.levels.append((bit, np.append(0, np.cumsum(zero, dtype=np.int32))))
            rest = np.concatenate([rest[zero], rest[~zero]])

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first row of ``symbol`` followed by suffixes from row ``place`` on."""
        start, end = np.zeros_like(place), place
        for bit, zeros in self.levels:
            ones = (symbol >> bit & 1) == 1
            start = np.where(ones, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(ones, zeros[-1] + end - zeros[end], zeros[end])
        return self.first[symbol] + end - start

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pattern occurs where: pairs of a row of ``patterns`` and a text position."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        which = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[which, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        times = high - low
        which = np.repeat(which, times)
        row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        position = np.zeros(len(row), np.int64)
        walking, steps = np.arange(len(row)), 0
        while len(walking):  # back through the text to the nearest sampled suffix
            before = self.sampled_before[row]
            there = self.sampled_before[row + 1] > before
            position[walking[there]] = self.samples[before[there]] + steps
            walking, row = walking[~there], row[~there]
            row, steps = self._step(self.last[row], row), steps + 1
        return which, position
