"""An FM-index over the words of many texts, searched for whole phrases.

Only words of a given vocabulary can be searched for.  All other words and
the ends of texts are borders that no phrase crosses.  They take part in the
index as preceding symbols, but no suffix starts with one.
"""

from __future__ import annotations

import numpy as np

#: Most indexed positions: a rank and a position fit one 64-bit sort key beside another rank.
LIMIT = 1 << 21
#: Every so many positions a suffix position is kept.
SAMPLED = 8


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. length-1 for every length, joined."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Positions of non-zero ``codes`` in the order of what follows up to the next zero.

    ``codes`` ends with a zero.  Equal suffixes keep their order in the text.
    Prefix doubling: each round sorts by the ranks of two halves, with the
    position in the low bits of the key.
    """
    at = np.flatnonzero(codes)
    if not len(at):
        return at
    number = np.zeros(len(codes), np.int64)  # of indexed positions
    number[at] = np.arange(len(at))
    borders = np.flatnonzero(codes == 0)
    left = borders[np.searchsorted(borders, at)] - at  # words up to the next border
    rank = codes[at].astype(np.int64)
    depth, bits = 1, int(len(at)).bit_length()
    low = (1 << bits) - 1
    while True:
        inside = left > depth
        next_rank = np.zeros(len(at), np.int64)
        next_rank[inside] = rank[number[at[inside] + depth]]
        width = int(next_rank.max()).bit_length()
        keys = np.sort((((rank << width) | next_rank) << bits) | np.arange(len(at)))
        order, keys = keys & low, keys >> bits
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]]))
        depth *= 2
        if depth >= left.max() or rank.max() == len(at):
            return at[order]


class WaveletTree:
    """Counts of a symbol in a prefix of a sequence, by one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones = bits, []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        first, sizes = np.unique(symbols, return_index=True)
        self.first = np.zeros(1 << bits, np.int64)
        self.first[first] = sizes

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before the position ``end``; it must occur somewhere or the result is 0."""
        begin, end = np.zeros(len(end), np.int64), end.astype(np.int64)
        for ones, bit in zip(self.ones, reversed(range(self.bits)), strict=True):
            zeros = len(ones) - 1 - ones[-1]
            up = (symbol >> bit & 1).astype(bool)
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - begin


class FMIndex:
    """Backward search for phrases of word codes (1 and up) in ``codes``, where 0 is a border."""

    def __init__(self, codes: np.ndarray):
        codes = np.concatenate([[0], codes, [0]]).astype(np.int64)
        at = sorted_suffixes(codes)
        self.size = len(at)
        self.before = codes[at - 1] if len(at) else codes[:0]
        top = int(codes.max())
        counts = np.bincount(codes[at], minlength=top + 2)
        self.start = np.concatenate([[0], np.cumsum(counts)])
        # A word before a border comes before the same word with a follower.
        self.closed = np.bincount(codes[at][codes[at + 1] == 0], minlength=top + 2) if len(at) else counts
        self.tree = WaveletTree(self.before, max(1, top.bit_length()))
        self.known = (at % SAMPLED == 0) | (self.before == 0)
        self.position = np.where(self.known, at - 1, -1)  # without the border put in front

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row whose suffix is ``word`` and then at least the suffix of ``row``."""
        return self.start[word] + self.closed[word] + self.tree.rank(word, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last+1 row of each phrase.  ``phrases`` is padded with zeros at the right."""
        top = len(self.closed) - 2
        known = (phrases <= top).all(axis=1)
        word = np.where(known, phrases[np.arange(len(phrases)), lengths - 1], 0)
        low, high = self.start[word], self.start[word + 1]
        high = np.where(known, high, low)
        for back in range(2, int(lengths.max(initial=0)) + 1):
            go = np.flatnonzero((lengths >= back) & (high > low))
            word = phrases[go, lengths[go] - back]
            low[go], high[go] = self.step(word, low[go]), self.step(word, high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, by walking back to the nearest row whose position was kept."""
        found, row, walked = np.empty(len(rows), np.int64), rows.copy(), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.known[row]
            found[open_[here]] = self.position[row[here]] + walked
            open_, row = open_[~here], row[~here]
            row = self.step(self.before[row], row)
            walked += 1
        return found
