"""An FM-index over word codes: finds where phrases occur in a text, all phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. ``text`` ends with a 0; every 0 is an end of its own, so no
    comparison goes past it, and earlier ends come first. Sorted by prefixes of doubled length."""
    n, ends = len(text), np.flatnonzero(text == 0)
    first = text.astype(np.int64) + len(ends)
    first[ends] = np.arange(len(ends))
    order = np.argsort(first, kind="stable")
    changed = np.concatenate([[True], first[order][1:] != first[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(changed, np.arange(n), 0))
    done = 1
    while True:
        single = changed & np.concatenate([changed[1:], [True]])
        open_ = np.flatnonzero(~single)
        if not len(open_):
            return order
        places = order[open_]
        own, further = rank[places], rank[places + done]
        by = np.lexsort((further, own))
        order[open_] = places = places[by]
        own, further = own[by], further[by]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (further[1:] != further[:-1])])
        changed[open_] = new
        rank[places] = np.maximum.accumulate(np.where(new, open_, 0))
        done *= 2


class Wavelets:
    """A wavelet tree over a row of codes, one level of bits after the other: how often does a code occur before a place?"""

    def __init__(self, codes: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(codes.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    @staticmethod
    def _ones(packed, before, place):
        word, rest = place >> 6, (place & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def place(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place comes down to on the last level, going the way of its code."""
        for bit, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, places)
            places = np.where(codes >> bit & 1, zeros + ones, places - ones)
        return places

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code at each place, and where it comes down to."""
        codes = np.zeros(len(places), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (packed[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(packed, before, places)
            codes |= one.astype(np.int64) << bit
            places = np.where(one, zeros + ones, places - ones)
        return codes, places


class Index:
    """``text``: codes from 1 up, in runs that each end with a 0."""

    SAMPLED = 8  # one suffix position in so many is kept

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        last = text[order - 1].astype(np.int64)  # what stands before each suffix
        self.size = len(text)
        self.wavelets = Wavelets(last)
        self.most = int(text.max(initial=0))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.most + 1))])
        codes = np.arange(self.most + 1)
        self.offsets = self.starts[:-1] - self.wavelets.place(codes, np.zeros(len(codes), np.int64))
        self.known = (order % self.SAMPLED == 0) | (last == 0)  # also where a run starts: nothing is before it
        self.sample = order[self.known]
        self.index = np.cumsum(self.known) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of phrases of equal length, the rows of ``phrases``."""
        which = np.flatnonzero((phrases <= self.most).all(1) & (phrases > 0).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            codes = phrases[which, column]
            low, high = (self.offsets[codes] + self.wavelets.place(codes, x) for x in (low, high))
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        phrase = np.repeat(which, count)
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        places, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):  # walk back to a suffix whose position is kept
            known = self.known[rows]
            places[left[known]] = self.sample[self.index[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            codes, down = self.wavelets.read(rows)
            rows, steps = self.offsets[codes] + down, steps + 1
        return phrase, places
