"""A word-level suffix array with longest-match search for every suffix of the query texts.

Suffixes that start with a given phrase form an interval of rows, sorted by the words after the
phrase. Binary search can therefore narrow the interval to the rows followed by a second phrase.
Intervals for phrases of 2, 4, 8... words are built from their halves this way, then combined into
the longest match (binary lifting). A match takes a logarithmic number of searches, and long texts
are never compared word by word.
"""

from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    is_run_start,
    concat_ranges,
)


class Matches(NamedTuple):
    """Match ``lengths`` in words, and their suffix array intervals ``[lows, highs)``."""

    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """A generalised suffix array. ``order`` holds the positions in ``texts``, sorted by suffix.

    Word ids must be below ``vocabulary``. Each text ends with a unique sentinel, so matches never
    span texts. The order of suffixes that share their first ``depth`` words is unspecified.
    """

    def __init__(self, texts: RaggedArray, vocabulary: int, depth: int):
        self.texts = texts.suffixed(0)
        self.texts.values[self.texts.bounds[1:] - 1] = vocabulary + np.arange(
            len(texts)
        )
        self._first_rows = sizes_to_bounds(
            np.bincount(self.texts.values, minlength=vocabulary)
        )
        self.order = _sort_suffixes(self.texts.values, depth)
        self._row_of = np.empty_like(self.order)
        self._row_of[self.order] = np.arange(len(self.order))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_ids = np.searchsorted(self.texts.bounds, positions, "right") - 1
        return text_ids, positions - self.texts.bounds[text_ids]

    def rows_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's interval, stacked as ``[lows, highs]``; empty for negative ids."""
        return np.where(
            word_ids >= 0, self._first_rows[[word_ids, word_ids + 1]], 0
        ).astype(np.int32)

    def continued(
        self, first: np.ndarray, lengths: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Narrow ``first`` to the rows whose suffix ``lengths`` words later lies in ``second``."""
        lows, highs, lengths = (np.tile(values, 2) for values in (*first, lengths))
        targets = second.ravel()
        active = np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) // 2
            is_below = (
                self._row_of[self.order[mids] + lengths[active]] < targets[active]
            )
            lows[active[is_below]] = mids[is_below] + 1
            highs[active[~is_below]] = mids[~is_below]
            active = active[lows[active] < highs[active]]
        return lows.reshape(2, -1)


class SuffixSearch:
    """Searches an index for the suffixes of ``patterns``. Out-of-vocabulary ids are negative."""

    def __init__(self, index: SuffixArray, patterns: RaggedArray):
        self._index = index
        self.remaining = -concat_ranges(-patterns.sizes, patterns.sizes)
        # Level k holds the interval of the 2**k words starting at each position.
        self._levels = []
        intervals = index.rows_of(patterns.values)
        size = 1
        while (has_match := intervals[0] < intervals[1]).any():
            self._levels.append(intervals)
            starts = np.flatnonzero(has_match & (self.remaining >= 2 * size))
            starts = starts[has_match[starts + size]]
            next_level = np.zeros_like(intervals)
            sizes = np.full(len(starts), size)
            next_level[:, starts] = index.continued(
                intervals[:, starts], sizes, intervals[:, starts + size]
            )
            intervals, size = next_level, 2 * size

    def longest(self) -> Matches:
        """Return the longest exact match for every suffix."""
        return self.within(np.arange(len(self.remaining)), self.remaining)

    def within(self, starts: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Return the longest match at each of ``starts``, capped at ``max_lengths`` words."""
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.zeros((2, len(starts)), np.int32)
        for power, level in reversed(list(enumerate(self._levels))):
            active = np.flatnonzero(lengths + 2**power <= max_lengths)
            candidates = level[:, starts[active] + lengths[active]]
            to_extend = np.flatnonzero(
                (lengths[active] > 0) & (candidates[0] < candidates[1])
            )
            query_ids = active[to_extend]
            candidates[:, to_extend] = self._index.continued(
                intervals[:, query_ids], lengths[query_ids], candidates[:, to_extend]
            )
            has_match = candidates[0] < candidates[1]
            intervals[:, active[has_match]] = candidates[:, has_match]
            lengths[active[has_match]] += 2**power
        return Matches(lengths, *intervals)


def _sort_suffixes(word_ids: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(word_ids)
    bits = max(1, int(word_ids.max(initial=0)).bit_length())
    prefix_length = min(63 // bits, 8)
    padded = np.pad(word_ids, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]

    order = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        positions = order[tied] = order[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        ranks[positions] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if prefix_length >= depth or not len(tied):
            return order
        # Tied prefixes contain no sentinel, so looking ``prefix_length`` words ahead is in bounds.
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
