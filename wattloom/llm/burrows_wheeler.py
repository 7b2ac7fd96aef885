"""Find repeated substrings in a shard by interval expansion on its Burrows-Wheeler transform (BWT).

Sorted rotations that share a prefix form an interval. A breadth-first backward search, extending
all intervals by one byte at a time, visits each boundary between adjacent rows at a depth equal to
their longest common prefix (LCP) length (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search
stops at the minimum repeat length, so any unvisited boundaries lie inside repeats.
"""

import numpy as np

from wattloom.llm.arrays import RaggedArray, is_run_start, concat_ranges, find_true_runs

_SEPARATOR = 256


def find_repeat_starts(
    texts: RaggedArray, copy_counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of positions where a repeated substring of length ``min_bytes`` starts.

    ``copy_counts`` gives the number of occurrences of each text. Returns each run's text index,
    start offset and stop offset.
    """
    corpus = texts.holding(texts.values.astype(np.uint16)).suffixed(_SEPARATOR)
    suffix_array = build_suffix_array(corpus.values, min_bytes)
    lcp = compute_lcp_array(corpus.values[suffix_array - 1], min_bytes)
    weights = np.repeat(np.minimum(copy_counts, 2).astype(np.uint8), corpus.sizes)
    intervals = RaggedArray(weights[suffix_array], np.flatnonzero(lcp < min_bytes))

    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = np.repeat(
        intervals.reduce(dtype=np.int32) > 1, intervals.sizes
    )
    tail_sizes = np.minimum(corpus.sizes, min_bytes)
    is_repeated[concat_ranges(corpus.bounds[1:] - tail_sizes, tail_sizes)] = False
    starts, stops = find_true_runs(is_repeated)
    text_indices = np.searchsorted(corpus.bounds, starts, "right") - 1
    return (
        text_indices,
        starts - corpus.bounds[text_indices],
        stops - corpus.bounds[text_indices],
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first ``depth`` symbols.

    Each pass packs as many ranks from the previous pass as fit into one integer sort key.
    """
    ranks = (np.cumsum(np.bincount(symbols) > 0, dtype=np.int32) - 1)[symbols]
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = ranks.astype(np.int64)
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = (
            np.cumsum(is_run_start(keys[suffix_array]), dtype=np.int32) - 1
        )


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each row and the previous row, capped at ``limit``.

    The result has one entry per row boundary, with 0 before the first row and after the last.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for depth in range(limit):
        lows, highs = index.extend(lows, highs)
        unvisited = np.flatnonzero(lcp[highs] == limit)
        if not len(unvisited):
            break
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = depth
    return lcp


class _RunLengthIndex:
    """Run-length encoded BWT index, which is compact for repetitive text."""

    def __init__(self, bwt: np.ndarray):
        is_start = is_run_start(bwt)
        self.run_of = np.cumsum(is_start, dtype=np.int32) - 1
        self.bounds = np.append(np.flatnonzero(is_start), len(bwt)).astype(np.int32)
        symbols = bwt[is_start]
        num_runs = len(self.bounds) - 1
        order = np.argsort(symbols, kind="stable")
        # LF mapping: a row plus its run's shift is the row that starts one symbol earlier.
        self.shift = np.empty(num_runs, np.int32)
        self.shift[order] = (
            np.cumsum(np.diff(self.bounds)[order]) - self.bounds[order + 1]
        )
        successors = np.flatnonzero(~is_run_start(symbols[order]))
        self.previous = np.full(num_runs, -1, np.int32)
        self.next = np.full(num_runs, num_runs, np.int32)
        self.previous[order[successors]] = order[successors - 1]
        self.next[order[successors - 1]] = order[successors]

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, returning the interval of each one-symbol left extension."""
        first_run = self.run_of[lows]
        last_run = self.run_of[highs - 1]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        shift = self.shift[first_run[single_run]]

        run_counts = last_run[multi_run] - first_run[multi_run] + 1
        runs = concat_ranges(first_run[multi_run], run_counts)
        interval_indices = np.repeat(multi_run, run_counts)
        first_per_symbol = np.flatnonzero(
            self.previous[runs] < first_run[interval_indices]
        )
        last_per_symbol = np.flatnonzero(self.next[runs] > last_run[interval_indices])
        low_runs = runs[first_per_symbol]
        high_runs = runs[last_per_symbol]
        new_lows = (
            np.maximum(self.bounds[low_runs], lows[interval_indices[first_per_symbol]])
            + self.shift[low_runs]
        )
        new_highs = (
            np.minimum(
                self.bounds[high_runs + 1], highs[interval_indices[last_per_symbol]]
            )
            + self.shift[high_runs]
        )
        # Intervals at the same depth never overlap, so sorting pairs up their endpoints.
        return (
            np.sort(np.concatenate((lows[single_run] + shift, new_lows))),
            np.sort(np.concatenate((highs[single_run] + shift, new_highs))),
        )
