"""Online detection of runs (maximal repetitions) using dyadic blocks, after Kosolobov (2015).

A *square*, or tandem repeat, is a sequence immediately followed by a copy of itself. A *block* is
a span of ``2**k`` words aligned to a multiple of its size. The first half of any square contains a
complete block longer than a quarter of that half. Each completed block therefore gets a *catcher*,
which searches for it over a window of four times its size. Only a few catchers of each size are
active at a time, and each new word triggers three steps:

1. Each open run compares the word with the one a period earlier. A match extends the run by a new
   square; a mismatch closes the run.
2. Catchers whose blocks end with the current suffix compare the full block with the text. A match
   gives a candidate period and is extended backwards to find where its first square would end.
3. Candidates scheduled for this word are verified, and open a run if they form a square.

No step needs lookahead. Matches are verified on the words themselves, so the result is exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wattloom.llm.arrays import GOLDEN_RATIO_64

_WORD_BYTES = 4
_TRACKED_BLOCK_SIZES = 4


class Run(NamedTuple):
    """A maximal periodic span of words, with its minimal ``period``."""

    start: int
    length: int
    period: int


def find_runs(words: np.ndarray, min_length: int) -> Iterator[Run]:
    """Yield each run of at least two periods and ``min_length`` word ids as soon as it ends."""
    if len(words) < min_length:
        return
    min_block_size = _min_block_size(min_length)
    detector = _RunDetector(words, min_length, min_block_size)
    catchers = detector.catchers
    due = detector.due
    runs = detector.runs
    for n_read, suffix_hash in enumerate(
        _compute_rolling_hashes(words, min_block_size).tolist(), min_block_size
    ):
        if runs:
            yield from detector.advance_runs(n_read)
        if suffix_hash in catchers:
            detector.wake_catchers(suffix_hash, n_read)
        if n_read in due:
            detector.open_runs(n_read)
        if not n_read % min_block_size:
            catchers[suffix_hash].append(n_read)
    yield from (
        Run(start, len(words) - start, period) for period, start in runs.items()
    )


def _min_block_size(min_length: int) -> int:
    """Return the largest block size guaranteed to repeat in full within the shortest run."""
    repeat_length = (min_length + 1) // 2
    return 2 ** ((repeat_length + 1).bit_length() - 2)


def _compute_rolling_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words, for use as a catcher lookup key."""
    count = len(words) - window_size + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(window_size):
        hashes = hashes * GOLDEN_RATIO_64 + words[offset : offset + count].astype(
            np.uint64
        )
    return hashes * GOLDEN_RATIO_64 >> np.uint64(34)


class _RunDetector:
    """Run detection state for one text. ``n_read`` is the number of words processed so far.

    ``catchers`` maps a suffix hash to block end positions; blocks with the same end share an entry.
    ``due`` maps a position to the periods to verify there, and ``runs`` maps each open run's period
    to its start.
    """

    def __init__(self, words: np.ndarray, min_length: int, min_block_size: int):
        self.catchers: dict[int, list[int]] = defaultdict(list)
        self.due: dict[int, set[int]] = defaultdict(set)
        self.runs: dict[int, int] = {}
        self._min_length = min_length
        self._smallest = min_block_size
        self._bytes = words.astype(np.int32).tobytes()
        self._words = memoryview(self._bytes).cast("i")

    def advance_runs(self, n_read: int) -> list[Run]:
        """Close and return the runs that the latest word does not extend."""
        words = self._words
        last = n_read - 1
        closed_runs = []
        for period, start in self.runs.items():
            if words[last] != words[last - period]:
                closed_runs.append(Run(start, last - start, period))
        for run in closed_runs:
            del self.runs[run.period]
        return closed_runs

    def wake_catchers(self, suffix_hash: int, n_read: int) -> None:
        """Evict expired catchers for ``suffix_hash`` and schedule checks for those that match."""
        # The lowest set bit of an end position is the size of the largest block ending there.
        block_ends = self.catchers.pop(suffix_hash)
        active_ends = [
            end
            for end in block_ends
            if n_read - end < _TRACKED_BLOCK_SIZES * (end & -end)
        ]
        if active_ends:
            self.catchers[suffix_hash] = active_ends
        for end in active_ends:
            period = n_read - end
            if self._inside_run(end, period):
                continue
            block_size = max(
                self._smallest, 1 << (period // _TRACKED_BLOCK_SIZES).bit_length()
            )
            if self._repeats(end - block_size, end, period):
                start = self._start_of_match(end - block_size, period)
                self.due[start + self._shortest(period)].add(period)

    def open_runs(self, n_read: int) -> None:
        """Verify scheduled candidates and open runs, skipping multiples of an open run's period."""
        for period in sorted(self.due.pop(n_read)):
            start = n_read - self._shortest(period)
            if not self._inside_run(start, period) and self._repeats(
                start, n_read - period, period
            ):
                self.runs[period] = start

    def _shortest(self, period: int) -> int:
        return max(self._min_length, 2 * period)

    def _inside_run(self, position: int, period: int) -> bool:
        """Return whether an open run covers ``position`` with a period that divides ``period``."""
        for run_period, start in self.runs.items():
            if start <= position and not period % run_period:
                return True
        return False

    def _repeats(self, start: int, stop: int, period: int) -> bool:
        return self._bytes.startswith(
            self._words[start:stop], _WORD_BYTES * (start + period)
        )

    def _start_of_match(self, start: int, period: int) -> int:
        """Extend a match backwards to its start using exponential (galloping) search."""
        stride, is_doubling = 1, True
        while stride:
            if stride <= start and self._repeats(start - stride, start, period):
                start -= stride
            else:
                is_doubling = False
            stride = stride * 2 if is_doubling else stride // 2
        return start
