"""Bounded edit distance using furthest-reaching diagonals (Ukkonen, 1985).

Running time is quadratic in the distance rather than the text length, so long texts with few
differences are fast to compare. Spark's ``levenshtein`` is quadratic in the text length.
"""

from collections.abc import Sequence

import numpy as np

from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, iter_batch_slices

_COMPARISONS_PER_BATCH = 2**20
_DIAGONALS_PER_BATCH = 2**16
# Most matches are coincidental and end within this many characters.
_SHORT_MATCH = 5


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def is_within_edit_distance(left: str, right: str, max_edit_ratio: float) -> bool:
    """Check whether the edit distance is at most ``max_edit_ratio`` times the longer length."""
    limit = int(max(len(left), len(right)) * max_edit_ratio)
    return left == right or edit_distance(left, right, limit) <= limit


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``."""
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return limit + 1
    # Distinct sentinels stop every match at the end of a text.
    left_codes = np.append(to_code_points(left), -1)
    right_codes = np.append(to_code_points(right), -2)
    frontier = np.zeros(1, np.int64)
    for edits in range(limit + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(frontier, np.minimum(len(left), len(right) - diagonals))
        _extend_diagonals(left_codes, right_codes, frontier, diagonals)
        if abs(target_diagonal) <= edits and frontier[edits + target_diagonal] == len(
            left
        ):
            return edits
        padded = np.concatenate(([-2, -2], frontier, [-2, -2]))
        frontier = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
    return limit + 1


class BatchEditComparator:
    """Vectorised :func:`is_within_edit_distance` for many pairs from a fixed list of texts."""

    def __init__(self, texts: Sequence[str], max_edit_ratio: float):
        self._lengths = np.array([*map(len, texts)], np.int64)
        self._share = max_edit_ratio
        codes = RaggedArray(
            to_code_points("".join(texts)), sizes_to_bounds(self._lengths)
        )
        self._first = codes.suffixed(-1)
        self._second = codes.suffixed(-2)

    def near(self, left_indices: np.ndarray, right_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the text pairs, given by index, that are within the edit ratio."""
        length_diffs = self._lengths[right_indices] - self._lengths[left_indices]
        shorter, longer = np.where(
            length_diffs < 0,
            (right_indices, left_indices),
            (left_indices, right_indices),
        )
        limits = (self._lengths[longer] * self._share).astype(np.int64)
        # Batch pairs with similar limits and length differences, as they need the same diagonals.
        order = np.lexsort((abs(length_diffs), limits))
        order = order[abs(length_diffs[order]) <= limits[order]]
        within_limit = np.zeros(len(length_diffs), bool)
        for batch in iter_batch_slices(limits[order] + 1, _DIAGONALS_PER_BATCH):
            pairs = order[batch]
            within_limit[pairs] = self._arrive(
                shorter[pairs], longer[pairs], limits[pairs]
            )
        return within_limit

    def _arrive(
        self, left_indices: np.ndarray, right_indices: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair in a batch is within its edit limit.

        ``frontier`` has one row per diagonal, starting at ``low``, and one column per pending pair.
        """
        starts = self._first.bounds
        lengths = self._lengths
        shifts = starts[right_indices] - starts[left_indices]
        target_diagonals = lengths[right_indices] - lengths[left_indices]
        stops = starts[left_indices] + lengths[left_indices]
        pending = np.stack(
            (np.arange(len(left_indices)), stops, shifts, target_diagonals, limits)
        )
        within_limit = np.zeros(len(left_indices), bool)
        frontier = starts[None, left_indices]
        low = 0
        for edits in range(limits.max() + 1):
            pairs, stops, shifts, target_diagonals, limits = pending
            diagonals = shifts + np.arange(low, low + len(frontier))[:, None]
            frontier = np.minimum(
                np.minimum(frontier, stops),
                (stops + shifts + target_diagonals) - diagonals,
            )
            self._slide(frontier, diagonals)
            target_frontier = frontier[
                (target_diagonals - low).clip(0, len(frontier) - 1),
                np.arange(len(pairs)),
            ]
            within_limit[pairs] = (target_diagonals <= edits) & (
                target_frontier == stops
            )
            active = ~within_limit[pairs] & (limits > edits)
            if not active.any():
                break
            if not active.all():
                pending = pending.compress(active, 1)
                frontier = frontier.compress(active, 1)

            # Prune diagonals from which no pair can reach its target with the remaining edits.
            remaining_edits = limits - edits - 1
            next_low = max(low - 1, (target_diagonals - remaining_edits)[active].min())
            next_high = min(
                low + len(frontier), (target_diagonals + remaining_edits)[active].max()
            )
            padding = np.full((2, frontier.shape[1]), -2)
            padded = np.concatenate((padding, frontier, padding))[
                next_low - low + 1 : next_high - low + 4
            ]
            frontier = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
            low = next_low
        return within_limit

    def _slide(self, frontier: np.ndarray, diagonals: np.ndarray) -> None:
        """Like :func:`_extend_diagonals`, but step by one character while many diagonals are active."""
        left_codes = self._first.values
        right_codes = self._second.values
        cells = np.arange(frontier.size)
        left_pos = frontier.ravel()
        right_pos = (frontier + diagonals).ravel()
        for _ in range(_SHORT_MATCH):
            equal = left_codes.take(left_pos, mode="clip") == right_codes.take(
                right_pos, mode="clip"
            )
            active = np.flatnonzero(equal)
            cells = cells[active]
            left_pos = left_pos[active] + 1
            right_pos = right_pos[active] + 1
            frontier.put(cells, left_pos)
        _extend_diagonals(left_codes, right_codes, left_pos, right_pos - left_pos)
        frontier.put(cells, left_pos)


def _extend_diagonals(
    left_codes: np.ndarray,
    right_codes: np.ndarray,
    frontier: np.ndarray,
    diagonals: np.ndarray,
) -> None:
    """Advance each diagonal's ``frontier`` in place past equal characters, in growing strides."""
    active, stride = np.arange(len(frontier)), 2
    while len(active):
        left_pos = frontier[active, None] + np.arange(stride)
        right_pos = left_pos + diagonals[active, None]
        mismatches = left_codes.take(left_pos, mode="clip") != right_codes.take(
            right_pos, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(16 * stride, _COMPARISONS_PER_BATCH // max(len(active), 1) + 1)
