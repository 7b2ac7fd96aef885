"""Parallel damped-trend exponential smoothing over entire time series.

Each state depends linearly on the previous one: both elapsed time and an observation multiply the
state vector ``[level, trend, 1]`` by a matrix. Matrix multiplication is associative, which allows
a three-step prefix scan. First, each ten-week block is reduced to one matrix. Next, each site's
few block matrices are multiplied in order to get the initial state of every block. Finally, all
blocks are smoothed in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from wattloom.operators.joins import lookup
from wattloom.operators.packs import map_packs, pack
from wattloom.operators.series import BLOCK_SLOTS
from wattloom.sources.workspace import materialise_to_scratch

_BLOCK_KEYS = ["site_id", "block"]
_POINT_COLUMNS = ["slot_no", "load_mw"]


@dataclass(frozen=True)
class DampedTrendSmoother:
    """Parameters and transition matrices for damped-trend exponential smoothing.

    Every half hour, the trend is multiplied by ``damping`` and then added to the level. At each
    observation, level and trend are corrected by their respective gains times the forecast error.
    """

    level_gain: float = 0.05
    trend_gain: float = 0.001
    damping: float = 0.98

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("The damping must be at least 0 and below 1.")

    def waiting(self, slots: np.ndarray) -> np.ndarray:
        """Return the prediction matrices that advance the state by each number of half hours."""
        matrices = np.tile(np.eye(3), (len(slots), 1, 1))
        decay = self.damping**slots
        matrices[:, 0, 1] = self.damping * (1 - decay) / (1 - self.damping)
        matrices[:, 1, 1] = decay
        return matrices

    def observing(self, loads: np.ndarray) -> np.ndarray:
        """Return the state update matrix for each observed load."""
        matrices = np.tile(np.eye(3), (len(loads), 1, 1))
        gains = (self.level_gain, self.trend_gain)
        matrices[:, :2, 0] -= gains
        matrices[:, :2, 2] = np.outer(loads, gains)
        return matrices


def smooth_series(
    points: DataFrame,
    smoother: DampedTrendSmoother = DampedTrendSmoother(),
    block_slots: int = BLOCK_SLOTS,
) -> DataFrame:
    """Return each point with its forecast ``expected_mw`` and updated ``level_mw`` and ``trend_mw``.

    Each site is initialised to its first load with zero trend, and that point has no forecast. The
    state is never reset, regardless of gap length. ``block_slots`` controls the work per task and
    does not affect the result.
    """
    block_id = floor(col("slot_no") / block_slots)
    blocks = materialise_to_scratch(
        pack(points.withColumn("block", block_id), _BLOCK_KEYS, _POINT_COLUMNS)
    )
    summaries = map_packs(
        blocks,
        _BLOCK_KEYS,
        partial(_summarise_block, smoother),
        _POINT_COLUMNS,
        "first_slot int, last_slot int, first_mw double, matrix array<double>",
    )
    summary_columns = summaries.columns[1:]
    initial_states = map_packs(
        pack(summaries, ["site_id"], summary_columns),
        ["site_id"],
        partial(_propagate_block_states, smoother),
        summary_columns,
        "block bigint, is_first boolean, entry array<double>",
    )
    return map_packs(
        lookup(blocks, initial_states, _BLOCK_KEYS, skewed=False),
        ["site_id"],
        partial(_smooth_block, smoother),
        [*_POINT_COLUMNS, "is_first", "entry"],
        "slot_no int, load_mw double, expected_mw double, level_mw double, trend_mw double",
    )


def cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute each prefix product ``M[i] @ ... @ M[0]`` using a recursive pairwise scan."""
    products = matrices.copy()
    if len(matrices) > 1:
        products[1::2] = cumulative_matrix_products(matrices[1::2] @ matrices[:-1:2])
        products[2::2] = matrices[2::2] @ products[1:-1:2]
    return products


def _summarise_block(
    smoother: DampedTrendSmoother, slots: np.ndarray, loads: np.ndarray
) -> Iterator[tuple]:
    """Reduce a block to the matrix that maps its first predicted state to its final state."""
    transitions = smoother.observing(loads) @ smoother.waiting(
        np.diff(slots, prepend=slots[0])
    )
    yield slots[:1], slots[-1:], loads[:1], cumulative_matrix_products(transitions)[
        -1
    ].reshape(1, 9)


def _propagate_block_states(
    smoother: DampedTrendSmoother,
    blocks: np.ndarray,
    first_slots: np.ndarray,
    last_slots: np.ndarray,
    first_loads: np.ndarray,
    matrices: np.ndarray,
) -> Iterator[tuple]:
    """Compute the predicted state at the first point of each of a site's blocks."""
    transitions = (
        smoother.waiting(first_slots[1:] - last_slots[:-1])
        @ matrices.reshape(-1, 3, 3)[:-1]
    )
    initial_state = np.array([first_loads[0], 0, 1])
    yield blocks, blocks == blocks[0], np.vstack(
        (initial_state, cumulative_matrix_products(transitions) @ initial_state)
    )


def _smooth_block(
    smoother: DampedTrendSmoother,
    slots: np.ndarray,
    loads: np.ndarray,
    is_first: bool,
    entry: np.ndarray,
) -> Iterator[tuple]:
    """Compute each point's forecast, level and trend from the block's initial state, ``entry``."""
    prediction_matrices = smoother.waiting(np.diff(slots, prepend=slots[0]))
    states = (
        cumulative_matrix_products(smoother.observing(loads) @ prediction_matrices)
        @ entry
    )
    forecasts = np.append(
        np.nan if is_first else entry[0],
        (prediction_matrices[1:, 0] * states[:-1]).sum(axis=1),
    )
    yield slots, loads, forecasts, states[:, 0], states[:, 1]
