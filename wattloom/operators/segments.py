"""Detect changepoints in each site's mean load using optimal segmentation.

Spark aggregates each site to daily means, so the number of days bounds the search's memory use.
Optimal breakpoints are found by dynamic programming with PELT pruning (Killick, Fearnhead and
Eckley, 2012): a candidate start for the last segment is dropped once a later breakpoint is
guaranteed to cost less. The result stays exact, and the search takes roughly linear time when
level shifts occur throughout the series.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wattloom.functions.clock import slot_to_date
from wattloom.functions.scores import exact_mean
from wattloom.operators.packs import map_packs, pack


def compute_daily_levels(points: DataFrame, min_points: int) -> DataFrame:
    """Compute mean load (``level_mw``) per site and ``obs_day`` with at least ``min_points``."""
    return (
        points.groupBy("site_id", slot_to_date(col("slot_no")).alias("obs_day"))
        .agg(
            exact_mean(col("load_mw")).alias("level_mw"),
            count("*").alias("point_count"),
        )
        .where(col("point_count") >= min_points)
    )


def detect_level_segments(
    days: DataFrame, shortest: int = 7, strictness: float = 2.0
) -> DataFrame:
    """Split each site's daily levels into segments of at least ``shortest`` days.

    ``days`` is the output of :func:`compute_daily_levels`. The segmentation minimises the
    within-segment sum of squares plus a penalty per breakpoint: ``strictness`` times the site's
    variance times the log of its day count. Missing days do not force a breakpoint. ``shift_mw``
    is the change in level from the previous segment.
    """
    input_columns = ["obs_day", "level_mw"]
    return map_packs(
        pack(days, ["site_id"], input_columns),
        ["site_id"],
        partial(_segment_site, shortest, strictness),
        input_columns,
        "segment_no int, first_day date, last_day date, day_count bigint, level_mw double, "
        "shift_mw double",
    )


def find_optimal_breakpoints(
    values: np.ndarray, shortest: int, penalty: float
) -> np.ndarray:
    """Return the minimum-cost segment boundaries, including 0 and ``len(values)``."""
    size = len(values)
    if size < 2 * shortest or values.min() == values.max():
        return np.array([0, size])

    # The sum of squared values is the same for every segmentation, so omit it from the cost.
    prefix_sums = np.concatenate(([0], np.cumsum(values - values.mean())))
    cost = np.zeros(size + 1)
    last_start = np.zeros(size + 1, int)
    starts = np.array([0])
    prune_at = np.full(size + 1, size + 1)
    for stop in range(shortest, size + 1):
        if stop >= 2 * shortest:
            starts = np.append(starts[prune_at[starts] > stop], stop - shortest)
        candidate_costs = cost[starts] - (
            prefix_sums[stop] - prefix_sums[starts]
        ) ** 2 / (stop - starts)
        cost[stop], last_start[stop] = (
            candidate_costs.min() + penalty,
            starts[candidate_costs.argmin()],
        )
        # A breakpoint here dominates these starts only once a minimum-length segment fits after it.
        dominated = starts[candidate_costs > cost[stop]]
        prune_at[dominated] = np.minimum(prune_at[dominated], stop + shortest)

    bounds = [size]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return np.array(bounds[::-1])


def _segment_site(
    shortest: int, strictness: float, days: np.ndarray, levels: np.ndarray
) -> Iterator[tuple]:
    bounds = find_optimal_breakpoints(
        levels, shortest, strictness * levels.var() * np.log(len(levels))
    )
    counts = np.diff(bounds)
    means = np.add.reduceat(levels, bounds[:-1]) / counts
    segment_numbers = np.arange(1, len(bounds))
    shifts = np.diff(means, prepend=np.nan)
    yield segment_numbers, days[bounds[:-1]], days[
        bounds[1:] - 1
    ], counts, means, shifts
