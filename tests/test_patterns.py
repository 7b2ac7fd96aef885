"""Test level shifts, periodograms, discords and smoothing against reference loops on synthetic series."""

from datetime import date, datetime

import numpy as np
import pytest

from tests.comparison import get_query_plan, run_sql
from tests.tables import make_points_df, make_series, write_tables
from wattloom.operators import discords
from wattloom.operators.segments import find_optimal_breakpoints
from wattloom.operators.smoothing import DampedTrendSmoother, smooth_series
from wattloom.operators.spectra import compute_periodogram, flag_dominant_frequency
from wattloom.plans.patterns import level_shifts
from wattloom.plans.shared_sql import READINGS_CTES

START_SLOT_NO = 2_100_000


def segmentation_cost(values: np.ndarray, breakpoints, penalty: float) -> float:
    return (
        sum(
            len(segment) * segment.var() + penalty
            for segment in np.split(values, breakpoints[1:-1])
        )
        - penalty
    )


def reference_min_cost(values: np.ndarray, min_size: int, penalty: float) -> float:
    """Return the minimum segmentation cost using dynamic programming without pruning."""
    costs = {0: -penalty}
    for stop in range(min(min_size, len(values)), len(values) + 1):
        starts = [start for start in costs if not start or stop - start >= min_size]
        costs[stop] = penalty + min(
            costs[s] + (stop - s) * values[s:stop].var() for s in starts
        )
    return costs[len(values)]


def generate_slots_with_gaps(
    rng: np.random.Generator, size: int, missing_ratio: float
) -> np.ndarray:
    return START_SLOT_NO + np.flatnonzero(rng.random(size) >= missing_ratio)


@pytest.mark.parametrize("seed", range(40))
def test_pruning_preserves_optimal_segmentation(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.normal(0, 3, 12), rng.integers(1, 12, 12))
    values = np.round(levels + rng.standard_t(2, len(levels)), seed % 2)
    min_size = rng.choice([1, 3, 7])
    penalty = rng.choice([0.1, 5, 40])
    breakpoints = find_optimal_breakpoints(values, min_size, penalty)
    assert np.diff(breakpoints).min() >= min_size
    assert segmentation_cost(values, breakpoints, penalty) == pytest.approx(
        reference_min_cost(values, min_size, penalty)
    )


def test_level_shifts_detects_shift_dates_and_skips_sparse_days(spark, tmp_path):
    start = datetime(2020, 1, 1)
    sparse_day = [9_000.0] * 39 + [None] * 9
    shifted_loads = (
        [100.0] * 48 * 10
        + [160.0] * 48 * 4
        + sparse_day
        + [160.0] * 48 * 4
        + [70.0] * 48 * 9
    )
    readings = [
        *make_series(start, shifted_loads),
        *make_series(start, [0.1] * 48 * 8 + ([0.1] * 41 + [None] * 7) * 8, site=2),
        *make_series(start, [1.0] * 48 * 7 + [53.0] * 48 * 6, site=3),
        *make_series(start, sparse_day, site=4),
    ]
    actual = level_shifts(
        spark, write_tables(tmp_path, grid_readings=readings)
    ).collect()
    assert sorted(
        (*row[:5], round(row.level_mw, 9), row.shift_mw) for row in actual
    ) == [
        (1, 1, date(2020, 1, 1), date(2020, 1, 10), 10, 100, None),
        (1, 2, date(2020, 1, 11), date(2020, 1, 19), 8, 160, 60),
        (1, 3, date(2020, 1, 20), date(2020, 1, 28), 9, 70, -90),
        (2, 1, date(2020, 1, 1), date(2020, 1, 16), 16, 0.1, None),
        (3, 1, date(2020, 1, 1), date(2020, 1, 13), 13, 25, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_segmentation_is_optimal_for_every_site(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily_sql = "SELECT site_id, obs_day, avg(load_mw) AS mw FROM points GROUP BY ALL"
    query = f"WITH {READINGS_CTES} {daily_sql} HAVING count(*) >= 40 ORDER BY obs_day"
    daily_means = run_sql(query, data_dir).to_pandas()
    actual = level_shifts(spark, data_dir).toPandas().sort_values("segment_no")
    assert set(actual.site_id) == set(daily_means.site_id)
    for site_id, segments in actual.groupby("site_id"):
        values = daily_means.mw[daily_means.site_id == site_id].to_numpy()
        breakpoints = [0, *segments.day_count.cumsum()]
        penalty = 2 * values.var() * np.log(len(values))
        assert segmentation_cost(values, breakpoints, penalty) == pytest.approx(
            reference_min_cost(values, 7, penalty)
        )
        assert np.allclose(
            segments.level_mw, [*map(np.mean, np.split(values, breakpoints[1:-1]))]
        )


def reference_smoothing(slots, loads) -> list[tuple]:
    """Apply damped trend smoothing sequentially over every half-hour slot, including gaps."""
    load_by_slot = dict(zip(slots, loads))
    level = loads[0]
    trend = 0.0
    states = [(np.nan, level, trend)]
    for slot in range(slots[0] + 1, slots[-1] + 1):
        trend *= 0.98
        level += trend
        if slot in load_by_slot:
            expected = level
            error = load_by_slot[slot] - level
            level = level + 0.05 * error
            trend = trend + 0.001 * error
            states.append((expected, level, trend))
    return states


@pytest.mark.parametrize("block_slots", [1, 50, 3_360])
def test_blockwise_smoothing_matches_sequential_reference_across_gaps(
    spark, block_slots
):
    rng = np.random.default_rng(0)
    slots = np.concatenate(
        [generate_slots_with_gaps(rng, 400, 0.2) + start for start in (0, 450, 200_000)]
    )
    series_by_site = {
        1: (slots, rng.normal(0, 40, len(slots)).cumsum()),
        2: ([START_SLOT_NO], [5.0]),
    }
    actual = smooth_series(
        make_points_df(spark, series_by_site), block_slots=block_slots
    ).toPandas()
    states = actual.sort_values(["site_id", "slot_no"])[
        ["expected_mw", "level_mw", "trend_mw"]
    ]
    expected = [
        state
        for series in series_by_site.values()
        for state in reference_smoothing(*series)
    ]
    assert np.allclose(states, expected, rtol=1e-9, atol=1e-9, equal_nan=True)


def test_smoother_rejects_undamped_trend():
    with pytest.raises(ValueError, match="damping"):
        DampedTrendSmoother(damping=1)


def reference_spectral_power(
    slots: np.ndarray, loads: np.ndarray, period_hours: float
) -> float:
    angles = np.pi * (slots - START_SLOT_NO) / period_hours
    basis = np.array([np.cos(angles), np.sin(angles)])
    if np.linalg.det(np.cov(basis, bias=True)) < 1e-4:
        return np.nan
    design = np.column_stack((np.ones(len(slots)), *basis))
    return 1 - (loads - design @ np.linalg.lstsq(design, loads)[0]).var() / loads.var()


def test_periodogram_detects_known_periods_in_sparse_series(spark):
    rng = np.random.default_rng(1)
    slots = generate_slots_with_gaps(rng, 48 * 300, 0.96)
    signal = 30 * np.sin(slots * np.pi / 43) + 15 * np.cos(slots * np.pi / 7)
    loads = 1e6 + signal + rng.normal(0, 5, len(slots))
    periodogram_df = compute_periodogram(make_points_df(spark, {1: (slots, loads)}))
    assert "hashpartitioning(site_id" in get_query_plan(
        periodogram_df
    ) and "Cartesian" not in get_query_plan(periodogram_df)
    actual = (
        flag_dominant_frequency(periodogram_df).toPandas().sort_values("frequency_no")
    )
    assert list(actual.frequency_no) == list(range(1, 12 * 301 + 1))
    expected = [
        reference_spectral_power(slots, loads, period) for period in actual.period_hours
    ]
    assert np.allclose(actual.power, expected, atol=1e-9, equal_nan=True)
    assert list(actual.nlargest(2, "power").period_hours) == [43, 7]
    assert list(actual.period_hours[actual.strongest]) == [43]


def test_periodogram_handles_constant_short_and_aliased_series(spark):
    noon_slots = START_SLOT_NO + 24 + 48 * np.arange(70)
    series_by_site = {
        1: (START_SLOT_NO + np.arange(48), [0.1] * 48),
        2: (START_SLOT_NO + np.arange(47), np.arange(47.0)),
        3: (noon_slots, np.sin(np.arange(70) * 2 * np.pi / 7)),
    }
    actual = flag_dominant_frequency(
        compute_periodogram(make_points_df(spark, series_by_site))
    ).toPandas()
    assert actual.groupby("site_id").size().to_dict() == {1: 84, 3: 840}
    assert (
        actual.power[(actual.site_id == 1) | (actual.period_hours == 24)].isna().all()
    )
    assert actual[actual.strongest][["site_id", "period_hours"]].values.tolist() == [
        [3, 168]
    ]


def reference_discords(slots: np.ndarray, loads: np.ndarray) -> list[tuple]:
    start_indices = [
        i for i in range(len(slots) - 11) if slots[i + 11] - slots[i] == 11
    ]
    starts = slots[start_indices]
    subsequences = np.array([loads[i : i + 12] for i in start_indices])
    nearest_matches, top_discords = [], []
    for start, subsequence in zip(starts, subsequences):
        sq_distances = np.where(
            abs(starts - start) >= 12,
            ((subsequences - subsequence) ** 2).sum(axis=1),
            np.inf,
        )
        if sq_distances.min() < np.inf:
            nearest_matches.append(
                (-sq_distances.min(), start, starts[sq_distances.argmin()])
            )
    for neg_sq_distance, start, match_start in sorted(nearest_matches):
        if len(top_discords) < 3 and all(
            abs(start - discord[1]) >= 12 for discord in top_discords
        ):
            top_discords.append(
                (
                    len(top_discords) + 1,
                    start,
                    match_start,
                    np.sqrt(-neg_sq_distance / 12),
                )
            )
    return top_discords


def assert_discords_match_reference(
    spark, series_by_site: dict, block_slots: int
) -> None:
    actual = discords.find_top_discords(
        make_points_df(spark, series_by_site), 12, 3, block_slots
    ).collect()
    expected = [
        (site_id, *discord)
        for site_id, series in series_by_site.items()
        for discord in reference_discords(*series)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_blockwise_discords_match_reference_for_noise_ties_and_short_series(spark):
    rng = np.random.default_rng(2)
    slots = generate_slots_with_gaps(rng, 1_500, 0.02)
    contiguous_slots = START_SLOT_NO + np.arange(400)
    series_by_site = {
        1: (slots, 1e9 + rng.integers(0, 100, len(slots))),
        2: (slots, rng.integers(0, 2, len(slots)) * 1.0),
        3: (contiguous_slots, np.full(400, 0.1)),
        4: (contiguous_slots, np.where(np.arange(400) == 199, 50.0, 7.0)),
        5: (contiguous_slots[90:115], np.arange(25.0) ** 2),
        6: (contiguous_slots[:23], np.arange(23.0)),
        7: (contiguous_slots[::2], np.arange(200.0)),
    }
    assert_discords_match_reference(spark, series_by_site, block_slots=100)


def test_most_subsequences_are_pruned_before_cross_block_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    candidate_counts = []
    original_visit = discords._Blocks.visit
    slots = START_SLOT_NO + np.arange(8_000)
    loads = np.rint(
        500 + 100 * np.sin(slots * np.pi / 24) + rng.normal(0, 3, len(slots))
    )
    loads[rng.choice(len(slots), 12)] += 100 * np.arange(1, 13)

    def spy_visit(blocks, subsequences_df, *args):
        candidate_counts.append(subsequences_df.count())
        return original_visit(blocks, subsequences_df, *args)

    monkeypatch.setattr(discords._Blocks, "visit", spy_visit)
    assert_discords_match_reference(spark, {1: (slots, loads)}, block_slots=672)
    assert sum(candidate_counts) < len(slots) / 20
