"""Least-squares periodogram for series with gaps (Lomb, 1976; Zechmeister and Kürster, 2009).

Fitting a sinusoid at one frequency requires three sums over a site's points: the complex sinusoid
times the load, the sinusoid itself, and its square. Evaluating all frequencies directly would be
quadratic in the series length. However, the sums are mergeable and the points lie on a grid of
days and half hours, which allows a two-stage computation:

1. Each of a site's 48 times of day forms a daily series. An FFT gives its sums for all frequencies
   up to one cycle per day. Gaps are zero-filled and contribute nothing.
2. At a fixed time of day, higher frequencies alias to these, differing only in phase. For each
   frequency band, the 48 partial sums are therefore phase-shifted and added.

No task holds more of a site's data than one time of day or one frequency band.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    equal_null,
    isnotnull,
    rint,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.clock import SLOTS_PER_DAY, day_no, half_hour
from wattloom.functions.scores import has_multiple_values
from wattloom.operators.joins import lookup
from wattloom.operators.packs import map_packs, pack
from wattloom.sources.tables import columns_ddl
from wattloom.sources.workspace import materialise_to_scratch

_FREQUENCIES_PER_BAND = 256
# Frequency multiplier for each of the three sums.
_HARMONICS = np.array([1, 1, 2])
_MEAN_COLUMNS = ("load_cos", "load_sin", "cos", "sin", "double_cos", "double_sin")
# Below this determinant, the fit is too ill-conditioned to estimate amplitude and phase.
_MIN_DETERMINANT = 1e-4
# Powers equal to this many decimals are ties: they differ only by rounding error, as aliases do.
_TIE_DECIMALS = 12


def compute_periodogram(
    points: DataFrame, most_per_day: int = 12, min_points: int = 48
) -> DataFrame:
    """Compute ``power``, the fraction of variance explained, per site and ``frequency_no``.

    Frequencies are measured in cycles over the site's date span, rounded up to whole weeks, and go
    up to ``most_per_day`` cycles per day. The power is null if the load is constant or the fit is
    ill-conditioned. Sites with fewer than ``min_points`` points are excluded.
    """
    slot = col("slot_no")
    load = col("load_mw")
    keys = ["site_id", "half_hour"]
    grid_points = materialise_to_scratch(
        points.withColumns({"day_no": day_no(slot), "half_hour": half_hour(slot)})
    )
    site_stats = grid_points.groupBy("site_id").agg(
        F.count("*").alias("point_count"),
        (ceil((F.max("day_no") - F.min("day_no") + 1) / 7) * 7).alias("span_days"),
        avg(load).alias("mean_mw"),
        when(has_multiple_values(load), var_pop(load)).alias("variance"),
    )
    site_stats = site_stats.where(col("point_count") >= min_points)
    site_columns = ["site_id", "point_count", "span_days", "variance"]
    partial_sums = map_packs(
        lookup(
            pack(grid_points, keys, ["day_no", "load_mw"]),
            site_stats,
            ["site_id"],
            skewed=False,
        ),
        [*site_columns, "half_hour"],
        _partial_fourier_sums,
        ["span_days", "mean_mw", "day_no", "load_mw"],
        "lowest int, sums array<double>",
    )
    means = map_packs(
        pack(partial_sums, [*site_columns, "lowest"], ["half_hour", "sums"]),
        site_columns,
        partial(_merge_fourier_sums, most_per_day),
        ["span_days", "point_count", "lowest", "half_hour", "sums"],
        f"frequency_no int, {columns_ddl(_MEAN_COLUMNS, 'double')}",
    )
    period = (24 * col("span_days") / col("frequency_no")).alias("period_hours")
    return means.select(
        "site_id",
        "frequency_no",
        period,
        "point_count",
        _spectral_power().alias("power"),
    )


def flag_dominant_frequency(periodogram: DataFrame) -> DataFrame:
    """Flag each site's highest power as ``strongest``, breaking ties by lowest frequency."""
    periodogram = materialise_to_scratch(periodogram)
    sort_key = struct(-rint(col("power") * 10.0**_TIE_DECIMALS), "frequency_no")
    non_null_powers = periodogram.where(isnotnull("power"))
    peaks = non_null_powers.groupBy("site_id").agg(
        F.min(sort_key)["frequency_no"].alias("peak")
    )
    with_peaks = lookup(periodogram, peaks, ["site_id"], "left")
    return with_peaks.withColumn("strongest", equal_null("frequency_no", "peak")).drop(
        "peak"
    )


def _partial_fourier_sums(
    span_days: int, mean: float, days: np.ndarray, loads: np.ndarray
) -> Iterator[tuple]:
    """Yield each band's lowest frequency and its complex sums, encoded as pairs of doubles.

    Every sinusoid is periodic over the span, so the origin of the day index is arbitrary.
    """
    grid = np.zeros((2, span_days))
    grid[0, days % span_days], grid[1, days % span_days] = loads - mean, 1
    spectra = np.fft.ifft(grid, norm="forward")
    for lowest in range(1, span_days + 1, _FREQUENCIES_PER_BAND):
        band = np.arange(lowest, min(lowest + _FREQUENCIES_PER_BAND, span_days + 1))
        sums = spectra[[0, 1, 1], np.outer(band, _HARMONICS) % span_days]
        yield [lowest], sums.reshape(1, -1).view(float)


def _merge_fourier_sums(
    most_per_day: int,
    span_days: int,
    count: int,
    lowest: int,
    times: np.ndarray,
    sums: np.ndarray,
) -> Iterator[tuple]:
    """Merge partial Fourier sums into means over all of a site's points.

    Covers the given band and the higher bands offset from it by whole cycles per day.
    """
    sums = sums.view(complex).reshape(len(times), -1, len(_HARMONICS))
    band = lowest + np.arange(sums.shape[1])
    cycle_offsets = np.arange(most_per_day)

    def phase_factors(cycles_per_day: np.ndarray) -> np.ndarray:
        cycles = np.einsum(
            "t,f,h->tfh", times / SLOTS_PER_DAY, cycles_per_day, _HARMONICS
        )
        return np.exp(2j * np.pi * cycles)

    totals = np.einsum(
        "teh,tfh->efh",
        phase_factors(cycle_offsets),
        phase_factors(band / span_days) * sums,
        order="C",
    )
    means = totals.view(float).reshape(-1, len(_MEAN_COLUMNS)) / count
    yield np.add.outer(cycle_offsets * span_days, band).ravel(), *means.T


def _spectral_power() -> Column:
    """Compute the R-squared of load regressed on a cosine and a sine, from their covariances."""
    load_cos, load_sin, cos, sin, double_cos, double_sin = map(col, _MEAN_COLUMNS)
    cos_cos = (1 + double_cos) / 2 - cos * cos
    sin_sin = (1 - double_cos) / 2 - sin * sin
    cos_sin = double_sin / 2 - cos * sin
    determinant = cos_cos * sin_sin - cos_sin * cos_sin
    explained = (
        sin_sin * load_cos**2
        + cos_cos * load_sin**2
        - 2 * cos_sin * load_cos * load_sin
    )
    r_squared = try_divide(explained, determinant * col("variance"))
    return when(
        determinant >= _MIN_DETERMINANT, when(r_squared > 1, 1.0).otherwise(r_squared)
    )
