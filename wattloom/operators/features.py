"""Features for load models. To avoid target leakage, none uses the current or a future load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofyear,
    isnull,
    lit,
    month,
    try_divide,
    year,
)

from wattloom.functions import clock
from wattloom.functions.cells import count_true
from wattloom.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from wattloom.functions.scores import sample_stddev
from wattloom.operators.reshape import aggregate_columns
from wattloom.operators.series import (
    previous_day_window,
    load_before,
    slot_range_window,
    with_bounded_windows,
)

TREND_ORIGIN = "2012-01-01"


def with_trend_features(points_df: DataFrame) -> DataFrame:
    """Add calendar features, three lags, and rolling statistics over the past day and week."""
    day = clock.slot_to_date(col("slot_no"))
    trailing_day_window = slot_range_window(-SLOTS_PER_DAY, -1)
    features = {
        "day_index": datediff(day, lit(TREND_ORIGIN)),
        "day_of_year": dayofyear(day),
        "is_weekend": clock.is_weekend(day),
        "lag_30m_mw": load_before(1),
        "lag_1d_mw": load_before(SLOTS_PER_DAY),
        "lag_7d_mw": load_before(SLOTS_PER_WEEK),
        "count_1d": count("*").over(trailing_day_window),
        "mean_1d_mw": avg("load_mw").over(trailing_day_window),
        "min_1d_mw": F.min("load_mw").over(trailing_day_window),
        "max_1d_mw": F.max("load_mw").over(trailing_day_window),
        "mean_7d_mw": avg("load_mw").over(slot_range_window(-SLOTS_PER_WEEK, -1)),
    }
    return with_bounded_windows(points_df, features, back=SLOTS_PER_WEEK)


def build_training_rows(points_df: DataFrame) -> DataFrame:
    """Build null-free training rows for a day-ahead model from load and forecast series.

    The forecast and the 1-day lag are imputed from each other; rows missing both are dropped.
    The 7-day lag falls back to the 1-day lag, and the previous day's mean to the forecast.
    ``filled_count`` is the number of these four features that were imputed.
    """
    lag_features = {
        "lag_1d_mw": load_before(SLOTS_PER_DAY),
        "lag_7d_mw": load_before(SLOTS_PER_WEEK),
        "prev_day_mean_mw": avg("load_mw").over(previous_day_window()),
    }
    forecast = coalesce("day_ahead_mw", "lag_1d_mw")
    lag_1d = coalesce("lag_1d_mw", "day_ahead_mw")
    slot_no = col("slot_no")
    day = clock.slot_to_date(slot_no)
    return (
        with_bounded_windows(points_df, lag_features, back=SLOTS_PER_WEEK)
        .where(forecast.isNotNull())
        .select(
            "site_id",
            clock.slot_to_timestamp(slot_no).alias("slot"),
            "load_mw",
            forecast.alias("forecast_mw"),
            lag_1d.alias("lag_1d_mw"),
            coalesce("lag_7d_mw", lag_1d).alias("lag_7d_mw"),
            coalesce("prev_day_mean_mw", forecast).alias("prev_day_mean_mw"),
            count_true(map(isnull, ["day_ahead_mw", *lag_features])).alias(
                "filled_count"
            ),
            year(day).alias("obs_year"),
            month(day).alias("obs_month"),
            clock.day_of_week(day).alias("day_of_week"),
            clock.half_hour(slot_no).alias("half_hour"),
        )
    )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``mean`` and sample standard deviation ``std``."""

    def build_aggregates(name: str) -> list[Column]:
        return [avg(name).alias("mean"), sample_stddev(col(name)).alias("std")]

    return aggregate_columns(df, [], columns, build_aggregates)


def apply_scaling(df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Standardise columns using :func:`fit_scaling` output. Zero-variance columns become null."""
    return df.withColumns(
        {
            name: try_divide(col(name) - lit(mean), lit(std))
            for name, mean, std in scaling_df.select(
                "column_name", "mean", "std"
            ).collect()
        }
    )
