"""Training examples for the load models, and their time-based train/test split.

An example has a ``site_id``, a ``slot``, the target ``load_mw`` and the features of its task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, hour, isnotnull, when, year

from wattloom.functions.clock import SLOTS_PER_DAY, is_weekend
from wattloom.operators.readings import get_series_points, with_slot_time
from wattloom.operators.series import (
    load_before,
    slot_range_window,
    with_lags,
    with_bounded_windows,
)

TARGET = "load_mw"
PREDICTION = "predicted_mw"
FIRST_TEST_YEAR = 2022
VALIDATION_YEARS = (2019, 2020, 2021)


@dataclass(frozen=True)
class Task:
    """The feature set of a prediction task: a published forecast, a lagged load and any others."""

    forecast: str
    earlier_load: str
    others: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """The names of all features."""
        return (self.forecast, self.earlier_load, *self.others)


DAY_AHEAD = Task("day_ahead_mw", "lag_1d_mw", ("hour", "weekend"))
NEXT_SLOT = Task("same_day_mw", "lag_30m_mw", ("last_error_mw", "hour", "weekend"))
# All features of the training table, plus a weekend indicator.
FROM_TRAINING_TABLE = Task(
    "forecast_mw",
    "lag_1d_mw",
    (
        "lag_7d_mw",
        "prev_day_mean_mw",
        "filled_count",
        "obs_year",
        "obs_month",
        "day_of_week",
        "half_hour",
        "weekend",
    ),
)


def is_training() -> Column:
    """Return whether a slot is in the training years. Later years are held out for testing."""
    return year("slot") < FIRST_TEST_YEAR


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the ``hour`` of the slot and a 0/1 ``weekend`` indicator."""
    return df.withColumns(
        {"hour": hour("slot"), "weekend": is_weekend(col("slot")).cast("int")}
    )


def day_ahead_examples(
    readings: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build examples from the points that have a day-ahead forecast and a 24-hour lagged load.

    ``passthrough_cols`` lists additional columns of the readings to keep, which may be null.
    """
    points = get_series_points(readings, [TARGET, "day_ahead_mw", *passthrough_cols])
    return _build_complete_examples(
        with_lags(points, {"lag_1d_mw": SLOTS_PER_DAY}), DAY_AHEAD
    )


def next_slot_examples(readings: DataFrame) -> DataFrame:
    """Build examples from the points that have a same-day forecast and a 30-minute lagged load.

    ``last_error_mw`` is the previous slot's load minus its forecast, or 0 if it had no forecast.
    """
    previous_forecast = first("same_day_mw").over(slot_range_window(-1, -1))
    lag_features = {
        "lag_30m_mw": load_before(1),
        "last_error_mw": when(
            previous_forecast > 0, load_before(1) - previous_forecast
        ).otherwise(0.0),
    }
    points = get_series_points(readings, [TARGET, "same_day_mw"])
    return _build_complete_examples(
        with_bounded_windows(points, lag_features, back=1), NEXT_SLOT
    )


def _build_complete_examples(df: DataFrame, task: Task) -> DataFrame:
    complete_df = df.where(isnotnull(task.forecast) & isnotnull(task.earlier_load))
    return with_calendar_features(with_slot_time(complete_df))
