"""Evaluate the published load forecasts and generate new ones from historical load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    least,
    lit,
    rank,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from wattloom.columns import FORECASTS
from wattloom.functions.clock import SLOTS_PER_DAY
from wattloom.functions.scores import (
    METRIC_NAMES,
    regression_metrics,
    rmse,
    has_multiple_values,
)
from wattloom.models.examples import is_training
from wattloom.models.forecasting import forecast_ahead
from wattloom.models.hierarchy import build_grid_levels, reconcile
from wattloom.operators.joins import lookup
from wattloom.operators.quantiles import rank_distinct_values, value_at
from wattloom.operators.readings import (
    get_dated_readings,
    get_series_points,
    drop_missing_area,
    with_slot_time,
)
from wattloom.operators.reshape import aggregate_columns
from wattloom.operators.series import with_lags
from wattloom.sources.tables import read_table
from wattloom.sources.workspace import checkpointed

NAIVE_FORECASTS = {"previous_slot": 1, "previous_day": SLOTS_PER_DAY}
MIN_AREA_POINTS = 48
INTERVAL_PERCENTILES = {"low_error_mw": 5, "high_error_mw": 95}


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly bias, MAE, MSE, RMSE and R2 per published forecast, including duplicates."""

    def build_metrics(name: str) -> list[Column]:
        metrics = regression_metrics(col(name), col("load_mw"), "bias", *METRIC_NAMES)
        return [count(name).alias("pair_count"), *metrics]

    readings = get_dated_readings(read_table(spark, data_dir, "grid_readings"))
    yearly = aggregate_columns(
        readings, ["obs_year"], FORECASTS, build_metrics, label="forecast_name"
    )
    return yearly.where(col("pair_count") > 0)


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the published forecasts against two naive baselines in each area.

    The baselines repeat the load of the previous slot or day. All four are evaluated on the same
    points, and ``relative_rmse`` is each RMSE divided by that of the previous-day baseline.
    """
    forecast_names = [*FORECASTS, *NAIVE_FORECASTS]
    points = get_series_points(
        read_table(spark, data_dir, "grid_readings"), ["area", "load_mw", *FORECASTS]
    )

    def build_metrics(name: str) -> list[Column]:
        metrics = regression_metrics(col(name), col("load_mw"), "mae", "rmse", "mse")
        return [count("*").alias("point_count"), *metrics]

    complete_points = with_lags(points, NAIVE_FORECASTS).dropna()
    area_metrics = aggregate_columns(
        complete_points, ["area"], forecast_names, build_metrics, label="forecast_name"
    )
    area_window = Window.partitionBy("area")
    baseline_rmse = F.max(
        when(col("forecast_name") == "previous_day", col("rmse"))
    ).over(area_window)
    return area_metrics.withColumns(
        {
            "forecast_rank": rank().over(area_window.orderBy("mse")),
            "relative_rmse": try_divide("rmse", baseline_rmse),
        }
    ).drop("mse")


def area_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress load on the day-ahead forecast per area and compare raw and fitted RMSE.

    Each fit is an aggregation, so a large area is distributed across all tasks. Errors are computed
    in a second pass, as deriving them from the same sums would cause catastrophic cancellation.
    """
    load = col("load_mw")
    forecast = col("day_ahead_mw")
    readings = read_table(spark, data_dir, "grid_readings")
    pairs = checkpointed(
        drop_missing_area(
            get_series_points(readings, ["area", "load_mw", "day_ahead_mw"])
        ).where(forecast.isNotNull())
    )
    coefficients = (
        pairs.groupBy("area")
        .agg(
            regr_slope(load, forecast).alias("slope"),
            regr_intercept(load, forecast).alias("intercept"),
            ((count("*") >= MIN_AREA_POINTS) & has_multiple_values(forecast)).alias(
                "can_be_fitted"
            ),
        )
        .where("can_be_fitted")
    )
    corrected = col("intercept") + col("slope") * forecast
    return (
        lookup(pairs, coefficients, ["area"])
        .groupBy("area")
        .agg(
            count("*").alias("point_count"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            rmse(forecast, load).alias("raw_rmse"),
            least(rmse(corrected, load), rmse(forecast, load)).alias("fitted_rmse"),
            *regression_metrics(corrected, load, "r2"),
        )
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly 90% prediction intervals for the day-ahead forecast and their coverage.

    The bounds are empirical error quantiles from the training years, without interpolation.
    Coverage is measured on the test years.
    """
    readings = read_table(spark, data_dir, "grid_readings")
    errors = checkpointed(
        with_slot_time(get_series_points(readings, ["load_mw", "day_ahead_mw"]))
        .where(isnotnull("day_ahead_mw"))
        .select(
            hour("slot").alias("obs_hour"),
            is_training().alias("is_training"),
            (col("load_mw") - col("day_ahead_mw")).alias("error"),
        )
    )
    group_size = col("values_in_group")
    hourly_intervals = (
        rank_distinct_values(errors.where("is_training"), ["obs_hour"], "error")
        .groupBy("obs_hour")
        .agg(
            F.max(group_size).alias("train_count"),
            *(
                value_at("error", ceil(group_size * percentile / 100) - 1).alias(name)
                for name, percentile in INTERVAL_PERCENTILES.items()
            ),
        )
    )
    is_test = ~col("is_training")
    is_covered = col("error").between(*map(col, INTERVAL_PERCENTILES))
    return (
        errors.join(broadcast(hourly_intervals), "obs_hour")
        .groupBy(*hourly_intervals.columns)
        .agg(
            count_if(is_test).alias("test_count"),
            count_if(is_test & is_covered).alias("covered_count"),
        )
        .withColumn("coverage", try_divide("covered_count", "test_count"))
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each site's next 24 hours from its latest load and previous-day lags."""
    loads = get_series_points(read_table(spark, data_dir, "grid_readings"))
    return forecast_ahead(
        loads, lags=(1, SLOTS_PER_DAY, SLOTS_PER_DAY + 1), steps=SLOTS_PER_DAY
    )


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site, area and grid forecasts with the smallest adjustment that makes them add up.

    ``base_mw`` is each node's day-ahead forecast, bias-corrected using its own previous-day error.
    Points without an area or a forecast are excluded.
    """
    columns = ["area", "load_mw", "day_ahead_mw"]
    points = get_series_points(read_table(spark, data_dir, "grid_readings"), columns)
    levels = reconcile(
        build_grid_levels(drop_missing_area(points).where(isnotnull("day_ahead_mw")))
    )
    node_names = {
        "site": col("site_id").cast("string"),
        "area": col("area"),
        "total": lit("all"),
    }
    value_columns = (
        "site_count",
        "load_mw",
        "day_ahead_mw",
        "base_mw",
        "reconciled_mw",
    )
    nodes = (
        level.select(
            "slot_no",
            lit(kind).alias("node_kind"),
            name.alias("node_name"),
            *value_columns,
        )
        for level, (kind, name) in zip(levels, node_names.items(), strict=True)
    )
    return with_slot_time(reduce(DataFrame.union, nodes))
