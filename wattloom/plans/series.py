"""Anomaly detection, imputation and feature engineering for per-site time series.

All queries operate on points: readings with a load, deduplicated to the latest one for each site
and half-hour slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    month,
    when,
    year,
)

from wattloom.columns import NUMERIC_COLUMNS, SOURCES
from wattloom.functions.clock import (
    SLOTS_PER_DAY,
    SLOTS_PER_WEEK,
    half_hour,
    season,
    slot_to_date,
    slot_to_timestamp,
)
from wattloom.jobs.transformation import transform
from wattloom.models import imputation
from wattloom.models.examples import is_training
from wattloom.operators import series
from wattloom.operators.features import apply_scaling, fit_scaling, with_trend_features
from wattloom.operators.joins import lookup
from wattloom.operators.quantiles import exact_quantiles
from wattloom.operators.readings import get_series_points, with_slot_time
from wattloom.operators.smoothing import smooth_series
from wattloom.sources.tables import read_table, save_table
from wattloom.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    materialise_to_scratch,
)

MIN_STUCK_SLOTS = 6
MAX_INTERPOLATION_GAP = 12
IQR_MULTIPLIER = 1.5
MIN_PAIRS = 10
NEGLIGIBLE_TREND_MW = 1e-4


def _points(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("load_mw",)
) -> DataFrame:
    return get_series_points(read_table(spark, data_dir, "grid_readings"), columns)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of missing half-hour slots between consecutive points of each site."""
    missing_slots = col("missing_slots")
    return (
        series.with_gap_before(_points(spark, data_dir))
        .where(missing_slots > 0)
        .select(
            "site_id",
            slot_to_timestamp(col("slot_no") - missing_slots).alias("gap_start"),
            slot_to_timestamp(col("slot_no") - 1).alias("gap_end"),
            missing_slots.cast("long"),
            "load_before_mw",
            col("load_mw").alias("load_after_mw"),
        )
    )


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completeness per site and year, to help select series for modelling.

    ``coverage`` is the fraction of slots from the year's first point to its last that have
    a load, and ``complete_days`` counts the days that have all 48 slots.
    """
    slot_no = col("slot_no")
    daily_stats = (
        _points(spark, data_dir)
        .groupBy("site_id", slot_to_date(slot_no).alias("obs_day"))
        .agg(
            count("*").alias("size"),
            F.min(slot_no).alias("first"),
            F.max(slot_no).alias("last"),
        )
    )
    return daily_stats.groupBy("site_id", year("obs_day").alias("obs_year")).agg(
        slot_to_timestamp(F.min("first")).alias("first_slot"),
        slot_to_timestamp(F.max("last")).alias("last_slot"),
        F.sum("size").alias("point_count"),
        (F.sum("size") / (F.max("last") - F.min("first") + 1)).alias("coverage"),
        count("*").alias("day_count"),
        count_if(col("size") == SLOTS_PER_DAY).alias("complete_days"),
    )


def load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load changes between consecutive half-hour slots by season and time of day."""
    slot_no = col("slot_no")
    ramp = col("load_mw") - col("lag_30m_mw")
    return (
        series.with_lags(_points(spark, data_dir), {"lag_30m_mw": 1})
        .where(ramp.isNotNull())
        .groupBy(
            season(month(slot_to_date(slot_no))).alias("season"),
            half_hour(slot_no).alias("half_hour"),
        )
        .agg(
            count("*").alias("ramp_count"),
            avg(ramp).alias("mean_ramp_mw"),
            avg(F.abs(ramp)).alias("mean_size_mw"),
            F.min(ramp).alias("min_ramp_mw"),
            F.max(ramp).alias("max_ramp_mw"),
        )
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a meter reports a constant load for at least three hours without a gap."""
    return series.find_constant_runs(_points(spark, data_dir), MIN_STUCK_SLOTS).select(
        "site_id",
        slot_to_timestamp(col("run_start")).alias("run_start"),
        slot_to_timestamp(col("run_end")).alias("run_end"),
        "slot_count",
        "load_mw",
    )


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads outside their site's Tukey fences (1.5 IQR beyond the exact quartiles)."""
    loads = checkpointed(_points(spark, data_dir, ["reading_id", "load_mw"]))
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = exact_quantiles(
        loads, ["site_id"], "load_mw", {"q1": 0.25, "q3": 0.75}
    ).select(
        "site_id",
        (col("q1") - margin).alias("low_fence_mw"),
        (col("q3") + margin).alias("high_fence_mw"),
    )
    load = col("load_mw")
    side = when(load < col("low_fence_mw"), "low").when(
        load > col("high_fence_mw"), "high"
    )
    flagged_loads = lookup(loads, fences, ["site_id"]).withColumn("side", side)
    return with_slot_time(flagged_loads.where(isnotnull("side")))


def impute_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing production values per site, with no limit on gap length."""
    return with_slot_time(
        series.forward_fill(_points(spark, data_dir, SOURCES), SOURCES)
    )


def impute_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's loads with gaps of up to six hours linearly interpolated."""
    return with_slot_time(
        series.interpolate(_points(spark, data_dir), MAX_INTERPOLATION_GAP)
    )


def impute_seasonal_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each missing numeric value from the median for that time of day."""
    points = _points(spark, data_dir, NUMERIC_COLUMNS)
    return with_slot_time(series.compute_seasonal_medians(points, NUMERIC_COLUMNS))


def impute_from_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values from the row's other columns, with uncertainty estimates.

    The joint distribution is saved as ``model``. The ``hidden_cell_errors`` table reports the
    per-column imputation error of a separate model evaluated on held-out values.
    """
    key = ["site_id", "slot_no"]
    folder = resolve_output_folder(spark, output_dir, "impute_from_columns")
    points = materialise_to_scratch(_points(spark, data_dir, NUMERIC_COLUMNS))
    holdout_errors = imputation.hidden_cell_errors(points, key, NUMERIC_COLUMNS)
    save_table(holdout_errors, f"{folder}/hidden_cell_errors")
    model = imputation.fit(points, NUMERIC_COLUMNS)
    model.save(spark, f"{folder}/model")
    return with_slot_time(imputation.impute_missing(points, model, key))


def smoothed_load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's smoothed level and trend over the full history, continuing across gaps.

    ``expected_mw`` is the level predicted before observing the point's load, so it can be used
    as a feature without target leakage.
    """
    trend = when(F.abs("trend_mw") < NEGLIGIBLE_TREND_MW, 0.0).otherwise(
        col("trend_mw")
    )
    return with_slot_time(
        smooth_series(_points(spark, data_dir)).withColumn("trend_mw", trend)
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with calendar features, lags and rolling statistics of its site's load."""
    return with_slot_time(with_trend_features(_points(spark, data_dir)))


def standardise_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the numeric columns using only the training years' means and standard deviations.

    These statistics are saved as ``scaling`` so the same scaling can be applied to new data.
    """
    points = with_slot_time(_points(spark, data_dir, NUMERIC_COLUMNS))
    points = checkpointed(
        points.select(
            "site_id", "slot", is_training().alias("is_training"), *NUMERIC_COLUMNS
        )
    )
    scaling = save_table(
        fit_scaling(points.where("is_training"), NUMERIC_COLUMNS),
        f"{resolve_output_folder(spark, output_dir, 'standardise_measures')}/scaling",
    )
    return apply_scaling(points, scaling)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's load multiplicatively into trend, daily seasonality and remainder."""
    return with_slot_time(series.decompose(_points(spark, data_dir)))


def load_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's load autocorrelation at every lag up to one day, and at one week."""
    acf = series.compute_autocorrelations(
        _points(spark, data_dir), SLOTS_PER_DAY, [SLOTS_PER_WEEK]
    )
    return acf.where(col("pair_count") >= MIN_PAIRS)


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the transformation job to write a CSV of loads and imputed features with a data card."""
    readings = read_table(spark, data_dir, "grid_readings")
    return transform(
        readings, resolve_output_folder(spark, output_dir, "transformation")
    )
