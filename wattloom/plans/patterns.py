"""Unsupervised time series pattern detection: level shifts, periodicity and discords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattloom.functions.clock import slot_to_timestamp
from wattloom.operators.discords import find_top_discords
from wattloom.operators.readings import get_series_points
from wattloom.operators.segments import compute_daily_levels, detect_level_segments
from wattloom.operators.spectra import compute_periodogram, flag_dominant_frequency
from wattloom.sources.tables import read_table

MIN_POINTS_PER_DAY = 40
NEGLIGIBLE_POWER = 1e-8
SUBSEQUENCE_SLOTS = 12
DISCORDS_PER_SITE = 3


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_series_points(read_table(spark, data_dir, "grid_readings"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each site's load at sustained level shifts and report the size of each shift.

    Only days with at least 40 points are used, and a segment spans at least seven such days.
    """
    return detect_level_segments(
        compute_daily_levels(_points(spark, data_dir), MIN_POINTS_PER_DAY)
    )


def load_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each site's load variance explained by each period down to two hours.

    Gaps are preserved and not imputed. ``strongest`` marks the site's dominant frequency.
    """
    power = when(col("power") < NEGLIGIBLE_POWER, 0.0).otherwise(col("power"))
    return flag_dominant_frequency(
        compute_periodogram(_points(spark, data_dir)).withColumn("power", power)
    )


def unusual_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's top three discords: six-hour subsequences least like any in its history."""
    return find_top_discords(
        _points(spark, data_dir), SUBSEQUENCE_SLOTS, DISCORDS_PER_SITE
    ).select(
        "site_id",
        "unusual_rank",
        slot_to_timestamp(col("start")).alias("start_slot"),
        slot_to_timestamp(col("match")).alias("match_slot"),
        "distance_mw",
    )
