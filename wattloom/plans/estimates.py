"""Low-cost approximate profiles of the readings that have a load value."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.columns import LABEL_COLUMNS, NUMERIC_COLUMNS, TEXT_MEASURES
from wattloom.operators import sketches
from wattloom.operators.readings import get_dated_readings, loaded, drop_missing_area
from wattloom.sources.intake import IngestLedger
from wattloom.sources.tables import read_table, save_table
from wattloom.sources.workspace import resolve_output_folder

PERCENTILES = (1, 25, 50, 75, 99)
MIN_FREQUENT_SHARE = 0.01


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and missing values per column, and estimate distinct counts within 5%."""
    return sketches.estimate_distinct(
        loaded(read_table(spark, data_dir, "grid_readings"))
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, p1 and p99 per numeric column and area, within 0.5% rank error."""
    readings = drop_missing_area(loaded(read_table(spark, data_dir, "grid_readings")))
    return sketches.estimate_percentiles(
        readings, ["area"], NUMERIC_COLUMNS, PERCENTILES
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a text column, such as ``ND`` or ``0``."""
    readings = loaded(read_table(spark, data_dir, "grid_readings"))
    return sketches.estimate_frequent_values(
        readings, LABEL_COLUMNS + TEXT_MEASURES, MIN_FREQUENT_SHARE
    )


def merged_yearly_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each numeric column's cumulative profile per year by merging yearly summaries.

    The summaries are saved under ``yearly_summaries``. A later run with the same ``output_dir``
    incrementally merges new readings into them, even if the table no longer has the old ones.
    """
    output_folder = resolve_output_folder(spark, output_dir, "merged_yearly_profiles")
    ledger = IngestLedger(spark, output_folder, "grid_readings")

    def update_summaries(readings: DataFrame, path: str) -> None:
        summaries = sketches.build_period_summaries(
            get_dated_readings(readings), NUMERIC_COLUMNS, "obs_year"
        )
        if previous_path := ledger.latest():
            combined = summaries.unionByName(spark.read.parquet(previous_path))
            summaries = sketches.merge_summaries(combined, "obs_year")
        save_table(summaries, path)

    ledger.take(data_dir, f"{output_folder}/yearly_summaries", update_summaries)
    profiles = sketches.compute_cumulative_profiles(
        spark.read.parquet(ledger.latest()), "obs_year"
    )
    return profiles.withColumnRenamed("obs_year", "through_year")
