"""Exact statistics over the stored readings with a non-null load, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from wattloom.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from wattloom.operators import profile
from wattloom.operators.distributions import (
    compute_histograms,
    compute_pairwise_correlations,
    compute_period_drift,
)
from wattloom.operators.readings import get_dated_readings, loaded, drop_missing_area
from wattloom.operators.reshape import name_at
from wattloom.operators.windows import with_group_windows, sum_before
from wattloom.sources.tables import read_table
from wattloom.sources.workspace import resolve_output_folder

HISTOGRAM_BINS = 20


def _read_loaded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(read_table(spark, data_dir, "grid_readings"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    numeric_readings = _read_loaded_readings(spark, data_dir).select(*NUMERIC_COLUMNS)
    return profile.profile_table(numeric_readings).select(
        "column_name", "present_count", *profile.SUMMARY_COLUMNS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null, distinct, duplicate and missing values in each data column."""
    counts = profile.value_counts(_read_loaded_readings(spark, data_dir), DATA_COLUMNS)
    statistics = profile.build_column_profiles(
        profile.count_cells(counts), DATA_COLUMNS
    )
    return statistics.select("column_name", "column_position", *profile.QUALITY_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each data column's distinct values and their counts, numbered by first appearance."""
    counts = profile.value_counts(
        _read_loaded_readings(spark, data_dir), DATA_COLUMNS, order="reading_id"
    ).where(profile.has_value())
    numbered = with_group_windows(
        counts, ["position"], ["first_seen"], earlier=sum_before(lit(1))
    )
    return numbered.select(
        name_at(DATA_COLUMNS).alias("column_name"),
        (col("earlier") + 1).alias("appearance"),
        when(isnull("value_number"), col("value_text")).alias("value_text"),
        "value_number",
        "value_count",
        col("first_seen").alias("first_reading_id"),
    )


def area_data_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each area separately so that areas can be compared column by column.

    Writes the data cards to ``area_cards`` as JSON, one line per area, and returns them reloaded.
    """
    readings = drop_missing_area(_read_loaded_readings(spark, data_dir))
    counts = profile.value_counts(readings, DATA_COLUMNS, by=["area"])
    stat_columns = ("missing_count", "unique_count", *profile.SUMMARY_COLUMNS)
    feature = struct(
        name_at(DATA_COLUMNS).alias("name"), struct(*stat_columns).alias("stats")
    ).alias("feature")
    card_struct = struct(
        F.max(col("present_count") + col("missing_count")).alias("instance_count"),
        count("*").alias("feature_count"),
        sort_array(collect_list(struct("position", feature))).feature.alias(
            "feature_list"
        ),
    )
    cards = (
        profile.summarise(counts, ["area", "position"])
        .groupBy("area")
        .agg(card_struct.alias("data"))
    )

    path = f"{resolve_output_folder(spark, output_dir, 'area_data_cards')}/area_cards"
    cards.write.json(path, mode="overwrite")
    return (
        spark.read.json(path, cards.schema)
        .select("area", "data.instance_count", inline("data.feature_list"))
        .select("area", col("name").alias("column_name"), "instance_count", "stats.*")
    )


def profile_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile a stored table of any schema. Results are exact even for high-cardinality columns."""
    return profile.profile_table(read_table(spark, data_dir, table)).select(
        "column_name",
        "column_position",
        "is_numeric",
        "present_count",
        "missing_count",
        "unique_count",
        *profile.SUMMARY_COLUMNS,
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each numeric column."""
    return compute_histograms(
        _read_loaded_readings(spark, data_dir), NUMERIC_COLUMNS, HISTOGRAM_BINS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the load, forecasts and production sources."""
    return compute_pairwise_correlations(
        _read_loaded_readings(spark, data_dir), NUMERIC_COLUMNS
    )


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for each numeric column."""
    readings = get_dated_readings(read_table(spark, data_dir, "grid_readings"))
    return compute_period_drift(readings, NUMERIC_COLUMNS, "obs_year")
