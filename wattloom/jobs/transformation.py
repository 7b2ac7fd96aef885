"""Transformation job: convert raw readings into a CSV training table."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.cards import CardMetadata, save_card, build_table_entries
from wattloom.operators.features import build_training_rows
from wattloom.operators.readings import get_series_points
from wattloom.sources.tables import create_small_dataframe
from wattloom.sources.workspace import checkpointed

# Name, type and description of each column in the training table.
COLUMNS = (
    ("site_id", "bigint", "The reporting site"),
    ("slot", "timestamp_ntz", "Start of the half hour, on the wall clock"),
    ("load_mw", "double", "The target: measured load, never filled in"),
    ("forecast_mw", "double", "Day-ahead forecast, else the load 24 hours earlier"),
    ("lag_1d_mw", "double", "Load 24 hours earlier, else forecast_mw"),
    ("lag_7d_mw", "double", "Load 168 hours earlier, else lag_1d_mw"),
    (
        "prev_day_mean_mw",
        "double",
        "Mean load of the previous calendar day, else forecast_mw",
    ),
    ("filled_count", "int", "How many of the four features above fell back"),
    ("obs_year", "int", "Year of the slot"),
    ("obs_month", "int", "Month of the slot, 1 to 12"),
    ("day_of_week", "int", "Day of the slot, Monday being 1"),
    ("half_hour", "int", "Place of the slot in its day, 0 to 47"),
)
_CSV_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def transform(
    readings: DataFrame,
    output_dir: str,
    metadata: CardMetadata = CardMetadata(name="training_table"),
) -> DataFrame:
    """Write ``training_table`` and its ``data_card.yaml``, and return the table as read back."""
    spark = readings.sparkSession
    training_rows = checkpointed(
        build_training_rows(get_series_points(readings, ["load_mw", "day_ahead_mw"]))
    )
    training_rows.write.options(**_CSV_OPTIONS).csv(
        f"{output_dir}/training_table", mode="overwrite"
    )

    data_dictionary = create_small_dataframe(
        spark, COLUMNS, "header_text string, type string, description string"
    )
    save_card(
        build_table_entries(training_rows, "slot", data_dictionary),
        metadata,
        f"{output_dir}/data_card.yaml",
    )
    return read_training_table(spark, output_dir)


def read_training_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by :func:`transform`, failing on rows that do not match the schema."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type, _ in COLUMNS)
    reader = spark.read.schema(schema).options(mode="FAILFAST", **_CSV_OPTIONS)
    return reader.csv(f"{output_dir}/training_table")
