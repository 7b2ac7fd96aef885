"""The views of the raw readings that most jobs start from."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, month, year

from wattloom.functions.cells import is_present, nan_to_null
from wattloom.functions.clock import (
    parse_date,
    parse_slot,
    parse_slot_no,
    slot_to_timestamp,
)
from wattloom.operators.reshape import with_computed_once


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    return rows.withColumns(
        {name: nan_to_null(name) for name, kind in rows.dtypes if kind == "double"}
    )


def loaded(readings: DataFrame) -> DataFrame:
    """The rows that have a load, with null for NaN.

    As a rule this drops the rows at :15 and :45, which carry forecasts only.
    """
    return replace_nan_with_null(readings.where(is_present("load_mw")))


def _with_parsed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    return with_computed_once(rows, name, value).where(col(name).isNotNull())


def with_calendar(rows: DataFrame) -> DataFrame:
    """The rows with a readable ``obs_date``, as ``obs_day``, ``obs_year`` and ``obs_month``."""
    return _with_parsed(rows, "obs_day", parse_date(col("obs_date"))).withColumns(
        {"obs_year": year("obs_day"), "obs_month": month("obs_day")}
    )


def get_dated_readings(readings: DataFrame) -> DataFrame:
    """The loaded rows with a readable date, with their calendar columns."""
    return with_calendar(loaded(readings))


def get_timestamped_readings(readings: DataFrame) -> DataFrame:
    """The loaded rows with a readable date and time, at any minute, as ``slot``."""
    return _with_parsed(
        loaded(readings), "slot", parse_slot(col("obs_date"), col("obs_time"))
    )


def get_series_points(
    readings: DataFrame, columns: Sequence[str] = ("load_mw",)
) -> DataFrame:
    """Each site's series: one row per ``site_id`` and ``slot_no``, with the given columns.

    Of the loaded rows that a site sent for one half hour, the last one counts. Being an
    aggregate, this collapses the copies of a slot before they are shuffled.
    """
    slot_no = parse_slot_no(col("obs_date"), col("obs_time"))
    return (
        _with_parsed(loaded(readings), "slot_no", slot_no)
        .groupBy("site_id", "slot_no")
        .agg(*(max_by(name, "reading_id").alias(name) for name in columns))
    )


def with_slot_time(rows: DataFrame) -> DataFrame:
    """Put the timestamp ``slot`` in the place of ``slot_no``."""
    timestamps = rows.withColumn("slot_no", slot_to_timestamp(col("slot_no")))
    return timestamps.withColumnRenamed("slot_no", "slot")


def drop_missing_area(rows: DataFrame) -> DataFrame:
    """The rows that name an area."""
    return rows.where(col("area").isNotNull())
