"""Helpers for tables loaded from export files, whose schema depends on the source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from wattloom.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from wattloom.functions.cells import column, to_number
from wattloom.operators.joins import lookup


def text_in(table: DataFrame, name: str) -> Column:
    """Return a column cast to string, or null if the column is missing."""
    return (column(name) if name in table.columns else lit(None)).cast("string")


def number_in(table: DataFrame, name: str) -> Column:
    """Return a column as a number, regardless of its stored type."""
    return (
        column(name)
        if (name, "double") in table.dtypes
        else to_number(text_in(table, name))
    )


def as_readings(table: DataFrame, file_sites_df: DataFrame | None = None) -> DataFrame:
    """Conform a loaded table to the stored readings schema.

    Each export file covers one site but does not identify it. ``file_sites_df`` maps
    ``file_name`` to ``site_id`` so that a series can span multiple files. An unmapped file is
    treated as a separate site, with the hash of its name as the id.
    """

    def cast_column(name: str) -> Column:
        return (number_in if name in NUMERIC_COLUMNS else text_in)(table, name).alias(
            name
        )

    typed_df = table.select("row_index", "file_name", *map(cast_column, DATA_COLUMNS))
    site_id = xxhash64("file_name")
    if file_sites_df is not None:
        typed_df = lookup(
            typed_df,
            file_sites_df.select("file_name", "site_id"),
            ["file_name"],
            "left",
        )
        site_id = coalesce("site_id", site_id)
    return typed_df.select(
        col("row_index").alias("reading_id"), site_id.alias("site_id"), *DATA_COLUMNS
    )
