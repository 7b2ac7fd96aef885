"""Schemas and I/O for stored tables. Each is a file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.columns import (
    FORECASTS,
    LABEL_COLUMNS,
    NUMERIC_COLUMNS,
    SOURCES,
    TEXT_MEASURES,
)


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "export_lines": "file_name string, line_no bigint, line_text string",
    "grid_readings": (
        f"reading_id bigint, site_id bigint, {columns_ddl(LABEL_COLUMNS, 'string')}, "
        f"{columns_ddl(NUMERIC_COLUMNS, 'double')}, {columns_ddl(TEXT_MEASURES, 'string')}"
    ),
    "reading_updates": (
        "update_id bigint, site_id bigint, area string, slot timestamp_ntz, "
        "received_at timestamp_ntz, status string, "
        f"{columns_ddl(('load_mw', *FORECASTS, *SOURCES), 'double')}"
    ),
    "grid_sites": (
        "site_id bigint, site_name string, area string, latitude double, longitude double"
    ),
    "series_lines": "file_name string, line_no bigint, line_text string",
    "file_sites": "file_name string, site_id bigint",
    "column_dictionary": "header_text string, description string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a stored table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
