"""Ingest export files into stored tables and into one continuous time series per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wattloom.columns import FORECASTS, HEADERS, NUMERIC_COLUMNS, SOURCES
from wattloom.functions.cells import to_number
from wattloom.functions.clock import SLOTS_PER_DAY, parse_slot, parse_slot_no
from wattloom.functions.lines import ExportFormat
from wattloom.operators.joins import lookup
from wattloom.operators.loaded_tables import as_readings
from wattloom.operators.readings import with_slot_time
from wattloom.operators.series import with_lags
from wattloom.sources.exports import read_exports, read_lines
from wattloom.sources.tables import read_table, save_table, table_path
from wattloom.sources.workspace import materialise_to_scratch


def import_exports(
    spark: SparkSession,
    pattern: str,
    data_dir: str,
    file_sites: DataFrame | None = None,
    form: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Write the files' lines to ``export_lines`` and rows with a load value to ``grid_readings``.

    ``file_sites`` maps files to sites, as in :func:`as_readings`. Existing tables are never
    overwritten. Returns the row count of each table.
    """

    def write_and_count(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(data_dir, name), mode="errorifexists")
        stored = read_table(spark, data_dir, name)
        return stored.agg(lit(name).alias("table_name"), count("*").alias("row_count"))

    line_counts = write_and_count("export_lines", read_lines(spark, pattern, form))
    with read_exports(spark, pattern, form).table(HEADERS, NUMERIC_COLUMNS) as loaded:
        return line_counts.union(
            write_and_count("grid_readings", as_readings(loaded, file_sites))
        )


def import_series(
    spark: SparkSession,
    pattern: str,
    file_sites: DataFrame,
    sites: DataFrame,
    output_dir: str,
    form: ExportFormat = ExportFormat(),
    keep_cells: bool = False,
) -> DataFrame:
    """Merge each site's files into one half-hourly time series, saved and returned as ``series``.

    ``file_sites`` maps ``file_name`` to ``site_id``, and ``sites`` provides ``site_name``. Rows are
    deduplicated per site and slot, keeping the last by file name and line; ``file_count`` is the
    number of files containing that slot. Invalid rows that have a load value are written to
    ``quarantine`` with a rejection reason. With ``keep_cells``, the ``delivered`` struct holds all
    of a row's cells as strings.
    """
    measures = (*FORECASTS, *SOURCES)
    columns = {name: HEADERS[name] for name in ("obs_date", "obs_time", *measures)}
    datetime_columns = col("obs_date"), col("obs_time")
    rejection_reason = (
        when(isnull("site_id"), "unmapped_file")
        .when(isnull("load_mw"), "load_not_a_number")
        .when(isnotnull("slot_no"), None)
        .when(parse_slot(*datetime_columns).isNull(), "bad_slot")
        .otherwise("off_the_half_hour")
    )
    exports = read_exports(spark, pattern, form)
    raw_columns = exports.column_names() if keep_cells else {}
    cell_columns = {
        f"cell_{index}": header for index, header in enumerate(raw_columns.values())
    }
    extra_columns = ["delivered"] if cell_columns else []
    with exports.table(
        {"load_text": HEADERS["load_mw"], **columns, **cell_columns}, measures
    ) as loaded:
        if cell_columns:
            raw_record = struct(
                *(
                    col(cell).alias(name)
                    for cell, name in zip(cell_columns, raw_columns)
                )
            )
            loaded = loaded.withColumn("delivered", raw_record).drop(*cell_columns)
        parsed_rows = materialise_to_scratch(
            lookup(
                loaded, file_sites.select("file_name", "site_id"), ["file_name"], "left"
            )
            .withColumn("load_mw", to_number(col("load_text")))
            .withColumn("slot_no", parse_slot_no(*datetime_columns))
            .withColumn("reason", rejection_reason)
        )
    rejected_rows = parsed_rows.where(isnotnull("reason")).drop("load_mw", "slot_no")
    save_table(rejected_rows, f"{output_dir}/quarantine")

    # Deduplication and lags need only a few columns. Join the rest back last, in one shuffle.
    valid_rows = parsed_rows.where(isnull("reason"))
    last_row_aggs = F.max("row_index").alias("row_index"), max_by(
        "load_mw", "row_index"
    ).alias("load_mw")
    deduplicated = (
        valid_rows.groupBy("site_id", "slot_no", "file_name")
        .agg(*last_row_aggs)
        .groupBy("site_id", "slot_no")
        .agg(*last_row_aggs, count("*").alias("file_count"))
    )
    lagged = with_slot_time(with_lags(deduplicated, {"lag_1d_mw": SLOTS_PER_DAY}))
    payload = valid_rows.select("row_index", "file_name", *measures, *extra_columns)
    with_payload = lookup(lagged, payload, ["row_index"], skewed=False, large=True)
    enriched = lookup(
        with_payload, sites.select("site_id", "site_name"), ["site_id"], "left"
    )
    value_columns = ("load_mw", *measures, "lag_1d_mw", *extra_columns)
    series = enriched.select(
        "site_id", "slot", "site_name", "file_name", "file_count", *value_columns
    )
    return save_table(series, f"{output_dir}/series")
