"""Profile export files to produce previews, a readings table, two charts and a data card."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    row_number,
    transform,
    when,
)

from wattloom.columns import HEADERS
from wattloom.functions.cells import marker_to_null, to_number
from wattloom.functions.clock import parse_date
from wattloom.functions.lines import ExportFormat
from wattloom.operators.cards import CardMetadata, build_export_entries, save_card
from wattloom.operators.loaded_tables import number_in
from wattloom.operators.readings import with_calendar
from wattloom.operators.rollups import (
    annual_mix,
    aggregate_measures_by_period,
    build_monthly_mix,
)
from wattloom.sources.exports import (
    Exports,
    all_cells,
    cell,
    read_exports,
    get_stored_headers,
)
from wattloom.sources.tables import save_table
from wattloom.sources.workspace import checkpointed

PREVIEW_ROWS = 10
# Number of rows to parse per requested preview row before falling back to a full scan.
_PREVIEW_SCAN_ROWS = 1_000
_PREVIEW_COLUMNS = ("obs_date", "obs_time", "load_text")

log = logging.getLogger(__name__)


def build_previews(exports: Exports, size: int = PREVIEW_ROWS) -> DataFrame:
    """Preview the first raw rows (``loaded``) and the first with the required value (``kept``)."""
    return _summarize_previews(_first_rows(exports, size))


def save_previews(exports: Exports, output_dir: str, size: int = PREVIEW_ROWS) -> None:
    """Save the :func:`build_previews` summary and the corresponding full rows.

    ``preview_loaded`` and ``preview_kept`` contain the union of all files' columns, as strings.
    """
    columns = exports.column_names()
    preview_rows = _first_rows(exports, size, list(columns.values()))
    save_table(_summarize_previews(preview_rows), f"{output_dir}/previews")
    cell_columns = [
        get("cells", index).alias(name, metadata={"header": header})
        for index, (name, header) in enumerate(columns.items(), len(_PREVIEW_COLUMNS))
    ]
    for stage in ("loaded", "kept"):
        rows = preview_rows.where(col("stage") == stage).withColumn(
            "cells", all_cells()
        )
        save_table(
            rows.select("row_index", "file_name", *cell_columns),
            f"{output_dir}/preview_{stage}",
        )


def _first_rows(
    exports: Exports, size: int, extra_headers: Sequence[str] = ()
) -> DataFrame:
    stages = array(
        when(col("row_index") < size, "loaded"), when(col("is_kept"), "kept")
    )
    headers = (
        HEADERS["obs_date"],
        HEADERS["obs_time"],
        exports.form.required,
        *extra_headers,
    )

    def select_preview_rows(rows: DataFrame) -> DataFrame:
        staged_rows = rows.withColumn("stage", explode(stages)).where(
            isnotnull("stage")
        )
        return checkpointed(
            staged_rows.orderBy(desc("stage"), "row_index").limit(2 * size)
        )

    with exports.rows(headers, numbered=True) as rows:
        preview_rows = select_preview_rows(
            rows.where(col("row_index") < size * _PREVIEW_SCAN_ROWS)
        )
        if preview_rows.count() < 2 * size:
            preview_rows = select_preview_rows(rows)
    position = row_number().over(Window.partitionBy("stage").orderBy("row_index"))
    return preview_rows.withColumn("row_position", position).where(
        col("row_position") <= size
    )


def _summarize_previews(preview_rows: DataFrame) -> DataFrame:
    cell_values = transform(
        F.slice("written", 1, F.size("header_keys")), marker_to_null
    )
    return preview_rows.select(
        "stage",
        "row_position",
        "row_index",
        "file_name",
        *(cell(index).alias(name) for index, name in enumerate(_PREVIEW_COLUMNS)),
        F.size(array_compact(cell_values)).alias("present_cells"),
    )


def compute_daily_totals(exports: Exports, output_dir: str) -> DataFrame:
    """Aggregate kept rows by file and day into ``row_count`` and measure ``totals`` and ``counts``.

    Rows with unparseable dates are excluded. They are reported by file and raw date string in the
    ``unreadable_dates`` table, and their count is logged as a warning.
    """
    measures = [f"measure_{index}" for index in range(len(exports.form.measures))]
    with exports.rows([*exports.form.measures, HEADERS["obs_date"]]) as rows:
        daily_totals = checkpointed(
            rows.where("is_kept")
            .withColumns({name: cell(index) for index, name in enumerate(measures)})
            .withColumns({name: to_number(col(name)) for name in measures})
            .groupBy("file_name", cell(len(measures)).alias("obs_date"))
            .agg(
                F.count("*").alias("row_count"),
                array(*map(F.sum, measures)).alias("totals"),
                array(*map(F.count, measures)).alias("counts"),
            )
        )
    invalid_dates = daily_totals.where(parse_date(col("obs_date")).isNull()).drop(
        "totals", "counts"
    )
    path = f"{output_dir}/unreadable_dates"
    if (
        invalid_count := save_table(invalid_dates, path)
        .agg(F.sum("row_count"))
        .first()[0]
    ):
        log.warning("%d kept rows have no readable date; see %s", invalid_count, path)
    return with_calendar(daily_totals)


def explore(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    metadata: CardMetadata = CardMetadata(),
    dictionary: DataFrame | None = None,
    form: ExportFormat = ExportFormat(),
    require_all_measures: bool = True,
) -> DataFrame:
    """Load the files matching ``pattern`` and write the exploration outputs.

    Writes the previews, the ``readings``, ``periods``, ``annual``, ``monthly``, ``card`` and
    ``unreadable_dates`` tables, and a copy of the card as ``data_card.yaml`` to ``output_dir``.
    ``dictionary`` is a data dictionary with ``header_text`` and ``description`` columns.
    ``form`` specifies the separator, quote, encoding, required column, measures and interval.

    Nothing is written if no file matches or a required column is missing from every file. Outputs
    are overwritten, so an interrupted run is safe to retry. Returns the result of
    :func:`compute_control_totals` for the written outputs.
    """
    exports = read_exports(spark, pattern, form)
    required_measures = form.measures if require_all_measures else ()
    exports.require([form.required, HEADERS["obs_date"], *required_measures])
    save_previews(exports, output_dir)

    card = save_table(build_export_entries(exports, dictionary), f"{output_dir}/card")
    type_labels = dict(card.select("column_name", "type_label").collect())
    columns = exports.column_names()
    numeric_columns = {
        name for name, header in columns.items() if type_labels[header] == "float64"
    }
    with exports.table(columns, numeric_columns) as readings:
        save_table(readings, f"{output_dir}/readings")

    daily_totals = compute_daily_totals(exports, output_dir)
    save_table(
        aggregate_measures_by_period(daily_totals, form), f"{output_dir}/periods"
    )
    save_table(annual_mix(daily_totals, form), f"{output_dir}/annual")
    save_table(build_monthly_mix(daily_totals, form), f"{output_dir}/monthly")
    save_card(card, metadata, f"{output_dir}/data_card.yaml")
    return compute_control_totals(spark, output_dir, form.required)


def compute_control_totals(
    spark: SparkSession, output_dir: str, required_header: str
) -> DataFrame:
    """Compute a count and a sum for each exploration output, for reconciling two runs."""
    readings, annual, monthly, card = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("readings", "annual", "monthly", "card")
    )

    def summarize(
        name: str, df: DataFrame, count: Column, amount: Column | str
    ) -> DataFrame:
        return df.agg(
            lit(name).alias("output_name"),
            count.alias("row_count"),
            coalesce(F.sum(amount), lit(0.0)).alias("control_total"),
        )

    names_by_header = {
        header: name for name, header in get_stored_headers(readings.schema).items()
    }
    bar_count = count_if(col("source_position") == 1)
    return (
        summarize(
            "readings",
            readings,
            F.count("*"),
            number_in(readings, names_by_header[required_header]),
        )
        .union(summarize("annual", annual, bar_count, "twh"))
        .union(summarize("monthly", monthly, bar_count, "mean_mw"))
        .union(summarize("card", card, F.count("*"), "present_count"))
    )
