"""Yearly and monthly production rollups, and band bounds for stacked bar charts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wattloom.columns import SOURCES, column_name_for_unit
from wattloom.functions.clock import month_label
from wattloom.functions.lines import ExportFormat
from wattloom.functions.units import MWH_PER_TWH, mw_label, total_twh, twh_label
from wattloom.operators.reshape import name_at


def energy_by_year(readings: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Sum TWh per ``obs_year`` and source. Gaps reduce the totals and duplicates inflate them."""
    return readings.groupBy("obs_year").agg(
        count("*").alias("reading_count"),
        *(total_twh(name).alias(column_name_for_unit(name, "twh")) for name in sources),
    )


def power_by_month(readings: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Compute mean MW per ``obs_month`` and source, pooling rows across all years."""
    return readings.groupBy("obs_month").agg(
        month_label(col("obs_month")).alias("month_label"),
        count("*").alias("reading_count"),
        *(avg(name).alias(name) for name in sources),
    )


def stack_series(
    bars: DataFrame, id_columns: Sequence[str], series: Mapping[str, str]
) -> DataFrame:
    """Unpivot each row into the bands of one stacked bar.

    ``series`` maps column names to display names, in stacking order. Positive values stack upward
    from zero and all others downward; nulls have zero height. The result has ``series_name``,
    ``series_position``, ``value`` and the band's ``lower`` and ``upper`` bounds. Each bar comes
    from a single input row, so no shuffle is needed.
    """
    zero = lit(0.0)
    height = coalesce("value", zero)
    base = aggregate(
        F.slice("bar", 1, col("position")),
        zero,
        lambda acc, x: acc + when((x > 0) == (height > 0), x).otherwise(zero),
    )
    bands = bars.select(*id_columns, array(*series).alias("bar")).select(
        "*", posexplode("bar").alias("position", "value")
    )
    return bands.withColumn("base", base).select(
        *id_columns,
        name_at(list(series.values())).alias("series_name"),
        (col("position") + 1).alias("series_position"),
        "value",
        (col("base") + least(height, zero)).alias("lower"),
        (col("base") + greatest(height, zero)).alias("upper"),
    )


def aggregate_measures_by_period(
    daily_totals: DataFrame, export_format: ExportFormat = ExportFormat()
) -> DataFrame:
    """Aggregate each measure's counts, energy and mean power by ``year`` and calendar ``month``.

    ``daily_totals`` must have calendar columns, a ``row_count``, and ``totals`` and ``counts``
    arrays holding the sum and count of each measure's numeric values.
    """
    periods = (
        struct(lit(kind).alias("period_kind"), col(f"obs_{kind}").alias("period_no"))
        for kind in ("year", "month")
    )
    measures = (
        struct(
            lit(name).alias("measure_name"),
            F.sum(get("counts", position)).alias("value_count"),
            _twh(position, export_format).alias("twh"),
            _mean_mw(position).alias("mean_mw"),
        )
        for position, name in enumerate(export_format.measures)
    )
    keys = ("period_kind", "period_no")
    return (
        daily_totals.select("*", inline(array(*periods)))
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), array(*measures).alias("measures"))
        .select("*", inline("measures"))
        .select("measure_name", *keys, "row_count", "value_count", "twh", "mean_mw")
    )


def _twh(position: int, export_format: ExportFormat) -> Column:
    total = coalesce(F.sum(get("totals", position)), lit(0.0))
    return total * (export_format.interval_minutes / 60) / MWH_PER_TWH


def _mean_mw(position: int) -> Column:
    return try_divide(F.sum(get("totals", position)), F.sum(get("counts", position)))


def _build_stacked_bands(
    daily_totals: DataFrame,
    period_column: str,
    export_format: ExportFormat,
    height_fn: Callable[[int], Column],
) -> DataFrame:
    series = {
        f"series_{position}": name
        for position, name in enumerate(export_format.measures)
    }
    heights = (height_fn(position).alias(name) for position, name in enumerate(series))
    return stack_series(
        daily_totals.groupBy(period_column).agg(*heights), [period_column], series
    )


def annual_mix(
    daily_totals: DataFrame, export_format: ExportFormat = ExportFormat()
) -> DataFrame:
    """Build one labelled TWh band per year and measure.

    See :func:`aggregate_measures_by_period` for the schema of ``daily_totals``.
    """
    bands = _build_stacked_bands(
        daily_totals,
        "obs_year",
        export_format,
        lambda position: _twh(position, export_format),
    )
    return bands.select(
        "obs_year",
        col("series_name").alias("source_name"),
        col("series_position").alias("source_position"),
        col("value").alias("twh"),
        col("lower").alias("lower_twh"),
        col("upper").alias("upper_twh"),
        twh_label(col("value")).alias("unit_label"),
    ).orderBy("obs_year", "source_position")


def build_monthly_mix(
    daily_totals: DataFrame, export_format: ExportFormat = ExportFormat()
) -> DataFrame:
    """Build one labelled mean MW band per calendar month and measure, like :func:`annual_mix`."""
    bands = _build_stacked_bands(daily_totals, "obs_month", export_format, _mean_mw)
    return bands.select(
        "obs_month",
        month_label(col("obs_month")).alias("month_label"),
        col("series_name").alias("source_name"),
        col("series_position").alias("source_position"),
        col("value").alias("mean_mw"),
        col("lower").alias("lower_mw"),
        col("upper").alias("upper_mw"),
        mw_label(col("value")).alias("unit_label"),
    ).orderBy("obs_month", "source_position")
