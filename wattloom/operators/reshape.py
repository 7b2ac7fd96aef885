"""Helpers for reshaping DataFrames without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from wattloom.functions.cells import text_array


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown would inline the expression into the filter and evaluate it again. Catalyst
    cannot push a filter through a generator, so the value is wrapped in one.
    """
    return rows.withColumn(name, explode(array(value)))


def melt(
    rows: DataFrame, id_cols: Sequence[Column | str], value_cols: Sequence[Column | str]
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``position`` (0-based) and ``value``.

    Unlike ``unpivot``, this identifies source columns by an integer, which is cheaper to group by
    than a name. Use :func:`name_at` to restore the name after aggregation.
    """
    return rows.select(
        *id_cols, posexplode(array(*value_cols)).alias("position", "value")
    )


def name_at(columns: Sequence[str]) -> Column:
    """Return the source column name for the ``position`` of a melted row."""
    return get(text_array(columns), col("position"))


def aggregate_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggregates: Callable[[str], Sequence[Column]],
    label: str = "column_name",
) -> DataFrame:
    """Apply the same aggregates to several columns, returning one row per group and column.

    The ``label`` column holds the source column name. Rows are aggregated in wide format, and
    only the result is unpivoted.
    """
    stat_structs = [
        struct(lit(name).alias(label), *build_aggregates(name)) for name in columns
    ]
    wide_df = rows.groupBy(*keys).agg(array(*stat_structs).alias("_records"))
    return wide_df.select(*keys, inline("_records"))
