"""Exact column profiling for any table.

All statistics are derived from one table of value counts, with a row per column and distinct value.
This takes one shuffle regardless of the number of columns. Partial aggregation collapses frequent
values before the shuffle, and high-cardinality columns are distributed across all tasks.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from wattloom.functions.cells import column, finite_or_null
from wattloom.functions.scores import has_multiple_values
from wattloom.functions.units import rounded_ratio
from wattloom.operators.quantiles import quantile, rank_columns
from wattloom.operators.reshape import melt
from wattloom.operators.windows import group_sum, with_group_windows
from wattloom.sources.tables import create_small_dataframe

SAMPLE_SIZE = 5
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_COLUMNS = ("mean", "std", "min_value", *QUARTILES, "max_value")
QUALITY_COLUMNS = (
    "present_count",
    "unique_count",
    "duplicate_count",
    "duplicate_ratio",
    "missing_count",
    "missing_ratio",
)
_COUNT_COLUMNS = ("present_count", "unique_count", "missing_count")


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Count the occurrences of each distinct value in ``columns``, grouped by ``by``.

    ``position`` is the column's index in ``columns``. Values are returned as ``value_text``, and
    numeric values also as ``value_number``. Null, NaN and infinite values are counted as null. If
    an ``order`` column is given, ``first_seen`` is its minimum. Columns of the same type are
    counted together in that type, so large integers that cast to the same double stay distinct.
    """
    positions_by_type = defaultdict(list)
    for position, name in enumerate(columns):
        positions_by_type[df.schema[name].dataType].append(position)

    def count_for_type(data_type: DataType, positions: list[int]) -> DataFrame:
        value_cols = [
            _to_grouping_key(column(columns[position]), data_type)
            for position in positions
        ]
        first_seen = [F.min("_order").alias("first_seen")] if order else []
        id_cols = [*by, column(order).alias("_order")] if order else by
        value = col("value")
        numeric_value = (
            value if isinstance(data_type, NumericType) else lit(None)
        ).cast("double")
        return (
            melt(df, id_cols, value_cols)
            .groupBy(*by, "position", "value")
            .agg(count("*").alias("value_count"), *first_seen)
            .withColumns(
                {
                    "position": get(lit(positions), col("position")),
                    "value_number": numeric_value,
                    "value_text": value.cast("string"),
                }
            )
            .drop("value")
        )

    return reduce(
        DataFrame.unionByName,
        (count_for_type(*group) for group in positions_by_type.items()),
    )


def _to_grouping_key(value: Column, data_type: DataType) -> Column:
    """Normalise a value for grouping. Spark cannot group by maps, so nested values become JSON."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    is_nested = isinstance(data_type, (ArrayType, MapType, StructType, VariantType))
    return to_json(value) if is_nested else value


def has_value() -> Column:
    """Return whether a value-count row represents a non-null value."""
    return col("value_text").isNotNull()


def count_cells(counts_df: DataFrame, keys: Sequence[str] = ("position",)) -> DataFrame:
    """Aggregate value counts into non-null, distinct and missing counts."""
    return counts_df.groupBy(*keys).agg(
        F.sum(when(has_value(), col("value_count")).otherwise(0)).alias(
            "present_count"
        ),
        count_if(has_value()).alias("unique_count"),
        F.sum(when(has_value(), 0).otherwise(col("value_count"))).alias(
            "missing_count"
        ),
    )


def summarise(counts_df: DataFrame, keys: Sequence[str] = ("position",)) -> DataFrame:
    """Return the :func:`count_cells` counts plus ``SUMMARY_COLUMNS`` (null if non-numeric)."""
    value = col("value_number")
    weight = when(value.isNotNull(), col("present_count"))
    ranked_df = with_group_windows(
        count_cells(counts_df, [*keys, "value_number"]),
        keys,
        ["value_number"],
        total=group_sum(weight * value),
        **rank_columns(weight),
    )
    mean = try_divide("total", "values_in_group")
    sum_of_squares = when(
        has_multiple_values(value), F.sum(weight * (value - mean) ** 2)
    ).otherwise(0.0)
    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(
            quantile("value_number", probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def get_sample_values(
    counts_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each column's first distinct values as strings in ``sample``, in order of appearance.

    Spark applies the limit before the shuffle, so no single task receives all of a column's values.
    """
    text = col("value_text").alias("text")
    row_number = F.row_number().over(
        Window.partitionBy("position").orderBy("first_seen", text)
    )
    return (
        counts_df.where(has_value())
        .withColumn("appearance", row_number)
        .where(col("appearance") <= sample_size)
        .groupBy("position")
        .agg(
            sort_array(collect_list(struct("appearance", text)))["text"].alias("sample")
        )
    )


def build_column_profiles(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add column names and the remaining ``QUALITY_COLUMNS`` to per-position statistics.

    Every column is listed, even for an empty table, which has no value counts.
    """
    columns_df = create_small_dataframe(
        stats_df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    profiles_df = columns_df.join(broadcast(stats_df), "position", "left").fillna(
        0, list(_COUNT_COLUMNS)
    )
    return with_quality_metrics(
        profiles_df.withColumn("column_position", col("position") + 1)
    )


def with_quality_metrics(stats_df: DataFrame) -> DataFrame:
    """Add the row count and the remaining ``QUALITY_COLUMNS`` to :func:`count_cells` output."""
    present_count = col("present_count")
    missing_count = col("missing_count")
    duplicate_count = present_count - col("unique_count")
    return stats_df.withColumns(
        {
            "instance_count": present_count + missing_count,
            "duplicate_count": duplicate_count,
            "duplicate_ratio": rounded_ratio(duplicate_count, present_count),
            "missing_ratio": rounded_ratio(
                missing_count, present_count + missing_count
            ),
        }
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per input column with its ``QUALITY_COLUMNS`` and ``SUMMARY_COLUMNS``."""
    profiles_df = build_column_profiles(
        summarise(value_counts(df, df.columns)), df.columns
    )
    is_numeric = col("column_name").isin(numeric_columns(df))
    return profiles_df.select(
        "column_name",
        "column_position",
        is_numeric.alias("is_numeric"),
        *QUALITY_COLUMNS,
        *SUMMARY_COLUMNS,
    )
