"""Exact quantiles from value counts.

Spark's ``percentile`` collects all distinct values of a group in one buffer. Here each distinct
value stays in its own row, annotated with its cumulative count, so groups can be of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from wattloom.operators.windows import (
    ChunkedWindowFunction,
    group_sum,
    with_group_windows,
    sum_before,
)


def rank_columns(count: Column) -> dict[str, ChunkedWindowFunction]:
    """Return the window columns required by :func:`value_at` and :func:`quantile`."""
    return {"values_below": sum_before(count), "values_in_group": group_sum(count)}


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct non-null values of a column in each group, with their rank columns."""
    counts_df = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return with_group_windows(
        counts_df, keys, [value_col], **rank_columns(col("count"))
    )


def value_at(value_col: str, rank: Column) -> Column:
    """Build an aggregate over ranked values that returns the value at a 0-based rank."""
    return F.max(when(col("values_below") <= rank, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate that interpolates ranked values at rank ``probability * (n - 1)``."""
    rank = (col("values_in_group") - 1) * probability
    low = value_at(value_col, floor(rank))
    high = value_at(value_col, ceil(rank))
    return low + (high - low) * F.max(rank - floor(rank))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has non-null values, with a column per requested quantile."""
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            *(
                quantile(value_col, probability).alias(label)
                for label, probability in probabilities.items()
            )
        )
    )
