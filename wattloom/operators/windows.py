"""Skew-tolerant ordered window functions.

A Spark window sorts each group in a single task. Here, large groups are first split into
consecutive chunks. Each chunk is windowed independently, and gets its carry-over from the other
chunks (such as a sum or the last value) from a second window over one summary row per chunk.

Group keys must not be null, and the ordering must not have ties within a group.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from wattloom.operators.joins import lookup
from wattloom.sources.workspace import checkpointed, checkpoint_with_metric

CHUNK_COLUMN = "_piece"
MAX_WINDOW_ROWS_SETTING = "spark.wattloom.maxWindowRows"
_DEFAULT_MAX_WINDOW_ROWS = 100_000
_MIN_CHUNK_ROWS = 4_000


class ChunkedWindowFunction(NamedTuple):
    """A window function decomposed into steps that can be evaluated per chunk.

    ``summary`` aggregates one chunk, given the sort key. ``across`` derives each chunk's carry-over
    from the summaries. ``within`` combines the carry-over, which may be null, with the chunk's rows.
    """

    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    within: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> ChunkedWindowFunction:
    """Compute the sum over the group's preceding rows, or 0 for its first row."""
    return ChunkedWindowFunction(
        lambda order: F.sum(value),
        lambda chunk_sum, chunks: F.sum(chunk_sum).over(_preceding_frame(chunks)),
        lambda carry, rows: (
            coalesce(carry, lit(0))
            + coalesce(F.sum(value).over(_preceding_frame(rows)), lit(0))
        ),
    )


def group_sum(value: Column) -> ChunkedWindowFunction:
    """Compute the sum over the whole group."""
    return ChunkedWindowFunction(
        lambda order: F.sum(value),
        lambda chunk_sum, chunks: F.sum(chunk_sum).over(_unbounded_frame(chunks)),
        lambda carry, rows: coalesce(carry, F.sum(value).over(_unbounded_frame(rows))),
    )


def max_before(value: Column) -> ChunkedWindowFunction:
    """Compute the maximum over the group's preceding rows."""
    return ChunkedWindowFunction(
        lambda order: F.max(value),
        lambda chunk_max, chunks: F.max(chunk_max).over(_preceding_frame(chunks)),
        lambda carry, rows: greatest(carry, F.max(value).over(_preceding_frame(rows))),
    )


def previous(value: Column) -> ChunkedWindowFunction:
    """Get the last non-null value among all of the group's preceding rows."""
    return ChunkedWindowFunction(
        lambda order: max_by(value, when(value.isNotNull(), order)),
        lambda chunk_last, chunks: last(chunk_last, ignorenulls=True).over(
            _preceding_frame(chunks)
        ),
        lambda carry, rows: coalesce(
            last(value, ignorenulls=True).over(_preceding_frame(rows)), carry
        ),
    )


def next_value(value: Column) -> ChunkedWindowFunction:
    """Get the next row's value. The column must not contain nulls."""
    return ChunkedWindowFunction(
        lambda order: min_by(value, order),
        lambda chunk_first, chunks: lead(chunk_first).over(chunks),
        lambda carry, rows: coalesce(lead(value).over(rows), carry),
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Count the rows per group and split groups that are too large for one task into chunks.

    If any group is split, ``CHUNK_COLUMN`` is added and is null for unsplit groups. Chunk size and
    count both grow with the square root of the largest group's size, so both windows stay small.
    Chunks are checkpointed because Spark resamples a sort's range boundaries on each evaluation.
    """
    max_rows = int(
        rows.sparkSession.conf.get(
            MAX_WINDOW_ROWS_SETTING, str(_DEFAULT_MAX_WINDOW_ROWS)
        )
    )
    rows, row_count = checkpoint_with_metric(rows, count("*"))
    large_groups = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .where(col("_size") > max_rows)
    )
    largest_group = (
        large_groups.orderBy(desc("_size")).first() if row_count > max_rows else None
    )
    if largest_group is None:
        return rows

    chunk_size = max(min(max_rows, _MIN_CHUNK_ROWS), math.isqrt(largest_group["_size"]))
    rows_with_size = lookup(rows, large_groups, keys, "left")
    chunked_rows = (
        rows_with_size.where(isnotnull("_size"))
        .orderBy(*keys, *order)
        .withColumn(CHUNK_COLUMN, floor(monotonically_increasing_id() / chunk_size))
    )
    unchunked_rows = rows_with_size.where(isnull("_size"))
    return (
        checkpointed(chunked_rows)
        .unionByName(unchunked_rows, allowMissingColumns=True)
        .drop("_size")
    )


def over_pieces(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: ChunkedWindowFunction,
) -> DataFrame:
    """Add window columns to groups that are either small or already split by ``CHUNK_COLUMN``."""
    if CHUNK_COLUMN not in rows.columns:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: func.within(lit(None), group_window)
                for name, func in columns.items()
            }
        )

    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    carry_columns = {f"_inherited_{name}": func for name, func in columns.items()}
    summary_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    carry_values = (
        rows.where(col(CHUNK_COLUMN).isNotNull())
        .groupBy(*keys, CHUNK_COLUMN)
        .agg(
            *(
                func.summary(sort_key).alias(name)
                for name, func in carry_columns.items()
            )
        )
        .withColumns(
            {
                name: func.across(col(name), summary_window)
                for name, func in carry_columns.items()
            }
        )
    )
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order)
    # The join and the window share one shuffle, so a broadcast would save nothing.
    joined = rows.join(carry_values.hint("shuffle_hash"), [*keys, CHUNK_COLUMN], "left")
    return joined.withColumns(
        {
            name: func.within(col(f"_inherited_{name}"), chunk_window)
            for name, func in columns.items()
        }
    ).drop(*carry_columns)


def with_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: ChunkedWindowFunction,
) -> DataFrame:
    """Add window columns to groups of any size, splitting large groups as needed."""
    return over_pieces(
        split_large_groups(rows, keys, order), keys, order, **columns
    ).drop(CHUNK_COLUMN)


def with_global_windows(
    rows: DataFrame, order: Sequence[str], **columns: ChunkedWindowFunction
) -> DataFrame:
    """Add window columns to a DataFrame of any size, treating it as a single group."""
    single_group = rows.withColumn("_group", lit(0))
    return with_group_windows(single_group, ["_group"], order, **columns).drop("_group")
