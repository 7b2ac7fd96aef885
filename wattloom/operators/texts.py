"""Aggregate measures that are stored as strings.

Counting identical strings costs a tenth as much as parsing them, and measures in whole MW have
low cardinality. Values are therefore counted first, and each distinct string is parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wattloom.functions.cells import to_number
from wattloom.operators.reshape import with_computed_once


def count_text_values(
    cells: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count melted cells per group, ``position`` and distinct ``value``.

    The result has ``cell_count``, any extra ``aggregates``, and the parsed value as ``number``.
    """
    counts = cells.groupBy(*group_by, "position", "value").agg(
        count("*").alias("cell_count"), *aggregates
    )
    return with_computed_once(counts, "number", to_number(col("value")))


def count_cells_where(condition: Column) -> Column:
    """Count cells matching ``condition``, as an aggregate over :func:`count_text_values` output."""
    return F.sum(when(condition, col("cell_count")).otherwise(0))
