"""Merge overlapping or nearby time intervals (gaps and islands).

Each run has a ``run_start``, a ``run_end`` and a ``slot_count``. Each key group is sorted in a
single task, so callers first merge within time blocks, then merge the results across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_merged_start(
    runs: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Add ``joint_start``, the start of each group of runs separated by at most ``max_gap``."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    max_prior_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        max_prior_end.isNull() | (col("run_start") > max_prior_end + max_gap),
        col("run_start"),
    )
    return runs.withColumn("joint_start", group_start).withColumn(
        "joint_start", F.max("joint_start").over(window)
    )


def merge_runs(
    runs: DataFrame, keys: Sequence[str], max_gap: Column, *aggregates: Column
) -> DataFrame:
    """Merge runs at most ``max_gap`` apart, computing any extra ``aggregates`` per merged run."""
    return (
        with_merged_start(runs, keys, max_gap)
        .groupBy(*keys, col("joint_start").alias("run_start"))
        .agg(
            F.max("run_end").alias("run_end"),
            F.sum("slot_count").alias("slot_count"),
            *aggregates
        )
    )
