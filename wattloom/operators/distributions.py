"""Histograms, pairwise correlations and drift statistics for numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wattloom.functions.scores import correlation
from wattloom.operators.reshape import melt, name_at
from wattloom.operators.windows import group_sum, with_group_windows, sum_before
from wattloom.sources.tables import create_small_dataframe


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram for each column, from its minimum to its maximum.

    Empty bins are included. A constant column has a single bin.
    """
    melted_df = melt(df, [], columns).where(col("value").isNotNull())
    bounds_df = melted_df.groupBy("position").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = col("low")
    value_range = col("high") - col("low")
    last_bin = when(value_range > 0, num_bins - 1).otherwise(0)
    bin_no = least(
        floor(try_divide((col("value") - low) * num_bins, value_range)), last_bin
    )
    counts_df = (
        melted_df.join(broadcast(bounds_df), "position")
        .groupBy("position", "low", "high", bin_no.cast("int").alias("bin_no"))
        .count()
        .groupBy("position", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    return counts_df.withColumn("bin_no", explode(sequence(lit(0), last_bin))).select(
        name_at(columns).alias("column_name"),
        "bin_no",
        (low + col("bin_no") * value_range / num_bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * value_range / num_bins).alias("upper_edge"),
        coalesce(try_element_at("counts", "bin_no"), lit(0)).alias("value_count"),
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Running means and deviations are tracked per pair, using only that pair's rows. This avoids
    precision loss from large offsets or from outliers in rows excluded from the pair.
    """
    index_pairs = list(combinations(range(len(columns)), 2))
    a, b = (
        get("row", get(lit(list(indices)), col("pair")))
        for indices in zip(*index_pairs)
    )
    correlations_df = (
        df.select(array(*columns).alias("row"))
        .withColumn("pair", explode(lit(list(range(len(index_pairs))))))
        .select("pair", a.alias("a"), b.alias("b"))
        .where(isnotnull("a") & isnotnull("b"))
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        (
            (pair_id, *column_pair)
            for pair_id, column_pair in enumerate(combinations(columns, 2))
        ),
        "pair int, column_a string, column_b string",
    )
    return (
        pairs_df.join(broadcast(correlations_df), "pair", "left")
        .fillna(0, "pair_count")
        .drop("pair")
    )


def compute_period_drift(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compare each column's distribution in each numbered period with the previous period.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference
    between the two empirical CDFs. It is computed from cumulative counts over the sorted distinct
    values of both periods.
    """
    keys = ["position", period_col]
    period_counts = array(
        struct(
            col(period_col),
            col("count").alias("now"),
            lit(0).cast("long").alias("before"),
        ),
        struct(
            (col(period_col) + 1).alias(period_col),
            lit(0).cast("long").alias("now"),
            col("count").alias("before"),
        ),
    )
    counts_df = (
        melt(df, [period_col], columns)
        .where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .count()
        .select("position", "value", inline(period_counts))
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current_count = col("now")
    prev_count = col("before")
    value = col("value")
    cumulative_df = with_group_windows(
        counts_df,
        keys,
        ["value"],
        now_below=sum_before(current_count),
        before_below=sum_before(prev_count),
        now_total=group_sum(current_count),
        before_total=group_sum(prev_count),
    )
    cdf_diff = try_divide("now_below", "now_total") - try_divide(
        "before_below", "before_total"
    )
    return (
        cumulative_df.where((col("now_total") > 0) & (col("before_total") > 0))
        .groupBy(*keys)
        .agg(
            F.sum(current_count).alias("value_count"),
            F.sum(prev_count).alias("prev_count"),
            (F.sum(current_count * value) / F.sum(current_count)).alias("mean"),
            (F.sum(prev_count * value) / F.sum(prev_count)).alias("prev_mean"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .select(name_at(columns).alias("column_name"), "*")
        .drop("position")
    )
