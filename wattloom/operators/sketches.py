"""Single-pass column profiling with sketches. Shuffle size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.operators.reshape import aggregate_columns

# 2^14 buckets give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Quantile rank error is at most 1/2000 in a single pass, and about 0.3% for merged sketches.
_PERCENTILE_ACCURACY = 2000
_KLL_SIZE = 1000
# Keeps the frequent-items sketch's count error within 0.1% of the column's size.
_MAX_ITEMS_TRACKED = 3000


def _hash_or_null(name: str) -> Column:
    return when(column(name).isNotNull(), xxhash64(column(name)))


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute exact non-null and null counts and an approximate distinct count per column.

    Runs as a single wide aggregation in which each task emits one HyperLogLog sketch per column.
    """

    def build_aggregates(name: str) -> list[Column]:
        present_count = count(column(name))
        estimate = hll_sketch_estimate(
            hll_sketch_agg(_hash_or_null(name), _HLL_LG_CONFIG_K)
        )
        return [
            present_count.alias("present_count"),
            (count("*") - present_count).alias("missing_count"),
            least(estimate, present_count).alias("approx_unique"),
        ]

    counts = aggregate_columns(df, [], df.columns, build_aggregates)
    return counts.withColumn(
        "approx_duplicates", col("present_count") - col("approx_unique")
    )


def estimate_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    column_names: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles, with one row per group, non-empty column and percentile."""
    fractions = lit([percentile / 100 for percentile in percentiles])

    def build_aggregates(name: str) -> list[Column]:
        values = percentile_approx(column(name), fractions, _PERCENTILE_ACCURACY)
        return [count(column(name)).alias("present_count"), values.alias("values")]

    estimates = aggregate_columns(df, group_by, column_names, build_aggregates)
    return estimates.select(
        "*", posexplode("values").alias("index", "approx_value")
    ).select(
        *group_by,
        "column_name",
        get(lit(list(percentiles)), col("index")).alias("pct"),
        "present_count",
        "approx_value",
    )


def estimate_frequent_values(
    df: DataFrame, column_names: Sequence[str], min_support: float
) -> DataFrame:
    """Return the frequent values of each string column, with approximate counts.

    ``min_support`` is a fraction of the column's non-null values. The applied threshold is 25%
    lower, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_support
    k = lit(int(1 / threshold) + 2)

    def build_aggregates(name: str) -> list[Column]:
        top_k = call_function("approx_top_k", column(name), k, lit(_MAX_ITEMS_TRACKED))
        return [count(column(name)).alias("present_count"), top_k.alias("top")]

    return (
        aggregate_columns(df, [], column_names, build_aggregates)
        .select("column_name", "present_count", inline("top"))
        .where(
            col("item").isNotNull() & (col("count") >= col("present_count") * threshold)
        )
        .select(
            "column_name",
            col("item").alias("value_text"),
            "present_count",
            col("count").alias("approx_count"),
        )
    )


def build_period_summaries(
    df: DataFrame, column_names: Sequence[str], period_column: str
) -> DataFrame:
    """Build a mergeable summary of a few kilobytes for each period and double column."""

    def build_aggregates(name: str) -> list[Column]:
        value = column(name)
        return [
            count(value).alias("present_count"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            hll_sketch_agg(_hash_or_null(name), _HLL_LG_CONFIG_K).alias(
                "distinct_sketch"
            ),
            kll_sketch_agg_double(value, _KLL_SIZE).alias("rank_sketch"),
        ]

    return aggregate_columns(df, [period_column], column_names, build_aggregates)


def _merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge several summaries into one."""
    return {
        "present_count": F.sum("present_count"),
        "total": F.sum("total"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "distinct_sketch": hll_union_agg("distinct_sketch"),
        "rank_sketch": kll_merge_agg_double("rank_sketch", _KLL_SIZE),
    }


def merge_summaries(summaries: DataFrame, period_column: str) -> DataFrame:
    """Merge :func:`build_period_summaries` results from disjoint inputs by period and column."""
    aggregates = (expr.alias(name) for name, expr in _merge_aggregates().items())
    return summaries.groupBy(period_column, "column_name").agg(*aggregates)


def compute_cumulative_profiles(summaries: DataFrame, period_column: str) -> DataFrame:
    """Compute each column's cumulative profile up to and including each period.

    Requires only the output of :func:`build_period_summaries`.
    """
    cumulative_window = Window.partitionBy("column_name").orderBy(period_column)
    merged = summaries.withColumns(
        {
            name: expr.over(cumulative_window)
            for name, expr in _merge_aggregates().items()
        }
    )
    present_count = col("present_count")
    median = kll_sketch_get_quantile_double("rank_sketch", lit(0.5))
    return merged.select(
        period_column,
        "column_name",
        "present_count",
        try_divide("total", present_count).alias("mean"),
        "min_value",
        "max_value",
        least(hll_sketch_estimate("distinct_sketch"), present_count).alias(
            "approx_unique"
        ),
        when(present_count > 0, median).alias("approx_median"),
    )
