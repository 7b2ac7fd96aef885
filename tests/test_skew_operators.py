"""Test skew-aware joins, windows and quantiles against their standard equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    last,
    lead,
    lit,
    spark_partition_id,
)

from tests.comparison import assert_same_rows, get_query_plan
from wattloom.operators import windows
from wattloom.operators.joins import balanced_join, lookup
from wattloom.operators.quantiles import exact_quantiles
from wattloom.session import temporary_settings
from wattloom.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows with about two thirds on key 0 and long runs of null values."""
    rng = random.Random(3)
    rows = [
        (
            max(0, rng.randrange(-200, 100)),
            step,
            None if step % 150 > 60 else rng.random(),
        )
        for step in range(600)
    ]
    return create_small_dataframe(
        spark, rows, "key int, step int, value double"
    ).repartition(5)


@pytest.mark.usefixtures("as_if_huge")
def test_chunked_windows_match_native_windows(skewed):
    value, step = col("value"), col("step")
    ordered_window = Window.partitionBy("key").orderBy("step")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "before": coalesce(F.sum(value).over(preceding_window), lit(0)),
            "total": F.sum(value).over(Window.partitionBy("key")),
            "highest": F.max(value).over(preceding_window),
            "last": last(value, ignorenulls=True).over(preceding_window),
            "next": lead(step).over(ordered_window),
        }
    )
    actual = windows.with_group_windows(
        skewed,
        ["key"],
        ["step"],
        before=windows.sum_before(value),
        total=windows.group_sum(value),
        highest=windows.max_before(value),
        last=windows.previous(value),
        next=windows.next_value(step),
    )
    assert_same_rows(actual.select(expected.columns).toArrow(), expected.toArrow())


@pytest.mark.usefixtures("as_if_huge")
def test_global_window_assigns_consecutive_row_numbers(skewed):
    numbered_df = windows.with_global_windows(
        skewed, ["step"], number=windows.sum_before(lit(1))
    )
    assert sorted(numbered_df.select("step", "number").collect()) == [
        (i, i) for i in range(600)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_group_is_split_into_small_chunks(skewed):
    chunked_df = windows.split_large_groups(skewed, ["key"], ["step"])
    assert (
        chunked_df.groupBy("key", windows.CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 21
    )


@pytest.mark.usefixtures("as_if_huge")
def test_exact_quantiles_match_numpy(skewed):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    binned_df = skewed.withColumn("value", floor(col("value") * 40) / 4)
    values_by_key = binned_df.dropna().toPandas().groupby("key")["value"]
    rows = exact_quantiles(binned_df, ["key"], "value", probabilities).collect()
    assert len(rows) == values_by_key.ngroups
    for key, *actual in rows:
        assert actual == pytest.approx(
            np.quantile(values_by_key.get_group(key), list(probabilities.values()))
        )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_native_join(spark, skewed, how):
    lookup_rows = [(0, "twice"), *((key, str(key)) for key in range(50))]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key int, name string")
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], how).toArrow(),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = create_small_dataframe(spark, [(0, "hot")], "key int, name string")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids_df = (
            lookup(skewed, lookup_df, ["key"]).select(spark_partition_id()).distinct()
        )
        assert partition_ids_df.count() >= 3


def test_lookup_broadcasts_small_table(spark, skewed):
    lookup_df = create_small_dataframe(spark, [(0, "hot")], "key int, name string")
    assert "BroadcastHashJoin" in get_query_plan(lookup(skewed, lookup_df, ["key"]))


def test_balanced_join_distributes_hot_key_across_partitions(spark):
    join_key = greatest(col("id") - 1_999, lit(0)).alias("key")
    left_df, right_df = (
        spark.range(202_000).select(join_key, col("id").alias(name)) for name in "ab"
    )
    joined_df = balanced_join(left_df, right_df, ["key"])
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.sum(col("a") * col("b"))
    )
    _, sizes, checksums = zip(*partition_stats_df.collect())
    assert sum(sizes) == 2_000 * 2_000 + 200_000
    assert sum(checksums) == sum(range(2_000)) ** 2 + sum(
        n * n for n in range(2_000, 202_000)
    )
    assert max(sizes) < 0.3 * sum(sizes)


def test_lookup_table_marked_large_is_not_materialised_or_broadcast(spark, skewed):
    lookup_df = spark.range(50).select(
        col("id").cast("int").alias("key"), col("id").alias("name")
    )
    plan = get_query_plan(lookup(skewed, lookup_df, ["key"], skewed=False, large=True))
    assert "Range" in plan and "Broadcast" not in plan
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], large=True).toArrow(),
        skewed.join(lookup_df, "key").toArrow(),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("join", [lookup, balanced_join])
def test_hot_key_with_identical_rows_is_distributed_across_partitions(spark, join):
    duplicates_df = spark.range(6_400, numPartitions=64).select(
        (col("id") % 1).alias("key")
    )
    lookup_df = create_small_dataframe(spark, [(0, "hot")], "key long, name string")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            join(duplicates_df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 6_400
    assert max(sizes) < 0.5 * sum(sizes)
