"""Test physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparison import get_query_plan
from wattloom.operators.profile import value_counts
from wattloom.plans import energy, estimates, forecasts, profiling, quality, series


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_annual_energy_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = get_query_plan(energy.annual_energy(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(load_mw)]" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan).group(1).count(":") == 9
    assert nodes(plan, "Scan") == 1
    assert "partial_sum" in plan


def test_value_counts_uses_single_shuffle_for_wide_table(spark):
    wide_df = spark.range(10).select(
        *((col("id") * i).alias(f"c{i}") for i in range(120))
    )
    assert (
        nodes(get_query_plan(value_counts(wide_df, wide_df.columns)), "Exchange") == 1
    )


def test_peak_loads_applies_group_limit_before_shuffle(spark, tiny_dir):
    assert (
        nodes(get_query_plan(energy.peak_loads(spark, tiny_dir)), "WindowGroupLimit")
        == 2
    )


def test_lags_avoid_joins_and_partitioning_by_site_alone(spark, tiny_dir):
    plan = get_query_plan(series.trend_features(spark, tiny_dir))
    assert "Join" not in plan
    assert nodes(plan, "Exchange") == 2
    assert not re.search(r"hashpartitioning\(site_id#\d+L, \d+\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        energy.signed_supply_stack,
        energy.technology_breakdown,
        estimates.approx_column_profile,
        forecasts.compare_forecasts,
        profiling.correlation_matrix,
        quality.missing_patterns,
        series.load_autocorrelation,
    ],
)
def test_query_scans_once_without_python_udfs_or_cartesian_product(
    spark, tiny_dir, query
):
    plan = get_query_plan(query(spark, tiny_dir))
    assert nodes(plan, "Scan parquet") == 1
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_approx_distinct_counts_use_single_wide_aggregation(spark, tiny_dir):
    plan = get_query_plan(estimates.approx_column_profile(spark, tiny_dir))
    assert "partial_hll_sketch_agg" in plan and "explode" not in plan
    assert nodes(plan, "Exchange") == 1
