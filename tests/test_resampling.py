"""Test bootstrap confidence intervals for differences in model error against NumPy resampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.comparison import assert_matches_sql, run_sql
from wattloom.models.resampling import bootstrap_gap_intervals
from wattloom.plans.modelling import model_gap_intervals
from wattloom.plans.modelling_sql import MODEL_ERRORS_CTES, MODEL_GAPS_SQL


def test_intervals_match_reference_bootstrap_with_more_resamples(spark, sample_dir):
    result_df = model_gap_intervals(spark, sample_dir).cache()
    assert_matches_sql(
        result_df.drop("low_mw", "high_mw", "significant"), MODEL_GAPS_SQL, sample_dir
    )

    errors = run_sql(f"WITH {MODEL_ERRORS_CTES} FROM errors", sample_dir).to_pandas()
    error_terms = errors.assign(mae=errors.error.abs(), rmse=errors.error**2, size=1)
    daily_sums = error_terms.pivot_table(["mae", "rmse", "size"], "day", "model", "sum")
    weights = np.random.default_rng(0).multinomial(
        len(daily_sums), [1 / len(daily_sums)] * len(daily_sums), 50_000
    )
    totals = pd.DataFrame(weights @ daily_sums.to_numpy(), columns=daily_sums.columns)
    scores = {
        "mae": totals.mae / totals["size"],
        "rmse": np.sqrt(totals.rmse / totals["size"]),
    }
    for row in result_df.collect():
        differences = scores[row.metric][row.model_a] - scores[row.metric][row.model_b]
        assert differences.quantile(0.012) <= row.low_mw <= differences.quantile(0.04)
        assert differences.quantile(0.96) <= row.high_mw <= differences.quantile(0.988)
        assert row.significant == (row.low_mw > 0 or row.high_mw < 0)
    result_df.unpersist()


def make_examples(spark, num_days: int):
    """Create synthetic examples with zero load and four slots per day."""
    return spark.range(4 * num_days).selectExpr(
        "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 6 HOURS AS slot",
        "0D AS load_mw",
        "id",
    )


def test_single_outlier_day_is_not_significant_and_results_are_partition_independent(
    spark,
):
    predictions = {
        "a": lit(2.0),
        "always_worse": 3.0 + col("id") % 7,
        "once_far_off": when(col("id") < 4, 500.0).otherwise(1.0),
        "same": lit(-2.0),
    }
    examples_df = make_examples(spark, 30)
    rows, shuffled_rows = (
        sorted(bootstrap_gap_intervals(df, predictions).collect())
        for df in (
            examples_df.coalesce(1),
            examples_df.repartition(7).orderBy(desc("id")),
        )
    )
    assert rows == shuffled_rows
    mae_vs_a = {row.model_b: row for row in rows if row[:2] == ("mae", "a")}
    assert mae_vs_a["always_worse"].significant
    assert (
        mae_vs_a["once_far_off"].gap_mw < -15
        and not mae_vs_a["once_far_off"].significant
    )
    assert mae_vs_a["same"][3:] == (120, 30, 0, 0, 0, False)


def test_single_day_gives_zero_width_interval_and_null_predictions_are_excluded(spark):
    predictions = {"a": when(col("id") > 0, 5.0), "b": lit(1.0)}
    rows = bootstrap_gap_intervals(make_examples(spark, 1), predictions).collect()
    assert [row[3:] for row in rows] == [(3, 1, 4, 4, 4, True)] * 2
    with pytest.raises(ValueError, match="two models"):
        bootstrap_gap_intervals(make_examples(spark, 1), {"a": lit(1.0)})


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert model_gap_intervals(spark, empty_dir).count() == 0
