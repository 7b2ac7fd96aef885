"""Tests for multivariate imputation against a row-level expectation-maximisation (EM) reference."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from wattloom.columns import NUMERIC_COLUMNS
from wattloom.models import imputation
from wattloom.plans.series import impute_from_columns
from wattloom.plans.shared_sql import READINGS_CTES
from wattloom.sources.tables import create_small_dataframe, columns_ddl


def reference_imputation(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's conditional mean and std, imputing all rows in every EM iteration."""
    column_means = np.nanmean(values, axis=0)
    column_stds = np.nanstd(values, axis=0)
    imputed = (values - column_means) / column_stds
    imputed_stds = np.zeros(values.shape)
    n_cols = values.shape[1]
    patterns, pattern_ids = np.unique(np.isnan(values), axis=0, return_inverse=True)
    rows_by_pattern = [np.flatnonzero(pattern_ids == i) for i in range(len(patterns))]
    mean, cov = np.zeros(n_cols), np.eye(n_cols)
    for _ in range(150):
        cov_correction = np.zeros((n_cols, n_cols))
        for missing, rows in zip(patterns, rows_by_pattern):
            coefficients = np.linalg.solve(
                cov[~missing][:, ~missing], cov[~missing][:, missing]
            )
            conditional_cov = (
                cov[missing][:, missing] - cov[missing][:, ~missing] @ coefficients
            )
            observed = imputed[np.ix_(rows, ~missing)] - mean[~missing]
            imputed[np.ix_(rows, missing)] = mean[missing] + observed @ coefficients
            imputed_stds[np.ix_(rows, missing)] = np.sqrt(conditional_cov.diagonal())
            cov_correction[np.ix_(missing, missing)] += (
                conditional_cov * len(rows) / len(values)
            )
        mean = imputed.mean(axis=0)
        cov = np.cov(imputed.T, bias=True) + cov_correction + 1e-4 * np.eye(n_cols)
    return column_means + imputed * column_stds, imputed_stds * column_stds


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_imputed_values_match_numpy_reference(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    points = run_sql(f"WITH {READINGS_CTES} FROM points", data_dir).to_pandas()
    values = points.set_index(["site_id", "slot"])[list(NUMERIC_COLUMNS)]
    expected_values = values.fillna(values.max())
    expected_stds = values.isna() * 0.0
    varying_cols = values.columns[values.nunique() > 1]
    expected_values[varying_cols], expected_stds[varying_cols] = reference_imputation(
        values[varying_cols].to_numpy()
    )

    actual = impute_from_columns(spark, data_dir, str(tmp_path)).toPandas()
    actual = actual.set_index(["site_id", "slot", "column_name"])
    missing = values.isna().stack()
    assert sorted(actual.index) == sorted(missing.index[missing])
    assert np.allclose(
        actual.filled_value, expected_values.stack()[actual.index], atol=1e-3
    )
    assert np.allclose(
        actual.filled_std, expected_stds.stack()[actual.index], atol=1e-3
    )
    assert list(actual.known_count) == list(
        values.count(axis=1)[actual.index.droplevel(2)]
    )
    assert set(pd.read_parquet(tmp_path / "hidden_cell_errors").column_name) == set(
        NUMERIC_COLUMNS
    )


def test_holdout_error_beats_mean_baseline_only_for_correlated_columns(spark):
    a, noise, independent = np.random.default_rng(0).normal(size=(3, 8_000))
    pandas_df = pd.DataFrame(
        {"id": range(8_000), "a": a, "b": 10 * a + noise, "apart": independent}
    )
    df = spark.createDataFrame(pandas_df)
    errors = imputation.hidden_cell_errors(df, ["id"], ["a", "b", "apart"]).toPandas()
    errors = errors.set_index("column_name")
    assert (
        errors.hidden_count.between(330, 470).all()
        and errors.coverage.between(0.9, 0.99).all()
    )
    rmse_ratios = errors.rmse / errors.mean_rmse
    assert (
        rmse_ratios["a"] < 0.35
        and rmse_ratios["b"] < 0.35
        and rmse_ratios["apart"] == pytest.approx(1, abs=0.01)
    )


def test_saved_model_handles_degenerate_columns_and_unseen_missing_patterns(
    spark, tmp_path
):
    columns = ["x", "y", "same", "none"]
    nan = float("nan")
    schema = f"id int, {columns_ddl(columns, 'double')}"
    training_df = create_small_dataframe(
        spark, [(i, i, 2 * i, 0.1, nan) for i in range(50)], schema
    )
    imputation.fit(training_df, columns).save(spark, str(tmp_path))
    model = imputation.JointNormal.load(spark, str(tmp_path))

    test_df = create_small_dataframe(
        spark, [(1, 100, nan, None, None), (2, None, None, 0.1, 5)], schema
    )
    imputed = {
        row[:2]: row[2:]
        for row in imputation.impute_missing(test_df, model, ["id"]).collect()
    }
    assert imputed.pop((1, "y")) == pytest.approx((1, 200, 0.41), abs=0.02)
    assert imputed.pop((2, "x")) == pytest.approx(
        (2, 24.5, np.std(range(50))), rel=1e-3
    )
    assert imputed.pop((2, "y"))[1] == pytest.approx(49)
    assert imputed == {(1, "same"): (1, 0.1, 0.0), (1, "none"): (1, None, None)}


def test_handles_empty_input_and_rejects_too_many_columns(spark, empty_dir):
    assert impute_from_columns(spark, empty_dir).count() == 0
    with pytest.raises(ValueError, match="too many"):
        imputation.fit(spark.range(1), ["id"] * 15)
