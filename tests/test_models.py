"""Tests for load forecasting models: parity with NumPy and accuracy on the held-out years."""

import json
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
import yaml
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import make_series, write_tables
from wattloom.jobs.training import train
from wattloom.models.base import split_by_time
from wattloom.models.baselines import SeasonalMean
from wattloom.models.examples import day_ahead_examples, is_training
from wattloom.models.linear import LeastSquares, YearlyMoments
from wattloom.models.trees import Boosting, Forest
from wattloom.models.tuning import ParamGrid
from wattloom.models.validation import run_trials
from wattloom.plans import modelling
from wattloom.plans.modelling_sql import (
    CROSS_VALIDATE_SQL,
    EXAMPLES_CTES,
    MODEL_SCORES_SQL,
    TUNE_RIDGE_SQL,
)
from wattloom.plans.series_sql import BUILD_TRAINING_TABLE_SQL
from wattloom.plans.shared_sql import READINGS_CTES, earlier
from wattloom.sources.tables import read_table, create_small_dataframe
from wattloom.sources.workspace import checkpointed

SMALL_GRID = ParamGrid(depths=(2, 3), tree_counts=(2, 4), learning_rates=(0.1, 0.4))
DAY_AHEAD_EXAMPLES_SQL = (
    f"WITH {EXAMPLES_CTES} SELECT site_id, slot, load_mw FROM examples"
)
NEXT_SLOT_EXAMPLES_SQL = f"""
WITH {READINGS_CTES}
SELECT p.site_id, p.slot, p.load_mw, e.load_mw AS lag_30m_mw
FROM points p {earlier("e", 1)} WHERE p.same_day_mw IS NOT NULL
"""


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    return checkpointed(
        day_ahead_examples(read_table(spark, awkward_dir, "grid_readings"))
    )


def relative_error(
    predictions: pd.DataFrame, examples_sql: str, data_dir: str
) -> float:
    """Assert the rows match the test set, then return MAE relative to a training-mean baseline."""
    expected = run_sql(examples_sql, data_dir).to_pandas()
    test, training = (
        expected[mask] for mask in (expected.slot >= "2022", expected.slot < "2022")
    )
    assert len(test) == len(predictions) == len(test.merge(predictions)) > 0
    assert np.isfinite(predictions.predicted_mw).all()
    baseline_mae = (test.load_mw - training.load_mw.mean()).abs().mean()
    return (predictions.predicted_mw - predictions.load_mw).abs().mean() / baseline_mae


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_fit_from_moments_matches_numpy(spark, penalty):
    rng = np.random.default_rng(2)
    features = rng.normal([1e6, 0], [1, 50], (90, 2))
    loads = features @ [2, -0.5] + rng.normal(size=90)
    rows = [
        (datetime(2010 + index % 3, 1, 1), a, b, 0.1, load)
        for index, (a, b, load) in enumerate(zip(*features.T.tolist(), loads.tolist()))
    ]
    schema = "slot timestamp_ntz, a double, b double, c double, load_mw double"
    model = YearlyMoments(
        create_small_dataframe(spark, rows, schema), ["a", "b", "c"]
    ).fit(penalty=penalty)

    design = np.vstack(
        [features - features.mean(0), np.diag(features.std(0) * np.sqrt(90 * penalty))]
    )
    weights = np.linalg.lstsq(design, np.append(loads - loads.mean(), [0, 0]))[0]
    assert list(model.weights.values()) == pytest.approx([*weights, 0])
    assert model.intercept + features.mean(0) @ weights == pytest.approx(loads.mean())


def test_least_squares_handles_collinear_features(spark):
    rows = [(datetime(2020, 1, 1), x, 2 * x, 3 * x + 1) for x in (1.0, 2.0, 5.0)]
    df = create_small_dataframe(
        spark, rows, "slot timestamp_ntz, a double, b double, load_mw double"
    )
    predictions = LeastSquares(("a", "b")).fit(df).predict(df).collect()
    assert [row.predicted_mw for row in predictions] == pytest.approx([4, 7, 16])


def test_random_forest_is_accurate_and_saved_with_metrics(spark, sample_dir, tmp_path):
    result = modelling.forest_load_model(spark, sample_dir, str(tmp_path)).toPandas()
    assert relative_error(result, DAY_AHEAD_EXAMPLES_SQL, sample_dir) < 0.1
    card = yaml.safe_load((tmp_path / "model_card.yaml").read_text())
    errors = result.predicted_mw - result.load_mw
    assert card["scores"]["mse"] == pytest.approx((errors**2).mean())
    saved_model = json.loads((tmp_path / "model" / "model.json").read_text())
    assert (
        saved_model["hyperparameters"]
        == card["hyperparameters"]
        == Forest().hyperparameters()
    )


def test_boosted_trees_predict_the_next_slot(spark, sample_dir):
    result = modelling.boosted_load_model(spark, sample_dir).toPandas()
    assert relative_error(result, NEXT_SLOT_EXAMPLES_SQL, sample_dir) < 0.05
    mae = (
        result[["predicted_mw", "lag_30m_mw"]].sub(result.load_mw, axis=0).abs().mean()
    )
    assert mae.predicted_mw < mae.lag_30m_mw


def test_truncated_boosted_model_matches_fit_with_fewer_trees(examples):
    small = Boosting(trees=2, depth=2)
    large = Boosting(trees=3, depth=2)
    training_df, test_df = split_by_time(examples, [small])
    fitted = small.fit(training_df)
    truncated = small.reuse(large.fit(training_df))
    assert_same_rows(
        truncated.predict(test_df).toArrow(), fitted.predict(test_df).toArrow()
    )


def test_random_forest_fit_is_independent_of_test_rows_and_row_order(examples):
    learner = Forest(trees=3, depth=3)

    def fit_and_predict(df):
        model = learner.fit(split_by_time(df, [learner]).training)
        return (
            model.predict(examples).orderBy("site_id", "slot").toPandas().predicted_mw
        )

    repartitioned_df = examples.where(is_training()).repartition(5)
    assert np.allclose(fit_and_predict(examples), fit_and_predict(repartitioned_df))


@pytest.mark.parametrize(
    "learner", [LeastSquares(), Forest(), SeasonalMean()], ids=type
)
def test_model_without_training_examples_predicts_null(examples, learner, tmp_path):
    predictions_df = train(examples.where(~is_training()), learner, str(tmp_path))
    assert predictions_df.select("predicted_mw").distinct().collect() == [(None,)]


def test_selects_model_with_lowest_cv_error(spark, sample_dir, tmp_path):
    result = modelling.train_and_select_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert relative_error(result, DAY_AHEAD_EXAMPLES_SQL, sample_dir) < 0.1

    comparison = pd.read_parquet(tmp_path / "comparison")
    cv_rmse = comparison.groupby("model_name").rmse.mean()
    folds = (
        run_sql(CROSS_VALIDATE_SQL, sample_dir)
        .to_pandas()
        .query("2019 <= test_year <= 2021")
    )
    assert len(comparison) == 3 * len(folds)
    assert cv_rmse["linear"] == pytest.approx(folds.rmse.mean())
    assert set(result.model_name) == {cv_rmse.idxmin()}
    assert np.allclose(result.cv_rmse, cv_rmse.min())
    assert (
        yaml.safe_load((tmp_path / "model_card.yaml").read_text())["name"]
        == cv_rmse.idxmin()
    )


def test_model_cards(spark, awkward_dir, tmp_path):
    cards_df = modelling.model_cards(spark, awkward_dir, str(tmp_path))
    metrics_df = cards_df.drop("model_type", "hyperparameters", "conclusion")
    assert_matches_sql(metrics_df, MODEL_SCORES_SQL, awkward_dir)
    for row in cards_df.collect():
        card = yaml.safe_load(
            (tmp_path / "cards" / f"{row.model_name}.yaml").read_text()
        )
        assert card["hyperparameters"] == json.loads(row.hyperparameters)
        assert (card["type"], card["scores"]["r2"]) == (row.model_type, row.r2)
        assert card["conclusions"].startswith("Recommended") == row.recommended


def test_resumed_search_runs_only_missing_trials(examples, tmp_path):
    fitted_penalties = []

    @dataclass(frozen=True)
    class SpyLeastSquares(LeastSquares):
        fails: bool = False

        def fit(self, training):
            if self.fails:
                raise InterruptedError
            fitted_penalties.append(self.penalty)
            return super().fit(training)

    def run_search(df, *learners):
        return run_trials(df, learners, str(tmp_path), years=[1800, 2021])

    with pytest.raises(InterruptedError):
        run_search(examples, SpyLeastSquares(), SpyLeastSquares(penalty=1, fails=True))
    assert (
        run_search(examples, SpyLeastSquares(), SpyLeastSquares(penalty=1)).count() == 2
    )
    assert fitted_penalties == [0, 1]

    run_search(examples.withColumn("load_mw", col("load_mw") + 1), SpyLeastSquares())
    assert fitted_penalties == [0, 1, 0]


def test_tuning_flags_best_hyperparameters_per_tree_model(spark, awkward_dir, tmp_path):
    result = modelling.tune_tree_models(
        spark, awkward_dir, str(tmp_path), SMALL_GRID
    ).toPandas()
    assert result.groupby("model_name").size().to_dict() == {"boosted": 8, "forest": 4}
    assert sorted(result[result.best].cv_rmse) == sorted(
        result.groupby("model_name").cv_rmse.min()
    )
    trials = [
        json.loads(path.read_text()) for path in (tmp_path / "trials").glob("*.json")
    ]
    assert len(trials) == result.fold_count.sum() == 36
    assert np.mean([trial["rmse"] for trial in trials]) == pytest.approx(
        result.cv_rmse.mean()
    )


def test_default_grid_includes_default_models():
    assert {Boosting(), Forest()} <= set(ParamGrid().tree_models())


def test_saves_tuned_model_with_lowest_cv_error(spark, sample_dir, tmp_path):
    grid = ParamGrid(depths=(2,), tree_counts=(2, 3), learning_rates=(0.3,))
    result = modelling.select_tuned_model(
        spark, sample_dir, str(tmp_path), grid
    ).toPandas()
    models = result.set_index("model_name")
    folds = pd.read_parquet(tmp_path / "fold_errors").groupby(
        ["model_name", "hyperparameters"]
    )
    assert np.allclose(models.cv_rmse, folds.rmse.mean().groupby("model_name").min())
    assert (models.mae < 0.5 * models.baseline_mae).all()

    ridge = run_sql(TUNE_RIDGE_SQL, sample_dir).to_pandas().query("best").iloc[0]
    assert models.grid_position["ridge"] == ridge.grid_position
    assert json.loads(models.hyperparameters["ridge"]) == {"penalty": ridge.penalty}

    (selected_name,) = models.index[models.selected]
    predictions = pd.read_parquet(tmp_path / "predictions")
    assert selected_name == models.cv_rmse.idxmin()
    errors = predictions.predicted_mw - predictions.load_mw
    assert errors.abs().mean() == pytest.approx(models.mae[selected_name])
    for name, row in models.iterrows():
        card = yaml.safe_load((tmp_path / "cards" / f"{name}.yaml").read_text())
        assert (
            json.loads(row.hyperparameters).items() <= card["hyperparameters"].items()
        )


def test_selection_falls_back_to_first_ridge_candidate_without_folds(spark, empty_dir):
    result_df = modelling.select_tuned_model(spark, empty_dir)
    assert result_df.select(
        "model_name", "grid_position", "cv_rmse", "selected"
    ).collect() == [
        ("boosted", 1, None, False),
        ("forest", 1, None, False),
        ("ridge", 1, None, True),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_engineered_model_matches_ridge_on_one_hot_features(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = modelling.engineered_load_model(spark, data_dir).toPandas()
    joined = (
        run_sql(BUILD_TRAINING_TABLE_SQL, data_dir).to_pandas().merge(result, "outer")
    )
    assert len(joined) == len(result) and joined.is_training.equals(
        joined.slot < "2022"
    )

    categorical_cols = ["obs_month", "day_of_week", "half_hour", "cluster_id"]
    numeric_cols = ["forecast_mw", "lag_1d_mw", "lag_7d_mw", "prev_day_mean_mw"]
    design = pd.get_dummies(
        joined[numeric_cols + categorical_cols], columns=categorical_cols, dtype=float
    )
    design["days"] = (joined.slot - pd.Timestamp("2012-01-01")).dt.days
    x_train = design[joined.is_training]
    y_train = joined.load_mw[joined.is_training]
    scaled = (
        ((design - x_train.mean()) / x_train.std(ddof=0))
        .loc[:, x_train.nunique() > 1]
        .to_numpy()
    )
    scaled_train = scaled[joined.is_training]
    ridge_matrix = scaled_train.T @ scaled_train / len(scaled_train) + 0.0001 * np.eye(
        scaled_train.shape[1]
    )
    weights = np.linalg.solve(
        ridge_matrix, scaled_train.T @ (y_train - y_train.mean()) / len(scaled_train)
    )
    assert np.allclose(
        joined.predicted_mw, scaled @ weights + y_train.mean(), rtol=0, atol=1e-3
    )

    site_lookup = pd.read_parquet(f"{data_dir}/grid_sites.parquet")
    sites = result.drop_duplicates("site_id").merge(site_lookup)
    sites = sites[sites.latitude.between(-90, 90) & sites.longitude.between(-180, 180)]
    centroids = sites[["centre_latitude", "centre_longitude"]].to_numpy()
    coordinates = sites[["latitude", "longitude"]].to_numpy()
    distances = np.linalg.norm(coordinates[:, None] - centroids, axis=2)
    assert np.allclose(distances.diagonal(), distances.min(axis=1))


def test_engineered_model_returns_nulls_without_training_rows_or_centroids(
    spark, tmp_path
):
    rows = make_series(datetime(2023, 1, 1), [5.0], day_ahead_mw=4.0)
    sites = [{"site_id": 1, "latitude": 45.0, "longitude": 3.0}]
    data_dir = write_tables(tmp_path, grid_readings=rows, grid_sites=sites)
    assert modelling.engineered_load_model(spark, data_dir).first()[2:] == (
        False,
        5.0,
        *[None] * 4,
    )
