"""Test scoring new readings using only a saved model directory. Small inputs are synthetic."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql.functions import lit, struct

from tests.comparison import run_sql
from wattloom import cli
from wattloom.jobs.scoring import score_readings
from wattloom.models.baselines import OverallMean, SeasonalMean
from wattloom.models.engineered import (
    LOAD_FEATURES,
    NUMERIC_FEATURES,
    EngineeredModel,
    EngineeredRidge,
)
from wattloom.models.examples import NEXT_SLOT, next_slot_examples
from wattloom.models.linear import LeastSquares, LinearModel
from wattloom.models.saved import load_model, save_model
from wattloom.models.trees import Boosting, Forest, TreeModel
from wattloom.operators.features import build_training_rows
from wattloom.operators.readings import get_series_points
from wattloom.plans.exports_sql import IMPORT_SITE_SERIES_SQL
from wattloom.plans.modelling import engineered_load_model, score_new_delivery
from wattloom.plans.modelling_sql import EXAMPLES_CTES
from wattloom.plans.shared_sql import least_squares_ctes
from wattloom.sources.tables import read_table, create_small_dataframe
from wattloom.sources.workspace import materialise_to_scratch

FEATURES = ("day_ahead_mw", "lag_1d_mw", "hour", "weekend")
SCHEMA = "site_id bigint, slot timestamp_ntz, load_mw double, day_ahead_mw double, lag_1d_mw double"
SUNDAY = datetime(2024, 3, 31, 2, 30)
READINGS = [
    (1, SUNDAY, 1_130.0, 10.0, 4.0),
    (2, SUNDAY, 5.0, float("nan"), None),
    (3, SUNDAY, 5.0, 10.0, None),
    (4, None, 5.0, 10.0, 4.0),
]


@pytest.fixture
def model_dir(spark, tmp_path) -> str:
    model = LinearModel(1_000.0, dict(zip(FEATURES, (1.0, 0.5, 10.0, 100.0))))
    save_model(spark, LeastSquares(), model, f"{tmp_path}/model")
    return f"{tmp_path}/model"


def test_each_model_type_scores_all_new_readings(spark, sample_dir, tmp_path):
    training_cte = (
        "training AS (SELECT 1 AS fit, * FROM examples WHERE obs_year < 2022)"
    )
    fit_sql = f"WITH {EXAMPLES_CTES}, {training_cte}, {least_squares_ctes('training', FEATURES)} FROM fits, step0"
    fit = run_sql(fit_sql, sample_dir).to_pylist()[0]
    key_cols = ["site_id", "slot"]
    imported = run_sql(IMPORT_SITE_SERIES_SQL, sample_dir)
    expected = imported.to_pandas().sort_values(key_cols, ignore_index=True)
    expected = expected.assign(
        hour=expected.slot.dt.hour,
        weekend=expected.slot.dt.weekday // 5,
        outcome="scored",
    )
    expected.loc[expected.lag_1d_mw.isna(), "outcome"] = "no_history"
    expected.loc[expected.day_ahead_mw.isna(), "outcome"] = "no_forecast"
    linear_predictions = fit["intercept"] + sum(
        fit[f"w{i}"] * expected[name] for i, name in enumerate(FEATURES, 1)
    )

    actual = score_new_delivery(spark, sample_dir, str(tmp_path)).toPandas()
    assert set(actual.model_name) == {"linear", "forest", "boosted"}
    for name, pdf in actual.groupby("model_name"):
        pdf = pdf.sort_values(key_cols, ignore_index=True)
        common_cols = [*key_cols, "load_mw", "outcome"]
        assert pdf[common_cols].values.tolist() == expected[common_cols].values.tolist()
        assert pdf.predicted_mw.notna().equals(linear_predictions.notna())
        mae = (pdf.predicted_mw - pdf.load_mw).abs().mean()
        assert (
            mae
            < 0.2
            * (pdf.load_mw[linear_predictions.notna()] - fit["mean5"]).abs().mean()
        )
        assert pd.read_parquet(tmp_path / "scored" / name / "scores").mae[
            0
        ] == pytest.approx(mae)
        assert ((pdf.predicted_mw - linear_predictions).abs().max() < 1e-6) == (
            name == "linear"
        )


def test_score_command_writes_outcomes_and_metrics(spark, model_dir, tmp_path):
    create_small_dataframe(spark, READINGS, SCHEMA).write.parquet(f"{tmp_path}/new")
    path_args = ["--readings", f"{tmp_path}/new", "--output", str(tmp_path)]
    cli.main(["score", "--model", model_dir, *path_args])
    rows = sorted(spark.read.parquet(f"{tmp_path}/predictions").collect())
    assert [row.outcome for row in rows] == [
        "scored",
        "no_forecast",
        "no_history",
        "no_slot",
    ]
    assert [row.predicted_mw for row in rows] == [1_132, None, None, None]
    assert spark.read.parquet(f"{tmp_path}/scores").first() == (
        "linear",
        4,
        1,
        2,
        4,
        2,
        None,
    )


def test_feature_columns_are_required_but_label_is_optional(spark, model_dir, tmp_path):
    readings_df = create_small_dataframe(spark, READINGS[:1], SCHEMA)
    with pytest.raises(ValueError, match="lag_1d_mw"):
        score_readings(model_dir, readings_df.drop("lag_1d_mw"), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    (row,) = score_readings(
        model_dir, readings_df.drop("load_mw"), f"{tmp_path}/out"
    ).collect()
    assert (row.load_mw, row.predicted_mw) == (None, 1_132)


def test_untrained_model_returns_null_predictions(spark, model_dir, tmp_path):
    save_model(spark, Forest(), TreeModel(Forest(), None), model_dir)
    rows = score_readings(
        model_dir, create_small_dataframe(spark, READINGS, SCHEMA), str(tmp_path)
    ).collect()
    assert {(row.outcome, row.predicted_mw) for row in rows} == {("no_model", None)}


def test_load_model_rejects_partially_overwritten_model(spark, model_dir):
    with pytest.raises(AttributeError):
        save_model(spark, Forest(), None, model_dir)
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(spark, model_dir)


def test_next_slot_and_baseline_predictions_match_after_save_and_load(
    spark, tiny_dir, tmp_path
):
    examples_df = materialise_to_scratch(
        next_slot_examples(read_table(spark, tiny_dir, "grid_readings"))
    )
    for estimator in (
        Boosting(NEXT_SLOT, trees=2, depth=2),
        SeasonalMean(),
        OverallMean(),
    ):
        model = estimator.fit(examples_df)
        save_model(spark, estimator, model, f"{tmp_path}/model")
        scored_df = score_readings(f"{tmp_path}/model", examples_df, f"{tmp_path}/out")
        prediction_struct = struct("site_id", "slot", "predicted_mw")
        before, after = (
            df.select(prediction_struct).collect()
            for df in (model.predict(examples_df), scored_df)
        )
        assert sorted(before) == sorted(after)


def test_saved_engineered_model_reproduces_training_predictions(
    spark, tiny_dir, tmp_path
):
    expected = engineered_load_model(spark, tiny_dir, str(tmp_path)).toPandas()
    points_df = get_series_points(
        read_table(spark, tiny_dir, "grid_readings"), ["load_mw", "day_ahead_mw"]
    )
    build_training_rows(points_df).select(
        "site_id", "slot", *LOAD_FEATURES
    ).write.parquet(f"{tmp_path}/new")
    input_args = [
        "--readings",
        f"{tmp_path}/new",
        "--sites",
        f"{tiny_dir}/grid_sites.parquet",
    ]
    cli.main(
        [
            "score",
            "--model",
            f"{tmp_path}/model",
            *input_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )

    actual = pd.read_parquet(tmp_path / "out" / "predictions")
    merged = actual.merge(expected, on=["site_id", "slot"])
    assert (
        len(merged) == len(actual) == len(expected) and merged.cluster_id.notna().any()
    )
    assert merged.predicted_mw_x.to_numpy() == pytest.approx(
        merged.predicted_mw_y.to_numpy()
    )


def test_unseen_sites_are_assigned_to_clusters_by_coordinates(
    spark, model_dir, tmp_path
):
    category_weights = {
        "cluster_id=0": 10.0,
        "cluster_id=1": 20.0,
        "half_hour=5": 1.0,
        "day_of_week=7": 2.0,
    }
    linear_model = LinearModel(
        100.0, dict.fromkeys(NUMERIC_FEATURES, 0.0) | category_weights
    )
    model = EngineeredModel(None, [[0, 1.0, 1.0, 5], [1, 50.0, 3.0, 5]], linear_model)
    save_model(spark, EngineeredRidge(None), model, model_dir)
    coords = [
        (2.0, 0.0),
        (48.0, 2.0),
        (999.0, 999.0),
        (float("nan"), 1.0),
        (None, None),
    ]
    rows = [(site_id, SUNDAY, *coord) for site_id, coord in enumerate(coords)]
    schema = "site_id bigint, slot timestamp_ntz, latitude double, longitude double"
    readings_df = create_small_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(LOAD_FEATURES, lit(1.0))
    )

    with pytest.raises(ValueError, match="latitude"):
        score_readings(model_dir, readings_df.drop("latitude"), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    scored_rows = sorted(
        score_readings(model_dir, readings_df, f"{tmp_path}/out").collect()
    )
    assert [row.predicted_mw for row in scored_rows] == [113, 123, 103, 103, 103]
