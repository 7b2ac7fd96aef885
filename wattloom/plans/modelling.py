"""Train, validate and document load models.

Unless a query states otherwise, its examples are the points with a day-ahead forecast and a
24-hour load lag. Examples before 2022 form the training set; the rest are held out for testing.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    from_json,
    isnotnull,
    lit,
    row_number,
)

from wattloom.columns import FORECASTS
from wattloom.functions.scores import METRIC_NAMES, regression_metrics, rmse
from wattloom.jobs.scoring import score_readings
from wattloom.jobs.training import (
    CANDIDATE_LEARNERS,
    train,
    train_best,
    train_robust,
    train_tuned,
)
from wattloom.models.base import Learner, run_concurrently, evaluate, split_by_time
from wattloom.models.baselines import OverallMean, SeasonalMean
from wattloom.models.cards import conclusion, lowest, save_model_card
from wattloom.models.engineered import EngineeredRidge
from wattloom.models.examples import (
    DAY_AHEAD,
    FIRST_TEST_YEAR,
    NEXT_SLOT,
    PREDICTION,
    TARGET,
    VALIDATION_YEARS,
    day_ahead_examples,
    is_training,
    next_slot_examples,
)
from wattloom.models.linear import LeastSquares, YearlyMoments, predict_by_year
from wattloom.models.resampling import bootstrap_gap_intervals
from wattloom.models.robust import huber, quantile
from wattloom.models.saved import save_model
from wattloom.models.trees import Boosting, Forest
from wattloom.models.tuning import PENALTIES, ParamGrid, search
from wattloom.operators.features import build_training_rows
from wattloom.operators.readings import get_series_points
from wattloom.operators.reshape import aggregate_columns
from wattloom.plans.exports import import_site_series
from wattloom.sources.tables import read_table, create_small_dataframe, columns_ddl
from wattloom.sources.workspace import checkpointed, resolve_output_folder

MIN_TRAINING_EXAMPLES = 100
ROBUST_LOSSES = (huber(50.0), quantile(0.05), quantile(0.5), quantile(0.95))

_KEY_COLUMNS = ("site_id", "slot")


def _read_examples(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    return day_ahead_examples(read_table(spark, data_dir, "grid_readings"), carry)


def linear_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save one linear model for all sites, and return its test predictions."""
    folder = resolve_output_folder(spark, output_dir, "linear_load_model")
    predictions = train(_read_examples(spark, data_dir), LeastSquares(), folder)
    return predictions.select(*_KEY_COLUMNS, TARGET, PREDICTION)


def forest_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest, save it with its test metrics, and return its test predictions."""
    folder = resolve_output_folder(spark, output_dir, "forest_load_model")
    predictions = train(_read_examples(spark, data_dir), Forest(), folder)
    return predictions.select(*_KEY_COLUMNS, TARGET, PREDICTION)


def boosted_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees that predict the next half hour from the latest reading."""
    examples = next_slot_examples(read_table(spark, data_dir, "grid_readings"))
    folder = resolve_output_folder(spark, output_dir, "boosted_load_model")
    predictions = train(examples, Boosting(NEXT_SLOT), folder)
    return predictions.select(*_KEY_COLUMNS, TARGET, NEXT_SLOT.earlier_load, PREDICTION)


def train_and_select_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train linear, random forest and boosted models, and save the best one."""
    folder = resolve_output_folder(spark, output_dir, "training")
    predictions = train_best(_read_examples(spark, data_dir), folder)
    return predictions.select(
        *_KEY_COLUMNS, TARGET, "model_name", "cv_rmse", PREDICTION
    )


def model_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the linear model and two baselines, and save a model card for each in ``cards``."""
    learners = (OverallMean(), SeasonalMean(), LeastSquares())
    training, test = split_by_time(_read_examples(spark, data_dir), learners)

    def fit_and_evaluate(learner: Learner) -> dict:
        return evaluate(learner.fit(training).predict(test))

    results = dict(zip(learners, run_concurrently(spark, fit_and_evaluate, learners)))
    rmse_by_model = {
        learner.name: metrics["rmse"] for learner, metrics in results.items()
    }
    folder = resolve_output_folder(spark, output_dir, "model_cards")
    train_count = training.count()
    records = []
    for learner, metrics in results.items():
        conclusion_text = conclusion(learner.name, rmse_by_model, "test RMSE")
        path = f"{folder}/cards/{learner.name}.yaml"
        save_model_card(spark, path, learner, train_count, metrics, conclusion_text)
        metadata = (
            learner.name,
            learner.model_type,
            json.dumps(learner.hyperparameters()),
        )
        recommended = learner.name == lowest(rmse_by_model)
        records.append(
            (*metadata, train_count, *metrics.values(), recommended, conclusion_text)
        )
    return create_small_dataframe(
        spark,
        records,
        "model_name string, model_type string, hyperparameters string, train_count bigint, "
        f"test_count bigint, {columns_ddl(METRIC_NAMES, 'double')}, recommended boolean, conclusion string",
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model by year, training on an expanding window of earlier years."""
    examples = checkpointed(_read_examples(spark, data_dir))
    moments = YearlyMoments(examples, DAY_AHEAD.features)
    folds = [
        (year, moments.count(before=year), moments.fit(before=year))
        for year in moments.years
        if moments.count(before=year) >= MIN_TRAINING_EXAMPLES
    ]
    metrics = regression_metrics(col(PREDICTION), col(TARGET), *METRIC_NAMES)
    return (
        predict_by_year(examples, moments.features, folds, "train_count bigint")
        .groupBy(col("year").alias("test_year"), "train_count")
        .agg(count("*").alias("test_count"), *metrics)
    )


def tune_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ridge penalty with the lowest mean RMSE over the three validation years.

    Ties are broken in favour of the larger penalty.
    """
    examples = checkpointed(_read_examples(spark, data_dir))
    moments = YearlyMoments(examples, DAY_AHEAD.features)
    fits = [
        (year, penalty, moments.fit(before=year, penalty=penalty))
        for year, penalty in product(VALIDATION_YEARS, PENALTIES)
    ]
    fold_metrics = (
        predict_by_year(examples, moments.features, fits, "penalty double")
        .groupBy("penalty", "year")
        .agg(*regression_metrics(col(PREDICTION), col(TARGET), "rmse"))
    )
    rank_window = Window.orderBy(asc_nulls_last("cv_rmse"), desc("penalty"))
    return (
        create_small_dataframe(
            spark, enumerate(PENALTIES, 1), "grid_position int, penalty double"
        )
        .join(broadcast(fold_metrics), "penalty", "left")
        .groupBy("grid_position", "penalty")
        .agg(
            count("rmse").cast("int").alias("fold_count"), avg("rmse").alias("cv_rmse")
        )
        .withColumn(
            "best", isnotnull("cv_rmse") & (row_number().over(rank_window) == 1)
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column importance: test RMSE of the linear model refit without each feature."""
    examples = checkpointed(_read_examples(spark, data_dir))
    moments = YearlyMoments(examples, DAY_AHEAD.features)
    full_model = moments.fit(before=FIRST_TEST_YEAR)

    def build_importance_metrics(name: str) -> list[Column]:
        reduced_model = moments.fit(before=FIRST_TEST_YEAR, without=name)
        return [
            lit(full_model.weights[name]).alias("weight"),
            rmse(full_model.prediction(), col(TARGET)).alias("full_rmse"),
            rmse(reduced_model.prediction(), col(TARGET)).alias("rmse_without"),
        ]

    test = examples.where(~is_training())
    rank_window = Window.orderBy(desc("rmse_without"), "feature_name")
    return (
        aggregate_columns(
            test, [], moments.features, build_importance_metrics, label="feature_name"
        )
        .where(isnotnull("full_rmse"))
        .withColumn("importance_rank", row_number().over(rank_window))
    )


def tune_tree_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Grid-search depth, tree count and learning rate for both tree models with cross-validation.

    Returns one row per parameter combination; ``best`` marks each model's lowest mean RMSE. Every
    trial is saved in ``trials``, so rerunning the search in the same folder skips completed trials.
    """
    learners = grid.tree_models()
    training, _ = split_by_time(_read_examples(spark, data_dir), learners)
    cv_results = search(
        training, learners, resolve_output_folder(spark, output_dir, "tune_tree_models")
    )
    hyperparameters = from_json(
        "hyperparameters", "depth int, trees int, learning_rate double"
    )
    return cv_results.withColumn("settings", hyperparameters).select(
        "model_name",
        "grid_position",
        "settings.*",
        "fold_count",
        "cv_mae",
        "cv_rmse",
        "best",
    )


def select_tuned_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Tune and refit ridge, forest and boosted models, and save the best by validation error."""
    folder = resolve_output_folder(spark, output_dir, "select_tuned_model")
    return train_tuned(_read_examples(spark, data_dir), folder, grid)


def engineered_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on time and geographic cluster features, and predict every row of the training table.

    Centroids and weights are fitted on the training years and saved together. The reloaded model is
    applied to all sites, including those that started reporting later.
    """
    readings = read_table(spark, data_dir, "grid_readings")
    examples = checkpointed(
        build_training_rows(get_series_points(readings, [TARGET, "day_ahead_mw"]))
    )
    learner = EngineeredRidge(read_table(spark, data_dir, "grid_sites"))
    folder = resolve_output_folder(spark, output_dir, "engineered_load_model")
    train(examples, learner, folder)
    predictions = learner.load(spark, f"{folder}/model").predict(examples)
    cluster_columns = ("cluster_id", "centre_latitude", "centre_longitude")
    training_flag = is_training().alias("is_training")
    return predictions.select(
        *_KEY_COLUMNS, training_flag, TARGET, *cluster_columns, PREDICTION
    )


def robust_load_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an outlier-robust Huber regression and quantile regressions at 5%, 50% and 95%."""
    folder = resolve_output_folder(spark, output_dir, "robust_load_models")
    return train_robust(_read_examples(spark, data_dir), ROBUST_LOSSES, folder)


def model_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for test error differences by resampling whole days.

    Compares the linear model, both published forecasts and the previous-day baseline.
    """
    training, test = split_by_time(
        _read_examples(spark, data_dir, carry=["same_day_mw"]), []
    )
    predictions_by_model = {
        **{name: col(name) for name in FORECASTS},
        "linear": LeastSquares().fit(training).prediction(),
        "previous_day": col(DAY_AHEAD.earlier_load),
    }
    return bootstrap_gap_intervals(test, predictions_by_model)


def score_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save linear, forest and boosted models, and score newly delivered files with each.

    Models are saved to ``models/<name>``, and scoring relies only on those saved artifacts.
    Predictions and metrics are written to ``scored/<name>``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_new_delivery")
    readings = import_site_series(spark, data_dir, f"{folder}/delivery")
    training, _ = split_by_time(_read_examples(spark, data_dir), CANDIDATE_LEARNERS)

    def train_and_score(learner: Learner) -> DataFrame:
        model_dir = f"{folder}/models/{learner.name}"
        save_model(spark, learner, learner.fit(training), model_dir)
        return score_readings(model_dir, readings, f"{folder}/scored/{learner.name}")

    return reduce(
        DataFrame.union, run_concurrently(spark, train_and_score, CANDIDATE_LEARNERS)
    )
