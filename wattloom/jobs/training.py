"""Training jobs: compare load models and save the best one with its model card."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from wattloom.functions.scores import METRIC_NAMES
from wattloom.models.base import (
    Learner,
    TrainTestSplit,
    run_concurrently,
    evaluate,
    split_by_time,
)
from wattloom.models.baselines import OverallMean
from wattloom.models.cards import conclusion, lowest, save_model_card
from wattloom.models.examples import DAY_AHEAD, PREDICTION, TARGET
from wattloom.models.linear import LeastSquares, Ridge
from wattloom.models.robust import Loss, Robust, fit_for_losses
from wattloom.models.saved import load_model, save_model
from wattloom.models.trees import Boosting, Forest
from wattloom.models.tuning import ParamGrid, tune
from wattloom.models.validation import run_trials
from wattloom.sources.tables import save_table, create_small_dataframe, columns_ddl

CANDIDATE_LEARNERS = (Boosting(), Forest(), LeastSquares())
_TUNED_PARAMS = ("penalty", "depth", "trees", "learning_rate")


def train_best(
    examples: DataFrame,
    output_dir: str,
    candidates: Sequence[Learner] = CANDIDATE_LEARNERS,
) -> DataFrame:
    """Cross-validate the candidates on the training years, then :func:`train` the best one.

    Scores per candidate and fold are saved as ``comparison``. Returns the best model's test
    predictions with its ``model_name`` and ``cv_rmse``, the mean RMSE across folds.
    """
    split = split_by_time(examples, candidates)
    trials = run_trials(split.training, candidates, f"{output_dir}/trials")
    comparison = save_table(trials.coalesce(1), f"{output_dir}/comparison")

    learners = {learner.name: learner for learner in candidates}
    cv_errors = dict.fromkeys(learners) | dict(
        comparison.groupBy("model_name").avg("rmse").collect()
    )
    best_name = lowest(cv_errors) or min(learners)
    return _fit_and_save(split, learners[best_name], output_dir, cv_errors).withColumns(
        {
            "model_name": lit(best_name),
            "cv_rmse": lit(cv_errors[best_name]).cast("double"),
        }
    )


def train_tuned(
    examples: DataFrame, output_dir: str, grid: ParamGrid = ParamGrid()
) -> DataFrame:
    """Tune and refit ridge, forest and boosted models, and save the one with the lowest CV RMSE.

    Writes the search's ``fold_errors``, one model card per model under ``cards``, and the selected
    ``model`` with its test ``predictions`` to ``output_dir``. Returns one row per model. Falls
    back to the ridge model if there are no validation folds.
    """
    spark = examples.sparkSession
    learners = grid.all_models()
    split = split_by_time(examples, learners)
    tuned = tune(split.training, learners, output_dir)
    cv_errors = {best.learner.name: best.cv_rmse for best in tuned}
    best_name = lowest(cv_errors) or Ridge.name
    train_count = split.training.count()

    def refit_and_evaluate(learner: Learner) -> dict:
        if learner.name == best_name:
            return evaluate(_fit_and_save_predictions(split, learner, output_dir))
        return evaluate(learner.fit(split.training).predict(split.test))

    baseline, *results = run_concurrently(
        spark, refit_and_evaluate, [OverallMean(), *(t.learner for t in tuned)]
    )
    records = []
    for best, scores in zip(tuned, results, strict=True):
        name, params = best.learner.name, best.learner.hyperparameters()
        summary = conclusion(name, cv_errors, "cross-validated RMSE")
        card_path = f"cards/{name}.yaml"
        save_model_card(
            spark,
            f"{output_dir}/{card_path}",
            best.learner,
            train_count,
            scores,
            summary,
        )
        params_json = json.dumps(
            {key: params[key] for key in _TUNED_PARAMS if key in params}
        )
        records.append(
            (
                name,
                best.grid_position,
                params_json,
                best.cv_rmse,
                train_count,
                scores["test_count"],
            )
            + (baseline["mae"], *map(scores.get, METRIC_NAMES), name == best_name)
        )
    return create_small_dataframe(
        spark,
        records,
        "model_name string, grid_position int, hyperparameters string, cv_rmse double, "
        f"train_count bigint, test_count bigint, baseline_mae double, {columns_ddl(METRIC_NAMES, 'double')}, "
        "selected boolean",
    )


def train(examples: DataFrame, learner: Learner, output_dir: str) -> DataFrame:
    """Fit a model on the training years, and return its predictions for the test years.

    Writes the ``model``, its ``predictions`` and a ``model_card.yaml`` with the test scores to
    ``output_dir``. Predictions use the reloaded model, which verifies the saved copy.
    """
    return _fit_and_save(split_by_time(examples, [learner]), learner, output_dir)


def train_robust(
    examples: DataFrame,
    losses: Sequence[Loss],
    output_dir: str,
    features: tuple[str, ...] = DAY_AHEAD.features,
) -> DataFrame:
    """Fit a linear model for each loss on the training years, and report its weights and errors.

    Writes each ``model`` and the reloaded model's test ``predictions`` to
    ``<output_dir>/<loss name>``. ``below_share`` is the fraction of test loads below their
    prediction, which for a quantile model should be close to the target quantile.
    """
    spark, (training, test) = examples.sparkSession, split_by_time(examples, [])
    models = dict(zip(losses, fit_for_losses(training, features, losses), strict=True))
    residual = col(TARGET) - col(PREDICTION)

    def save_and_evaluate(loss: Loss) -> tuple:
        loss_dir = f"{output_dir}/{loss.name}"
        save_model(spark, Robust(loss, features), models[loss], f"{loss_dir}/model")
        model = load_model(spark, f"{loss_dir}/model").model
        predictions = save_table(model.predict(test), f"{loss_dir}/predictions")
        loss_aggs = count("*"), avg(loss.of(residual))
        residual_aggs = avg(F.abs(residual)), avg((residual < 0).cast("int"))
        train_count, train_loss = model.predict(training).agg(*loss_aggs).first()
        test_count, *test_metrics = predictions.agg(*loss_aggs, *residual_aggs).first()
        weights = [weight if train_count else None for weight in model.weights.values()]
        return (
            loss.name,
            model.intercept,
            *weights,
            train_count,
            test_count,
            train_loss,
            *test_metrics,
        )

    weights_ddl = columns_ddl(
        (f"{name.removesuffix('_mw')}_weight" for name in features), "double"
    )
    return create_small_dataframe(
        spark,
        run_concurrently(spark, save_and_evaluate, losses),
        f"model_name string, intercept double, {weights_ddl}, train_count bigint, test_count bigint, "
        "train_loss double, test_loss double, test_mae double, below_share double",
    )


def _fit_and_save(
    split: TrainTestSplit,
    learner: Learner,
    output_dir: str,
    cv_errors: Mapping[str, float | None] | None = None,
) -> DataFrame:
    spark = split.training.sparkSession
    predictions = _fit_and_save_predictions(split, learner, output_dir)
    scores = evaluate(predictions)
    if cv_errors:
        summary = conclusion(learner.name, cv_errors, "cross-validated RMSE")
    else:
        summary = conclusion(learner.name, {learner.name: scores["rmse"]}, "test RMSE")
    card_path = f"{output_dir}/model_card.yaml"
    save_model_card(spark, card_path, learner, split.training.count(), scores, summary)
    return predictions


def _fit_and_save_predictions(
    split: TrainTestSplit, learner: Learner, output_dir: str
) -> DataFrame:
    spark = split.training.sparkSession
    save_model(spark, learner, learner.fit(split.training), f"{output_dir}/model")
    model = learner.load(spark, f"{output_dir}/model")
    return save_table(model.predict(split.test), f"{output_dir}/predictions")
