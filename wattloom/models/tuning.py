"""Cross-validated grid search for the best hyperparameters of each load model type."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, from_json, row_number, when

from wattloom.models.base import Learner
from wattloom.models.examples import DAY_AHEAD, Task
from wattloom.models.linear import Ridge
from wattloom.models.trees import Boosting, Forest
from wattloom.models.validation import run_trials
from wattloom.sources.tables import save_table, create_small_dataframe

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameters to search. The defaults include the default forest and boosted models."""

    depths: Sequence[int] = (3, 6)
    tree_counts: Sequence[int] = (10, 20)
    learning_rates: Sequence[float] = (0.1, 0.3)
    penalties: Sequence[float] = PENALTIES

    def tree_models(self, task: Task = DAY_AHEAD) -> list[Learner]:
        """Return all gradient boosting and random forest learners in the grid."""
        tree_params = [
            {"depth": d, "trees": n} for d, n in product(self.depths, self.tree_counts)
        ]
        boosting_params = product(tree_params, self.learning_rates)
        return [
            *(
                Boosting(task, learning_rate=rate, **params)
                for params, rate in boosting_params
            ),
            *(Forest(task, **params) for params in tree_params),
        ]

    def all_models(self, task: Task = DAY_AHEAD) -> list[Learner]:
        """Return :meth:`tree_models` plus a ridge learner for each penalty."""
        return [
            *self.tree_models(task),
            *(Ridge(task.features, p) for p in self.penalties),
        ]


@dataclass(frozen=True)
class TuningResult:
    """The best learner of a model type, with its position in that type's grid and its CV RMSE."""

    learner: Learner
    grid_position: int
    cv_rmse: float | None


def search(
    training: DataFrame, learners: Sequence[Learner], output_dir: str
) -> DataFrame:
    """Cross-validate the learners and return one row per learner with its mean errors.

    Per-fold errors are saved to ``fold_errors`` and individual trials to ``trials``, from which an
    interrupted search resumes. ``best`` flags the lowest RMSE per model type. Ties go to the larger
    penalty, then the earlier grid position. If there are no folds, the first position is selected.
    """
    trials = run_trials(training, learners, f"{output_dir}/trials")
    fold_errors = save_table(trials.coalesce(1), f"{output_dir}/fold_errors")
    param_grid = create_small_dataframe(
        training.sparkSession,
        (
            (*grid_key, json.dumps(learner.hyperparameters()))
            for grid_key, learner in _index_learners(learners).items()
        ),
        "model_name string, grid_position int, hyperparameters string",
    )
    penalty = when(
        col("fold_count") > 0, from_json("hyperparameters", "penalty double")
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        "cv_rmse", penalty.desc(), "grid_position"
    )
    return (
        param_grid.join(fold_errors, ["model_name", "hyperparameters"], "left")
        .groupBy(*param_grid.columns)
        .agg(
            count("rmse").cast("int").alias("fold_count"),
            avg("mae").alias("cv_mae"),
            avg("rmse").alias("cv_rmse"),
        )
        .withColumn("best", row_number().over(rank_window) == 1)
    )


def tune(
    training: DataFrame, learners: Sequence[Learner], output_dir: str
) -> list[TuningResult]:
    """Run :func:`search` and return the best result for each model type, sorted by name."""
    learners_by_key = _index_learners(learners)
    return [
        TuningResult(
            learners_by_key[row.model_name, row.grid_position],
            row.grid_position,
            row.cv_rmse,
        )
        for row in sorted(
            search(training, learners, output_dir).where("best").collect()
        )
    ]


def _index_learners(learners: Sequence[Learner]) -> dict[tuple[str, int], Learner]:
    """Index learners by name and 1-based position among learners with that name."""
    name_counts, learners_by_key = Counter(), {}
    for learner in learners:
        name_counts[learner.name] += 1
        learners_by_key[learner.name, name_counts[learner.name]] = learner
    return learners_by_key
