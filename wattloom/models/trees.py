"""Random forest and gradient-boosted tree models built on MLlib.

A tree predicts one of a few dozen constants, while loads differ by thousands of MW between sites.
The models are therefore trained on the residual from a baseline: the published forecast, or the
lagged load when the forecast is not positive.

The default hyperparameters had the lowest cross-validation error in the default tuning grid.
"""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from wattloom.models.base import SEED
from wattloom.models.binning import TreeRows, tree_rows
from wattloom.models.examples import DAY_AHEAD, PREDICTION, TARGET, Task
from wattloom.sources.files import read_json, write_json


def _baseline_prediction(task: Task) -> Column:
    forecast = col(task.forecast)
    return when(forecast > 0, forecast).otherwise(col(task.earlier_load))


def _feature_columns(task: Task) -> list[Column]:
    """Return the task's features plus the difference between the lagged load and the baseline.

    Splits on individual features cannot capture this difference.
    """
    difference = col(task.earlier_load) - _baseline_prediction(task)
    return [*map(col, task.features), difference]


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its learner. ``ensemble`` is None if the training set was empty.

    If the ensemble has more trees than configured, only the first ``learner.trees`` are used.
    """

    learner: "TreeLearner"
    ensemble: RandomForestRegressionModel | GBTRegressionModel | None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted_mw`` column."""
        if self.ensemble is None:
            return examples.withColumn(PREDICTION, lit(None).cast("double"))
        task = self.learner.task
        features = array_to_vector(array(*_feature_columns(task)))
        df = examples.withColumn("features", features)
        residual = lit(0.0)
        for index, (submodel, weight) in enumerate(self._weighted_parts()):
            df = submodel.transform(df).withColumnRenamed(
                "prediction", f"_part_{index}"
            )
            residual += col(f"_part_{index}") * weight
        return df.select(
            *examples.columns, (_baseline_prediction(task) + residual).alias(PREDICTION)
        )

    def _weighted_parts(self) -> list[tuple[Transformer, float]]:
        num_trees = self.learner.trees
        if num_trees >= self.ensemble.getNumTrees:
            return [(self.ensemble, 1.0)]
        return list(zip(self.ensemble.trees[:num_trees], self.learner.tree_weights()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees to ``ensemble`` and their metadata to ``model.json`` under ``path``."""
        if self.ensemble is not None:
            self.ensemble.write().overwrite().save(f"{path}/ensemble")
        metadata = {
            "model_type": self.learner.model_type,
            "hyperparameters": self.learner.hyperparameters(),
            "fitted": self.ensemble is not None,
        }
        write_json(spark, f"{path}/model.json", metadata)


@dataclass(frozen=True)
class TreeLearner(ABC):
    """Base class with the hyperparameters and training logic shared by tree ensembles."""

    task: Task = DAY_AHEAD
    trees: int = 20
    depth: int = 6
    min_leaf_rows: int = 20
    seed: int = SEED

    name: ClassVar[str]
    model_type: ClassVar[str]
    _saved_as: ClassVar[type]
    is_random = True

    @abstractmethod
    def _estimator(self, **common_params: object) -> Estimator:
        """Build the MLlib estimator from ``common_params`` and model-specific parameters."""

    @abstractmethod
    def tree_weights(self) -> list[float]:
        """Return the weight of each tree in the prediction."""

    def hyperparameters(self) -> dict:
        """Return the hyperparameters as listed in a model card."""
        params = {name: value for name, value in asdict(self).items() if name != "task"}
        return {"features": list(self.task.features), **params}

    @classmethod
    def from_hyperparameters(
        cls, features: list[str], **params: float
    ) -> "TreeLearner":
        """Create a learner from the output of :meth:`hyperparameters`."""
        forecast, lagged_load, *other_features = features
        return cls(Task(forecast, lagged_load, tuple(other_features)), **params)

    def for_task(self, task: Task) -> "TreeLearner":
        """Return a copy of this learner that uses the features of ``task``."""
        return replace(self, task=task)

    def fit(self, training: DataFrame) -> TreeModel:
        """Fit a model on the training data."""
        return self.fit_prepared(self.prepare(training, training.count()))

    def prepare(self, training: DataFrame, count: int) -> TreeRows:
        """Preprocess the ``count`` training rows for any ensemble with this task and seed."""
        residual = col(TARGET) - _baseline_prediction(self.task)
        return tree_rows(
            training, count, _feature_columns(self.task), residual, self.seed
        )

    def fit_prepared(self, prepared: TreeRows) -> TreeModel:
        """Fit a model on the output of :meth:`prepare`."""
        if not prepared.example_count:
            return TreeModel(self, None)
        estimator = self._estimator(
            maxDepth=self.depth,
            seed=self.seed,
            **prepared.parameters(self.min_leaf_rows),
        )
        return TreeModel(self, estimator.fit(prepared.rows))

    def reuse(self, larger_model: TreeModel) -> TreeModel:
        """Reuse the first trees of a larger model with otherwise identical hyperparameters."""
        return TreeModel(self, larger_model.ensemble)

    def load(self, spark: SparkSession, path: str) -> TreeModel:
        """Load a saved ensemble that was fitted for this learner's task."""
        is_fitted = read_json(spark, f"{path}/model.json")["fitted"]
        return TreeModel(
            self, self._saved_as.load(f"{path}/ensemble") if is_fitted else None
        )


@dataclass(frozen=True)
class Forest(TreeLearner):
    """Random forest learner."""

    name = "forest"
    model_type = "Random forest of regression trees on the departure from the forecast"
    _saved_as = RandomForestRegressionModel

    def _estimator(self, **common_params: object) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees, featureSubsetStrategy="sqrt", **common_params
        )

    def tree_weights(self) -> list[float]:
        """Return equal weights, since a random forest averages its trees."""
        return [1 / self.trees] * self.trees


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Gradient-boosted tree learner."""

    trees: int = 10
    learning_rate: float = 0.1

    name = "boosted"
    model_type = "Gradient-boosted regression trees on the departure from the forecast"
    _saved_as = GBTRegressionModel

    def _estimator(self, **common_params: object) -> Estimator:
        return GBTRegressor(
            maxIter=self.trees, stepSize=self.learning_rate, **common_params
        )

    def tree_weights(self) -> list[float]:
        """Return a weight of 1 for the first tree and the learning rate for the rest."""
        return [1.0] + [self.learning_rate] * (self.trees - 1)
