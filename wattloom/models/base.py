"""Shared interfaces and utilities for load forecasting models."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wattloom.functions.scores import METRIC_NAMES, regression_metrics
from wattloom.models.examples import PREDICTION, TARGET, is_training
from wattloom.sources.workspace import checkpointed

SEED = 7
CONCURRENT_FITS = 6
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


class TrainTestSplit(NamedTuple):
    """Examples split by year into training and test sets."""

    training: DataFrame
    test: DataFrame


class Model(Protocol):
    """A fitted model. Predicts null if the training set was empty."""

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted_mw`` column."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""


class Learner(Protocol):
    """An estimator: a model type and its hyperparameters."""

    name: str
    model_type: str
    is_random: bool

    def hyperparameters(self) -> dict:
        """Return the hyperparameters for the model card."""

    def fit(self, train_df: DataFrame) -> Model:
        """Fit a model on the training examples."""

    def load(self, spark: SparkSession, path: str) -> Model:
        """Load a saved model of this type."""


def evaluate(predictions: DataFrame) -> dict:
    """Return ``test_count`` and the regression metrics. Undefined metrics are None."""
    metrics = regression_metrics(col(PREDICTION), col(TARGET), *METRIC_NAMES)
    return predictions.agg(count("*").alias("test_count"), *metrics).first().asDict()


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by unique ``keys``, so that the layout depends only on the data.

    MLlib generates random numbers per partition and in row order. This layout makes a seeded fit
    reproducible regardless of the cluster, input files or upstream filters.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _ROWS_PER_PARTITION))
    return checkpointed(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def split_by_time(examples: DataFrame, learners: Iterable[Learner]) -> TrainTestSplit:
    """Checkpoint the examples and split them into training and test sets for ``learners``."""
    examples = checkpointed(examples)
    train_df = examples.where(is_training())
    if any(learner.is_random for learner in learners):
        train_df = repartition_deterministically(train_df, ["site_id", "slot"])
    return TrainTestSplit(train_df, examples.where(~is_training()))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run fits in a thread pool. A single fit is a series of short jobs that leaves cores idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
