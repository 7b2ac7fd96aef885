"""Least-squares and ridge regression in a single pass over the examples.

Spark aggregates each year's examples into means and covariances. These sufficient statistics
determine the exact fit for any range of years, feature subset and penalty. Cross-validation, tuning
and feature importance therefore need only one pass to fit, however many models they compare.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, covar_pop, get, lit

from wattloom.functions.cells import sum_columns
from wattloom.models.examples import DAY_AHEAD, PREDICTION, TARGET, Task
from wattloom.sources.files import read_json, write_json
from wattloom.sources.tables import create_small_dataframe

# Standardised features are treated as collinear along directions with less variance than this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The intercept is None without training data."""

    intercept: float | None
    weights: Mapping[str, float]

    def prediction(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Return the prediction expression for ``inputs``, which default to the feature columns."""
        inputs = inputs or {name: col(name) for name in self.weights}
        terms = (inputs[name] * weight for name, weight in self.weights.items())
        return lit(self.intercept).cast("double") + sum_columns(terms)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the column ``predicted_mw``."""
        return examples.withColumn(PREDICTION, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as ``model.json`` in the directory ``path``."""
        document = {"intercept": self.intercept, "weights": dict(self.weights)}
        write_json(spark, f"{path}/model.json", document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load saved weights."""
        return cls(**read_json(spark, f"{path}/model.json"))

    def plus(
        self, others: Sequence["LinearModel"], factors: np.ndarray
    ) -> "LinearModel":
        """Return this model plus a linear combination of other models with the same features."""
        coefficients = np.array(
            [[model.intercept, *model.weights.values()] for model in (self, *others)]
        )
        intercept, *weights = (coefficients[0] + factors @ coefficients[1:]).tolist()
        return LinearModel(intercept, dict(zip(self.weights, weights)))


@dataclass(frozen=True)
class Moments:
    """Per-group count, means, covariances, minima and maxima of the features and the target.

    The group ``keys`` must be low-cardinality integers, such as years or times of the week.
    """

    features: tuple[str, ...]
    keys: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    upper: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
    ) -> "Moments":
        """Compute the moments of each group in a single pass."""
        values = [col(name).cast("double") for name in (*features, TARGET)]
        pairs = zip(*np.triu_indices(len(values)))
        agg_exprs = [
            [F.count("*")],
            [*map(avg, values)],
            [covar_pop(values[a], values[b]) for a, b in pairs],
            [*map(F.min, values)],
            [*map(F.max, values)],
        ]
        stats_df = df.groupBy(*group_cols).agg(*chain(*agg_exprs))
        stats_matrix = np.array(sorted(stats_df.collect()), float).reshape(
            -1, len(stats_df.columns)
        )
        split_indices = np.cumsum([len(group_cols), *map(len, agg_exprs[:-1])])
        keys, sizes, *statistics = np.split(stats_matrix, split_indices, axis=1)
        return cls(tuple(features), keys.astype(int), sizes[:, 0], *statistics)

    def where(self, mask: np.ndarray) -> "Moments":
        """Return the moments of the groups selected by ``mask``."""
        features, *arrays = vars(self).values()
        return Moments(features, *(array[mask] for array in arrays))

    def fit(
        self,
        penalty: float = 0.0,
        without: str | None = None,
        flags: Mapping[str, np.ndarray] | None = None,
    ) -> LinearModel:
        """Fit a model on all groups. ``flags`` are additional features with one value per group.

        The fit minimises the mean squared error plus ``penalty`` times the squared weights of the
        standardised features. Constant features and the feature named by ``without`` get weight 0.
        If the solution is not unique, the one with minimum-norm standardised weights is returned.
        """
        flags = flags or {}
        names = [*flags, *self.features]
        if not len(self.sizes):
            return LinearModel(None, dict.fromkeys(names, 0.0))

        means, covariance, has_variance = self._pool(list(flags.values()))
        active_idx = [
            i for i, name in enumerate(names) if has_variance[i] and name != without
        ]
        weights = np.zeros(len(names))
        if active_idx:
            stddevs = np.sqrt(covariance.diagonal()[active_idx])
            gram_matrix = covariance[np.ix_(active_idx, active_idx)] / np.outer(
                stddevs, stddevs
            )
            gram_matrix += penalty * np.eye(len(active_idx))
            solution = np.linalg.lstsq(
                gram_matrix,
                covariance[active_idx, -1] / stddevs,
                _COLLINEARITY_TOLERANCE,
            )[0]
            weights[active_idx] = solution / stddevs
        intercept = float(means[-1] - weights @ means[:-1])
        return LinearModel(intercept, dict(zip(names, weights.tolist())))

    def uncorrelated_axes(self) -> list[LinearModel]:
        """Return whitened principal components (mean 0, variance 1) that span the features."""
        means, covariance, has_variance = self._pool([])
        active_idx = np.flatnonzero(has_variance[:-1])
        stddevs = np.sqrt(covariance.diagonal()[active_idx])
        correlations = covariance[np.ix_(active_idx, active_idx)] / np.outer(
            stddevs, stddevs
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        is_retained = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0)
        axes = np.zeros((is_retained.sum(), len(self.features)))
        axes[:, active_idx] = (
            eigenvectors[:, is_retained] / np.sqrt(eigenvalues[is_retained])
        ).T / stddevs
        return [
            LinearModel(
                float(-axis @ means[:-1]), dict(zip(self.features, axis.tolist()))
            )
            for axis in axes
        ]

    def _pool(
        self, flags: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pool the groups. Total covariance is within-group plus between-group covariance."""
        group_means, group_mins, group_maxes = (
            np.column_stack((*flags, statistic))
            for statistic in (self.means, self.lows, self.highs)
        )
        group_weights = self.sizes / self.sizes.sum()
        means = group_weights @ group_means
        within_cov = np.zeros((self.means.shape[1],) * 2)
        within_cov[np.triu_indices(len(within_cov))] = group_weights @ self.upper
        within_cov = np.pad(within_cov + np.triu(within_cov, 1).T, (len(flags), 0))
        deviations = group_means - means
        covariance = within_cov + (deviations.T * group_weights) @ deviations
        has_variance = (group_mins.min(axis=0) < group_maxes.max(axis=0)) & (
            covariance.diagonal() > 0
        )
        return means, covariance, has_variance


class YearlyMoments:
    """Per-year :class:`Moments`, from which a model can be fitted on any range of years."""

    def __init__(self, examples: DataFrame, features: Sequence[str]) -> None:
        self.features = tuple(features)
        self._moments = Moments.of(
            examples.withColumn("year", F.year("slot")), ["year"], features
        )

    @property
    def years(self) -> list[int]:
        """The years that have examples."""
        return self._moments.keys[:, 0].tolist()

    def count(self, before: int) -> int:
        """Return the number of examples before the given year."""
        return int(self._before(before).sizes.sum())

    def fit(
        self, before: float = np.inf, penalty: float = 0.0, without: str | None = None
    ) -> LinearModel:
        """Fit on the examples ``before`` a year, or all by default. See :meth:`Moments.fit`."""
        return self._before(before).fit(penalty, without)

    def _before(self, year: float) -> Moments:
        return self._moments.where(self._moments.keys[:, 0] < year)


@dataclass(frozen=True)
class LeastSquares:
    """Estimator that fits a :class:`LinearModel` by least squares."""

    features: tuple[str, ...] = DAY_AHEAD.features
    penalty: float = 0.0

    name = "linear"
    model_type = "Linear regression by least squares"
    is_random = False

    def hyperparameters(self) -> dict:
        """Return the hyperparameters for the model card."""
        return {
            "features": list(self.features),
            "intercept": True,
            "penalty": self.penalty,
        }

    def for_task(self, task: Task) -> "LeastSquares":
        """Return a copy of this estimator that uses the features of ``task``."""
        return replace(self, features=task.features)

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit a model on the training examples."""
        return YearlyMoments(train_df, self.features).fit(penalty=self.penalty)

    def load(self, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved linear model."""
        return LinearModel.load(spark, path)


@dataclass(frozen=True)
class Ridge(LeastSquares):
    """L2-regularised least squares, exposed as a separate model type."""

    name = "ridge"
    model_type = "Ridge regression on standardised features"


def predict_by_year(
    examples: DataFrame,
    features: Sequence[str],
    models: Sequence[tuple[int, object, LinearModel]],
    id_column_ddl: str,
) -> DataFrame:
    """Apply multiple models in one pass, each to the examples of its ``year``.

    ``models`` holds ``(year, model_id, model)`` tuples. ``id_column_ddl`` gives the name and type
    of the column that holds the model identifier, such as ``penalty double``.
    """
    coefficients_df = create_small_dataframe(
        examples.sparkSession,
        (
            (
                year,
                model_id,
                model.intercept,
                [model.weights[name] for name in features],
            )
            for year, model_id, model in models
        ),
        f"year int, {id_column_ddl}, intercept double, weights array<double>",
    )
    terms = (col(name) * get("weights", index) for index, name in enumerate(features))
    return (
        examples.withColumn("year", F.year("slot"))
        .join(broadcast(coefficients_df), "year")
        .withColumn(PREDICTION, col("intercept") + sum_columns(terms))
        .drop("intercept", "weights")
    )
