"""Ridge regression of load on the training table's features and the site's geographic cluster.

The model uses five numeric features plus one-hot encodings of month, day of week, half hour and
cluster. The one-hot columns are never materialised. Spark aggregates the numeric features' moments
per category combination (at most 36,288, regardless of data size), which is sufficient for the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, get, lit, when

from wattloom.functions.cells import sum_columns
from wattloom.models.clustering import nearest
from wattloom.models.examples import PREDICTION
from wattloom.models.linear import LinearModel, Moments
from wattloom.models.regions import (
    CENTRE_SCHEMA,
    SITE_CLUSTERS,
    assign_sites,
    fit_centres,
    has_valid_coordinates,
    position,
)
from wattloom.operators.features import TREND_ORIGIN
from wattloom.operators.joins import lookup
from wattloom.sources.files import read_json, write_json
from wattloom.sources.tables import create_small_dataframe

LOAD_FEATURES = ("forecast_mw", "lag_1d_mw", "lag_7d_mw", "prev_day_mean_mw")
NUMERIC_FEATURES = (*LOAD_FEATURES, "day_index")
CATEGORICAL_FEATURES = ("obs_month", "day_of_week", "half_hour", "cluster_id")


def _with_features(df: DataFrame, sites: DataFrame | None, centres: list) -> DataFrame:
    if sites is None:
        nearest_centre = nearest(
            position(), [centre[1:3] for centre in sorted(centres)]
        )
        clustered_df = df.withColumn(
            "cluster_id", when(has_valid_coordinates(), nearest_centre.cluster_id)
        )
    else:
        site_clusters = assign_sites(
            sites, create_small_dataframe(df.sparkSession, centres, CENTRE_SCHEMA)
        )
        clustered_df = lookup(
            df, site_clusters.drop("latitude", "longitude"), ["site_id"], "left"
        )
    day = col("slot").cast("date")
    return clustered_df.withColumn("day_index", datediff(day, lit(TREND_ORIGIN)))


@dataclass(frozen=True)
class EngineeredModel:
    """Cluster ``centres`` and a ``linear`` model with one-hot features named like ``half_hour=7``.

    If ``sites`` is None, each row is assigned a cluster by its own ``latitude`` and ``longitude``.
    """

    sites: DataFrame | None
    centres: list
    linear: LinearModel

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the site's cluster, centre and ``predicted_mw``. Unseen categories contribute 0."""
        weights = self.linear.weights
        numeric_model = LinearModel(
            self.linear.intercept, {name: weights[name] for name in NUMERIC_FEATURES}
        )
        effects = []
        for feature in CATEGORICAL_FEATURES:
            levels = [
                name.partition("=")[2]
                for name in weights
                if name.startswith(f"{feature}=")
            ]
            values = range(max(map(int, levels), default=0) + 1)
            level_weights = lit(
                [weights.get(f"{feature}={value}", 0.0) for value in values]
            )
            effects.append(coalesce(get(level_weights, col(feature)), lit(0.0)))
        features_df = _with_features(examples, self.sites, self.centres)
        return features_df.withColumn(
            PREDICTION, numeric_model.prediction() + sum_columns(effects)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres and weights to ``model.json`` under ``path``."""
        write_json(
            spark, f"{path}/model.json", {"centres": self.centres, **vars(self.linear)}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sites: DataFrame | None = None
    ) -> EngineeredModel:
        """Load a model written by :meth:`save`."""
        model_data = read_json(spark, f"{path}/model.json")
        return cls(sites, model_data.pop("centres"), LinearModel(**model_data))


@dataclass(frozen=True)
class EngineeredRidge:
    """Clusters the ``sites`` present in the training data and fits the ridge weights."""

    sites: DataFrame
    penalty: float = 0.0001
    clusters: int = SITE_CLUSTERS

    name = "engineered"
    model_type = "Ridge regression on time features and the geographic cluster"
    is_random = False

    def hyperparameters(self) -> dict:
        """Return the hyperparameters for the model card."""
        indicators = [f"a flag per {name}" for name in CATEGORICAL_FEATURES]
        return {
            "features": [*NUMERIC_FEATURES, *indicators],
            "penalty": self.penalty,
            "clusters": self.clusters,
        }

    def fit(self, train_df: DataFrame) -> EngineeredModel:
        """Fit a model on rows of the training table."""
        train_sites = self.sites.join(
            train_df.select("site_id").distinct(), "site_id", "semi"
        )
        centres = [
            list(row) for row in fit_centres(train_sites, self.clusters).collect()
        ]
        features_df = _with_features(train_df, self.sites, centres).fillna(
            {"cluster_id": -1}
        )
        moments = Moments.of(features_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
        indicators = {
            f"{feature}={value}": values == value
            for feature, values in zip(
                CATEGORICAL_FEATURES, moments.keys.T, strict=True
            )
            for value in np.unique(values[values >= 0])
        }
        return EngineeredModel(
            self.sites, centres, moments.fit(self.penalty, flags=indicators)
        )

    def load(self, spark: SparkSession, path: str) -> EngineeredModel:
        """Load saved centres and weights for use with this learner's sites."""
        return EngineeredModel.load(spark, path, self.sites)
