"""Test tree models trained on synthetic examples aggregated by feature bin."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattloom.models import binning
from wattloom.models.trees import Boosting, Forest


def make_examples(spark, num_rows: int, forecasts: int):
    def hash_to_bucket(salt: int, num_buckets: int):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    forecast = 1000.0 + hash_to_bucket(1, forecasts)
    hour = hash_to_bucket(2, 5)
    load = forecast * 1.1 + hour * hour + hash_to_bucket(3, 1000) / 500
    columns = {
        "day_ahead_mw": forecast,
        "lag_1d_mw": forecast,
        "hour": hour,
        "weekend": lit(0),
    }
    return spark.range(0, num_rows, 1, 2).withColumns({**columns, "load_mw": load})


def predictions(model, df) -> np.ndarray:
    return model.predict(df).toPandas().sort_values("id").predicted_mw.to_numpy()


def test_aggregation_preserves_total_weight_and_label_sum(spark):
    train_df = make_examples(spark, 120_000, forecasts=900)
    learner = Forest(trees=3, depth=4)
    prepared = learner.prepare(train_df, 120_000)
    aggregated = prepared.rows.select("label", "weight").toPandas()
    assert (len(aggregated), aggregated.weight.sum()) == (32 * 5, 120_000)
    residual_sum = train_df.agg(F.sum(col("load_mw") - col("day_ahead_mw"))).first()[0]
    assert aggregated.label @ aggregated.weight == pytest.approx(residual_sum)


@pytest.mark.parametrize("min_leaf_rows", [20, 700, 2001])
def test_aggregation_with_same_bins_preserves_boosted_predictions(
    spark, monkeypatch, min_leaf_rows
):
    train_df = make_examples(spark, 4_000, forecasts=12)
    learner = Boosting(trees=2, depth=3, min_leaf_rows=min_leaf_rows)
    expected = predictions(learner.fit(train_df), train_df)
    monkeypatch.setattr(binning, "_FEWEST_TO_MERGE", 1)
    prepared = replace(learner, depth=1).prepare(train_df, 4_000)
    assert prepared.merged_count == 12 * 5
    assert predictions(learner.fit_prepared(prepared), train_df) == pytest.approx(
        expected
    )


def test_leaf_predicts_mean_of_its_training_examples(spark, monkeypatch):
    monkeypatch.setattr(binning, "_FEWEST_TO_MERGE", 1)
    train_df = make_examples(spark, 4_000, forecasts=900)
    result = Boosting(trees=1, depth=3).fit(train_df).predict(train_df).toPandas()
    leaf_values = (result.predicted_mw - result.day_ahead_mw).round(6)
    mean_residuals = (result.load_mw - result.predicted_mw).groupby(leaf_values).mean()
    assert mean_residuals.tolist() == pytest.approx([0] * 8, abs=1e-6)


def test_examples_in_distinct_bins_are_not_aggregated(spark):
    features = [xxhash64("id", lit(salt)) for salt in range(6)]
    prepared = binning.tree_rows(
        spark.range(120_000), 120_000, features, col("id"), seed=1
    )
    assert prepared.parameters(20) == {"minInstancesPerNode": 20}
    assert prepared.rows.count() == 120_000
