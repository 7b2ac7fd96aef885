"""Tests for hierarchical forecast reconciliation against the dense least-squares solution."""

import numpy as np
import pandas as pd

from wattloom.models.hierarchy import Level, reconcile

KEYS = (["slot", "site"], ["slot", "town"], ["slot", "area"], ["slot"])


def generate_hierarchy_forecasts(noise: float) -> list[pd.DataFrame]:
    """Generate synthetic site, town, area and total forecasts. The set of sites varies by slot."""
    rng = np.random.default_rng(0)
    slots, sites = np.nonzero(rng.random((6, 60)) < np.linspace(0.03, 1, 6)[:, None])
    leaves = pd.DataFrame(
        {"slot": slots, "site": sites, "town": sites // 7, "area": sites // 21}
    )
    leaves["base_mw"] = rng.integers(-50, 900, len(leaves)) * 1.0
    rollup_keys = (["slot", "area", "town"], ["slot", "area"], ["slot"])
    rollups = (
        leaves.groupby(keys, as_index=False).base_mw.sum() for keys in rollup_keys
    )
    return [
        level.assign(
            base_mw=level.base_mw + rng.normal(0, noise, len(level)),
            variance=rng.uniform(0.1, 30, len(level)),
        )
        for level in (leaves, *rollups)
    ]


def run_reconciliation(spark, levels: list[pd.DataFrame]) -> list[pd.DataFrame]:
    spark_levels = [
        Level(keys, spark.createDataFrame(level)) for keys, level in zip(KEYS, levels)
    ]
    return [df.toPandas() for df in reconcile(spark_levels)]


def test_four_levels_with_arbitrary_variances_match_dense_solution(spark):
    levels = run_reconciliation(spark, generate_hierarchy_forecasts(noise=40))
    summing_matrix = np.vstack(
        [
            (level[keys].to_numpy()[:, None] == levels[0][keys].to_numpy()).all(axis=2)
            for keys, level in zip(KEYS, levels)
        ]
    )
    nodes = pd.concat(levels)
    weights = nodes.variance.to_numpy() ** -0.5
    leaf_forecasts = np.linalg.lstsq(
        summing_matrix * weights[:, None], nodes.base_mw.to_numpy() * weights
    )[0]
    assert np.allclose(nodes.reconciled_mw, summing_matrix @ leaf_forecasts, rtol=1e-10)


def test_coherent_forecasts_are_unchanged(spark):
    for level in run_reconciliation(spark, generate_hierarchy_forecasts(noise=0)):
        assert list(level.reconciled_mw) == list(level.base_mw)
