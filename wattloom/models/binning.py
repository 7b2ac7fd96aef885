"""Feature binning and pre-aggregation of training examples for tree models.

Trees split features only at bin edges. Under squared loss, the count and mean label are sufficient
statistics for examples that share every bin. One aggregation replaces each such group with a
weighted row, so the rows scanned in each training pass are bounded by the bin combinations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit

from wattloom.models.base import repartition_deterministically
from wattloom.sources.workspace import checkpointed

# Match MLlib's tree defaults for bins per feature and the sample size used to find bin edges.
_BINS = 32
_EXAMPLES_FOR_EDGES = 10_000
# Below this row count, the startup overhead of a pass exceeds its scan time.
_FEWEST_TO_MERGE = 100_000


@dataclass(frozen=True)
class TreeRows:
    """Training rows (``features``, ``label``) representing ``example_count`` examples.

    If the examples were aggregated, there are ``merged_count`` rows, each with a ``weight``.
    """

    rows: DataFrame
    example_count: int
    merged_count: int | None = None

    def parameters(self, min_leaf_rows: int) -> dict:
        """Return MLlib estimator parameters for at least ``min_leaf_rows`` examples per leaf."""
        if self.merged_count is None:
            return {"minInstancesPerNode": min_leaf_rows}
        # MLlib samples maxBins**2 rows to find splits. Covering all rows preserves the bin edges.
        params = {
            "weightCol": "weight",
            "maxBins": max(_BINS, math.isqrt(self.merged_count) + 1),
        }
        if 2 * min_leaf_rows > self.example_count:
            return params | {"minInstancesPerNode": min_leaf_rows}
        return params | {
            "minWeightFractionPerNode": (min_leaf_rows - 0.5) / self.example_count
        }


def tree_rows(
    examples: DataFrame, count: int, inputs: Sequence[Column], label: Column, seed: int
) -> TreeRows:
    """Prepare ``count`` examples for a tree, aggregating large inputs if that at least halves them.

    Aggregated rows use bin centres as feature values. MLlib splits midway between adjacent values,
    which is where the bin edges lie, so the fitted trees apply directly to unbinned inputs.
    """
    input_cols = [f"input_{i}" for i in range(len(inputs))]
    rows = examples.select(*(x.cast("double") for x in (*inputs, label))).toDF(
        *input_cols, "label"
    )
    features = array_to_vector(array(*input_cols)).alias("features")
    unaggregated = TreeRows(rows.select(features, "label"), count)
    if count < _FEWEST_TO_MERGE:
        return unaggregated

    sample = rows.sample(
        fraction=min(1.0, _EXAMPLES_FOR_EDGES / count), seed=seed
    ).toArrow()
    values = [sample[name].to_numpy() for name in input_cols]
    centres = list(map(_compute_bin_centres, values))
    if not _may_halve_row_count(values, centres, count):
        return unaggregated
    aggregated_df = checkpointed(
        _snap_to_centres(rows, dict(zip(input_cols, centres)))
        .groupBy(*input_cols)
        .agg(avg("label").alias("label"), F.count("*").alias("weight"))
    )
    if 2 * (merged_count := aggregated_df.count()) > count:
        return unaggregated
    weighted_df = repartition_deterministically(aggregated_df, input_cols).select(
        features, "label", "weight"
    )
    return TreeRows(weighted_df, count, merged_count)


def _compute_bin_centres(values: np.ndarray) -> np.ndarray:
    """Return the distinct values, or equal-frequency bin centres if there are too many."""
    distinct = np.unique(values)
    if len(distinct) <= _BINS:
        return distinct
    return np.unique(
        np.quantile(values, (np.arange(_BINS) + 0.5) / _BINS, method="nearest")
    )


def _compute_bin_edges(centres: np.ndarray) -> np.ndarray:
    """Return the inner bin edges. Exact midpoints fall in the left bin, as in a tree split."""
    return np.nextafter((centres[:-1] + centres[1:]) / 2, np.inf)


def _may_halve_row_count(
    values: list[np.ndarray], centres: list[np.ndarray], count: int
) -> bool:
    """Estimate from a sample whether aggregation could halve the row count.

    If it can, a sample of n rows has about n**2 / count or more duplicates after binning.
    """
    bins = np.column_stack(
        [
            np.digitize(x, _compute_bin_edges(col_centres))
            for x, col_centres in zip(values, centres)
        ]
    )
    duplicate_count = len(bins) - len(np.unique(bins, axis=0))
    return 2 * duplicate_count >= len(bins) ** 2 / count


def _snap_to_centres(rows: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """Replace each value with the nearest bin centre for its column."""
    for name, col_centres in centres.items():
        if len(col_centres) == 1:
            rows = rows.withColumn("bin", lit(0))
        else:
            splits = [-math.inf, *_compute_bin_edges(col_centres).tolist(), math.inf]
            rows = Bucketizer(splits=splits, inputCol=name, outputCol="bin").transform(
                rows
            )
        rows = rows.withColumn(
            name, get(lit(col_centres), col("bin").cast("int"))
        ).drop("bin")
    return rows
