"""K-means that enforces convergence and non-empty clusters, which MLlib does not guarantee."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    desc,
    get,
    lit,
    struct,
    transform,
    zip_with,
)

from wattloom.models.base import SEED, repartition_deterministically
from wattloom.sources.workspace import checkpointed

Centre = Sequence[float]

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Cluster:
    """A cluster's centre, row count and within-cluster sum of squared errors."""

    centre: Centre
    size: int
    sse: float


def squared_distance(point: Column, other: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squared_diffs = zip_with(point, other, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def centre_array(centres: Sequence[Centre]) -> Column:
    """Return the centres as a literal array of arrays."""
    return lit([list(centre) for centre in centres]).cast("array<array<double>>")


def nearest(point: Column, centres: Sequence[Centre]) -> Column:
    """Return a struct with the nearest centre's ``cluster_id`` and squared ``distance``.

    Ties are broken by the lowest id.
    """

    def build_candidate(centre: Column, index: Column) -> Column:
        distance = squared_distance(point, centre)
        return struct(distance.alias("distance"), index.alias("cluster_id"))

    return array_min(transform(centre_array(centres), build_candidate))


class PointSet:
    """Deduplicated points, each weighted by its row count.

    Duplicates share a cluster and add no cost. The set can be reused across clustering runs.
    """

    def __init__(self, rows: DataFrame, point: Column, dimensions: int) -> None:
        distinct_df = rows.groupBy(point.alias("point")).agg(count("*").alias("weight"))
        self._points = repartition_deterministically(
            checkpointed(distinct_df), ["point"]
        )
        self._dimensions = dimensions
        self.size = self._points.count()

    def cluster(self, k: int, tolerance: float) -> list[Cluster]:
        """Return ``k`` clusters sorted by centre, or one per point if there are fewer points.

        Each centre converges to within ``tolerance`` of the mean of its assigned points. MLlib does
        the initial fit. The loop here validates it and iterates further only if a cluster is empty
        or has not converged. An empty cluster is reseeded at the point farthest from its centre.
        """
        k = min(k, self.size)
        centres = self._search(k, tolerance)
        for _ in range(_MAX_ITERATIONS):
            centres = sorted(centres)
            assigned_df = self._points.withColumn(
                "best", nearest(col("point"), centres)
            )
            stats = self._describe(assigned_df)
            means = [row.mean for row in stats]
            if (
                len(means) == k
                and max(map(math.dist, centres, means), default=0) <= tolerance
            ):
                return [
                    Cluster(centre, row.size, row.sse)
                    for centre, row in zip(centres, stats)
                ]
            centres = means
            if len(centres) < k:
                centres.append(
                    assigned_df.orderBy(desc("best.distance"), "point").first().point
                )
        raise RuntimeError(
            f"K-means did not converge in {_MAX_ITERATIONS} further steps."
        )

    def _search(self, k: int, tolerance: float) -> list[Centre]:
        if k in (1, self.size):
            return [row.point for row in self._points.take(k)]
        kmeans = KMeans(
            k=k, weightCol="weight", tol=tolerance, maxIter=_MAX_ITERATIONS, seed=SEED
        )
        model = kmeans.fit(
            self._points.withColumn("features", array_to_vector("point"))
        )
        return [centre.tolist() for centre in model.clusterCenters()]

    def _describe(self, assigned_df: DataFrame) -> list:
        weight = col("weight")
        mean = (
            F.sum(weight * get("point", i)) / F.sum(weight)
            for i in range(self._dimensions)
        )
        stats_df = assigned_df.groupBy("best.cluster_id").agg(
            F.sum(weight).alias("size"),
            F.sum(weight * col("best.distance")).alias("sse"),
            array(*mean).alias("mean"),
        )
        return sorted(stats_df.collect())
