"""Compute and cluster normalised daily load curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_add,
)

from wattloom.functions.clock import SLOTS_PER_DAY, slot_to_date
from wattloom.models.clustering import PointSet, nearest, squared_distance
from wattloom.sources.tables import create_small_dataframe
from wattloom.sources.workspace import checkpointed

_TOLERANCE = 1e-5


def compute_daily_shapes(points: DataFrame) -> DataFrame:
    """Return the 48 loads for each site and day, normalised by the daily mean.

    Only complete days with a positive mean load are included.
    """
    loads = sort_array(collect_list(struct("slot_no", "load_mw"))).load_mw
    mean = col("mean_load_mw")
    return (
        points.groupBy("site_id", slot_to_date(col("slot_no")).alias("obs_day"))
        .agg(loads.alias("loads"))
        # Sum in time order so the mean is bit-for-bit reproducible across runs.
        .withColumn(
            "mean_load_mw", aggregate("loads", lit(0.0), try_add) / SLOTS_PER_DAY
        )
        .where((size("loads") == SLOTS_PER_DAY) & (mean > 0))
        .withColumn("shape", transform("loads", lambda load: load / mean))
        .drop("loads")
    )


def cluster_shapes(daily_shapes: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of :func:`compute_daily_shapes` and return labelled days and centroids.

    Cluster IDs follow the order of each cluster's first member, sorted by site and day.
    """
    daily_shapes = checkpointed(daily_shapes)
    shape = col("shape")
    clusters = PointSet(daily_shapes, shape, SLOTS_PER_DAY).cluster(k, _TOLERANCE)
    raw_cluster_id = nearest(shape, [cluster.centre for cluster in clusters]).cluster_id
    daily_shapes = daily_shapes.withColumn("found", raw_cluster_id)
    cluster_stats = daily_shapes.groupBy("found").agg(
        F.min(struct("site_id", "obs_day")).alias("first_member"),
        count("*").alias("day_count"),
        array(*(avg(get(shape, slot)) for slot in range(SLOTS_PER_DAY))).alias(
            "mean_shape"
        ),
    )
    sorted_clusters = sorted(
        cluster_stats.collect(), key=lambda cluster: cluster.first_member
    )
    centroids = create_small_dataframe(
        daily_shapes.sparkSession,
        (
            (row.found, index, row.day_count, row.mean_shape)
            for index, row in enumerate(sorted_clusters)
        ),
        "found int, cluster_id int, day_count bigint, mean_shape array<double>",
    )
    labelled_days = daily_shapes.join(broadcast(centroids), "found").select(
        "site_id",
        "obs_day",
        "mean_load_mw",
        "cluster_id",
        sqrt(squared_distance(shape, col("mean_shape"))).alias("centre_distance"),
    )
    return labelled_days, centroids.drop("found")
