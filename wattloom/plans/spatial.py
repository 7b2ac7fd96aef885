"""Spatial analysis of sites, and clustering by location and daily load shape."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
)

from wattloom.columns import SOURCES, column_name_for_unit
from wattloom.functions.scores import exact_mean
from wattloom.functions.units import total_mwh
from wattloom.models.base import run_concurrently
from wattloom.models.clustering import Cluster, PointSet
from wattloom.models.regions import (
    CENTRE_SCHEMA,
    TOLERANCE_DEGREES,
    assign_sites,
    fit_centres,
    located,
    position,
)
from wattloom.models.shapes import cluster_shapes, compute_daily_shapes
from wattloom.operators.neighbourhoods import compute_local_moran, find_nearest_sites
from wattloom.operators.proximity import group_by_proximity
from wattloom.operators.readings import get_dated_readings, loaded, get_series_points
from wattloom.sources.tables import read_table, save_table, create_small_dataframe
from wattloom.sources.workspace import resolve_output_folder, materialise_to_scratch

CLUSTER_COUNTS = range(2, 11)
LINK_DISTANCE_M = 300
NEIGHBOURS = 8
CELLS_PER_DEGREE = 2
SHAPE_CLUSTERS = 4


def _read_located_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return located(read_table(spark, data_dir, "grid_sites"))


def spatial_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign sites with valid coordinates to eight k-means clusters, numbered south to north.

    The centroids are saved as ``centres``, so :func:`assign_sites` can also assign new sites.
    """
    sites = _read_located_sites(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "spatial_clusters")
    return assign_sites(
        sites, save_table(fit_centres(sites).coalesce(1), f"{folder}/centres")
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites for each k from 2 to 10, and flag the k with the highest score.

    ``score`` is the Calinski-Harabasz index: the ratio of between-cluster to within-cluster
    dispersion, each divided by its degrees of freedom. Ties go to the smaller k.
    """
    points = PointSet(_read_located_sites(spark, data_dir), position(), 2)
    k_values = [k for k in CLUSTER_COUNTS if k < points.size]
    baseline, *clusterings = run_concurrently(
        spark, lambda k: points.cluster(k, TOLERANCE_DEGREES), [1, *k_values]
    )

    def compute_score(clusters: list[Cluster]) -> float:
        (total,), k, within_sse = (
            baseline,
            len(clusters),
            sum(cluster.sse for cluster in clusters),
        )
        return ((total.sse - within_sse) / (k - 1)) / (within_sse / (total.size - k))

    best_clustering = max(clusterings, key=compute_score, default=None)
    records = (
        (k, cluster_id, *cluster.centre, cluster.size, cluster.sse)
        + (baseline[0].size, compute_score(clusters), clusters is best_clustering)
        for k, clusters in zip(k_values, clusterings)
        for cluster_id, cluster in enumerate(clusters)
    )
    metrics_schema = "sse double, total_sites bigint, score double, chosen boolean"
    return create_small_dataframe(
        spark, records, f"k int, {CENTRE_SCHEMA}, {metrics_schema}"
    )


def cluster_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy consumption and production for each of the eight geographic clusters.

    Readings are pre-aggregated per site, so high-volume sites do not skew the join to the sites.
    """
    power_cols = ("load_mw", *SOURCES)
    sites = _read_located_sites(spark, data_dir)
    centres = fit_centres(sites)
    site_totals = (
        loaded(read_table(spark, data_dir, "grid_readings"))
        .groupBy("site_id")
        .agg(
            count("*").alias("readings"),
            *(F.sum(name).alias(name) for name in power_cols),
        )
    )
    cluster_totals = (
        assign_sites(sites, centres)
        .join(site_totals, "site_id", "left")
        .groupBy("cluster_id")
        .agg(
            coalesce(F.sum("readings"), lit(0)).alias("reading_count"),
            *(
                total_mwh(name).alias(column_name_for_unit(name, "mwh"))
                for name in power_cols
            ),
        )
    )
    return broadcast(centres).join(cluster_totals, "cluster_id")


def site_proximity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites with valid coordinates into connected components, linking pairs within 300 m."""
    return group_by_proximity(_read_located_sites(spark, data_dir), LINK_DISTANCE_M)


def spatial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spatial autocorrelation of load with Moran's I over the eight nearest neighbours.

    Only sites with valid coordinates and time series points are included. ``reach_m`` is the
    distance to the farthest of a site's selected neighbours.
    """
    by_site = get_series_points(read_table(spark, data_dir, "grid_readings")).groupBy(
        "site_id"
    )
    mean_loads = by_site.agg(exact_mean(col("load_mw")).alias("mean_load_mw"))
    sites = materialise_to_scratch(
        mean_loads.join(_read_located_sites(spark, data_dir), "site_id")
    )
    return compute_local_moran(
        sites, find_nearest_sites(sites, NEIGHBOURS), "mean_load_mw"
    ).select(
        "site_id",
        "mean_load_mw",
        array_join(col("neighbour_ids").cast("array<string>"), ",").alias(
            "neighbour_ids"
        ),
        "reach_m",
        col("neighbour_mean").alias("neighbour_mean_mw"),
        "local_i",
        "moran_i",
    )


def spatial_energy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly load, wind and solar energy by half-degree grid cell."""
    power_cols = ("load_mw", "wind_mw", "solar_mw")
    site_year_totals = (
        get_dated_readings(read_table(spark, data_dir, "grid_readings"))
        .groupBy("site_id", "obs_year")
        .agg(
            count("*").alias("readings"),
            *(F.sum(name).alias(name) for name in power_cols),
        )
    )
    site_cells = _read_located_sites(spark, data_dir).select(
        "site_id",
        floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
        floor(col("longitude") * CELLS_PER_DEGREE).cast("int").alias("lon_cell"),
    )
    return (
        site_year_totals.join(site_cells, "site_id")
        .groupBy("lat_cell", "lon_cell", "obs_year")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("*").alias("site_count"),
            *(
                total_mwh(name).alias(column_name_for_unit(name, "mwh"))
                for name in power_cols
            ),
        )
    )


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each complete site-day to one of four clusters by the shape of its load curve.

    The mean shape of each cluster is saved as ``mean_shapes``.
    """
    shapes = compute_daily_shapes(
        get_series_points(read_table(spark, data_dir, "grid_readings"))
    )
    labelled_days, mean_shapes = cluster_shapes(shapes, SHAPE_CLUSTERS)
    folder = resolve_output_folder(spark, output_dir, "daily_shape_clusters")
    save_table(mean_shapes.coalesce(1), f"{folder}/mean_shapes")
    return labelled_days
