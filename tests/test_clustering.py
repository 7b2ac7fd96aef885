"""Check clustering invariants with NumPy, since there is no single correct clustering."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, collect_list, cos, sin, sort_array

from tests.tables import make_series, write_tables
from wattloom.models.clustering import PointSet
from wattloom.operators.components import connected_components
from wattloom.operators.proximity import EARTH_RADIUS_M, group_by_proximity
from wattloom.plans import spatial
from wattloom.sources.tables import create_small_dataframe

POSITION = ["latitude", "longitude"]
CENTRE = ["centre_latitude", "centre_longitude"]


def load_sites_with_coordinates(data_dir: str) -> pd.DataFrame:
    sites = pd.read_parquet(f"{data_dir}/grid_sites.parquet").sort_values("site_id")
    return sites[sites.latitude.between(-90, 90) & sites.longitude.between(-180, 180)]


def assign_and_check(
    sites: pd.DataFrame, clusters: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Assert convergence and return each site's nearest centre index and squared distance."""
    positions = sites[POSITION].to_numpy()
    centres = clusters[CENTRE].to_numpy()
    assert clusters.cluster_id.tolist() == list(range(len(centres)))
    assert centres.tolist() == sorted(centres.tolist())
    squared_distances = ((positions[:, None] - centres) ** 2).sum(axis=2)
    nearest = squared_distances.argmin(axis=1)
    assert np.bincount(nearest).tolist() == clusters.site_count.tolist()
    for index, centre in enumerate(centres):
        assert math.dist(centre, positions[nearest == index].mean(axis=0)) <= 0.01
    return nearest, squared_distances.min(axis=1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_assigns_sites_to_nearest_saved_centre(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    result = (
        spatial.spatial_clusters(spark, data_dir, str(tmp_path))
        .orderBy("site_id")
        .toPandas()
    )
    sites = load_sites_with_coordinates(data_dir)
    centres = pd.read_parquet(tmp_path / "centres")
    nearest, squared_distances = assign_and_check(sites, centres)
    assert len(centres) == 8
    assert result.cluster_id.tolist() == nearest.tolist()
    assert (result[CENTRE].to_numpy() == centres[CENTRE].to_numpy()[nearest]).all()
    assert squared_distances.mean() <= 0.3 * sites[POSITION].var(ddof=0).sum()


def test_selects_cluster_count_with_highest_score(spark, sample_dir):
    result = spatial.choose_cluster_count(spark, sample_dir).toPandas()
    sites = load_sites_with_coordinates(sample_dir)
    total_ss = sites[POSITION].var(ddof=0).sum() * len(sites)
    assert result.groupby("k").size().to_dict() == {k: k for k in range(2, 11)}
    for k, clusters in result.groupby("k"):
        within_ss = assign_and_check(sites, clusters)[1].sum()
        assert clusters.sse.sum() == pytest.approx(within_ss)
        assert np.allclose(
            clusters.score,
            (total_ss - within_ss) / (k - 1) / (within_ss / (len(sites) - k)),
        )
    assert (result.chosen == (result.score == result.score.max())).all()


def test_cluster_energy_matches_nearest_centre_assignments(spark, awkward_dir):
    result = (
        spatial.cluster_energy_mix(spark, awkward_dir).orderBy("cluster_id").toPandas()
    )
    sites = load_sites_with_coordinates(awkward_dir)
    sites = sites.assign(cluster_id=assign_and_check(sites, result)[0])
    readings = pd.read_parquet(f"{awkward_dir}/grid_readings.parquet").dropna(
        subset="load_mw"
    )
    clusters = sites.merge(readings, on="site_id", how="left").groupby("cluster_id")
    assert result.reading_count.tolist() == clusters.load_mw.count().tolist()
    assert result.wind_mwh.tolist() == (clusters.wind_mw.sum() / 2).tolist()


def test_fewer_distinct_points_than_k_yields_one_cluster_each(spark):
    points = spark.range(50).select(array((col("id") % 2).cast("double")).alias("at"))
    clusters = PointSet(points, col("at"), 1).cluster(8, 0.01)
    assert [(cluster.centre, cluster.size) for cluster in clusters] == [
        ([0.0], 25),
        ([1.0], 25),
    ]


def test_empty_clusters_are_reinitialised(spark, monkeypatch):
    monkeypatch.setattr(PointSet, "_search", lambda *_: [[0.0], [1e6], [2e6]])
    points = create_small_dataframe(
        spark, [([x],) for x in (0, 1, 10, 11, 20, 21)], "at array<double>"
    )
    clusters = PointSet(points, col("at"), 1).cluster(3, 0.01)
    assert len(clusters) == 3 and sum(cluster.size for cluster in clusters) == 6


def test_clustering_is_independent_of_row_order(spark):
    points = spark.range(300).select(array(sin("id"), cos(col("id") * 7)).alias("at"))
    original_centres, reordered_centres = (
        [cluster.centre for cluster in PointSet(df, col("at"), 2).cluster(5, 0.01)]
        for df in (points, points.orderBy("at").repartition(3))
    )
    assert np.allclose(original_centres, reordered_centres)


def test_days_with_same_peak_share_a_shape_cluster(spark, tmp_path):
    def make_day(day: int, length: int = 48, scale: float = 1.0) -> list[dict]:
        loads = [
            scale * (100 + day + 80 * (slot // 12 == day % 4)) for slot in range(length)
        ]
        return make_series(datetime(2020, 3, 20) + timedelta(day), loads)

    rows = [row for day in range(16) for row in make_day(day, scale=1 + day)]
    rows += make_day(16, length=47) + make_day(17, scale=-1) + make_day(3)
    data_dir = write_tables(tmp_path, grid_readings=rows)
    days = (
        spatial.daily_shape_clusters(spark, data_dir, str(tmp_path))
        .orderBy("obs_day")
        .collect()
    )

    assert [row.cluster_id for row in days] == [0, 1, 2, 3] * 4
    loads = np.array(
        [[row["load_mw"] for row in make_day(day)] for day in range(0, 16, 4)]
    )
    shapes = loads / loads.mean(axis=1, keepdims=True)
    assert np.allclose(
        pd.read_parquet(tmp_path / "mean_shapes").mean_shape[0], shapes.mean(axis=0)
    )
    assert days[0].centre_distance == pytest.approx(
        math.dist(shapes[0], shapes.mean(axis=0))
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, i) for i in range(101, 130)]
        + [(200, 200)]
    )
    components = connected_components(
        create_small_dataframe(spark, edges, "node bigint, other bigint")
    )
    members = (
        components.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == [
        list(range(41)),
        list(range(100, 130)),
    ]


def test_neighbour_counts_in_dense_cluster_match_brute_force(spark):
    coordinates = np.random.default_rng(5).normal([60, 10], 0.002, (1500, 2))
    rows = [(index, *position) for index, position in enumerate(coordinates.tolist())]
    sites = create_small_dataframe(
        spark, rows, "site_id bigint, latitude double, longitude double"
    )
    lat, lon = np.radians(coordinates).T
    lon_term = (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_m = (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )
    result = group_by_proximity(sites, 300).orderBy("site_id").toPandas()
    assert (
        result.neighbour_count.tolist()
        == ((distances_m <= 300).sum(axis=1) - 1).tolist()
    )
