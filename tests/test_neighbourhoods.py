"""Test nearest neighbours against brute force and Moran's I against known values on synthetic sites."""

import numpy as np
import pytest

from wattloom.operators import neighbourhoods
from wattloom.operators.neighbourhoods import compute_local_moran, find_nearest_sites
from wattloom.sources.tables import create_small_dataframe

SCHEMA = "site_id bigint, latitude double, longitude double"


def make_sites_df(spark, coords):
    return create_small_dataframe(
        spark, [(site_id, *coord) for site_id, coord in enumerate(coords)], SCHEMA
    )


def assert_matches_brute_force(spark, coords: np.ndarray, k: int) -> None:
    lat, lon = np.radians(coords).T
    haversine_terms = (
        np.sin(np.subtract.outer(angles, angles) / 2) ** 2 for angles in (lat, lon)
    )
    haversine = next(haversine_terms) + np.outer(np.cos(lat), np.cos(lat)) * next(
        haversine_terms
    )
    distances_m = np.rint(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))))
    np.fill_diagonal(distances_m, np.inf)
    nearest = np.argsort(distances_m, kind="stable")[:, : min(k, len(coords) - 1)]
    ranked = np.ndenumerate(nearest)
    expected = [
        (site, distances_m[site, neighbour], neighbour, rank + 1)
        for (site, rank), neighbour in ranked
    ]
    assert (
        sorted(find_nearest_sites(make_sites_df(spark, coords), k).collect())
        == expected
    )


def test_candidate_count_is_bounded_for_clusters_duplicates_antimeridian_and_pole(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    candidate_counts = []
    get_candidates = neighbourhoods._offers
    groups = [
        rng.uniform((-90, -180), (90, 180), (300, 2)),
        rng.normal((48, 2), 0.002, (900, 2)),
        rng.normal((-30, 20), 1e-7, (500, 2)),
        np.tile((44.5, 5.25), (1_000, 1)),
        np.column_stack(
            (rng.normal(10, 0.01, 200), rng.normal(0, 0.01, 200) % 360 - 180)
        ),
        np.column_stack((np.full(100, 90), rng.uniform(-180, 180, 100))),
    ]

    def spy_candidates(joined_df):
        candidate_counts.append(get_candidates(joined_df).count())
        return get_candidates(joined_df)

    monkeypatch.setattr(neighbourhoods, "_offers", spy_candidates)
    coords = rng.permutation(np.concatenate(groups))
    assert_matches_brute_force(spark, coords, k=8)
    # The first step checks at most 64 cells of 16 candidates per site, regardless of the site count.
    assert candidate_counts[0] <= 1_024 * len(coords) and sum(
        candidate_counts[1:]
    ) < 150 * len(coords)


def test_nearest_sites_match_brute_force_without_broadcast(spark, as_if_huge):
    assert_matches_brute_force(
        spark, np.random.default_rng(1).uniform(40, 41, (70, 2)), k=2
    )


def test_finds_distant_neighbours_when_k_exceeds_site_count(spark):
    assert_matches_brute_force(
        spark, np.array([(0, 0), (0, 180), (45, 90)], float), k=8
    )


@pytest.mark.parametrize(
    "values, moran_i",
    [((1, 1, 5, 5), 1), ((1, 5, 1, 5), -1), ((0.1,) * 4, None), ((3,), None)],
)
def test_moran_i_for_clustered_dispersed_constant_and_single_values(
    spark, values, moran_i
):
    rows = [(lon, 0, lon, value) for lon, value in zip((0, 1, 50, 51), values)]
    sites_df = create_small_dataframe(spark, rows, f"{SCHEMA}, value double")
    actual = compute_local_moran(
        sites_df, find_nearest_sites(sites_df, 1), "value"
    ).collect()
    assert [(row.local_i, row.moran_i) for row in actual] == [(moran_i, moran_i)] * len(
        values
    )
