"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, collect_list, lit, sort_array

from tests.llm.corpus import table
from wattloom.llm.graph import (
    GraphSettings,
    build_graph,
    robust_prune,
    search,
    tune_beam_width,
)
from wattloom.llm.neighbours import build_index, exact_nearest, nearest, recall

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_point_cloud(kind: str, size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(size, 32))
    if kind == "unequal lengths":
        return points * rng.lognormal(size=(size, 1))
    if kind == "clusters":
        return 0.2 * points + rng.normal(size=(12, 32))[rng.integers(12, size=size)]
    if kind == "a third near one point":
        points[::3] = points[0] + 0.01 * points[::3]
    return points


@pytest.mark.parametrize(
    "kind", ["even", "unequal lengths", "clusters", "a third near one point"]
)
def test_single_shard_recall(kind):
    queries, points = np.split(generate_point_cloud(kind, 2_100), [100])
    settings = GraphSettings()
    results = search(
        points, build_graph(points, settings), queries, settings.search_beam
    )
    ground_truth = np.argsort(-queries @ points.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected, nodes) for expected, nodes in zip(ground_truth, results)]
        )
        >= 0.9
    )


def test_tuned_beam_width_reaches_target_recall_on_high_dimensional_vectors():
    queries, points = np.split(
        np.random.default_rng(0).normal(size=(6_100, 256)), [100]
    )
    settings = GraphSettings()
    ground_truth = np.argsort(-queries @ points.T)[:, :20]
    edges = build_graph(points, settings)
    beam_widths = settings.search_beam, tune_beam_width(points, edges, 20, settings)
    results = (search(points, edges, queries, width) for width in beam_widths)
    default_recall, tuned_recall = (
        np.mean([*map(np.isin, ground_truth, nodes)]) for nodes in results
    )
    assert default_recall < 0.9 < tuned_recall


@pytest.mark.parametrize(
    ("relaxation", "expected"), [(1.0, [1, 3, -1]), (1.2, [1, 3, 4])]
)
def test_pruning_drops_edges_occluded_by_selected_neighbour(relaxation, expected):
    points = np.array([[0.0], [1], [2], [-3], [9]])
    settings = GraphSettings(degree=3, relaxation=relaxation)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[4, 2, 0, 1, -1, 1, 3]]), settings
    )
    assert neighbours.tolist() == [expected]


def test_multi_shard_recall(spark):
    points = generate_point_cloud("even", 1_500)
    vectors = table(spark, list(enumerate(points.tolist())), SCHEMA)
    index = build_index(vectors, shard_rows=600)
    queries = vectors.where("vec_id % 50 = 0")
    assert (index.shards, index.nodes.count()) == (3, 1_500)

    exact = exact_nearest(index, queries, 10)
    dot_products = points[::50] @ points.T
    dot_products[np.arange(30), np.arange(0, 1_500, 50)] = -np.inf
    rows = exact.orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in rows] == np.argsort(-dot_products)[
        :, :10
    ].ravel().tolist()
    assert [row.score for row in rows] == pytest.approx(
        -np.sort(-dot_products)[:, :10].ravel()
    )
    assert recall(nearest(index, queries, 10), exact) >= 0.95


def test_results_are_independent_of_query_block_size(spark, monkeypatch):
    vectors = table(
        spark, list(enumerate(generate_point_cloud("even", 200).tolist())), SCHEMA
    )
    index = build_index(vectors, shard_rows=80)
    single_block_rows = sorted(nearest(index, vectors, 5).collect())
    monkeypatch.setattr("wattloom.llm.neighbours._BLOCK_VALUES", 4_000)
    assert sorted(nearest(index, vectors, 5).collect()) == single_block_rows
    assert len(single_block_rows) == 200 * 5


def test_handles_edge_case_rows_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0]),
        (10, [1.0]),
        (11, [1.0, 5.0]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in range(12, 500)] + [(500, [-1e30, 2.0])]
    vectors = table(spark, rows, SCHEMA).withColumns(
        {"id": lit(0), "point": lit("mine")}
    )
    results = nearest(
        build_index(vectors), vectors.where("vec_id < 13 OR vec_id = 500"), 3
    )
    sorted_by_rank = sort_array(collect_list(array("rank", "vec_id")))
    neighbours = results.groupBy("query_id").agg(sorted_by_rank)
    assert {
        query_id: [vec_id for _, vec_id in ranked]
        for query_id, ranked in neighbours.collect()
    } == {
        10: [11, 12, 13],
        11: [10, 12, 13],
        12: [10, 11, 13],
        500: [10, 11, 12],
    }


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_other_vectors_when_k_exceeds_row_count(spark, size):
    vectors = table(
        spark, [(vec_id, [vec_id - 0.5, 1.0]) for vec_id in range(size)], SCHEMA
    )
    assert nearest(build_index(vectors), vectors, 20).count() == size * (size - 1)
