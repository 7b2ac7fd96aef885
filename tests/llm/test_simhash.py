"""Test SimHash fingerprints against a reference and groups against an all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    reference_components,
    generate_text,
    table,
    split_words,
)
from wattloom.llm.components import connected_components
from wattloom.llm.hamming import (
    allocate_thresholds,
    choose_bit_partitions,
    find_hamming_edges,
)
from wattloom.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_hamming_clusters(values: list[int], distance: int) -> list[int]:
    pairs = combinations(range(len(values)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= distance
    )
    return reference_components(len(values), edges)


def test_groups_exact_and_near_duplicates(spark):
    base = generate_text(0, 400)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo ",
        base,
        base.upper(),
        generate_text(1, 400),
    ]
    texts += [f"{base} {generate_text(seed, seed % 9)}" for seed in range(40)]
    groups = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    expected = [fingerprint(text) for text in texts]
    assert [row.simhash % 2**64 for row in groups] == expected
    assert [row.component_id for row in groups] == brute_force_hamming_clusters(
        expected, 2
    )
    assert len({row.component_id for row in groups}) < len(set(expected))


@pytest.mark.parametrize(
    ("distance", "bucket_limit", "least_bits"),
    [(2, 2_048, 1), (2, 5, 1), (3, 40, 1), (0, 5, 1), (2, 2_048, 32), (3, 40, 32)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit, least_bits
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(12)]
    while len(values) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({value - 2**63 for value in values})
    df = table(spark, [(value,) for value in values], "value long")
    edges = (
        find_hamming_edges(df, distance, bucket_limit, least_bits).distinct().collect()
    )
    actual = reference_components(
        len(values), (tuple(map(values.index, edge)) for edge in edges)
    )
    assert actual == brute_force_hamming_clusters(values, distance)


def test_correlated_bits_share_a_bit_partition(spark):
    rng = random.Random(1)
    correlated_bits = (3, 30, 61)
    mask = sum(1 << bit for bit in correlated_bits)
    values = [
        rng.getrandbits(63) & ~mask | mask * rng.getrandbits(1) for _ in range(3_000)
    ]
    partitions = choose_bit_partitions(
        table(spark, [(value,) for value in values], "value long"), 2
    )
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    assert any(set(correlated_bits) <= set(partition.bits) for partition in partitions)


@pytest.mark.parametrize(("parts", "distance"), [(3, 2), (2, 2), (3, 4)])
def test_thresholds_minimise_cost_under_pigeonhole_constraint(parts, distance):
    costs = list(
        np.random.default_rng(0).exponential(size=(parts, 3, 50)).cumsum(axis=1)
    )
    feasible = [
        t for t in product(range(-1, 3), repeat=parts) if sum(t) == distance - parts + 1
    ]
    for index, thresholds in enumerate(allocate_thresholds(costs, distance).T):
        total_costs = {
            t: sum(cost[x, index] for cost, x in zip(costs, t) if x >= 0)
            for t in feasible
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_connected_components_span_multiple_shards(spark):
    edges = [(n, n + 1) for n in range(120) if n != 60] + [
        (200, n) for n in range(200, 260)
    ]
    roots = dict(
        connected_components(
            table(spark, edges, "node long, other long"), shard_links=30
        ).collect()
    )
    expected = reference_components(260, edges)
    assert set(roots) == {node for edge in edges for node in edge}
    assert len(set(roots.values())) == 3
    assert all(expected[root] == expected[node] for node, root in roots.items())


@pytest.mark.usefixtures("as_if_huge")
def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = corpus.make_edge_case_documents(spark)
    null_id_duplicate = docs.where("doc_id = 22").replace(22, None, "doc_id")
    deduplicated = drop_near_duplicates(docs.union(null_id_duplicate))
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 3)").dropDuplicates(
        ["doc_id"]
    )
    assert deduplicated.columns == docs.columns
    corpus.assert_rows_preserved(expected, deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
