"""Connected components of an edge list, using graph contraction on shards of bounded size.

Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each shard
computes its local components, and each node is mapped to the lowest-hash node it is connected to in
any shard. Each iteration shrinks the graph by a roughly constant fraction and needs fewer shards,
until no edges remain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from wattloom.llm.arrays import mix64
from wattloom.sources.workspace import materialise_to_scratch


def connected_components(edges: DataFrame, shard_links: int = 500_000) -> DataFrame:
    """Return each node's component ``root``, given edges as long columns ``node`` and ``other``.

    The root is a deterministically chosen node of the component.
    """
    root_mappings = []
    edges = _normalize_edges(edges)
    while (num_edges := edges.count()) or not root_mappings:
        num_shards = num_edges // shard_links + 1
        root_mappings.append(
            materialise_to_scratch(
                _contract_graph(edges, num_shards, seed=len(root_mappings))
            )
        )
        if num_shards == 1:
            break
        edges = _normalize_edges(
            _map_to_roots(
                _map_to_roots(edges, "node", root_mappings[-1]),
                "other",
                root_mappings[-1],
            )
        )
    roots = root_mappings.pop()
    while root_mappings:
        roots = materialise_to_scratch(
            _map_to_roots(root_mappings.pop(), "root", roots)
        )
    return roots.select("node", "root")


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialise_to_scratch(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )


def _contract_graph(edges: DataFrame, num_shards: int, seed: int) -> DataFrame:
    def find_local_roots(shard: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            (shard["node"].to_numpy(), shard["other"].to_numpy())
        )
        endpoint_hashes = mix64(mix64(endpoints) + np.uint64(seed)).view(np.int64)
        node_hashes, first_indices, local_ids = np.unique(
            endpoint_hashes, return_index=True, return_inverse=True
        )
        roots = label_components(*local_ids.reshape(2, -1), len(node_hashes))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices][roots],
                "hash": node_hashes[roots],
            }
        )

    sharded_edges = edges.withColumn(
        "shard", pmod(xxhash64("node", "other"), lit(num_shards))
    )
    local_roots = sharded_edges.groupBy("shard").applyInArrow(
        find_local_roots, "node long, root long, hash long"
    )
    return local_roots.groupBy("node").agg(min_by("root", "hash").alias("root"))


def _map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("moved"))
    return (
        df.join(root_lookup, node_col, "left")
        .withColumn(node_col, coalesce("moved", node_col))
        .drop("moved")
    )
