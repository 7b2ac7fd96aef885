"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours.
The graph shrinks by a roughly constant factor, so even a long chain takes only O(log n) iterations.
Unlike label propagation, this avoids the skew of joining an entire component on a single key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wattloom.sources.workspace import materialise_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, given undirected edges between ``node`` and ``other``.

    Each component is labelled with one of its nodes, chosen deterministically.
    """
    mappings = []
    edges = _symmetrise_edges(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialise_to_scratch(_choose_targets(edges, seed=len(mappings)))
        )
        edges = _symmetrise_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
            )
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "target", labels)
    return labels.select("node", col("target").alias("component"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Add reverse edges and remove self-loops and duplicates."""
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    non_loop_edges = edges.where(col("node") != col("other"))
    return materialise_to_scratch(
        non_loop_edges.select(inline(both_directions)).distinct()
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select("node", explode(array("node", "other")).alias("option"))
    min_hash_node = min_by("option", xxhash64(lit(seed), "option"))
    return candidates.groupBy("node").agg(min_hash_node.alias("target"))


def _relabel_nodes(df: DataFrame, column_name: str, targets: DataFrame) -> DataFrame:
    """Replace the nodes in ``column_name`` with their targets, leaving unmapped nodes unchanged."""
    mapping = targets.select(
        col("node").alias(column_name), col("target").alias("_moved")
    )
    joined = df.join(mapping, column_name, "left")
    return joined.withColumn(column_name, coalesce("_moved", column_name)).drop(
        "_moved"
    )
