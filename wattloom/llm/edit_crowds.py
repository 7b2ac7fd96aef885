"""Find the remaining edges between texts in oversized buckets, such as variants of one template.

Such texts collide in dozens of buckets each, so all buckets with the same largest cluster are
merged into one deduplicated *bucket group* (the ``crowd`` column). Members of that cluster are
already connected; only pairs that involve an *outer* member, one outside it, need comparing.

Each group is hash-partitioned into size-bounded blocks, and a task processes one outer block and
one other block at a time. It verifies the most similar pairs first and skips those that earlier
edges have connected. Candidate pairs are never materialised as rows; the task emits only edges.

The search is exhaustive, so a group's cost is proportional to outer members times total members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.components import label_components
from wattloom.llm.edit_distance import BatchEditComparator
from wattloom.llm.edit_embedding import decoded
from wattloom.llm.edit_sketch import (
    EditTolerance,
    sketch_similarity,
    sketches_to_matrix,
)
from wattloom.operators.joins import lookup

# Per-row overhead added to each text's length, so that a block's row count is bounded too.
_ROW_CHARS = 2**11


def group_oversized_buckets(members: DataFrame) -> DataFrame:
    """Merge the members (node, root) of each multi-cluster ``bucket`` into bucket groups.

    The group ID, ``crowd``, is the root of the largest cluster in the group's buckets.
    """
    clusters_by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    largest_cluster = F.max(struct("count", "root"))["root"].alias("crowd")
    mixed_buckets = (
        clusters_by_bucket.agg(largest_cluster, count("*").alias("classes"))
        .where("classes > 1")
        .drop("classes")
    )
    return (
        lookup(members, mixed_buckets, ["bucket"])
        .select("crowd", "node", "root")
        .distinct()
    )


def crowd_links(
    bucket_groups: DataFrame,
    texts: DataFrame,
    tolerance: EditTolerance,
    block_chars: int = 2**20,
) -> DataFrame:
    """Return edges (node, other) connecting all clusters with near-duplicates in the same group.

    ``texts`` holds each ``node``'s ``length``, ``sketch`` and UTF-8 ``data``. ``block_chars`` sets
    the block size. It may affect which edges are returned, but not the connected components.
    """

    def find_edges(blocks: pa.Table) -> pa.Table:
        return _find_edges_between_blocks(blocks, tolerance)

    members = lookup(bucket_groups, texts, ["node"])
    is_outer = col("root") != col("crowd")
    row_size = least(col("length") + _ROW_CHARS, lit(block_chars))
    num_outer, num_inner = (
        ceil(F.sum(when(condition, row_size).otherwise(0)) / block_chars)
        for condition in (is_outer, ~is_outer)
    )
    block_counts = members.groupBy("crowd").agg(
        num_outer.alias("outer"), num_inner.alias("inner")
    )

    # Outer blocks are numbered first and paired with every block; inner blocks only with outer ones.
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = xxhash64("node")
    block_id = when(is_outer, pmod(node_hash, num_outer)).otherwise(
        num_outer + pmod(node_hash, num_inner)
    )
    num_paired_blocks = when(is_outer, num_outer + num_inner).otherwise(num_outer)
    replicated = (
        lookup(members, block_counts, ["crowd"])
        .withColumn("block", block_id)
        .withColumn("met", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .select("crowd", "low", "high", "block", "node", "root", "sketch", "data")
    )
    # An explicit count stops Spark from coalescing partitions that are small but slow to verify.
    num_partitions = int(
        bucket_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_pairs = replicated.repartition(
        num_partitions, "crowd", "low", "high"
    ).groupBy("crowd", "low", "high")
    return block_pairs.applyInArrow(find_edges, "node long, other long")


def _find_edges_between_blocks(blocks: pa.Table, tolerance: EditTolerance) -> pa.Table:
    """Verify two blocks' candidate pairs in doubling batches, skipping those already connected."""
    comparator = BatchEditComparator(decoded(blocks["data"]), tolerance.share)
    _, roots = np.unique(blocks["root"].to_numpy(), return_inverse=True)
    pairs = _rank_candidate_pairs(blocks, tolerance)
    batch_size = len(blocks)
    edges = [pairs[:, :0]]
    while (pairs := pairs[:, np.not_equal(*roots[pairs])]).size:
        batch = pairs[:, :batch_size]
        pairs = pairs[:, batch_size:]
        batch_size = 2 * batch_size
        edges.append(batch[:, comparator.near(*batch)])
        roots = label_components(*roots[edges[-1]], len(blocks))[roots]
    node, other = blocks["node"].to_numpy()[np.hstack(edges)]
    return pa.table({"node": node, "other": other})


def _rank_candidate_pairs(blocks: pa.Table, tolerance: EditTolerance) -> np.ndarray:
    """Return row index pairs that pass the sketch filter, most similar first. Handles self-joins."""
    block_ids, low, high = (
        blocks[name].to_numpy() for name in ("block", "low", "high")
    )
    left_rows = np.flatnonzero(block_ids == low)
    right_rows = np.flatnonzero(block_ids == high)
    sketches = sketches_to_matrix(blocks["sketch"].combine_chunks())
    similarity = sketch_similarity(sketches[left_rows, None], sketches[right_rows])
    is_candidate = similarity >= tolerance.least_likeness
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
    )
    order = np.argsort(-similarity[left, right])
    return np.stack((left_rows[left[order]], right_rows[right[order]]))
