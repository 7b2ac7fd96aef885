"""Merkle manifests: one root hash for a table and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree is built over the source roots. A leaf's
rank in base ``fan_out`` encodes its path to the root: leaves that differ only in the last digit are
siblings. Grouping by the other digits builds their parent, which stores its children as nested
structs, and the process repeats for the next digit. A few digits make a *block*, a whole subtree in
one row of bounded size, and the blocks are the leaves of the next *tier*.

Every node is therefore stored with its siblings. Proofs are built top-down: ``transform`` attaches
the sibling hashes to each child and ``explode`` unnests it, so no join is needed to look up a
sibling or a parent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from wattloom.functions.cells import column
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialise_to_scratch

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with up to ``fan_out`` children per node.

    ``block_digits`` sets the number of levels per block and does not affect any hash.
    """

    fan_out: int = 16
    block_digits: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_digits < 1:
            raise ValueError(
                "A tree needs a fan-out of two or more, and a block at least a digit."
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_digits


def leaf_hash(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the values, each encoded as its byte length, ``:`` and its text.

    Null is encoded as ``-``. The length prefixes ensure that distinct rows never share an encoding.
    """
    texts = (value.cast("string") for value in values)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    source: str = "source",
    carry: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``key``, ``source`` and ``carry`` columns with its hashes and ``proof``.

    ``leaf`` is the :func:`leaf_hash` of ``fields``. Leaves are sorted by key within each source.
    Each group of ``fan_out`` consecutive nodes, including a trailing group of one, is replaced by
    the hash of its concatenated hex digests until one node remains: the ``subroot``. The subroots,
    in byte order of their sources, are combined the same way into the ``root``. The proof lists the
    siblings ``before`` and ``after`` the row's node at each level, from the leaf up.

    Null keys and the null source sort first. Ties on key are broken by leaf hash, and each
    duplicate row gets its own leaf. A single row is its own root with an empty proof, and empty
    input gives an empty result. Texts of any length are hashed in full map-side and never shuffled.
    """
    payload = struct(*map(column, dict.fromkeys((key, source, *carry))))
    leaves = df.select(
        # Wrap the source in a struct to make the join key null-safe.
        struct(column(source).cast("string").cast("binary").alias("name")).alias(
            "tree"
        ),
        column(key).alias("key"),
        leaf_hash([column(name) for name in fields]).alias("hash"),
        payload.alias("item"),
    )
    source_tiers = _build_tiers(_rank_leaves(materialise_to_scratch(leaves)), shape)
    subroots = source_tiers[-1].select(
        lit(0).alias("tree"),
        col("tree").alias("key"),
        "node.hash",
        col("tree").alias("item"),
    )
    top_tiers = _build_tiers(_rank_leaves(subroots), shape)

    root_proof = top_tiers[-1].select(
        "tree",
        "block",
        array().cast(_PROOF_SCHEMA).alias("proof"),
        col("node.hash").alias("roots"),
    )
    subroot_proofs = _attach_proofs(top_tiers, root_proof, shape).select(
        col("item").alias("tree"),
        lit(0).cast("long").alias("block"),
        "proof",
        struct(col("hash").alias("subroot"), col("roots").alias("root")).alias("roots"),
    )
    leaf_proofs = _attach_proofs(source_tiers, subroot_proofs, shape)
    outputs = {
        "leaf": "hash",
        "subroot": "roots.subroot",
        "root": "roots.root",
        "proof": "proof",
    }
    entry = col("item")
    for name, field_path in outputs.items():
        entry = entry.withField(name, col(field_path))
    return leaf_proofs.select(entry.alias("entry")).select("entry.*")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and proof. Only the original leaf gives the manifest root."""

    def hash_with_siblings(node: Column, siblings: Column) -> Column:
        return _parent_hash(concat(siblings["before"], array(node), siblings["after"]))

    return aggregate(proof, leaf, hash_with_siblings)


def get_sibling_hashes(proof: Column) -> Column:
    """Return all hashes in a proof, from the leaf level up and from left to right."""
    return flatten(
        transform(proof, lambda level: concat(level["before"], level["after"]))
    )


def _parent_hash(hashes: Column) -> Column:
    return sha2(concat_ws("", hashes), 256)


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's zero-based ``rank`` and the ``size`` of its tree.

    Range partitioning splits up large trees, and the window runs only over per-partition counts.
    """
    sort_cols = ("tree", "key", "hash")
    sorted_df = materialise_to_scratch(
        leaves.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"piece": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy("tree")
    first_rank = F.sum("leaves").over(window.orderBy("piece")) - col("leaves")
    offsets_df = (
        sorted_df.groupBy("tree", "piece")
        .agg(count("*").alias("leaves"), F.min("number").alias("first"))
        .withColumns(
            {"shift": first_rank - col("first"), "size": F.sum("leaves").over(window)}
        )
    )
    joined_df = lookup(sorted_df, offsets_df, ["tree", "piece"], skewed=False)
    rank = (col("number") + col("shift")).alias("rank")
    return joined_df.select("tree", "size", rank, "hash", "item")


def _build_tiers(leaves: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build and materialise each tier's blocks, bottom-up, until every tree is a single block."""
    blocks = materialise_to_scratch(_build_blocks(leaves, shape))
    if blocks.where(col("block") > 0).isEmpty():
        return [blocks]
    next_tier_leaves = blocks.select(
        "tree",
        expr(f"(size - 1) div {shape.block_size} + 1").alias("size"),
        col("block").alias("rank"),
        "node.hash",
        col("block").alias("item"),
    )
    return [blocks, *_build_tiers(next_tier_leaves, shape)]


def _build_blocks(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``block`` with its subtree nested in ``node``, using a single shuffle."""
    spans = {
        f"digit{level}": shape.fan_out**level for level in range(shape.block_digits)
    }
    digits = [
        f"rank div {span} % {shape.fan_out} AS {name}" for name, span in spans.items()
    ]
    block = f"rank div {shape.block_size} AS block"
    nodes = leaves.selectExpr(
        "tree", "size", block, *digits, "struct(hash, item) AS node"
    )
    nodes = nodes.repartition("tree", "block")
    for digit, span in spans.items():
        group_keys = [name for name in nodes.columns if name not in (digit, "node")]
        children = sort_array(collect_list(struct(digit, "node")))["node"]
        hashes = col("children.hash")
        # A node that covers its whole tree is already the root, so pass it through unchanged.
        should_merge = col("size") > span
        parent = when(should_merge, _parent_hash(hashes)).otherwise(hashes[0])
        node = struct(parent.alias("hash"), should_merge.alias("merges"), "children")
        grouped_df = nodes.groupBy(*group_keys).agg(children.alias("children"))
        nodes = grouped_df.select(*group_keys, node.alias("node"))
    return nodes


def _attach_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate ``proof`` and ``roots`` from the top blocks down to the leaves (hash, item)."""
    blocks, *upper_tiers = tiers
    if upper_tiers:
        proofs = (
            _attach_proofs(upper_tiers, proofs, shape)
            .withColumnRenamed("item", "block")
            .drop("hash")
        )
    agg_exprs = (
        first(name, ignorenulls=True).alias(name) for name in ("node", "proof", "roots")
    )
    combined_df = blocks.unionByName(proofs, allowMissingColumns=True)
    nodes = combined_df.groupBy("tree", "block").agg(*agg_exprs)

    hashes = col("node.children.hash")

    def attach_siblings(child: Column, index: Column) -> Column:
        before = F.slice(hashes, 1, index)
        after = F.slice(hashes, index + 2, shape.fan_out)
        siblings = struct(before.alias("before"), after.alias("after"))
        return struct(
            child.alias("node"), when(col("node.merges"), siblings).alias("run")
        )

    extended_proof = nvl2("run", array_prepend("proof", col("run")), "proof")
    for _ in range(shape.block_digits):
        children = explode(transform("node.children", attach_siblings)).alias("child")
        exploded_df = nodes.select("tree", "proof", "roots", children)
        nodes = exploded_df.select("tree", "proof", "roots", "child.*").withColumn(
            "proof", extended_proof
        )
    return nodes.select("tree", "node.hash", "node.item", "proof", "roots")
