"""Tests for the Merkle manifest against a pure-Python reference tree, using synthetic rows."""

import hashlib
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, sha2

from tests.comparison import get_query_plan
from tests.llm.corpus import documents, make_edge_case_documents, table
from wattloom.llm.merkle import (
    TreeShape,
    compute_root_from_proof,
    leaf_hash,
    build_manifest,
)

FIELDS = ("doc_id", "source", "lang", "text")


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(values) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root and each leaf's proof: its left and right siblings at every level."""
    nodes, proofs, span = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for rank, proof in enumerate(proofs):
            group_index, offset = divmod(rank // span, fan_out)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, span = [sha256(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fields=FIELDS, fan_out: int = 16) -> list[tuple]:
    """Return the expected (id, leaf, subroot, root, proof) tuple for each row."""
    leaves = sorted(
        (
            () if row["source"] is None else (row["source"].encode(),),
            () if row["doc_id"] is None else (row["doc_id"],),
            hash_leaf(row[name] for name in fields),
        )
        for row in rows
    )
    source_groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (key[0] if key else None, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for (_, key, leaf), proof in zip(group, proofs)
    ]


def assert_matches_reference(docs, shape=TreeShape()):
    manifest = build_manifest(docs, FIELDS, shape=shape)
    rows = manifest.withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    ).collect()
    actual = [
        (r.doc_id, r.leaf, r.subroot, r.root, list(map(tuple, r.proof))) for r in rows
    ]
    expected = reference_manifest(docs.select(*FIELDS).collect(), fan_out=shape.fan_out)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(row.folded == row.root for row in rows)


def corpus(spark, sizes: dict):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    rows = [
        (37 * i % 5_003 - 900, f"Text {i}", "aa", name)
        for i, name in enumerate(sources)
    ]
    return table(spark, rows)


def test_source_sizes_around_powers_of_sixteen(spark):
    # The last two names sort differently by code point than by UTF-16 code unit.
    sizes = {
        None: 1,
        "": 2,
        "B": 15,
        "a": 16,
        "b": 17,
        "é": 256,
        "～": 257,
        "😀": 4_097,
    }
    assert_matches_reference(corpus(spark, sizes | {f"s{i}": 1 for i in range(9)}))


@pytest.mark.parametrize("shape", [TreeShape(2, 3), TreeShape(3, 1)], ids=str)
def test_custom_shapes_with_multi_level_source_tree(spark, as_if_huge, shape):
    assert_matches_reference(
        corpus(spark, {f"s{size}": size for size in (*range(1, 10), 28)}), shape
    )


def test_handles_edge_case_rows_duplicate_ids_and_column_name_collisions(spark):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(("tree", "hash", "rank"), lit(0))
    )
    assert_matches_reference(
        docs.union(docs.limit(3).withColumn("text", lit("same id, other text")))
    )


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    single_doc = documents(spark, ["only"]).withColumns(
        {"a.b": lit(7), "root": lit("mine")}
    )
    (entry,) = build_manifest(single_doc, FIELDS, carry=["a.b", "root"]).collect()
    assert entry.leaf == entry.subroot == entry.root == sha256("1:03:web2:aa4:only")
    assert entry.proof == [] and entry["a.b"] == 7
    assert build_manifest(documents(spark, []), FIELDS).count() == 0


def test_leaf_hash_distinguishes_field_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", None),
        (None, ""),
        ("1:a", ""),
    ]
    hashes = table(spark, rows, "a string, b string").select(
        leaf_hash([col("a"), col("b")])
    )
    assert hashes.distinct().count() == len(rows)


def test_proofs_need_no_joins_or_python_udfs_and_reject_forged_leaves(spark):
    manifest = build_manifest(corpus(spark, {"a": 300, "b": 5}), FIELDS)
    assert not re.search("Join|Python|Arrow|Window", get_query_plan(manifest))
    forged_root = compute_root_from_proof(sha2("leaf", 256), col("proof"))
    assert manifest.where(forged_root == col("root")).count() == 0


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        TreeShape(fan_out=1)
