"""Test random-walk embeddings against a stepwise reference, and clustering on synthetic edits."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    spark_partition_id,
)

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text, table
from wattloom.llm import edit_classes, edit_embedding
from wattloom.llm.arrays import GOLDEN_RATIO_64, mix64, uniform
from wattloom.llm.edit_classes import BandingSettings, cluster_near_duplicates
from wattloom.llm.edit_crowds import crowd_links
from wattloom.llm.edit_distance import (
    BatchEditComparator,
    edit_distance,
    is_within_edit_distance,
)
from wattloom.llm.edit_embedding import (
    EmbeddingSettings,
    band_keys,
    likeness,
    with_fingerprint,
)
from wattloom.llm.edit_sketch import EditTolerance

HIGH_RECALL_EMBEDDING = EmbeddingSettings(walks=24, band=4, run=4)


def apply_random_edits(text: str, num_edits: int, seed: int = 0) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def brute_force_edges(texts: list[str]) -> list[tuple[int, int]]:
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b) for a, b in pairs if is_within_edit_distance(texts[a], texts[b], 0.05)
    ]


@pytest.fixture(scope="module")
def variants() -> tuple[list[str], list[tuple[int, int]]]:
    """Return template variants and their near-duplicate edges. Many match each other but not the template."""
    template = generate_text(0, 50)
    texts = [
        f"{template} {generate_text(seed, 1 + seed % 8, 'bb')}" for seed in range(40)
    ]
    texts += [
        apply_random_edits(text, 2 + seed % 9, seed) for seed, text in enumerate(texts)
    ]
    return texts, brute_force_edges(texts)


@pytest.mark.parametrize("walks", [3, 20])
def test_random_walks_match_stepwise_reference(walks):
    embedding = EmbeddingSettings(walks=walks, seed=5)
    texts = [generate_text(1, 60, "cc"), "😀😀a"]
    codepoints = np.array(
        [list(map(ord, text.ljust(len(texts[0])))) for text in texts], np.uint32
    )
    repeat_counts = edit_embedding.compute_repeat_counts(
        codepoints, np.array(list(map(len, texts))), embedding
    )
    random_bits = edit_embedding.generate_random_bits(embedding)
    offsets = edit_embedding.random_bit_offsets(codepoints).tolist()
    for row, text in enumerate(texts):
        for walk, start_step in enumerate(
            edit_embedding.walk_start_steps(embedding).tolist()
        ):
            expected, pos = "", 0
            while pos < len(text):
                advance = random_bits[
                    (offsets[row][pos] + start_step + len(expected)) % len(random_bits)
                ]
                expected = expected + text[pos]
                pos = pos + int(advance)
            embedded = np.repeat(
                codepoints[row], repeat_counts[: codepoints.shape[1], walk, row]
            )
            assert "".join(map(chr, embedded)) == expected


def test_fingerprint_matches_samples_of_materialized_walks(spark):
    embedding = EmbeddingSettings(walks=2, samples=5)
    texts = ["é", generate_text(1, 4), generate_text(2, 90, "cc")]
    random_bits = edit_embedding.generate_random_bits(embedding)
    slots = np.arange(embedding.size)
    draws = uniform(mix64(slots)[:, None], np.arange(60)).reshape(2, 5, -1)

    def reference_fingerprint(text: str) -> bytes:
        codepoints = np.array([*map(ord, text)], np.uint32)
        samples = []
        for walk, start_step in enumerate(
            edit_embedding.walk_start_steps(embedding).tolist()
        ):
            embedded = []
            for codepoint, offset in zip(
                codepoints.tolist(),
                edit_embedding.random_bit_offsets(codepoints).tolist(),
            ):
                embedded.append(codepoint)
                while not random_bits[
                    (offset + start_step + len(embedded) - 1) % len(random_bits)
                ]:
                    embedded.append(codepoint)
            for slot_draws in draws[walk]:
                reservoir_positions = accumulate(
                    slot_draws, lambda pos, draw: int((pos + 1) / (1 - draw)), initial=0
                )
                sample_pos = max(
                    pos for pos in reservoir_positions if pos < len(embedded)
                )
                samples.append((sample_pos, embedded[sample_pos]))
        positions, characters = np.array(samples).T
        position_hashes = mix64(positions * embedding.size + slots)
        return (
            mix64(position_hashes + characters.astype(np.uint64) * GOLDEN_RATIO_64)
            .astype(np.uint8)
            .tobytes()
        )

    actual = get_column_values(
        with_fingerprint(documents(spark, texts), embedding), "fingerprint"
    )
    assert actual == [*map(reference_fingerprint, texts)]


def test_similarity_decreases_with_edits_at_any_position(spark):
    text = generate_text(0, 3_000)
    others = [
        text,
        "#" + text,
        apply_random_edits(text, 100),
        text[:10_000] + generate_text(2, 1_500),
        generate_text(1, 3_000),
    ]
    pairs = [(i, text, other) for i, other in enumerate(others)]
    pairs_df = table(spark, pairs, "doc_id int, a string, b string")
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, text="a", name="left"), text="b", name="right"
    )
    similarity_df = fingerprints_df.withColumn(
        "alike", likeness(col("left"), col("right"))
    )
    identical, shifted, many_edits, half_replaced, unrelated = get_column_values(
        similarity_df, "alike"
    )
    assert identical == 1 >= shifted > 0.8 > many_edits > unrelated
    assert 0.75 > half_replaced > 0.4 > 0.2 > unrelated


def test_edit_distance_threshold_is_inclusive_and_counts_characters():
    lengths = [(1000, 950), (1000, 949), (0, 0), (20, 19)]
    assert [is_within_edit_distance("é" * a, "é" * b, 0.05) for a, b in lengths] == [
        True,
        False,
        True,
        True,
    ]
    assert not is_within_edit_distance("a", "b", 0.05)
    long_text = generate_text(0, 200_000)
    assert (
        edit_distance(long_text, apply_random_edits(long_text, 30), limit=60_000) == 30
    )


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 20))
def test_edit_distance_matches_dynamic_programming_reference(left, right, limit):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    assert edit_distance(left, right, limit) == min(row[-1], limit + 1)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abé", max_size=20), max_size=7),
    st.sampled_from([0, 0.2, 0.4, 0.6, 1]),
)
def test_batch_comparison_matches_single_pair_comparison(texts, max_edit_ratio):
    left_indices, right_indices = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [
        is_within_edit_distance(left, right, max_edit_ratio)
        for left in texts
        for right in texts
    ]
    assert (
        BatchEditComparator(texts, max_edit_ratio)
        .near(left_indices, right_indices)
        .tolist()
        == expected
    )


def test_batch_comparison_scales_threshold_to_each_pair_length():
    originals = [generate_text(1, 9_000)[:length] for length in (20, 400, 30_000)] + [
        "ha " * 300
    ]
    texts = [
        text
        for original in originals
        for num_edits in (len(original) // 20, len(original) // 20 + 1)
        for text in (original, re.sub("(.{9}).", r"\1#", original, count=num_edits))
    ]
    left_indices, right_indices = np.arange(len(texts)).reshape(-1, 2).T
    assert (
        BatchEditComparator(texts, 0.05).near(left_indices, right_indices).tolist()
        == [True, False] * 4
    )


def test_clusters_near_duplicates_and_rejects_false_positive_candidates(spark):
    originals = [generate_text(seed, 300) for seed in range(8)]
    texts = originals + [
        apply_random_edits(text, 4, seed) for seed in range(3) for text in originals
    ]
    texts += [
        text[:-200] + generate_text(90 + seed, 35, "bb")
        for seed, text in enumerate(originals)
    ]
    texts += [originals[0], None, ""]
    cluster_ids = get_column_values(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert cluster_ids == [*range(8)] * 4 + [*range(32, 40), 0, 41, 41]


def test_band_keys_tolerate_scattered_edits_without_false_positives(spark):
    originals = [generate_text(seed, 100) for seed in range(200)]
    texts = originals + [
        apply_random_edits(text, len(text) // 50, seed)
        for seed, text in enumerate(originals)
    ]
    keys = band_keys(col("fingerprint"), HIGH_RECALL_EMBEDDING)
    bands_df = with_fingerprint(
        documents(spark, texts), HIGH_RECALL_EMBEDDING
    ).withColumn("key", explode(keys))
    buckets_df = bands_df.groupBy("key").agg(
        sort_array(collect_list("doc_id")).alias("ids")
    )
    candidate_pairs = {
        tuple(row.ids) for row in buckets_df.where(size("ids") > 1).collect()
    }
    assert candidate_pairs <= {(doc_id, doc_id + 200) for doc_id in range(200)}
    assert len(candidate_pairs) >= 0.95 * 200


@pytest.mark.parametrize("length", [60, 300, 2_000, 10_000])
def test_duplicates_near_threshold_share_bucket_at_any_length(length):
    originals = [generate_text(seed, 2_000)[:length] for seed in range(100)]
    near_duplicates = [
        apply_random_edits(text, int(0.045 * length), seed)
        for seed, text in enumerate(originals)
    ]
    keys = [
        set(doc_buckets.ravel())
        for doc_buckets in BandingSettings().buckets(originals + near_duplicates)
    ]
    assert sum(bool(left & right) for left, right in zip(keys, keys[100:])) >= 95
    assert len(set.union(*keys[:100])) == sum(map(len, keys[:100]))


def test_segments_cover_every_character():
    text = "".join(map(chr, range(0x4E00, 0x6000)))
    assert set("".join(BandingSettings().segments(text))) == set(text)


def test_clusters_match_brute_force(spark):
    texts = [generate_text(seed, 60) for seed in range(3)] + ["ha " * 120]
    for seed in range(70):
        texts.append(
            apply_random_edits(random.Random(seed).choice(texts), 3 + seed % 22, seed)
        )
    expected = corpus.reference_components(len(texts), brute_force_edges(texts))
    assert 4 < len(set(expected)) < 40
    assert (
        get_column_values(cluster_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )


def test_template_variant_clusters_match_brute_force(spark, variants):
    texts, edges = variants
    expected = corpus.reference_components(len(texts), edges)
    assert 10 < len(set(expected)) < len(texts) / 2
    assert (
        get_column_values(cluster_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("block_chars", [2**14, 2**20])
def test_candidate_group_components_match_brute_force_across_block_sizes(
    spark, variants, block_chars
):
    (texts, reference_edges), tolerance = variants, EditTolerance(0.05)
    known_edges = [(0, node) for node in range(20)]
    roots = corpus.reference_components(len(texts), known_edges)
    group_df = table(spark, [*enumerate(roots)], "node long, root long").withColumn(
        "crowd", lit(0)
    )
    rows = [
        (i, len(text), tolerance.sketch(text), text.encode())
        for i, text in enumerate(texts)
    ]
    features_df = table(
        spark, rows, "node long, length int, sketch binary, data binary"
    )
    actual_edges = crowd_links(group_df, features_df, tolerance, block_chars).collect()
    assert actual_edges and {tuple(sorted(edge)) for edge in actual_edges} <= set(
        reference_edges
    )
    actual, expected = (
        corpus.reference_components(len(texts), known_edges + edges)
        for edges in (actual_edges, reference_edges)
    )
    assert actual == expected


def test_hot_and_regular_buckets_have_exact_size_and_min_node(spark):
    num_nodes = 30_000
    buckets_expr = "array(-1, id div 3, 100000 + id) AS buckets"
    nodes_df = spark.range(num_nodes).selectExpr(
        "id AS node", "3 AS segments", buckets_expr
    )
    members_df = edit_classes._find_candidate_buckets(nodes_df)
    actual = members_df.select("node", "bucket", "segment", "other", "size").collect()
    expected = [(node, -1, 0, 0, num_nodes) for node in range(num_nodes)]
    expected += [(node, node // 3, 1, node - node % 3, 3) for node in range(num_nodes)]
    assert sorted(actual) == sorted(expected)
    partitions_df = members_df.select(
        "bucket", spark_partition_id().alias("task")
    ).where("bucket = -1")
    assert partitions_df.distinct().count() == spark.sparkContext.defaultParallelism


def test_shared_header_yields_few_candidate_pairs_per_text(spark, monkeypatch):
    texts = [
        f"{generate_text(1_000, 50)} {generate_text(seed, 120)}"[:900]
        for seed in range(600)
    ]
    texts.append(apply_random_edits(texts[77], 25))
    candidate_counts = []
    filtered_counts = []
    prefilter_args = []
    original_prefilter = edit_classes._plausible

    def prefilter_spy(pairs_df, *args):
        prefilter_args[:] = args
        candidate_counts.append(pairs_df.select("node", "other").distinct().count())
        filtered_counts.append(
            (filtered_df := original_prefilter(pairs_df, *args)).count()
        )
        return filtered_df

    def crowd_links_spy(groups_df, *args):
        others_df = groups_df.selectExpr("crowd", "node AS other", "root AS other_root")
        prefilter_spy(
            groups_df.join(others_df, "crowd").where("root != other_root"),
            *prefilter_args,
        )
        return crowd_links(groups_df, *args)

    monkeypatch.setattr(edit_classes, "_plausible", prefilter_spy)
    monkeypatch.setattr(edit_classes, "crowd_links", crowd_links_spy)
    cluster_ids = get_column_values(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert cluster_ids == [*range(600), 77]
    # Comparing all texts that share the header would generate 600 candidate pairs per text.
    assert sum(candidate_counts) < 30 * len(texts) and sum(filtered_counts) < len(texts)


@pytest.mark.usefixtures("as_if_huge")
def test_clusters_edge_case_documents_without_broadcast_joins(spark):
    docs = corpus.make_edge_case_documents(spark)
    # The empty text (doc_id 1) counts as a duplicate of the null text (doc_id 0).
    expected = [
        (row.doc_id, 0 if row.doc_id == 1 else row.doc_id) for row in docs.collect()
    ]
    assert Counter(map(tuple, cluster_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_fingerprint_handles_edge_case_documents(spark):
    docs = corpus.make_edge_case_documents(spark)
    fingerprints_df = with_fingerprint(docs)
    corpus.assert_rows_preserved(docs, fingerprints_df)
    fingerprints = {
        (row.text or "", bytes(row.fingerprint)) for row in fingerprints_df.collect()
    }
    subset_rows = with_fingerprint(docs.where("doc_id IN (4, 23)")).collect()
    assert {(row.text, bytes(row.fingerprint)) for row in subset_rows} < fingerprints
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert {len(fingerprint) for _, fingerprint in fingerprints} == {
        EmbeddingSettings().size
    }


def test_clustering_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
