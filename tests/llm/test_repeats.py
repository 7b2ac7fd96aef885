"""Test substring deduplication against a brute-force count of every sliding window."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text
from wattloom.llm import repeats
from wattloom.llm.arrays import RaggedArray
from wattloom.llm.burrows_wheeler import (
    compute_lcp_array,
    find_repeat_starts,
    build_suffix_array,
)
from wattloom.llm.repeats import remove_repeats, with_kept_bytes
from wattloom.session import temporary_settings


def find_repeated_windows(texts: list[bytes], size: int) -> set[tuple[int, int]]:
    positions = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - size + 1)
    ]
    counts = Counter(texts[row][offset : offset + size] for row, offset in positions)
    return {
        (row, offset)
        for row, offset in positions
        if counts[texts[row][offset : offset + size]] > 1
    }


def reference_deduplicated_bytes(texts: list[str | None], size: int) -> list[bytes]:
    encoded = [(text or "").encode() for text in texts]
    keep_masks = [np.ones(len(text), bool) for text in encoded]
    for row, offset in find_repeated_windows(encoded, size):
        keep_masks[row][offset : offset + size] = False
    return [
        np.frombuffer(text, np.uint8)[mask].tobytes()
        for text, mask in zip(encoded, keep_masks)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 40))
def test_lcp_array_matches_common_prefixes_up_to_limit(symbols, limit):
    suffix_array = build_suffix_array(np.array(symbols), limit)
    rotations = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(np.array(symbols)[suffix_array - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=5), st.integers(1, 9)
)
def test_repeat_starts_in_shard_match_brute_force(texts, size):
    ranges = find_repeat_starts(
        RaggedArray.of_bytes(pa.array(texts)), np.ones(len(texts), int), size
    )
    positions = {
        (row, offset)
        for row, start, stop in zip(*ranges)
        for offset in range(start, stop)
    }
    assert positions == find_repeated_windows([text.encode() for text in texts], size)


def test_removes_repeats_at_minimum_length_boundary(spark):
    passage = generate_text(0, 200)
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        passage[600:700],
        passage[700:900],
        passage[600:850],
        "z" * 200,
        "y" * 201,
        "é" * 150 + generate_text(1, 30),
        generate_text(2, 60) + generate_text(3, 60) + generate_text(2, 60),
        *[generate_text(4, 90)] * 3,
        generate_text(4, 90).replace("ka ", "ko ", 1),
    ]
    actual = get_column_values(with_kept_bytes(documents(spark, texts)), "kept")
    assert actual == reference_deduplicated_bytes(texts, 200)
    assert [len(text) for text in actual[:9]] == [2, 2, 201, 201, 100, 200, 250, 200, 0]


def test_finds_repeats_throughout_very_long_text(spark):
    text = generate_text(7, 100_000)
    texts = [
        text,
        *(
            text[offset : offset + 200]
            for offset in (2**18 - 1, 2**19, len(text) - 200)
        ),
    ]
    actual = get_column_values(with_kept_bytes(documents(spark, texts)), "kept")
    assert (
        actual == reference_deduplicated_bytes(texts, 200)
        and len(actual[0]) == len(text) - 600
    )


def test_splitting_oversized_shards_finds_all_repeats(spark):
    rng = random.Random(5)
    passage = generate_text(5, 40)

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 25)))

    texts = [
        generate_noise() + passage[: rng.choice([12, 22, 28, 90])] + generate_noise()
        for _ in range(300)
    ]
    result = with_kept_bytes(documents(spark, texts), min_bytes=30, shard_bytes=400)
    assert get_column_values(result, "kept") == reference_deduplicated_bytes(texts, 30)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_case_rows_without_broadcast(spark):
    docs = corpus.make_edge_case_documents(spark)
    deduplicated = remove_repeats(docs)
    assert deduplicated.columns == docs.columns
    corpus.assert_rows_preserved(
        docs.where("doc_id IS NULL OR doc_id NOT IN (21, 23)"), deduplicated
    )


@pytest.mark.usefixtures("as_if_huge")
def test_passage_in_every_document_does_not_skew_joins(spark, monkeypatch):
    max_partition_shares = {}

    def track_skew(join_fn):
        def wrapper(left_df, right_df, on, *args):
            joined = join_fn(left_df, right_df, on, *args)
            if on in (["anchor"], ["excerpt"]):
                counts = dict(
                    joined.groupBy(spark_partition_id()).count().collect()
                ).values()
                max_partition_shares[on[0]] = max(counts) / sum(counts)
            return joined

        return wrapper

    for name in ("lookup", "salted_join"):
        monkeypatch.setattr(repeats, name, track_skew(getattr(repeats, name)))
    passage = generate_text(9, 80)[:200]
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        # Identical rows are salted by input partition, so use many partitions as a large table would.
        "spark.sql.files.minPartitionNum": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, spark_conf):
        assert (
            remove_repeats(documents(spark, [passage] * 3_000).repartition(32)).count()
            == 0
        )
    assert (
        set(max_partition_shares) == {"anchor", "excerpt"}
        and max(max_partition_shares.values()) < 1 / 3
    )


def test_removes_whole_multibyte_character_at_span_boundary(spark):
    texts = [f"a{generate_text(1, 60)}é!", f"b{generate_text(1, 60)}è?"]
    assert get_column_values(remove_repeats(documents(spark, texts)), "text") == [
        "a!",
        "b?",
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_kept_bytes(documents(spark, [])).collect() == []
