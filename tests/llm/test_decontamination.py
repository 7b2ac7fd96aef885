"""Test decontamination against a pure-Python n-gram reference. All texts are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_rows_preserved,
    get_column_values,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds
from wattloom.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_longest_matches,
    with_overlap,
)
from wattloom.llm.suffix_search import SuffixArray, SuffixSearch

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(
    texts, items, ngram_size: int = 10
) -> list[tuple[int, list[int], list[str]]]:
    """Return each text's word count, matched word positions and matched benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = split(item_text)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for words in map(split, texts):
        spans = (
            (start, start + size)
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        matches = [
            (start, stop) for start, stop in spans if words[start:stop] in ngram_index
        ]
        item_ids = {
            item_id
            for start, stop in matches
            for item_id in ngram_index[words[start:stop]]
        } - {None}
        matched_positions = {pos for span in matches for pos in range(*span)}
        results.append(
            (len(words), sorted(matched_positions), sorted(map(str, item_ids)))
        )
    return results


def assert_matches_reference(overlap_df, items, ngram_size: int = 10):
    rows = overlap_df.collect()
    expected = reference_overlap([row.text for row in rows], items, ngram_size)
    for row, (num_words, matched_positions, item_ids) in zip(rows, expected):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            num_words,
            len(matched_positions),
            item_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == matched_positions
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        assert row.contaminated == bool(matched_positions)


def common_prefix_length(left, right) -> int:
    pairs = enumerate(zip(left, right))
    return next((pos for pos, (a, b) in pairs if a != b), min(len(left), len(right)))


def make_ragged_array(rows) -> RaggedArray:
    return RaggedArray(
        np.array(sum(rows, []), np.int32),
        sizes_to_bounds(np.array(list(map(len, rows)))),
    )


def random_text(rng: random.Random, max_words: int) -> str:
    return " ".join(rng.choices(("Ba", "ba,", "bé", "7"), k=rng.randint(0, max_words)))


@pytest.mark.parametrize("seed", range(20))
def test_suffix_search_finds_all_occurrences_of_longest_match(seed):
    rng = random.Random(seed)
    texts = [
        rng.choices(range(1 + seed % 3), k=rng.randint(0, 40)) for _ in range(4)
    ] * 2
    patterns = [
        rng.choices((-1, 0, 1, 3), (1, 9, 9, 1), k=size) for size in (0, 1, 9, 30)
    ]
    patterns.append(texts[0] + texts[1])
    index = SuffixArray(
        make_ragged_array(texts), vocabulary=4, depth=max(map(len, patterns))
    )
    matches = SuffixSearch(index, make_ragged_array(patterns)).longest()

    suffixes = [
        pattern[start:] for pattern in patterns for start in range(len(pattern))
    ]
    for suffix, length, low, high in zip(suffixes, *matches, strict=True):
        prefix_lengths = {
            (doc_id, start): common_prefix_length(suffix, text[start:])
            for doc_id, text in enumerate(texts)
            for start in range(len(text))
        }
        assert length == max(prefix_lengths.values())
        locations = [
            location for location, size in prefix_lengths.items() if size == length > 0
        ]
        assert sorted(zip(*index.locate(index.order[low:high]))) == locations


def test_contamination_requires_full_ngram_or_entire_short_item(spark):
    words = generate_text(5, 30).split()
    items = [
        (10, " ".join(words)),
        (9, "Short question?"),
        (2, " ".join(words[:12])),
        (3, "?!"),
    ]
    texts = [
        "intro: " + ",\n".join(words[1:11]).upper() + " (outro)",
        " ".join(words[:9] + ["x"] + words[9:18]),
        " ".join(words[20:25]),
        " ".join(words[25:]),
        "a short-question; a short questionnaire",
    ]
    benchmark = Benchmark(table(spark, items, ITEMS_SCHEMA))
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    overlap_df = with_overlap(docs, benchmark)
    assert get_column_values(overlap_df, "spans") == [[(1, 11)], [], [], [], [(1, 3)]]
    assert get_column_values(overlap_df, "item_ids") == [["10", "2"], [], [], [], ["9"]]
    assert (
        sorted(drop_contaminated(docs, benchmark).collect())
        == sorted(docs.collect())[1:4]
    )


@pytest.mark.parametrize("batch_bytes, shard_bytes", [(2**20, 2**20), (300, 400)])
def test_overlap_matches_reference_across_shard_and_batch_sizes(
    spark, batch_bytes, shard_bytes
):
    rng = random.Random(1)
    items = [(i % 25, f"ba 7 bé {random_text(rng, 12)}") for i in range(30)]
    docs = documents(spark, [random_text(rng, 60) for _ in range(150)] * 2)
    benchmark = Benchmark(table(spark, items, ITEMS_SCHEMA), batch_bytes)
    assert (len(benchmark.batches()) > 2) == (batch_bytes == 300)
    assert_matches_reference(with_overlap(docs, benchmark, 7, shard_bytes), items, 7)


def test_overlap_handles_edge_case_documents_and_items(spark):
    items = [(1, None), (2, ""), (None, "漢字"), (4, "12 34"), (4, "12 34"), (4, "A")]
    items += [(5, generate_text(20, 15_000)), (6, generate_text(3, 12, "bb"))]
    docs = make_edge_case_documents(spark)
    overlap_df = with_overlap(
        docs, Benchmark(table(spark, items, ITEMS_SCHEMA)), shard_bytes=1_000
    )
    assert_rows_preserved(docs, overlap_df, "spans")
    assert_matches_reference(overlap_df, items)


def test_repetitive_texts_avoid_quadratic_matching(spark):
    items = table(spark, [(1, "la " * 50_000)], ITEMS_SCHEMA)
    (row,) = with_overlap(
        documents(spark, ["la " * 200_000]), Benchmark(items)
    ).collect()
    assert (row.n_hit, row.item_ids) == (200_000, ["1"])


def test_handles_empty_inputs_and_does_not_shuffle_corpus(spark):
    empty_benchmark = Benchmark(table(spark, [], ITEMS_SCHEMA))
    overlap_df = with_overlap(
        spark.range(3).selectExpr("CAST(id AS string) AS text"), empty_benchmark
    )
    assert "Exchange" not in get_query_plan(overlap_df)
    assert_matches_reference(overlap_df, [])
    assert with_overlap(documents(spark, []), empty_benchmark).count() == 0
    assert (
        find_longest_matches(documents(spark, [None, "a"]), empty_benchmark).count()
        == 0
    )


def test_finds_longest_match_per_item_across_shards(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 30) for _ in range(40)] * 2
    items = [(item_id, random_text(rng, 25)) for item_id in range(12)] + [
        (12, "unseen"),
        (None, "ba"),
    ]
    benchmark = Benchmark(table(spark, items, ITEMS_SCHEMA), batch_bytes=300)
    actual = find_longest_matches(
        documents(spark, texts), benchmark, shard_bytes=500
    ).collect()

    expected = []
    for item_id, item_text in items[:-1]:
        words = split(item_text)
        candidates = [
            (
                -common_prefix_length(words[item_start:], doc_words[doc_start:]),
                item_start,
                doc_id,
                doc_start,
            )
            for doc_id, doc_words in enumerate(map(split, texts))
            for doc_start in range(len(doc_words))
            for item_start in range(len(words))
        ]
        if candidates and (best := min(candidates))[0]:
            expected.append((str(item_id), -best[0], *best[1:]))
    assert sorted(map(tuple, actual)) == sorted(expected)
