"""Tests for periodic run detection against a brute-force scan of every period, on synthetic texts."""

import random
import re
from itertools import product

import numpy as np
import pytest

from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_rows_preserved,
    get_column_values,
    documents,
    make_edge_case_documents,
    generate_text,
)
from wattloom.llm.periodic import collapse_runs, with_runs
from wattloom.llm.squares import find_runs


def reference_runs(words, min_length: int) -> list[tuple[int, int, int]]:
    """Find maximal runs by scanning periods in ascending order, so each keeps its smallest period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(ids) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[0::2]
        lengths = edges[1::2] - edges[0::2] + period
        is_long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words: list[str], runs) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def split(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def assert_all_runs_found(words, min_length):
    actual = find_runs(np.array(words, int), min_length)
    assert sorted(actual) == sorted(reference_runs(words, min_length))


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 5)[: rng.randint(len(unit), 4 * len(unit))]


def test_finds_runs_in_all_short_binary_sequences():
    for size in range(11):
        for words in product((0, 1), repeat=size):
            assert_all_runs_found(words, 2)


@pytest.mark.parametrize("min_length", [2, 3, 5, 12, 13, 30])
def test_nested_and_overlapping_runs(min_length):
    rng = random.Random(min_length)
    for _ in range(80):
        assert_all_runs_found(
            generate_nested_repeats(rng, rng.randint(1, 4)), min_length
        )


def test_finds_minimum_length_run_for_every_period_and_offset():
    for period, offset in product(range(1, 70), range(33)):
        length = max(12, 2 * period)
        prefix = list(range(100, 100 + offset))
        repeats = list(range(period)) * 12
        assert list(find_runs(np.array(prefix + repeats[:length]), 12)) == [
            (offset, length, period)
        ]
        assert not list(find_runs(np.array(prefix + repeats[: length - 1] + [999]), 12))


def test_finds_runs_in_highly_repetitive_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [number.bit_count() % 2 for number in range(4_096)]
    for words in (
        fibonacci,
        thue_morse,
        ([0, 1] * 150 + [0]) * 3,
        ([0] * 400 + [1]) * 3,
    ):
        assert_all_runs_found(words, 12)


def test_first_run_is_independent_of_later_words():
    prefix = [7, 8, *[1, 2, 3] * 5, 9]
    for suffix in ([], [1, 2, 3] * 9, prefix * 4):
        assert next(find_runs(np.array(prefix + suffix), 12)) == (2, 15, 3)


def test_very_long_runs_and_periods():
    assert list(find_runs(np.zeros(100_000, int), 12)) == [(0, 100_000, 1)]
    assert list(find_runs(np.arange(250_000) % 100_003, 12)) == [(0, 250_000, 100_003)]


def test_runs_and_collapsed_texts_match_reference_on_edge_case_rows(spark):
    repetitive_texts = [
        "ha " * 11,
        "ha\n" * 12,
        "Ha ha " * 6,
        f"{generate_text(1, 9)}\t" * 3,
        ("la " * 13 + "é ") * 2,
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, repetitive_texts), allowMissingColumns=True
    )
    result = with_runs(docs)
    assert_rows_preserved(docs, result)
    for row in result.collect():
        words = split(row.text)
        runs = reference_runs(words, 12)
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed == reference_collapse(words, runs)
        assert (row.n_words, row.n_words - row.n_dropped) == (
            len(words),
            len(split(row.collapsed)),
        )


def test_collapse_leaves_texts_without_runs_unchanged(spark):
    docs = documents(spark, [None, " two  spaces\n", "go " + "on and " * 20 + "stop"])
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert get_column_values(collapsed, "text") == [
        None,
        " two  spaces\n",
        "go on and stop",
    ]


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark):
    result = with_runs(spark.range(0).selectExpr("CAST(id AS string) AS text"))
    assert "Exchange" not in get_query_plan(result) and result.count() == 0
