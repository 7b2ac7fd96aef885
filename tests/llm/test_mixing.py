"""Tests for corpus mixing, comparing sampled repetitions with hand-computed targets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.comparison import get_query_plan
from tests.llm import corpus
from tests.llm.corpus import documents, table
from wattloom.llm.mixing import assign_cyclic_weights, mix_corpus, with_repetitions

WEIGHTS_SCHEMA = "source string, weight double"


def sources(spark, **docs_per_source: int):
    names = [name for name, count in docs_per_source.items() for _ in range(count)]
    return table(
        spark, [(doc_id, "word " * 10, "aa", name) for doc_id, name in enumerate(names)]
    )


def totals(mix_plan) -> dict:
    sampled_size = F.sum(col("size") * col("repetitions"))
    rows = (
        mix_plan.groupBy("source", "target")
        .agg(sampled_size, F.max("repetitions"))
        .collect()
    )
    return {source: tuple(metrics) for source, *metrics in rows}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = sources(spark, a=2, b=9, c=49, d=40)
    weights = table(
        spark, [("a", 4.0), ("b", 2.0), ("c", 1.0), ("d", 3.0)], WEIGHTS_SCHEMA
    )
    mix_plan = with_repetitions(docs, weights)
    # Source b starts under its cap of 270 and exceeds it only after a's excess is redistributed.
    assert totals(mix_plan) == {
        "a": (60, 60, 3),
        "b": (270, 270, 3),
        "c": (167.5, 170, 1),
        "d": (502.5, 500, 2),
    }
    assert not re.search("Python|Pandas|Arrow", get_query_plan(mix_plan))


def test_sources_are_capped_when_budget_is_unreachable(spark):
    weights = table(spark, [("a", 1.0), ("b", 0.0), ("gone", 5.0)], WEIGHTS_SCHEMA)
    mix_plan = with_repetitions(sources(spark, a=1, b=5, c=5), weights, max_epochs=2)
    assert totals(mix_plan) == {"a": (20, 20, 2), "b": (0, 0, 0), "c": (0, 0, 0)}


def test_repeated_rows_depend_on_seed_not_partitioning(spark):
    docs = sources(spark, a=60)
    weights = table(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        Counter(
            row.doc_id
            for row in mix_corpus(df, weights, budget_share=1.5, seed=seed).collect()
        )
        for df, seed in ((docs, 1), (docs.repartition(3), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(baseline.values()) == {1: 30, 2: 30}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["é", None, "b", "B", "", "b"]
    docs = table(spark, [(0, "x", "aa", name) for name in names])
    weights = dict(assign_cyclic_weights(docs, (1, 2, 3)).collect())
    assert weights == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_case_rows_without_broadcast(spark):
    docs = corpus.make_edge_case_documents(spark)
    mixed = mix_corpus(docs, assign_cyclic_weights(docs, (1,)), max_epochs=1)
    assert mixed.columns == docs.columns
    corpus.assert_rows_preserved(docs, mixed)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    docs = documents(spark, texts)
    mix_plan = with_repetitions(docs, assign_cyclic_weights(docs, (1,)))
    assert mix_plan.select("size", "target", "repetitions").collect() == [
        (0, 0, 0)
    ] * len(texts)


def test_fractional_epoch_is_prefix_of_seeded_hash_order(spark):
    docs = table(
        spark,
        [(doc_id, "w " * (1 + doc_id % 17), "aa", "web") for doc_id in range(3_000)],
    )
    weights = table(spark, [("web", 1.0)], "source string, weight double")
    mix_plan = with_repetitions(docs, weights, budget_share=1.37)
    ordered_rows = mix_plan.orderBy(xxhash64(lit(0), "doc_id")).collect()
    remaining_budget = 0.37 * sum(row.size for row in ordered_rows)
    for row in ordered_rows:
        assert row.repetitions == 1 + (row.size / 2 <= remaining_budget)
        remaining_budget -= row.size
