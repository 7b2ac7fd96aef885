"""Test sampling of classifier training data. All texts are synthetic."""

import pytest

from tests.llm.corpus import documents, generate_text, table
from wattloom.llm.labelled import sample_labelled_docs


def collect_sample(
    spark, texts: list[str], labels: list[int], limit: int = 1_000
) -> list:
    labels_df = table(spark, list(enumerate(labels)), "doc_id bigint, label int")
    sample_df = sample_labelled_docs(
        documents(spark, texts), labels_df, "label", limit, "doc_id", "text"
    )
    return sorted(
        (bytes(row.data).decode(), row.label, row.weight) for row in sample_df.collect()
    )


def test_shared_footer_does_not_affect_sampling_labels_or_weights(spark):
    texts = [
        f"{generate_text(seed, 150)} {generate_text(1_000, 70)}" for seed in range(200)
    ]
    labels = [seed % 2 for seed in range(200)]
    assert collect_sample(spark, texts, labels) == sorted(
        (*row, 1) for row in zip(texts, labels)
    )
    assert len(collect_sample(spark, texts, labels, limit=50)) == 50


def test_duplicates_are_kept_and_share_weight_within_label(spark):
    texts = [generate_text(0, 400)] * 30 + [
        f"{i} {generate_text(0, 400)}" for i in range(21)
    ]
    rows = collect_sample(spark, texts, [1] * 50 + [0])
    assert len(rows) == 51 and [weight for _, label, weight in rows if not label] == [1]
    assert sum(weight for _, label, weight in rows if label) == pytest.approx(1)
