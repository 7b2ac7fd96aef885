"""Tests for the attention model and the word-count baseline against reference implementations."""

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text, split_words
from wattloom.llm import language_model
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds
from wattloom.llm.attention import (
    Adam,
    ModelArchitecture,
    AttentionModel,
    WindowBatch,
    windows,
)
from wattloom.session import temporary_settings

ARCHITECTURE = ModelArchitecture(width=8, context=6, stride=4, classes=6, own_vectors=7)
END = 9


@pytest.fixture(scope="module")
def subwords():
    return language_model.SubwordTokenizer()


@pytest.fixture
def network():
    model = AttentionModel(
        np.arange(1.0, 11), np.arange(10) % 2 == 1, ARCHITECTURE, seed=0
    )
    model.weights = np.random.default_rng(1).normal(0, 0.4, len(model.weights))
    return model


def make_token_sequences(*sizes: int) -> RaggedArray:
    ids = np.random.default_rng(2).integers(END, size=sum(sizes))
    return RaggedArray(ids, sizes_to_bounds(sizes)).suffixed(END)


def next_log_probabilities(network: AttentionModel, history: list[int]) -> np.ndarray:
    """Return all next-token log probabilities. The random padding must not affect the result."""
    inputs = np.random.default_rng(3).integers(
        END, size=(END + 1, ARCHITECTURE.context)
    )
    inputs[:, : len(history)] = history
    targets = np.repeat(np.arange(END + 1)[:, None], ARCHITECTURE.context, axis=1)
    return network.log_probabilities(WindowBatch(inputs, targets, None, None))[
        :, len(history) - 1
    ]


def reference_score(network: AttentionModel, ids: np.ndarray) -> float:
    """Compute a text's log10 probability from the model's equations, one subword at a time."""
    weights = network.layers(network.weights.astype(float))
    embeddings, positions, query, value, output, member_weights = weights
    shape = network.shape
    history = [ids[-1], *ids]
    total = 0.0
    for i, target in enumerate(ids):
        start = max(0, math.ceil((i + 1 - shape.context) / shape.stride)) * shape.stride
        rows = network.row_of[history[start : i + 1]]
        context = embeddings[rows] + positions[: len(rows)]
        attention = np.exp(context @ (context[-1] @ query) / (4 * shape.width))
        hidden = np.tanh(context[-1] + attention @ context @ value / attention.sum())
        class_scores = network.class_prior * np.exp(hidden @ output)
        target_class = network.class_of[target]
        member_ids = np.flatnonzero(network.class_of == target_class)
        member_scores = np.exp(
            network.log_frequency[member_ids]
            + member_weights[network.row_of[member_ids]] @ hidden
        )
        total += math.log(class_scores[target_class] / class_scores.sum())
        total += math.log(
            member_scores[member_ids == target].item() / member_scores.sum()
        )
    return total / math.log(10)


def test_overlapping_windows_are_causal_and_score_each_token_once(network):
    sequences = make_token_sequences(0, 4, 5, 6, 9, 10, 23)
    expected = []
    for ids in np.split(sequences.values, sequences.bounds[1:-1]):
        total = 0
        for i, target in enumerate(ids):
            start = (
                max(0, math.ceil((i + 1 - ARCHITECTURE.context) / ARCHITECTURE.stride))
                * ARCHITECTURE.stride
            )
            log_probs = next_log_probabilities(network, [END, *ids][start : i + 1])
            assert np.exp(log_probs).sum() == pytest.approx(1)
            total += log_probs[target]
        expected.append(total)
    assert network.score(sequences) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    batch = next(
        windows(
            make_token_sequences(3, 14),
            ARCHITECTURE.context,
            ARCHITECTURE.stride,
            batch=50,
        )
    )
    gradient = network.gradient(batch)
    weights = network.weights

    def loss(delta: np.ndarray) -> float:
        network.weights = weights + delta
        return -network.log_probabilities(batch)[batch.counted].mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-5 for delta in 1e-5 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("classes", [6, 2], ids=["between_classes", "within_a_class"])
def test_attention_learns_dependencies_beyond_previous_token(classes):
    first_ids = np.random.default_rng(0).integers(1, 3, size=400)
    ids = np.column_stack((first_ids, 0 * first_ids, first_ids + 2, 0 * first_ids + 5))
    sequences = RaggedArray(ids.ravel(), np.arange(401) * 4)
    model = AttentionModel(
        np.ones(6), np.arange(6) < 3, replace(ARCHITECTURE, classes=classes), seed=0
    )
    optimiser = Adam(model, 0.05)
    for _ in range(20):
        for batch in windows(
            sequences, ARCHITECTURE.context, ARCHITECTURE.context, batch=40
        ):
            optimiser.step(batch)
    # Each sequence has one bit of entropy. Without attending past the zero, the loss would be two bits.
    assert -model.score(sequences).mean() / math.log(2) < 1.1


def test_common_and_rare_words_are_tokenized_and_counted_consistently(subwords):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        generate_text(1, 300, "bb"),
        "x" * 16,
        "x" * 17,
        "x" * 200,
        "a\x00",
    ]
    common = sorted(
        {word for text in texts[::2] for word in split_words(text)} | {"x" * 16}
    )
    common = [
        word.encode() for word in common if len(word.encode()) <= 16 and word != "a\x00"
    ]
    vocabulary = language_model.Vocabulary(
        subwords, pa.array(common), np.arange(len(common)) + 1
    )
    ids, counts, rare_words = vocabulary.read(pa.array(texts))

    id_to_token = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end_id: b"$"
    }
    rows = zip(
        texts,
        ids.to_lists().to_pylist(),
        counts.to_lists().to_pylist(),
        rare_words.to_pylist(),
    )
    for text, row_ids, row_counts, row_rare_words in rows:
        words = [word.encode() for word in split_words(text)]
        assert (
            b"".join(map(id_to_token.get, row_ids))
            == b"".join(b" " + w for w in words) + b"$"
        )
        assert row_counts == [
            common.index(word) + 1 if word in common else 0 for word in words
        ]
        assert row_rare_words == [word for word in words if word not in common]


def test_baseline_is_exact_on_edge_case_rows_when_most_words_need_a_join(
    spark, subwords
):
    docs = corpus.make_edge_case_documents(spark)
    training = docs.where("doc_id NOT IN (7, 22)")
    model = language_model.fit(training, subwords, common_words=5)
    counts = Counter(
        word for row in training.collect() for word in [*split_words(row.text), None]
    )
    assert (model.tokens, model.types) == (counts.total(), len(counts))

    texts = {row.doc_id: row.text for row in docs.collect()}
    scored = language_model.score(docs, model).collect()
    assert len(scored) == docs.count()
    for row in scored:
        token_counts = [
            counts[word] for word in [*split_words(texts[row.doc_id]), None]
        ]
        expected = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(expected, rel=1e-12)
        assert -math.inf < row.score < 0


def test_held_out_text_in_learned_word_order_scores_higher(spark, subwords):
    def generate_sentences(seed: int, template: str) -> str:
        return " ".join(
            template.format(word) for word in generate_text(seed, 300).split()
        )

    training = documents(
        spark, [generate_sentences(seed, "in the {} we trust") for seed in range(100)]
    )
    model = language_model.fit(training, subwords)
    held_out = [
        generate_sentences(500, "In the {} we trust"),
        generate_sentences(500, "trust we {} the in"),
    ]
    scored = language_model.score(documents(spark, held_out), model)
    (ordered, permuted), baseline = get_column_values(
        scored, "score"
    ), get_column_values(scored, "base_score")
    assert baseline[0] == pytest.approx(baseline[1])
    assert ordered > 0.8 * permuted and ordered > baseline[0]


def test_multi_subword_words_score_higher_than_word_baseline(spark, subwords):
    texts = [
        generate_text(seed, 1_000, ("aa", "bb", "cc")[seed % 3]) for seed in range(303)
    ]
    model = language_model.fit(documents(spark, texts[3:]), subwords)
    scored = language_model.score(documents(spark, texts[:3]), model)
    assert sum(get_column_values(scored, "n_subwords")) > 2 * sum(
        get_column_values(scored, "n_tokens")
    )
    assert sum(get_column_values(scored, "score")) > sum(
        get_column_values(scored, "base_score")
    )


def test_outperforms_bigram_model_on_held_out_documents(spark, sample_dir, subwords):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    training = docs.where("doc_id % 7 != 2")
    held_out = docs.where("doc_id % 7 = 2")
    model = language_model.fit(training, subwords)
    training_ids, held_out_ids = (
        model.vocabulary.read(pa.array([row.text or "" for row in df.collect()]))[
            0
        ].values
        for df in (training, held_out)
    )
    counts = np.bincount(training_ids, minlength=subwords.end_id + 1)
    unigram_probs = (counts + 0.1) / (counts + 0.1).sum()
    bigram_counts = Counter(pairwise([subwords.end_id, *training_ids.tolist()]))
    # Witten-Bell smoothing: each distinct successor token reserves one count for the unigram model.
    backoff = 1 + np.bincount(
        [first for first, _ in bigram_counts], minlength=len(counts)
    )
    bigram_score = sum(
        math.log10(
            (bigram_counts[a, b] + backoff[a] * unigram_probs[b])
            / (counts[a] + backoff[a])
        )
        for a, b in pairwise([subwords.end_id, *held_out_ids.tolist()])
    )
    assert (
        sum(get_column_values(language_model.score(held_out, model), "score"))
        > 0.98 * bigram_score
    )


def test_scores_are_independent_of_partitioning_and_batch_size(spark, subwords):
    docs = documents(spark, [generate_text(seed, 150) for seed in range(120)])
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    scores, weights = [], []
    for num_partitions in (1, 12):
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            batch_size_key: str(200 // num_partitions),
        }
        with temporary_settings(spark, settings):
            model = language_model.fit(
                docs.repartition(num_partitions), subwords, shard_subwords=6_000
            )
            scores.append(
                get_column_values(
                    language_model.score(docs.repartition(num_partitions), model),
                    "score",
                )
            )
            weights.append(model.network.weights.tolist())
    assert weights[0] == weights[1] and scores[0] == pytest.approx(scores[1], rel=1e-6)

    ids, _, _ = model.vocabulary.read(pa.array([generate_text(0, 150)]))
    assert scores[0][0] == pytest.approx(
        reference_score(model.network, ids.values), rel=1e-5
    )


def test_empty_training_set_gives_uniform_model(spark, subwords):
    model = language_model.fit(documents(spark, []), subwords)
    assert language_model.score(documents(spark, []), model).collect() == []
    (row,) = language_model.score(documents(spark, ["the"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0)
    assert row.score == pytest.approx(-2 * math.log10(subwords.end_id + 1))
