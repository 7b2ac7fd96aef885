"""Tests for the quadratic discriminant classifier, using a NumPy reference and corrupted texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import get_column_values, documents, generate_text, table
from wattloom.llm import quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def sample_text(seed: int) -> str:
    """Generate synthetic text, corrupting it for three out of every eight seeds."""
    text = generate_text(seed, 60 + seed % 50)
    corrupted = (text.upper(), text.replace(" ", "### "), f"{text[:30]} " * 20)
    return corrupted[seed % 8] if seed % 8 < 3 else text


@pytest.fixture(scope="module")
def model(spark):
    labels = table(
        spark, [(seed, int(seed % 8 >= 3)) for seed in range(200)], LABELS_SCHEMA
    )
    return quality.fit(
        documents(spark, map(sample_text, range(200))), labels, max_examples=150
    )


def test_text_statistics_match_hand_computed_values():
    features = quality.compute_text_statistics(
        pa.array(["?", "Go on é1.\ngo on é1.\n#hash", ""])
    )
    lengths = np.expm1(features[1, :3])
    ratios = np.sin(features[1, 3:]) ** 2
    assert dict(
        zip(quality.STATISTICS, [*lengths, *ratios], strict=True)
    ) == pytest.approx(
        {
            "words": 7,
            "word_length": 19 / 7,
            "words_per_line": 7 / 3,
            "letters": 14 / 19,
            "capitals": 1 / 19,
            "digits": 2 / 19,
            "sentence_marks": 2 / 19,
            "symbols": 1 / 19,
            "short_words": 4 / 7,
            "repeated_words": 3 / 7,
            "commonest_word": 2 / 7,
            "repeated_word_triples": 1 / 7,
            "repeated_lines": 1 / 3,
        }
    )
    assert not features[2].any()


def test_log_density_matches_shrunk_covariance_reference():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 40 for n in (30, 70)
    ]
    augmented = [np.column_stack((np.ones(len(points)), points)) for points in classes]
    model = quality.from_moments(
        np.array([rows.T @ rows for rows in augmented]), 0.2, 0.1
    )

    class_covs = [np.cov(points.T, bias=True) for points in classes]
    blended_cov = 0.8 * class_covs[0] + 0.2 * (
        0.3 * class_covs[0] + 0.7 * class_covs[1]
    )
    shrunk_cov = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + 1e-4)
    centered = classes[1] - classes[0].mean(axis=0)
    sq_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
    expected = np.log(31 / 102) - (sq_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
    assert model.bad.log_density(classes[1]) == pytest.approx(expected)


def test_log_odds_match_two_class_gaussian_posterior(spark):
    texts = [sample_text(seed) for seed in range(80)]
    is_good = np.arange(80) % 8 >= 3
    docs = documents(spark, texts)
    fitted_model = quality.fit(
        docs, table(spark, list(enumerate(is_good * 1)), LABELS_SCHEMA), pooling=0
    )
    features = quality.compute_text_statistics(pa.array(texts))
    log_densities = []
    for class_features in (features[~is_good], features[is_good]):
        class_cov = np.cov(class_features.T, bias=True)
        shrunk_cov = 0.95 * class_cov + np.diag(0.05 * class_cov.diagonal() + 1e-4)
        centered = features - class_features.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        log_densities.append(
            np.log(len(class_features) + 1)
            - (sq_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    log_odds = get_column_values(quality.score(docs, fitted_model), "log_odds")
    assert log_odds == pytest.approx(log_densities[1] - log_densities[0])


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = quality.fit(
        documents(spark, []), table(spark, [(0, 1)], LABELS_SCHEMA)
    )
    assert get_column_values(
        quality.score(documents(spark, ["a"]), untrained_model), "score"
    ) == [0.5]


def test_classifies_unseen_texts_correctly(spark, model):
    seeds = range(1000, 1080)
    scores = get_column_values(
        quality.score(documents(spark, map(sample_text, seeds)), model), "score"
    )
    assert [score >= 0.7 for score in scores] == [seed % 8 >= 3 for seed in seeds]


def test_handles_edge_case_rows(spark, model):
    docs = corpus.make_edge_case_documents(spark)
    scored = quality.score(docs, model)
    corpus.assert_rows_preserved(docs, scored, "score")
    assert all(0 <= row.score <= 1 for row in scored.collect())
    assert scored.where("doc_id IN (0, 1)").select("log_odds").distinct().count() == 1
    assert quality.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 1), (20, 1), (22, None)], 0.75)]
)
def test_falls_back_to_class_priors_when_a_class_is_missing(spark, labels, expected):
    docs = corpus.make_edge_case_documents(spark)
    scored = quality.score(docs, quality.fit(docs, table(spark, labels, LABELS_SCHEMA)))
    assert all(row.score == pytest.approx(expected) for row in scored.collect())
