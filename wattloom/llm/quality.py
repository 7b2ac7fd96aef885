"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few statistics, transformed to be roughly normal. One Gaussian is fitted
per class (good and bad), with its covariance shrunk towards the pooled covariance and towards its
diagonal. The score comes from the difference of the two log-densities. The Cholesky factors are
computed once, so a Mahalanobis distance costs one small matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, is_run_start, mix64
from wattloom.llm.frames import sum_over_tasks, text_bytes, with_computed_columns
from wattloom.llm.labelled import sample_labelled_docs
from wattloom.llm.words import Words, between, is_visible, is_wordlike

#: The first three are log-transformed; the rest are ratios with an arcsine square root transform.
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "letters",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_triples",
    "repeated_lines",
)


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. ``whitening`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density plus the log prior, omitting the constant all classes share."""
        whitened = np.einsum("pj,ij->pi", features - self.mean, self.whitening)
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - (whitened**2).sum(1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 100_000,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit on at most ``max_examples`` labelled texts; see :func:`sample_labelled_docs`.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of the diagonal. A class without examples uses the other's Gaussian, so the score
    depends only on the smoothed class priors; with no labels at all, every score is 0.5.
    """
    dim = len(STATISTICS) + 1

    def accumulate_moments(blocks: Iterator[list[pa.Array]]) -> np.ndarray:
        total = np.zeros((2, dim, dim))
        for texts, classes, weights in blocks:
            features = np.column_stack(
                (np.ones(len(texts)), compute_text_statistics(texts))
            )
            for class_id, sums in enumerate(total):
                sums += (
                    features.T
                    * weights.to_numpy()
                    * (classes.to_numpy() == class_id)
                    @ features
                )
        return total

    sample = sample_labelled_docs(docs, labels, label, max_examples, key, text)
    moments = sum_over_tasks(sample, accumulate_moments, 2 * dim**2).reshape(
        2, dim, dim
    )
    return from_moments(moments, pooling, shrinkage)


def from_moments(moments: np.ndarray, pooling: float, shrinkage: float) -> QualityModel:
    """Build the model from each class's summed outer products of ``[1, *statistics]``."""
    counts = moments[:, 0, 0]
    moments = np.where(counts[:, None, None] > 0, moments, moments.sum(axis=0))
    sizes = np.maximum(moments[:, 0, 0], 1)
    means = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None] - means[:, :, None] * means[:, None]
    )
    pooled = np.average(covariances, axis=0, weights=sizes)
    gaussians = []
    for count, mean, covariance in zip(counts, means, covariances, strict=True):
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(blended) + 1e-4
        )
        whitening = np.linalg.inv(np.linalg.cholesky(shrunk))
        gaussians.append(
            Gaussian(mean, whitening, np.log((count + 1) / (counts.sum() + 2)))
        )
    return QualityModel(*gaussians)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, and the corresponding ``log_odds``.

    The statistics cover the whole text, without truncation. A null text is scored as an empty one,
    with all counts and ratios zero. Identical texts get identical scores, and an empty table gives
    an empty result.
    """

    def score_block(texts: pa.Array) -> tuple:
        features = compute_text_statistics(texts)
        log_odds = model.good.log_density(features) - model.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds)), log_odds

    return with_computed_columns(
        docs, score_block, [text_bytes(text)], "score double, log_odds double"
    )


def compute_text_statistics(data: pa.Array) -> np.ndarray:
    """Return the transformed :data:`STATISTICS`, one row per text."""
    texts = RaggedArray.of_bytes(data)
    spans = Words.of(texts)
    words, _ = spans.numbered()
    lines, _ = Words.of(texts.suffixed(ord("\n")), _compute_line_mask).numbered()
    n_words = np.maximum(words.sizes, 1)
    n_lines = np.maximum(lines.sizes, 1)
    n_chars, char_class_counts = _count_characters(texts)
    n_repeated_words, top_word_count = _count_repetitions(words)
    n_short_words = words.holding(spans.stops - spans.starts <= 3).reduce(
        dtype=np.int32
    )

    length_stats = [words.sizes, n_chars / n_words, words.sizes / n_lines]
    word_counts = [
        n_short_words,
        n_repeated_words,
        top_word_count,
        _count_repetitions(_hash_trigrams(words))[0],
    ]
    ratios = [
        *(char_class_counts / np.maximum(n_chars, 1)),
        *(word_counts / n_words),
        _count_repetitions(lines)[0] / n_lines,
    ]
    return np.column_stack((*np.log1p(length_stats), *np.arcsin(np.sqrt(ratios))))


def _compute_line_mask(data: np.ndarray) -> np.ndarray:
    """Flag line content: all bytes except newlines and a non-visible byte directly after one."""
    is_newline = data == ord("\n")
    return ~is_newline & ~(np.roll(is_newline, 1) & ~is_visible(data))


def _count_characters(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count visible characters in total and by class: letter, capital, digit, ``.,`` and symbol."""
    data = texts.values

    def count(mask: np.ndarray) -> np.ndarray:
        return texts.holding(mask).reduce(dtype=np.int32)

    is_char_start = (data & 0xC0) != 0x80
    visible = count(is_visible(data) & is_char_start)
    wordlike = count(is_wordlike(data) & is_char_start)
    capitals = count(between(data, "A", "Z"))
    digits = count(between(data, "0", "9"))
    punctuation = count((data == ord(".")) | (data == ord(",")))
    symbols = np.maximum(visible - wordlike - punctuation, 0)
    return visible, np.array(
        [wordlike - digits, capitals, digits, punctuation, symbols]
    ).clip(0)


def _hash_trigrams(words: RaggedArray) -> RaggedArray:
    """Return a 32-bit hash of every word trigram in each text."""
    text_idx = words.owners()
    ids = words.values.astype(np.int64)
    hashes = mix64((ids[:-2] << 42) + (ids[1:-1] << 21) + ids[2:]) >> np.uint64(32)
    valid_hashes = hashes[text_idx[:-2] == text_idx[2:]].astype(np.int64)
    return RaggedArray(valid_hashes, sizes_to_bounds(np.maximum(words.sizes - 2, 0)))


def _count_repetitions(items: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate items and the count of its most frequent item."""
    run_starts = np.flatnonzero(
        is_run_start(np.sort(items.owners() << 32 | items.values))
    )
    run_lengths = np.diff(run_starts, append=len(items.values))
    counts = RaggedArray(run_lengths, np.searchsorted(run_starts, items.bounds))
    return items.sizes - counts.sizes, counts.reduce(np.maximum)
