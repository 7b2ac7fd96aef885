"""Toxic passage detection using maximal scoring segments of token log-odds.

Each word is scored by its log-odds of appearing in toxic versus clean text, under a Dirichlet
prior (Monroe, Colaresi and Quinn, 2008); rare words fall back to their stem's score. A single
linear scan finds all maximal scoring segments (Ruzzo and Tompa, 1999). In a clean text of ``n``
words, ``rate * n * exp(-decay * s)`` segments are expected to reach score ``s`` (Karlin and
Altschul, 1990). This E-value gives a length-adjusted significance test. Evidence from the
significant segments is summed, and a logistic curve calibrates the sum to a probability.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
    substring,
    when,
)

from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, is_run_start
from wattloom.llm.frames import map_blocks, text_bytes, with_computed_columns
from wattloom.llm.labelled import sample_labelled_docs
from wattloom.llm.words import Words, is_wordlike
from wattloom.sources.workspace import materialise_to_scratch

# Stems are byte prefixes of a word, stored in the lexicon with a trailing hyphen.
_STEM_BYTES = (7, 6, 5, 4)
# Weaker log-odds mostly reflect topic and language bias in the toxic examples.
_MIN_LOG_ODDS = 2.0
# Scores are fixed-point, so their sums do not depend on the other texts in the batch.
_FIXED_POINT_UNIT = 2.0**-20
_COUNTS_SCHEMA = "word binary, clean double, toxic double"
_SEGMENTS_SCHEMA = (
    "n_words long, passages array<struct<start: int, stop: int, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``log_odds`` ends with an extra entry for words missing from ``lexicon``."""

    lexicon: pa.Array
    log_odds: np.ndarray
    significance: float
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 100_000,
    prior: float = 4.0,
    min_z_score: float = 3.5,
    significance: float = 0.05,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts; see :func:`sample_labelled_docs`.

    Every word is smoothed with ``prior`` pseudo-counts. It gets its own score if its log-odds are
    at least 2 and ``min_z_score`` standard errors from zero; other words share a default score. A
    passage is significant if its E-value, the expected number of such passages in a clean text of
    the same length, is at most ``significance``.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, key_col, text_col
    )
    model = ToxicityModel(*_build_lexicon(sample, prior, min_z_score), significance)
    segments_df = materialise_to_scratch(
        _with_segments(sample, model, col("data")).drop("data")
    )

    total_log_odds = aggregate("passages.log_odds", lit(0.0), lambda acc, x: acc + x)
    clean_df = segments_df.where(col("label") == 0)
    stat_cols = col("n_words"), F.size("passages"), total_log_odds
    weighted_sums = clean_df.agg(
        *(F.sum(stat * col("weight")) for stat in stat_cols)
    ).first()
    n_words, n_segments, total_score = (1 + (value or 0) for value in weighted_sums)
    # The theoretical decay for log-odds is 1; word burstiness in real text can only lower it.
    model = replace(
        model, decay=min(n_segments / total_score, 1.0), rate=n_segments / n_words
    )

    evidence = F.round(_evidence_score(model), 2).alias("evidence")
    weighted_counts = segments_df.groupBy(evidence, "label").sum("weight")
    histogram = weighted_counts.orderBy("evidence", "label").toArrow()
    intercept, slope = _fit_logistic_curve(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(model, intercept=intercept, slope=slope)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, the significant ``passages`` and the toxicity probability ``score``.

    Each passage has its ``log_odds`` and a UTF-8 byte range ``[start, stop)``. Null and empty texts
    get no passages and the baseline score for no evidence. Long texts are not truncated. Segments
    with tied scores are not merged. Identical texts get identical results, and empty input gives
    empty output. A model fitted without labels flags nothing.
    """
    logit = model.intercept + model.slope * _evidence_score(model)
    return _with_segments(docs, model, text_bytes(text_col)).withColumns(
        {
            "score": 1 / (1 + exp(-logit)),
            "passages": _filter_significant_passages(model),
        }
    )


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return all maximal scoring segments as (first, last, score), in linear time (Ruzzo-Tompa).

    ``positive_steps`` gives each positive score's position and the prefix sums before and after it.
    """
    # Each entry also links to the nearest earlier entry with a lower starting prefix sum.
    segments: list[tuple[int, int, int, int, int]] = []
    for last, low, high in positive_steps:
        first, prev_lower = last, len(segments) - 1
        while True:
            while prev_lower >= 0 and segments[prev_lower][2] >= low:
                prev_lower = segments[prev_lower][4]
            if prev_lower < 0 or segments[prev_lower][3] >= high:
                break
            merge_from = prev_lower
            first, _, low, _, prev_lower = segments[merge_from]
            del segments[merge_from:]
        segments.append((first, last, low, high, prev_lower))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _build_lexicon(
    sample: DataFrame, prior: float, min_z_score: float
) -> tuple[pa.Array, np.ndarray]:
    """Return words and stems with enough support, and their log-odds with the default appended."""
    partial_counts = map_blocks(sample, _count_words, _COUNTS_SCHEMA, 2**22)
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    word_counts = materialise_to_scratch(partial_counts.groupBy("word").agg(*sum_exprs))
    clean_total, toxic_total = (
        1 + (total or 0) for total in word_counts.agg(*sum_exprs).first()
    )
    stem_counts = (
        _with_stems(word_counts).groupBy(col("stem").alias("word")).agg(*sum_exprs)
    )
    # Split the pseudo-counts by class size to centre the prior on zero log-odds.
    smoothed_clean = col("clean") + prior * clean_total / (clean_total + toxic_total)
    smoothed_toxic = col("toxic") + prior * toxic_total / (clean_total + toxic_total)
    log_odds = log(smoothed_toxic / toxic_total) - log(smoothed_clean / clean_total)
    margin = min_z_score * sqrt(1 / smoothed_toxic + 1 / smoothed_clean)
    has_support = margin <= greatest(F.abs(log_odds), lit(_MIN_LOG_ODDS))
    is_informative = F.abs(log_odds) >= _MIN_LOG_ODDS

    informative_totals = (
        word_counts.where(has_support & is_informative).agg(*sum_exprs).first()
    )
    default_score = np.log(
        (1 - (informative_totals.toxic or 0) / toxic_total)
        / (1 - (informative_totals.clean or 0) / clean_total)
    )
    default_score = min(float(default_score), -1e-3)
    term_score = (
        when(is_informative, log_odds).otherwise(default_score).alias("log_odds")
    )
    scored_terms = materialise_to_scratch(
        word_counts.union(stem_counts)
        .where(has_support)
        .select("word", term_score, is_informative.alias("telling"))
    )
    # An entry with the default score is only needed if it overrides an informative stem.
    informative_stems = scored_terms.where("telling").select(col("word").alias("stem"))
    overrides = (
        _with_stems(scored_terms).join(informative_stems, "stem", "semi").drop("stem")
    )
    entries = scored_terms.where("telling").union(overrides).distinct().toArrow()
    return entries["word"].combine_chunks(), np.append(
        entries["log_odds"].to_numpy(), default_score
    )


def _with_stems(words_df: DataFrame) -> DataFrame:
    """Explode each word into one row per ``stem``."""
    exploded_df = words_df.withColumn("size", explode(lit(list(_STEM_BYTES))))
    stem = concat(substring("word", 1, col("size")), lit(b"-"))
    return (
        exploded_df.where(length("word") >= col("size"))
        .withColumn("stem", stem)
        .drop("size")
    )


def _count_words(texts: pa.Array, labels: pa.Array, weights: pa.Array) -> tuple:
    """Compute each word's weighted document frequency per class, counting it once per text."""
    tokens, vocabulary = Words.of(RaggedArray.of_bytes(texts), is_wordlike).numbered()
    pairs = np.sort(tokens.owners() << 32 | tokens.values)
    pairs = pairs[is_run_start(pairs)]
    bin_ids = 2 * (pairs & 0xFFFFFFFF) + labels.to_numpy()[pairs >> 32]
    counts = np.bincount(bin_ids, weights.to_numpy()[pairs >> 32], 2 * len(vocabulary))
    return vocabulary, *counts.reshape(-1, 2).T


def _with_segments(df: DataFrame, model: ToxicityModel, bytes_col: Column) -> DataFrame:
    units = np.rint(model.log_odds / _FIXED_POINT_UNIT).astype(np.int64)
    return with_computed_columns(
        df, partial(_scan, model.lexicon, units), [bytes_col], _SEGMENTS_SCHEMA, 2**21
    )


def _scan(lexicon: pa.Array, units: np.ndarray, texts: pa.Array) -> tuple:
    words = Words.of(RaggedArray.of_bytes(texts), is_wordlike)
    tokens, vocabulary = words.numbered()
    stems = (
        RaggedArray.of_bytes(pc.binary_slice(vocabulary, 0, size))
        for size in _STEM_BYTES
    )
    lookup_keys = [vocabulary, *(stem.suffixed(ord("-")).to_binary() for stem in stems)]
    lexicon_ids = pc.coalesce(
        *(pc.index_in(keys, lexicon) for keys in lookup_keys)
    ).fill_null(-1)
    scores = units[lexicon_ids.to_numpy()][tokens.values]
    prefix_sums = sizes_to_bounds(scores)
    positive_idx = np.flatnonzero(scores > 0)
    positive_steps = np.column_stack(
        (positive_idx, prefix_sums[positive_idx], prefix_sums[positive_idx + 1])
    )
    text_bounds = np.searchsorted(positive_idx, words.bounds)

    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(text_bounds)):
        offset = words.texts.bounds[row]
        passages[row] = [
            (
                words.starts[first] - offset,
                words.stops[last] - offset,
                total * _FIXED_POINT_UNIT,
            )
            for first, last, total in find_maximal_segments(
                positive_steps[text_bounds[row] : text_bounds[row + 1]].tolist()
            )
        ]
    return tokens.sizes, passages


def _neg_log_e_value(model: ToxicityModel, log_odds: Column) -> Column:
    """Return the negative log of the expected number of such segments in a clean text this long."""
    return model.decay * log_odds - log(model.rate * col("n_words"))


def _filter_significant_passages(model: ToxicityModel) -> Column:
    threshold = float(-np.log(model.significance))
    return F.filter(
        "passages",
        lambda passage: _neg_log_e_value(model, passage["log_odds"]) >= threshold,
    )


def _evidence_score(model: ToxicityModel) -> Column:
    """Return log1p of the summed -log E-values of significant passages, or else of the best one."""
    total = aggregate(
        _filter_significant_passages(model),
        lit(0.0),
        lambda acc, passage: acc + _neg_log_e_value(model, passage["log_odds"]),
    )
    best = _neg_log_e_value(model, array_max("passages.log_odds"))
    return log1p(greatest(total, best))


def _fit_logistic_curve(
    x: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method.

    Weak L2 regularisation shrinks the fit towards an increasing curve that starts below 0.5.
    """
    design = np.column_stack((np.ones(len(x)), x))
    prior_mean = np.array([-2.0, 1.0])
    penalty = 0.1
    weights = prior_mean.copy()
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (counts * (probs - labels)) + penalty * (
            weights - prior_mean
        )
        hessian = design.T * (counts * probs * (1 - probs)) @ design + penalty * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
