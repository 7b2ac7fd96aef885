"""Language identification from averaged, hashed subword embeddings (Joulin et al., EACL 2017).

The subwords of a text are its byte n-grams, with non-letters treated as spaces. Their embeddings
are averaged and passed to a linear softmax layer. Both layers are trained by stochastic gradient
descent on every subword of a bounded sample of texts: one model replica is trained per seeded
shard, and Spark averages the replicas. A held-out split is used to calibrate the probabilities and
the rejection threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from wattloom.llm.frames import sum_over_tasks, text_bytes, with_computed_columns
from wattloom.llm.shards import Block, sum_over_shards
from wattloom.llm.words import SPACE, between, is_wordlike, lower_case
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialise_to_scratch

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
# Subwords per training example. Small examples also train the model for short texts.
_FRAGMENT_SIZE = 32
_BATCH_SIZE = 256
_MIN_STEPS = 200
_SHARD_BYTES = 2**22
_TRAINING_BYTES = 2**19
_WEIGHT_UNIT = 2.0**-30
_HOLDOUT_INTERVAL = 8
_LOGIT_SCALES = np.geomspace(0.25, 2, 25)
_SCORE_BINS = 1_000
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.1
# Label noise can make the target precision unreachable, so cap the recall traded for it.
_MAX_RECALL_LOSS = 0.02
# About one sentence: much longer than a training fragment, to avoid high confidence by chance.
_SEGMENT_BYTES = 128


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier. Bucket 0 means "no subword", and its embedding stays zero."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float = 1.0


def fit(
    docs_df: DataFrame,
    max_examples: int = 20_000,
    precision: float = 0.99,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageIdModel:
    """Train a model on at most ``max_examples`` rows, balanced across languages.

    The threshold is the lowest score at which accepted held-out fragments reach ``precision``, and
    at least halfway between chance level and 1. Rows with no language or no letters are ignored.
    Rows are deduplicated by key and language. With no examples, the model has no languages.
    Sampled texts are not truncated, and the model is independent of partitioning and row order.
    """
    sample_df = materialise_to_scratch(
        _sample_texts(docs_df, max_examples, seed, key_col, text_col, language_col)
    )
    train_df, holdout_df = (
        sample_df.where(col("held_out") == flag) for flag in (False, True)
    )
    bytes_by_language = dict(
        train_df.groupBy("language").agg(F.sum(length("data"))).collect()
    )
    num_shards = sum(bytes_by_language.values()) // _SHARD_BYTES + 1
    return _calibrate_model(
        _train_model(train_df, tuple(sorted(bytes_by_language)), num_shards, seed),
        holdout_df,
        precision,
    )


def identify_language(
    docs_df: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    A text below the model's threshold is rejected, unless its mean segment score reaches it. Such a
    text is a mix of known languages (e.g. it quotes a passage) and is accepted with its low score.

    All subwords are used, regardless of text length. Texts that are null or have no letters get
    ``und`` with score 0 and are rejected, as are all texts if the model has no languages. Ties are
    broken by language name. Identical texts get identical results; empty input gives empty output.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])
    # The model is linear, so average in embedding or logit space, whichever has fewer dimensions.
    if len(model.languages) < _EMBEDDING_DIM:
        embeddings, output_weights = model.embeddings @ model.output, np.eye(
            len(model.languages)
        )
    else:
        embeddings, output_weights = model.embeddings, model.output
    weights_by_dim = np.ascontiguousarray(embeddings.T)

    def predict_proba(buckets: RaggedArray) -> np.ndarray:
        sums = [
            buckets.holding(weights.take(buckets.values)).reduce()
            for weights in weights_by_dim
        ]
        counts = buckets.holding(buckets.values > 0).reduce(dtype=np.int32)
        return _softmax(np.transpose(sums / np.maximum(counts, 1)) @ output_weights)

    def compute_mean_segment_score(buckets: RaggedArray) -> np.ndarray:
        segment_size = _SEGMENT_BYTES * len(_NGRAM_ORDERS)
        counts = np.maximum(buckets.sizes // segment_size, 1)
        starts = np.repeat(buckets.bounds[:-1], counts) + segment_size * concat_ranges(
            0, counts
        )
        segments = RaggedArray(buckets.values, np.append(starts, len(buckets.values)))
        return (
            RaggedArray(
                predict_proba(segments).max(axis=1), sizes_to_bounds(counts)
            ).reduce()
            / counts
        )

    def predict_block(texts: pa.Array, has_letter: pa.Array) -> tuple:
        if not model.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        buckets = _hash_ngrams(RaggedArray.of_bytes(texts))
        probs = predict_proba(buckets)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        score = probs.max(axis=1) * has_letter
        predicted_idx = np.where(has_letter, probs.argmax(axis=1), len(model.languages))
        rejected = score < model.threshold
        if len(low_score_idx := np.flatnonzero(rejected & has_letter)):
            rejected[low_score_idx] = (
                compute_mean_segment_score(buckets.take(low_score_idx))
                < model.threshold
            )
        return language_names.take(predicted_idx), score, rejected

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs_df, predict_block, [text_bytes(text_col), _has_letter(text_col)], schema
    )


def drop_rejected(
    docs_df: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Filter out rows rejected by :func:`identify_language`, leaving the rest unchanged."""
    nested_df = docs_df.select(struct("*").alias("row"))
    predictions_df = identify_language(
        nested_df.withColumn("text", col("row")[text_col]), model
    )
    return predictions_df.where(~col("rejected")).select("row.*")


def _has_letter(text_col: str) -> Column:
    return coalesce(column(text_col).rlike(r"\p{L}"), lit(False))


def _hash_ngrams(texts: RaggedArray) -> RaggedArray:
    """Hash the n-grams starting at each byte into buckets. N-grams with no letters map to 0."""
    texts = lower_case(texts).prefixed(SPACE)
    is_letter = is_wordlike(texts.values) & ~between(texts.values, "0", "9")
    data = np.append(texts.values * is_letter, np.zeros(3, np.uint8))
    four_grams = np.ndarray(len(texts.values), "<u4", data, strides=(1,)).copy()
    # Mask bytes past the next text's leading space so that n-grams do not span texts.
    four_grams[np.maximum(texts.bounds[1:] - 2, texts.bounds[:-1])] &= 0xFFFF
    four_grams[texts.bounds[1:] - 1] &= 0xFF
    buckets = np.empty((len(four_grams), len(_NGRAM_ORDERS)), np.intp)
    for i, order in enumerate(_NGRAM_ORDERS):
        ngrams = four_grams & np.uint32(256**order - 1)
        buckets[:, i] = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
    return RaggedArray(buckets.ravel(), texts.bounds * len(_NGRAM_ORDERS))


def _sample_texts(
    docs_df: DataFrame,
    limit: int,
    seed: int,
    key_col: str,
    text_col: str,
    language_col: str,
) -> DataFrame:
    """Return a stratified sample (data, language, draw), with every eighth per language ``held_out``."""
    language = column(language_col).cast("string")
    valid_df = docs_df.where(language.isNotNull() & _has_letter(text_col)).select(
        text_bytes(text_col).alias("data"),
        xxhash64(lit(seed), column(key_col), language).alias("draw"),
        language.alias("language"),
    )
    keys_df = valid_df.select("draw", "language")
    # Scale each hash by its language's row count so that the limit samples languages evenly.
    sort_key = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates_df = lookup(keys_df, keys_df.groupBy("language").count(), ["language"])
    sampled_keys_df = (
        candidates_df.orderBy(sort_key, "draw")
        .limit(limit)
        .select("draw", "language")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    split_df = broadcast(
        sampled_keys_df.withColumn("held_out", row_number % _HOLDOUT_INTERVAL == 0)
    )
    grouped = valid_df.join(split_df, ["draw", "language"]).groupBy(*split_df.columns)
    # A frequent language keeps only its lowest hashes, so rehash to interleave the languages.
    return grouped.agg(F.min("data").alias("data")).withColumn("draw", xxhash64("draw"))


def _build_fragments(
    block: Block, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's subwords as rows of ``_FRAGMENT_SIZE``, and each row's language index.

    Subwords are assigned to rows round-robin, so each row spans its whole text. Leftover slots
    are filled by wrapping around to the start of the text.
    """
    texts, language_names = block
    buckets = _hash_ngrams(RaggedArray.of_bytes(texts))
    nonzero_idx = np.flatnonzero(buckets.values)
    subwords = RaggedArray(
        buckets.values[nonzero_idx], np.searchsorted(nonzero_idx, buckets.bounds)
    )
    counts = -(-subwords.sizes // _FRAGMENT_SIZE)
    text_idx = np.repeat(np.arange(len(texts)), counts)[:, None]
    offsets = concat_ranges(0, counts)[:, None] + counts[text_idx] * np.arange(
        _FRAGMENT_SIZE
    )
    labels = pc.index_in(
        language_names, pa.array(languages, language_names.type)
    ).to_numpy()[text_idx[:, 0]]
    return (
        subwords.values[subwords.bounds[text_idx] + offsets % subwords.sizes[text_idx]],
        labels,
    )


def _train_model(
    train_df: DataFrame, languages: tuple[str, ...], num_shards: int, seed: int
) -> LanguageIdModel:
    """Train one replica per shard and average them. Shared initial weights align their dimensions."""
    initial_output = np.random.default_rng(seed).normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, len(languages))
    )
    num_embedding_params = 2**_BUCKET_BITS * _EMBEDDING_DIM

    def train_shard(blocks: Iterator[Block]) -> np.ndarray:
        trainer = _SGDTrainer(initial_output)
        rng = np.random.default_rng(seed)
        for block in blocks:
            fragments, labels = _build_fragments(block, languages)
            # Repeat a block that is too small to reach the minimum number of SGD steps.
            num_examples = (
                max(len(labels), (_MIN_STEPS - trainer.steps) * _BATCH_SIZE)
                if len(labels)
                else 0
            )
            order = np.resize(rng.permutation(len(labels)), num_examples)
            for start in range(0, num_examples, _BATCH_SIZE):
                batch_idx = order[start : start + _BATCH_SIZE]
                trainer.step(fragments[batch_idx], labels[batch_idx])
        return (
            np.concatenate((trainer.embeddings, trainer.output, 1), axis=None)
            / _WEIGHT_UNIT
        )

    input_df = train_df.select("data", "language", "draw")
    sums = sum_over_shards(
        input_df,
        num_shards,
        train_shard,
        num_embedding_params + initial_output.size + 1,
        _TRAINING_BYTES,
    )
    embeddings, output = np.split(
        (sums[:-1] / max(sums[-1], 1)).astype(np.float32), [num_embedding_params]
    )
    min_threshold = (1 + 1 / max(len(languages), 1)) / 2
    return LanguageIdModel(
        languages,
        embeddings.reshape(-1, _EMBEDDING_DIM),
        output.reshape(initial_output.shape),
        min_threshold,
    )


class _SGDTrainer:
    """Mini-batch SGD on cross-entropy loss, with inverse square root learning rate decay."""

    def __init__(self, output: np.ndarray):
        self.embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
        self.output = output.astype(np.float32)
        self.steps = 0

    def step(self, fragments: np.ndarray, labels: np.ndarray) -> None:
        hidden = self.embeddings.take(fragments.T, axis=0).mean(axis=0)
        error = _softmax(hidden @ self.output)
        error[np.arange(len(labels)), labels] -= 1
        error *= (1 + self.steps / 20) ** -0.5
        update = np.repeat(
            error @ self.output.T * (_EMBEDDING_RATE / _FRAGMENT_SIZE),
            _FRAGMENT_SIZE,
            axis=0,
        )
        flat_idx = fragments.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        np.subtract.at(self.embeddings.reshape(-1), flat_idx.ravel(), update.ravel())
        self.output -= hidden.T @ error * (_OUTPUT_RATE / _BATCH_SIZE)
        self.steps += 1


def _calibrate_model(
    model: LanguageIdModel, holdout_df: DataFrame, precision: float
) -> LanguageIdModel:
    """Temperature-scale the logits to maximise held-out likelihood; raise the threshold if needed."""
    shape = (len(_LOGIT_SCALES), 1 + 2 * (_SCORE_BINS + 1))

    def compute_stats(blocks: Iterator[Block]) -> np.ndarray:
        """Return the log-likelihood (x 1e6) and incorrect/correct counts by score for each scale."""
        totals = np.zeros(shape)
        for block in blocks:
            fragments, labels = _build_fragments(block, model.languages)
            logits = (
                model.embeddings.take(fragments.T, axis=0).mean(axis=0) @ model.output
            )
            is_correct = logits.argmax(axis=1) == labels
            for sums, scale in zip(totals, _LOGIT_SCALES, strict=True):
                probs = _softmax(logits * scale)
                sums[0] += np.rint(
                    1e6 * np.log(probs[range(len(labels)), labels] + 1e-9)
                ).sum()
                np.add.at(
                    sums,
                    1 + 2 * (probs.max(axis=1) * _SCORE_BINS).astype(int) + is_correct,
                    1,
                )
        return totals

    stats = sum_over_tasks(
        holdout_df.select("data", "language"), compute_stats, np.prod(shape)
    )
    best_idx = stats.reshape(shape)[:, 0].argmax()
    # Count the predictions accepted at each threshold, from 1 down to 0.
    incorrect, correct = (
        stats.reshape(shape)[best_idx, 1:].reshape(-1, 2)[::-1].cumsum(axis=0).T
    )
    if not incorrect[-1] + correct[-1]:
        return model
    thresholds = np.linspace(1, 0, _SCORE_BINS + 1)
    meets_precision = correct >= precision * (correct + incorrect)
    precision_threshold = thresholds[meets_precision].min(initial=1.0)
    recall_threshold = thresholds[correct >= (1 - _MAX_RECALL_LOSS) * correct[-1]].max()
    threshold = max(model.threshold, float(min(precision_threshold, recall_threshold)))
    return replace(
        model, output=model.output * float(_LOGIT_SCALES[best_idx]), threshold=threshold
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
