"""Text scoring with a causal self-attention model and an add-one smoothed word unigram baseline.

Both models are fitted on every training text. Words are counted in a single aggregation. The most
frequent words are sent to every task with their counts and subword ids; the rest are joined to the
count table, so the baseline is exact for any vocabulary size. The network is trained with local
SGD: in each of a few rounds, every seeded shard trains a replica and Spark averages the replicas.
"""

from __future__ import annotations

import base64
import copy
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
)
from wattloom.llm.attention import Adam, ModelArchitecture, AttentionModel, windows
from wattloom.llm.frames import (
    map_blocks,
    sum_over_tasks,
    text_bytes,
    with_computed_columns,
)
from wattloom.llm.shards import sum_over_shards
from wattloom.llm.words import SPACE, Words
from wattloom.sources.workspace import materialise_to_scratch

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
_BLOCK_BYTES = 2**22
_MAX_COMMON_WORD_BYTES = 16
_SLOT_BITS = 21
_TRAINING_WINDOWS = 192
# Growth factor of the cumulative text seen at each averaging. Early rounds are short so that the
# replicas learn a shared representation before they train independently for longer.
_STEP_GROWTH = 5
_DELTA_UNIT = 2.0**-22


class SubwordTokenizer:
    """Byte-level BPE tokenizer applied per word. The id after the last rank marks end of text."""

    def __init__(self, path: str | None = None):
        """Load a BPE rank file, by default from ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        with open(path, "rb") as lines:
            self.ranks = {
                base64.b64decode(b64): int(rank)
                for b64, rank in map(bytes.split, lines)
            }
        self.end_id = max(self.ranks.values()) + 1
        self.opens_word = np.ones(self.end_id + 1, bool)
        self.opens_word[list(self.ranks.values())] = [
            token[:1] == b" " for token in self.ranks
        ]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # BPE merging takes quadratic time, so split very long words into chunks.
        pattern = " [^ ]{0,48}|[^ ]{1,48}"
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def split(self, words: pa.Array) -> RaggedArray:
        """Return the subword ids of each word, encoded with a leading space."""
        joined = (
            RaggedArray.of_bytes(words)
            .prefixed(SPACE)
            .values.tobytes()
            .decode(errors="replace")
        )
        ids = self._encoding.encode_to_numpy(joined, disallowed_special=()).astype(
            np.int32
        )
        return RaggedArray(
            ids, np.append(np.flatnonzero(self.opens_word[ids]), len(ids))
        )


class Vocabulary:
    """Hash table of common words with their counts and subword ids, one word per slot.

    On a collision, the more frequent word keeps the slot and the other is treated as rare.
    """

    def __init__(self, subwords: SubwordTokenizer, words: pa.Array, counts: np.ndarray):
        # Entry 0 is the empty word, a sentinel for unused slots that never matches.
        order = np.argsort(counts, kind="stable")
        words = pa.concat_arrays([pa.array([b""], words.type), words.take(order)])
        encoded = RaggedArray.of_bytes(words)
        self.subwords = subwords
        self._ids = subwords.split(words).to_lists()
        self._counts = np.append(0, counts[order])
        *self._halves, slots = _pack_words(
            encoded.values, encoded.bounds[:-1], encoded.sizes
        )
        self._entries = np.zeros(2**_SLOT_BITS, np.int32)
        np.maximum.at(self._entries, slots, np.arange(len(slots), dtype=np.int32))

    def read(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, pa.Array]:
        """Return each text's subword ids, word counts (0 for rare words) and rare words."""
        words = Words.of(RaggedArray.of_bytes(texts))
        data = words.texts.values
        sizes = words.stops - words.starts
        *halves, slots = _pack_words(data, words.starts, sizes)
        entries = self._entries.take(slots).astype(np.intp)
        is_rare = sizes > _MAX_COMMON_WORD_BYTES
        for half, stored_half in zip(halves, self._halves, strict=True):
            is_rare |= half != stored_half.take(entries)
        counts = RaggedArray(self._counts.take(entries) * ~is_rare, words.bounds)

        rare = np.flatnonzero(is_rare)
        rare_bytes = RaggedArray(
            data[concat_ranges(words.starts[rare], sizes[rare])],
            sizes_to_bounds(sizes[rare]),
        )
        rare_words = RaggedArray(
            rare_bytes.to_binary(), np.searchsorted(rare, words.bounds)
        )
        distinct = rare_words.values.dictionary_encode()
        entries[rare] = len(self._ids) + distinct.indices.to_numpy()
        id_table = pa.concat_arrays(
            [self._ids, self.subwords.split(distinct.dictionary).to_lists()]
        )
        ids = RaggedArray.of_lists(id_table).take(entries).joined(words.bounds)
        return ids.suffixed(self.subwords.end_id), counts, rare_words.to_lists()


def _pack_words(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's first 16 bytes, space-padded, as two integers, plus its hash slot."""
    padded = np.append(data ^ SPACE, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    first = uint64_view[starts] & masks.take(sizes, mode="clip")
    second = uint64_view[starts + 8] & masks.take(sizes - 8, mode="clip")
    slots = (
        first + (second * GOLDEN_RATIO_64 >> np.uint64(7))
    ) * GOLDEN_RATIO_64 >> np.uint64(64 - _SLOT_BITS)
    return first, second, slots.view(np.int64)


@dataclass(frozen=True)
class ScoringModel:
    """Fitted network and unigram statistics.

    ``word_counts`` (word, count) stays in Spark. ``tokens`` and ``types`` include end-of-text
    tokens.
    """

    network: AttentionModel
    vocabulary: Vocabulary
    word_counts: DataFrame
    texts: int
    tokens: int
    types: int


def fit(
    docs: DataFrame,
    subwords: SubwordTokenizer,
    shape: ModelArchitecture = ModelArchitecture(),
    epochs: int = 1,
    learning_rate: float = 0.04,
    common_words: int = 200_000,
    averaging_rounds: int = 3,
    shard_subwords: int = 2**22,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> ScoringModel:
    """Count the words of all texts, and train the network on every subword once per epoch.

    Each epoch has ``averaging_rounds`` rounds, in which each replica sees about ``shard_subwords``
    subwords. Shard assignment depends only on the seed, keys and texts, so partitioning and row
    order do not affect the model.

    ``common_words`` limits the vocabulary sent to tasks and does not affect the result. Null texts
    are treated as empty, and duplicate rows are all counted. Empty input gives the uniform model.
    """
    texts = docs.select(text_bytes(text).alias("data"))
    partial_counts = map_blocks(
        texts, _count_words, "word binary, count long", 2 * _BLOCK_BYTES
    )
    counts_df = materialise_to_scratch(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = length("word") == 0
    totals = counts_df.agg(
        F.sum(when(is_end, col("count"))), F.sum("count"), count("*")
    )
    n_texts, n_tokens, n_types = (value or 0 for value in totals.first())
    word_counts = counts_df.where(~is_end)

    common = _get_most_frequent_words(word_counts, common_words)
    vocabulary = Vocabulary(
        subwords, common["word"].combine_chunks(), common["count"].to_numpy()
    )

    frequencies = _count_subwords(word_counts, subwords)
    frequencies[subwords.end_id] = n_texts
    network = AttentionModel(frequencies, subwords.opens_word, shape, seed)
    epoch_position = shiftrightunsigned("draw", 44) / 2**20
    round_bounds = [
        0,
        *(_STEP_GROWTH**-power for power in reversed(range(averaging_rounds))),
    ]
    for epoch in range(epochs):
        row_hash = xxhash64(lit(seed + epoch), column(key), text_bytes(text))
        hashed_df = docs.select(text_bytes(text).alias("data"), row_hash.alias("draw"))
        trainer = _Trainer(
            network, vocabulary, learning_rate, shard_subwords, seed + epoch
        )
        for start, stop in pairwise(round_bounds):
            round_df = hashed_df.where(
                (epoch_position >= start) & (epoch_position < stop)
            )
            trainer.train_and_average(round_df, (stop - start) * frequencies.sum())
    return ScoringModel(network, vocabulary, word_counts, n_texts, n_tokens, n_types)


def score(
    docs: DataFrame, model: ScoringModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's key as ``doc_id`` with two log10 probabilities of its lower-cased words.

    ``score`` comes from the network and covers ``n_subwords`` ids. ``base_score`` comes from the
    unigram baseline and covers ``n_tokens`` tokens, of which ``n_known`` were seen in training.
    Both include the end-of-text token, the only token in a null or empty text. Long texts use a
    sliding window that scores each subword once. Duplicate and null keys are preserved; empty
    input gives an empty result.
    """
    network = model.network
    vocabulary = model.vocabulary

    def score_block(texts: pa.Array) -> tuple:
        ids, counts, rare_words = vocabulary.read(texts)
        common_sum = counts.holding(np.log10(counts.values + 1)).reduce()
        return (
            network.score(ids) / np.log(10),
            ids.sizes,
            counts.sizes,
            common_sum,
            rare_words,
        )

    input_df = docs.select(column(key).alias("doc_id"), text_bytes(text).alias("data"))
    schema = "score double, n_subwords long, n_words long, common_sum double, others array<binary>"
    computed_df = with_computed_columns(
        input_df, score_block, [col("data")], schema, _BLOCK_BYTES
    )
    # Materialise the generated row ids so that a task retry cannot change them later.
    scored_df = materialise_to_scratch(
        computed_df.drop("data").withColumn("row", monotonically_increasing_id())
    )
    rare_stats_df = (
        scored_df.select("row", explode("others").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_sum")
        )
    )
    n_tokens = col("n_words") + 1
    n_known = col("n_words") - F.size("others") + col("n_rare") + int(model.texts > 0)
    numerators = col("common_sum") + col("rare_sum") + float(np.log10(model.texts + 1))
    base_score = numerators - n_tokens * float(np.log10(model.tokens + model.types + 1))
    return (
        scored_df.join(rare_stats_df, "row", "left")
        .fillna({"n_rare": 0, "rare_sum": 0.0})
        .withColumns(
            {"n_tokens": n_tokens, "n_known": n_known, "base_score": base_score}
        )
        .select("doc_id", "n_tokens", "n_known", "base_score", "score", "n_subwords")
    )


def _count_words(texts: pa.Array) -> tuple:
    """Return a block's distinct words and their counts. The empty word represents end of text."""
    word_ids, dictionary = Words.of(RaggedArray.of_bytes(texts)).numbered()
    counts = np.append(
        np.bincount(word_ids.values, minlength=len(dictionary)), len(texts)
    )
    return pa.concat_arrays([dictionary, pa.array([b""], dictionary.type)]), counts


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent short words, using a count histogram to avoid a sort."""
    short_words = word_counts.where(length("word") <= _MAX_COMMON_WORD_BYTES)
    bucket = floor(16 * log2("count"))
    histogram = sorted(
        short_words.groupBy(bucket).agg(count("*")).collect(), reverse=True
    )
    cumulative = accumulate(size for _, size in histogram)
    cutoff = next(
        (index for (index, _), total in zip(histogram, cumulative) if total > limit), -1
    )
    return short_words.where(bucket > cutoff).toArrow()


def _count_subwords(word_counts: DataFrame, subwords: SubwordTokenizer) -> np.ndarray:
    """Count each subword in the corpus, tokenizing every distinct word only once."""
    vocab_size = subwords.end_id + 1

    def count_partition(blocks: Iterator[list[pa.Array]]) -> np.ndarray:
        total = np.zeros(vocab_size)
        for words, counts in blocks:
            ids = subwords.split(words)
            total += np.bincount(
                ids.values, np.repeat(counts.to_numpy(), ids.sizes), vocab_size
            )
        return total

    return sum_over_tasks(word_counts, count_partition, vocab_size, _BLOCK_BYTES)


@dataclass(frozen=True)
class _Trainer:
    network: AttentionModel
    vocabulary: Vocabulary
    rate: float
    shard_subwords: int
    seed: int

    def train_and_average(self, texts: DataFrame, expected_subwords: float) -> None:
        """Train one replica per shard and apply their mean delta, weighted by subword count."""
        size = len(self.network.weights)
        n_shards = math.ceil(expected_subwords / self.shard_subwords)
        # Encode before shuffling, since token ids are smaller than the raw text.
        encoded_df = map_blocks(
            texts, self._encode, "ids binary, draw long", _BLOCK_BYTES
        )
        sums = sum_over_shards(
            encoded_df, max(n_shards, 1), self._train, size + 1, _BLOCK_BYTES
        )
        scale = _DELTA_UNIT * self.shard_subwords / max(sums[size], 1)
        self.network.weights += (sums[:size] * scale).astype(np.float32)

    @property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary.subwords.end_id)

    def _encode(self, texts: pa.Array, row_hashes: pa.Array) -> tuple:
        ids, _, _ = self.vocabulary.read(texts)
        packed = ids.values.astype(self._id_type)
        return (
            RaggedArray(
                packed.view(np.uint8), ids.bounds * packed.itemsize
            ).to_binary(),
            row_hashes,
        )

    def _train(self, blocks: Iterator[list[pa.Array]]) -> np.ndarray:
        network = self.network
        context = self.network.shape.context
        optimiser = Adam(copy.deepcopy(network), self.rate)
        n_subwords = 0
        rng = np.random.default_rng(self.seed)
        for (block,) in blocks:
            packed = RaggedArray.of_bytes(block)
            ids = RaggedArray(
                packed.values.view(self._id_type),
                packed.bounds // self._id_type.itemsize,
            )
            for batch in windows(ids, context, context, _TRAINING_WINDOWS, rng):
                optimiser.step(batch)
            n_subwords += len(ids.values)
        delta = (optimiser.model.weights - network.weights) / _DELTA_UNIT
        return np.append(delta * (n_subwords / self.shard_subwords), n_subwords)
