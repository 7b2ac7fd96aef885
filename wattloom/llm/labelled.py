"""Bounded sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, xxhash64

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, concat_ranges, rolling_hashes
from wattloom.llm.frames import text_bytes, with_computed_columns
from wattloom.sources.workspace import materialise_to_scratch

_SHINGLE_BYTES = 24
_SKETCH_SIZE = 16
# A text is a near-duplicate if this fraction of its shingles occurs elsewhere in the sample.
_DUPLICATE_THRESHOLD = 0.8


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limit: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``limit`` keys by hash, returning text bytes (``data``), ``label`` and ``weight``.

    Labels other than 0 and 1, null keys and keys without a document are ignored. A key with both
    labels gets label 1. Every row of a sampled key is returned untruncated, with its label.

    The weight is 1, unless 80% of a text also occurs in ``n - 1`` others with the same label.
    It is then ``1 / n``, so that a large group of near-duplicates cannot dominate training.
    """
    texts_df = docs_df.select(
        column(key_col).alias("key"), text_bytes(text_col).alias("data")
    )
    labels_by_key = labels_df.where(column(label_col).isin(0, 1)).groupBy(
        column(key_col).alias("key")
    )
    matched_df = labels_by_key.agg(
        F.max(column(label_col).cast("int")).alias("label")
    ).join(texts_df, "key", "semi")
    sample_df = broadcast(matched_df.orderBy(xxhash64("key"), "key").limit(limit))

    sketches_df = with_computed_columns(
        texts_df.join(sample_df, "key"),
        _compute_minhash_sketches,
        [col("data")],
        "all array<long>",
    )
    shingles_df = materialise_to_scratch(sketches_df.drop("data")).select(
        "key", "label", explode("all").alias("hash")
    )
    # Each hash has at most one row per sampled text, so this join does not need salting.
    shingle_counts_df = shingles_df.join(
        shingles_df.groupBy("label", "hash").count(), ["label", "hash"]
    )
    duplicate_count = expr(
        f"percentile_disc({1 - _DUPLICATE_THRESHOLD}) WITHIN GROUP (ORDER BY count)"
    )
    weights_df = shingle_counts_df.groupBy("key", "label").agg(
        (1 / duplicate_count).alias("weight")
    )
    return texts_df.join(broadcast(materialise_to_scratch(weights_df)), "key").select(
        "data", "label", "weight"
    )


def _compute_minhash_sketches(data: pa.Array) -> tuple:
    """Compute a one-permutation MinHash sketch of each text: the minimum shingle hash per bin."""
    texts = RaggedArray.of_bytes(data)
    # Zero-pad each text so that the shingle of a short text does not include bytes from the next.
    padded = np.insert(texts.values, np.repeat(texts.bounds[1:], _SHINGLE_BYTES), 0)
    starts = texts.bounds[:-1] + _SHINGLE_BYTES * np.arange(len(texts))
    counts = np.maximum(texts.sizes - _SHINGLE_BYTES + 1, 1)
    hashes = rolling_hashes(padded, _SHINGLE_BYTES).view(np.int64)[
        concat_ranges(starts, counts)
    ]

    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full((len(texts), _SKETCH_SIZE), sentinel)
    bins = np.repeat(_SKETCH_SIZE * np.arange(len(texts)), counts) + (
        hashes & _SKETCH_SIZE - 1
    )
    np.minimum.at(min_hashes.ravel(), bins, hashes)
    return ([row[row != sentinel] for row in min_hashes],)
