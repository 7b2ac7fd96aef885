"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated before the search, so any number of copies is a single input value to
:mod:`wattloom.llm.hamming`, which links the distinct fingerprints with an exact search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from wattloom.llm.components import connected_components
from wattloom.llm.frames import (
    digest,
    text_bytes,
    with_computed_columns,
    with_lookup_columns,
)
from wattloom.llm.hamming import unpack_bits, find_hamming_edges
from wattloom.llm.words import SPACE, Words
from wattloom.operators.joins import lookup, make_unique_column_name
from wattloom.sources.workspace import materialise_to_scratch

HASH_SEED = 42


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add ``simhash``, a long with the bits that are set in over half of the shingle XXH64 hashes.

    Shingles are all sequences of ``shingle_words`` consecutive words, ASCII-lowercased and joined
    by spaces. A text with fewer words is one shingle; a null text or one without words gives 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, compute, [text_bytes(text)], "simhash long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key as ``doc_id``, its ``simhash``, and its group's ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``distance``, and groups are the
    connected components. A group's id is its smallest key, or null if all its keys are null. Texts
    without words are linked like any other. Duplicate rows are preserved, and an empty table gives
    an empty result.
    """
    rows = docs.select(column(key).alias("doc_id"), column(text).alias("text"))
    fingerprints = materialise_to_scratch(
        with_simhash(rows, shingle_words).drop("text")
    )
    return _with_group_representative(
        fingerprints, col("doc_id"), distance, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row from each group found by :func:`near_duplicate_groups`.

    The row with the smallest key is kept, nulls last. Rows with the same key and text are
    deduplicated.
    """
    key_bytes = to_json(array(column(key))).cast("binary")
    row_hash = digest(
        concat(key_bytes, xxhash64(column(text)).cast("string").cast("binary"))
    )
    rows = docs.select(
        column(key).alias("key"), row_hash.alias("row"), column(text).alias("text")
    )
    fingerprints = materialise_to_scratch(
        with_simhash(rows, shingle_words).drop("text")
    )
    sort_key = struct(isnull("key").alias("unnamed"), "key", "row")
    clustered = _with_group_representative(fingerprints, sort_key, distance, "leader")
    row_counts = clustered.groupBy(
        "row", (col("leader.row") == col("row")).alias("leads")
    ).count()
    duplicates = row_counts.where(~col("leads") | (col("count") > 1)).drop("count")

    keep_col = make_unique_column_name(docs, "_leads")
    flagged = with_lookup_columns(
        docs,
        duplicates,
        {"row": row_hash},
        lambda matched: {keep_col: matched["leads"]},
    )
    deduped_representatives = flagged.where(col(keep_col)).dropDuplicates([key, text])
    return flagged.where(isnull(keep_col)).union(deduped_representatives).drop(keep_col)


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, distance: int, output_col: str
) -> DataFrame:
    """Add the minimum ``sort_key`` of each row's group as ``output_col``."""
    distinct = materialise_to_scratch(
        fingerprints.groupBy(col("simhash").alias("node")).agg(
            F.min(sort_key).alias("leader"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_hamming_edges(distinct.select(col("node").alias("value")), distance)
    )
    duplicate_nodes = materialise_to_scratch(
        distinct.join(roots, "node", "left")
        .where(isnotnull("root") | (col("copies") > 1))
        .select("node", coalesce("root", "node").alias("root"), "leader")
    )
    representatives = duplicate_nodes.groupBy("root").agg(
        F.min("leader").alias("leader")
    )
    node_representatives = lookup(
        duplicate_nodes.drop("leader"), representatives, ["root"]
    ).drop("root")

    def derive_columns(group: Column) -> dict[str, Column]:
        return {output_col: coalesce(group["leader"], sort_key)}

    return with_lookup_columns(
        fingerprints, node_representatives, {"node": col("simhash")}, derive_columns
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple:
    words = Words.of(RaggedArray.of_bytes(texts))
    word_bytes = RaggedArray(
        words.texts.values[words.inside], sizes_to_bounds(words.stops - words.starts)
    )
    delimited = word_bytes.suffixed(SPACE)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    stops = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    data = delimited.values.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        delimited.bounds[starts].data, (delimited.bounds[stops] - 1).data, strict=True
    )
    hashes = np.fromiter(
        (hash_fn(data[a:b], HASH_SEED) for a, b in spans), np.uint64, len(starts)
    )

    # Building a histogram for each hash byte takes an eighth of the work of counting each bit.
    bin_offsets = np.repeat(np.arange(len(n_words)) * 256, n_shingles)
    byte_bits = unpack_bits(np.arange(256))[:, :8].astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(n_words)).reshape(
            -1, 256
        )
        @ byte_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return (np.packbits(majority, bitorder="little").view(np.int64),)
