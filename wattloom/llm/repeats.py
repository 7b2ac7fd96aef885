"""Exact substring deduplication with sharded suffix arrays.

A *window* is any substring of length ``min_bytes``. Identical windows must be co-located in one
shard, where :mod:`wattloom.llm.burrows_wheeler` finds them:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so identical
   windows share an anchor. Adjacent windows usually do too, giving one small row per ~70 bytes.
2. Windows with a unique anchor cannot repeat. Every other anchor picks one of its locations as its
   partition key, ``home``. The anchors of a copied passage pick the same one, so it is not split.
3. Each run of windows with the same home is extracted as an *excerpt*. Identical excerpts are
   indexed once, with their count, and homes are hash-partitioned into shards of bounded size.
4. The excerpts of a home too large for a shard are processed recursively with longer anchors, and
   finally with whole windows. A passage can therefore occur in any number of documents.

Anchors are only used for routing; duplicates are detected by comparing the actual bytes.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import (
    RaggedArray,
    is_run_start,
    rolling_hashes,
    iter_batch_slices,
)
from wattloom.llm.burrows_wheeler import find_repeat_starts
from wattloom.llm.frames import (
    digest,
    map_blocks,
    text_bytes,
    with_computed_columns,
    with_lookup_columns,
)
from wattloom.operators.joins import lookup, salted_join, make_unique_column_name
from wattloom.sources.workspace import materialise_to_scratch

_SPANS = "array<struct<start: int, stop: int>>"
_RUNS = "anchor long, key binary, start int, size int, uses int"
_SLICE_BYTES = 2**18


class _RoutingConfig(NamedTuple):
    """Byte lengths of the hashed substrings and of the text segment that maps to one home."""

    anchor_bytes: int
    home_bytes: int


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**20, text: str = "text"
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by repeated substrings.

    A substring of length ``min_bytes`` is repeated if it also occurs at any other position,
    including an overlapping one in the same text. Substrings never cross text boundaries. Every
    occurrence is marked, including the first. Spans are sorted, zero-based ``[start, stop)`` ranges.

    Null, empty and short texts have no spans. Texts may be longer than ``shard_bytes``. Only the
    text column is read, and duplicate rows count as repeats. An empty table gives an empty result.
    """
    window_third = -(-min_bytes // 3)
    routings = (
        _RoutingConfig(min(window_third, 64), 2**14),
        _RoutingConfig(min(2 * window_third, min_bytes), 1),
        _RoutingConfig(min_bytes, min_bytes),
    )
    data = text_bytes(text)
    texts = docs.select(
        data.alias("data"), digest(data).alias("key"), lit(1).alias("copies")
    )
    starts = _find_repeated_windows(texts, min_bytes, shard_bytes, routings)
    merged_ranges = _merge_overlapping_runs(
        starts.withColumn("stop", col("stop") + (min_bytes - 1)), "key"
    )
    spans = merged_ranges.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )

    def derive_columns(matched: Column) -> dict[str, Column]:
        return {"spans": coalesce(matched["spans"], array().cast(_SPANS))}

    return with_lookup_columns(docs, spans, {"key": digest(data)}, derive_columns)


def with_kept_bytes(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``spans`` from :func:`with_repeated_spans` and ``kept``, the bytes outside them."""
    with_spans = with_repeated_spans(docs, text=text, **options)
    inputs = [text_bytes(text), col("spans")]
    return with_computed_columns(
        with_spans,
        partial(_remove_spans, whole_characters=False),
        inputs,
        "kept binary",
    )


def remove_repeats(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from the texts, changing nothing else.

    A character partially covered by a span is removed entirely. Rows whose text is fully removed
    are dropped; null and empty texts are left unchanged.
    """
    packed = docs.select(struct("*").alias("row"), column(text).alias("text"))
    with_spans = with_repeated_spans(packed, **options)
    has_spans = F.size("spans") > 0
    inputs = [when(has_spans, text_bytes("text")), col("spans")]
    cleaned = with_computed_columns(
        with_spans, partial(_remove_spans, whole_characters=True), inputs, "kept binary"
    )
    temp_col = make_unique_column_name(docs, "_kept")
    cleaned_text = when(has_spans, col("kept").cast("string")).otherwise(col("text"))
    result = cleaned.where(~has_spans | (length("kept") > 0)).select(
        "row.*", cleaned_text.alias(temp_col)
    )
    return result.withColumn(text, col(temp_col)).drop(temp_col)


def _find_repeated_windows(
    texts: DataFrame,
    min_bytes: int,
    shard_bytes: int,
    routings: Sequence[_RoutingConfig],
) -> DataFrame:
    """Return the runs (key, start, stop) of repeated window starts in texts (data, key, copies)."""
    excerpts = materialise_to_scratch(_extract_excerpts(texts, min_bytes, routings[0]))
    distinct = materialise_to_scratch(
        excerpts.groupBy("home", "excerpt", "data").agg(F.sum("copies").alias("copies"))
    )
    sizes = distinct.groupBy("home").agg(F.sum(length("data")).alias("bytes"))
    # At the last level a home holds only substrings of one short excerpt, so it is never oversized.
    is_oversized = (col("bytes") > shard_bytes) & lit(len(routings) > 1)
    shardable_bytes, any_oversized = sizes.agg(
        F.sum(when(~is_oversized, col("bytes"))), bool_or(is_oversized)
    ).first()
    search = partial(
        _search_shards, total_bytes=shardable_bytes or 0, shard_bytes=shard_bytes
    )

    if any_oversized:
        flags = sizes.where(is_oversized).select("home", lit(True).alias("crowded"))
        flagged = lookup(distinct, flags, ["home"], "left")
        to_reroute = flagged.where("crowded").select(
            "data", col("excerpt").alias("key"), "copies"
        )
        matches = search(flagged.where(isnull("crowded")), min_bytes).union(
            _find_repeated_windows(to_reroute, min_bytes, shard_bytes, routings[1:])
        )
    else:
        matches = search(distinct, min_bytes)
    with_offsets = lookup(
        excerpts.select("excerpt", "key", "offset"), matches, ["excerpt"]
    )
    start, stop = (col("offset") + col(bound) for bound in ("start", "stop"))
    return with_offsets.select("key", start.alias("start"), stop.alias("stop"))


def _extract_excerpts(
    texts: DataFrame, min_bytes: int, routing: _RoutingConfig
) -> DataFrame:
    """Extract every run of candidate duplicate windows, with its ``home`` and ``offset``."""
    find_runs = partial(_find_anchor_runs, min_bytes, routing.anchor_bytes)
    # Slice long texts to bound memory use. Slices overlap so that no window is lost.
    last_start = length("data") - min_bytes
    slices = (
        texts.where(last_start >= 0)
        .withColumn("offset", explode(sequence(lit(0), last_start, lit(_SLICE_BYTES))))
        .withColumn(
            "data", substring("data", col("offset") + 1, _SLICE_BYTES + min_bytes - 1)
        )
    )
    runs = materialise_to_scratch(map_blocks(slices, find_runs, _RUNS))
    # Locations are ordered by text first, so all anchors shared by two texts pick the same text.
    segment = floor(col("start") / routing.home_bytes)
    location = shiftright(xxhash64("key"), 1) + segment
    homes = runs.groupBy("anchor").agg(
        F.min(location).alias("home"), F.sum("uses").alias("uses")
    )
    shared_anchors = materialise_to_scratch(homes.where(col("uses") > 1))
    # Each run adds 1 or 2 to ``uses``, so it identifies skewed anchors without a separate count.
    row_estimates = shared_anchors.select("anchor", (col("uses") / 2).alias("_rows"))
    routed = salted_join(
        runs,
        shared_anchors.drop("uses"),
        ["anchor"],
        "inner",
        row_estimates,
        runs.count(),
    )
    routed = routed.withColumn("stop", col("start") + col("size"))
    grouped_runs = _merge_overlapping_runs(routed, "key", "home").groupBy("key")
    excerpt_ranges = grouped_runs.agg(
        collect_list(struct("home", "start", "stop")).alias("cuts")
    )

    size = col("stop") - col("start") + (min_bytes - 1)
    return (
        lookup(texts, excerpt_ranges, ["key"])
        .select("key", "copies", "data", inline("cuts"))
        .withColumn("data", substring("data", col("start") + 1, size))
        .withColumns({"excerpt": digest("data"), "offset": col("start")})
        .drop("start", "stop")
    )


def _merge_overlapping_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping runs per key. A key's runs are bounded by one text's length."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    marked = (
        runs.select(*keys, "start", "stop")
        .distinct()
        .withColumn("opening", group_start)
    )
    grouped = marked.withColumn("start", F.max("opening").over(window)).groupBy(
        *keys, "start"
    )
    return grouped.agg(F.max("stop").alias("stop"))


def _find_anchor_runs(
    min_bytes: int,
    anchor_bytes: int,
    data: pa.Array,
    keys: pa.Array,
    copies: pa.Array,
    offsets: pa.Array,
) -> tuple:
    """Find runs of windows that share an anchor, with its occurrence count per run capped at 2."""
    texts = RaggedArray.of_bytes(data)
    hashes = rolling_hashes(texts.values, anchor_bytes).view(np.int64)
    n_candidates = min_bytes - anchor_bytes + 1
    min_hashes = hashes
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    start_mask = is_run_start(min_hashes)
    start_mask[texts.bounds[texts.bounds < len(min_hashes)]] = True
    run_bounds = np.append(np.flatnonzero(start_mask), len(min_hashes))
    text_idx = np.searchsorted(texts.bounds, run_bounds[:-1], "right") - 1
    stops = np.minimum(run_bounds[1:], texts.bounds[text_idx + 1] - min_bytes + 1)
    is_valid = run_bounds[:-1] < stops
    starts = run_bounds[:-1][is_valid]
    stops = stops[is_valid]
    text_idx = text_idx[is_valid]

    # Two windows in the same run can only be identical if the anchor occurs twice in that run.
    hash_ranges = RaggedArray(
        hashes, np.stack((starts, stops + n_candidates - 1), axis=1).ravel()
    )
    run_hashes = hash_ranges.take(np.arange(0, 2 * len(starts), 2))
    uses = run_hashes.holding(
        run_hashes.values == np.repeat(min_hashes[starts], run_hashes.sizes)
    ).reduce(dtype=np.int32)
    uses = np.minimum(uses * copies.to_numpy()[text_idx], 2)
    text_offsets = starts - texts.bounds[text_idx] + offsets.to_numpy()[text_idx]
    return min_hashes[starts], keys.take(text_idx), text_offsets, stops - starts, uses


def _search_shards(
    excerpts: DataFrame, min_bytes: int, total_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the start offsets of windows repeated within a shard as runs (excerpt, start, stop)."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("home")
        texts = RaggedArray.of_bytes(shard["data"].combine_chunks())
        copies = shard["copies"].to_numpy()
        home_bounds = np.append(
            np.flatnonzero(is_run_start(shard["home"].to_numpy())), len(shard)
        )
        matches = []
        # Homes are independent, so batch them to keep each suffix array within the CPU cache.
        for batch in iter_batch_slices(
            texts.joined(home_bounds).sizes, shard_bytes // 4
        ):
            rows = np.arange(home_bounds[batch.start], home_bounds[batch.stop])
            text_idx, starts, stops = find_repeat_starts(
                texts.take(rows), copies[rows], min_bytes
            )
            matches.append(np.stack((rows[text_idx], starts, stops)))
        rows, starts, stops = np.concatenate(matches, axis=1).astype(np.int32)
        return pa.table(
            {"excerpt": shard["excerpt"].take(rows), "start": starts, "stop": stops}
        )

    shard = pmod(xxhash64("home"), lit(total_bytes // shard_bytes + 1))
    sharded = excerpts.select("home", "excerpt", "data", "copies", shard.alias("shard"))
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "excerpt binary, start int, stop int"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> tuple:
    """Return each text with its spans removed."""
    cleaned = texts.to_pylist()
    for row in np.flatnonzero(spans.value_lengths().to_numpy()):
        bounds = [
            0,
            *(bound for span in spans[row].as_py() for bound in span.values()),
            len(cleaned[row]),
        ]
        parts = [
            cleaned[row][start:stop]
            for start, stop in zip(bounds[0::2], bounds[1::2], strict=True)
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        cleaned[row] = b"".join(parts)
    return (cleaned,)
