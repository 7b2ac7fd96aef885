"""Detect and remove training documents that overlap with a benchmark.

The corpus is not shuffled. Each task splits its documents into shards, builds a word-level suffix
array per shard, and binary-searches it for every suffix of every benchmark item
(:mod:`wattloom.llm.suffix_search`). If a suffix's longest exact match covers at least one *window*
(a word n-gram), all occurrences of that window are marked as contaminated.

The benchmark is split into size-bounded batches, and only one batch is sent to the tasks at a
time. A larger benchmark therefore needs more passes, but no more memory.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased, so
punctuation and line breaks do not prevent a match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)

from wattloom.functions.cells import column
from wattloom.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    iter_batch_slices,
    find_true_runs,
)
from wattloom.llm.frames import (
    digest,
    map_blocks,
    text_bytes,
    with_computed_columns,
    with_lookup_columns,
)
from wattloom.llm.suffix_search import Matches, SuffixArray, SuffixSearch
from wattloom.llm.words import Words, between
from wattloom.operators.joins import make_unique_column_name
from wattloom.operators.windows import with_global_windows, sum_before
from wattloom.sources.workspace import materialise_to_scratch

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)
_PAIRS_PER_BATCH = 2**22


@dataclass(frozen=True)
class _BenchmarkBatch:
    """A batch of benchmark items. ``names`` holds each item's index into ``ids``; -1 for null."""

    ids: pa.Array
    names: np.ndarray
    words: RaggedArray
    spellings: pa.Array


class Benchmark:
    """Deduplicated test items, materialised in batches of at most ``batch_bytes`` plus one item.

    IDs are cast to strings. Items without words never match, and several texts may share an ID.
    """

    def __init__(
        self,
        items: DataFrame,
        batch_bytes: int = 2**23,
        key: str = "item_id",
        text: str = "text",
    ):
        distinct_items = items.select(
            column(key).cast("string").alias("id"), text_bytes(text).alias("data")
        ).distinct()
        item_bytes = length("data") + coalesce(octet_length("id"), lit(0)) + 1
        with_offsets = with_global_windows(
            distinct_items, ["id", "data"], offset=sum_before(item_bytes)
        )
        self._items = materialise_to_scratch(
            with_offsets.withColumn("batch", floor(col("offset") / batch_bytes))
        )
        batch_ids = self._items.select("batch").distinct().collect()
        self._numbers = sorted(batch_id for (batch_id,) in batch_ids)

    def batches(self) -> list[Callable[[], _BenchmarkBatch]]:
        """Return a loader function for each batch. An empty benchmark has one empty batch."""
        return [partial(self._fetch, batch_id) for batch_id in self._numbers or [0]]

    def _fetch(self, batch_id: int) -> _BenchmarkBatch:
        items = (
            self._items.where(col("batch") == batch_id).select("id", "data").toArrow()
        )
        ids = items["id"].combine_chunks().dictionary_encode()
        id_indices = ids.indices.fill_null(-1).to_numpy()
        return _BenchmarkBatch(
            ids.dictionary, id_indices, *_encode_words(items["data"].combine_chunks())
        )


def with_overlap(
    docs: DataFrame,
    benchmark: Benchmark,
    window: int = 10,
    shard_bytes: int = 2**22,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and columns describing each document's overlap with the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if shorter. ``n_hit``
    counts the words covered by any matching window, and ``spans`` lists their maximal runs as
    half-open word ranges ``[start, stop)``. ``item_ids`` holds the distinct IDs of the matched
    items, sorted as strings; an item with a null ID counts towards ``n_hit`` but is not listed.
    A document is ``contaminated`` if ``n_hit`` is positive.

    Null and empty texts have no words. A text longer than ``shard_bytes`` gets its own shard.
    Identical texts get the same result in any shard, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    data = text_bytes(text)
    null_spans = lit(None).cast(_SPANS_TYPE)

    def search_batch(
        df: DataFrame, load_batch: Callable[[], _BenchmarkBatch], known_spans: Column
    ) -> DataFrame:
        search_fn = partial(_compute_overlap, load_batch(), window)
        return with_computed_columns(
            df, search_fn, [data, known_spans], _OVERLAP_SCHEMA, shard_bytes
        )

    *earlier_loaders, last_loader = benchmark.batches()
    known_col = make_unique_column_name(docs, "_known")
    if earlier_loaders:
        # Earlier passes materialise only their matches, keyed by text digest.
        match_cols = [digest(data).alias("key"), "spans", "item_ids"]
        pass_dfs = (
            search_batch(docs.select(column(text)), load_batch, null_spans)
            for load_batch in earlier_loaders
        )
        match_dfs = [
            materialise_to_scratch(df.where("n_hit > 0").select(*match_cols).distinct())
            for df in pass_dfs
        ]
        agg_exprs = (
            flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
        )
        merged = reduce(DataFrame.union, match_dfs).groupBy("key").agg(*agg_exprs)
        docs = with_lookup_columns(
            docs, merged, {"key": digest(data)}, lambda match: {known_col: match}
        )
    else:
        null_struct = lit(None).cast(
            f"struct<spans: {_SPANS_TYPE}, item_ids: array<string>>"
        )
        docs = docs.withColumn(known_col, null_struct)

    ids = array_union("item_ids", coalesce(col(known_col)["item_ids"], array()))
    result_cols = {"item_ids": sort_array(ids), "contaminated": col("n_hit") > 0}
    return (
        search_batch(docs, last_loader, col(known_col)["spans"])
        .withColumns(result_cols)
        .drop(known_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that :func:`with_overlap` flags as contaminated, leaving the rest unchanged."""
    packed = docs.select(struct("*").alias("row"), column(text).alias("text"))
    return (
        with_overlap(packed, benchmark, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: Benchmark,
    shard_bytes: int = 2**22,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the longest exact match in the corpus per ``item_id``, for auditing a benchmark.

    A match is ``length`` words long and begins at word ``item_start`` of the item and word
    ``start`` of document ``doc_id``. Ties are broken by lowest ``item_start``, then key (nulls
    first), then ``start``. Items with a null ID or no word in common with the corpus are omitted.
    """
    texts = docs.select(text_bytes(text).alias("data"), column(key).alias("doc_id"))
    key_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"item_id string, length long, item_start long, doc_id {key_type}, start long"
    )
    sort_key = struct(-col("length"), "item_start", "doc_id", "start", "length")

    def select_longest(matches: DataFrame) -> DataFrame:
        longest = matches.groupBy("item_id").agg(F.min(sort_key).alias("match"))
        return longest.select("item_id", "match.*").select(*matches.columns)

    search_fns = (
        partial(_find_longest_shard_matches, load_batch())
        for load_batch in benchmark.batches()
    )
    match_dfs = [
        materialise_to_scratch(
            select_longest(map_blocks(texts, fn, schema, shard_bytes))
        )
        for fn in search_fns
    ]
    return select_longest(reduce(DataFrame.union, match_dfs))


def _encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)

    return Words.of(RaggedArray.of_bytes(texts), is_word_byte).numbered()


def _search(
    items: _BenchmarkBatch, texts: pa.Array
) -> tuple[SuffixArray, SuffixSearch]:
    """Build a shard's suffix array and a search over the items, encoded with its vocabulary."""
    words, vocabulary = _encode_words(texts)
    index = SuffixArray(words, len(vocabulary), depth=items.words.sizes.max(initial=0))
    word_ids = pc.index_in(items.spellings, vocabulary).fill_null(-1).to_numpy()
    return index, SuffixSearch(index, items.words.holding(word_ids[items.words.values]))


def _compute_overlap(
    items: _BenchmarkBatch, window: int, texts: pa.Array, known_spans: pa.Array
) -> tuple:
    index, search = _search(items, texts)
    item_indices = items.words.owners()
    min_lengths = np.minimum(items.words.sizes, window)[item_indices]
    matched_suffixes = np.flatnonzero(search.longest().lengths >= min_lengths)
    # Identical windows share a suffix array range, so deduplicate to visit each range only once.
    ranges = np.stack(search.within(matched_suffixes, min_lengths[matched_suffixes]))
    distinct_ranges, window_ids = np.unique(ranges, axis=1, return_inverse=True)
    windows = Matches(*distinct_ranges)
    counts = windows.highs - windows.lows
    positions = RaggedArray(
        index.order[concat_ranges(windows.lows, counts)], sizes_to_bounds(counts)
    )

    hit_mask = _build_coverage_mask(
        index.texts, positions.values, np.repeat(windows.lengths, counts), known_spans
    )
    starts, stops = find_true_runs(hit_mask)
    doc_indices, word_offsets = index.locate(starts)
    span_bounds = {"start": word_offsets, "stop": word_offsets + stops - starts}
    spans = pa.record_batch(span_bounds).to_struct_array()
    docs_by_window = _group_distinct_values(
        positions.owners(), index.locate(positions.values)[0], len(positions)
    )
    items_by_doc = _find_matched_items(
        docs_by_window,
        window_ids,
        items.names[item_indices[matched_suffixes]],
        len(texts),
    )
    return (
        index.texts.sizes - 1,
        index.texts.holding(hit_mask).reduce(dtype=np.int64),
        RaggedArray(
            spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        ).to_lists(),
        items_by_doc.holding(items.ids.take(items_by_doc.values)).to_lists(),
    )


def _build_coverage_mask(
    texts: RaggedArray, starts: np.ndarray, lengths: np.ndarray, known_spans: pa.Array
) -> np.ndarray:
    """Return a mask of the positions covered by the given ranges or by ``known_spans``."""
    offsets = np.repeat(
        texts.bounds[:-1], known_spans.value_lengths().fill_null(0).to_numpy()
    )
    known_starts, known_stops = (
        offsets + bounds.to_numpy() for bounds in known_spans.flatten().flatten()
    )
    size = len(texts.values)
    start_counts = np.bincount(np.append(starts, known_starts), minlength=size)
    stop_counts = np.bincount(np.append(starts + lengths, known_stops), minlength=size)
    return np.cumsum(start_counts - stop_counts) > 0


def _group_distinct_values(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> RaggedArray:
    """Collect the distinct values per group from unsorted (group ID, value) pairs."""
    pairs = np.unique(group_ids.astype(np.int64) << 32 | values)
    return RaggedArray(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(num_groups + 1))
    )


def _find_matched_items(
    docs_by_window: RaggedArray,
    window_ids: np.ndarray,
    id_indices: np.ndarray,
    num_docs: int,
) -> RaggedArray:
    """Join documents to items on window ID and return each document's matched ``id_indices``."""
    items_by_window = _group_distinct_values(
        window_ids[id_indices >= 0], id_indices[id_indices >= 0], len(docs_by_window)
    )
    window_ids, items_by_doc = items_by_window.owners(), _group_distinct_values(
        window_ids[:0], id_indices[:0], num_docs
    )
    for batch in iter_batch_slices(docs_by_window.sizes[window_ids], _PAIRS_PER_BATCH):
        batch_docs = docs_by_window.take(window_ids[batch])
        doc_indices = np.append(items_by_doc.owners(), batch_docs.values)
        matched_items = np.append(
            items_by_doc.values,
            np.repeat(items_by_window.values[batch], batch_docs.sizes),
        )
        items_by_doc = _group_distinct_values(doc_indices, matched_items, num_docs)
    return items_by_doc


def _find_longest_shard_matches(
    items: _BenchmarkBatch, texts: pa.Array, keys: pa.Array
) -> tuple:
    """Find each item's longest match in a shard, taking the first occurrence in key order."""
    key_order = pc.array_sort_indices(keys, null_placement="at_start")
    index, search = _search(items, texts.take(key_order))
    matches = search.longest()
    item_indices = items.words.owners()
    max_lengths = items.words.holding(matches.lengths).reduce(np.maximum)
    should_report = (max_lengths > 0) & (items.names >= 0)
    best_suffixes = np.flatnonzero(
        should_report[item_indices] & (matches.lengths == max_lengths[item_indices])
    )
    matched_items, first_indices = np.unique(
        item_indices[best_suffixes], return_index=True
    )
    best_suffixes = best_suffixes[first_indices]
    ranges = zip(matches.lows[best_suffixes], matches.highs[best_suffixes], strict=True)
    first_positions = np.array(
        [index.order[low:high].min() for low, high in ranges], int
    )
    doc_indices, starts = index.locate(first_positions)
    ids = items.ids.take(items.names[matched_items])
    item_starts = best_suffixes - items.words.bounds[matched_items]
    return (
        ids,
        max_lengths[matched_items],
        item_starts,
        keys.take(key_order).take(doc_indices),
        starts,
    )
