"""Exact search for time series discords (the most unusual subsequences) without comparing all pairs.

A subsequence's *match* is its nearest non-overlapping neighbour. Any non-overlapping subsequence
gives an upper bound on that distance, so most candidates can be pruned after scanning a small part
of their site's data (Yankov, Keogh and Rebbapragada, 2007):

1. Find each subsequence's nearest neighbour locally, within its own ten-week block.
2. Compare the top candidates against all other blocks of their site. Their exact distances set a
   *threshold* that a discord must reach.
3. Compare the other candidates that reach the threshold against the nearest blocks, four times as
   many in each pass, pruning them once a close match is found. Repeat steps 2 and 3 until no
   candidates remain.

Within a block, two lower bounds eliminate most comparisons. Reported distances are always computed
directly from the loads, so equal distances tie exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    floor,
    isnull,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from wattloom.functions.clock import SLOTS_PER_DAY
from wattloom.operators.joins import lookup
from wattloom.operators.packs import map_packs, pack
from wattloom.operators.series import BLOCK_SLOTS
from wattloom.sources.workspace import materialise_to_scratch

_BLOCK_KEYS = ["site_id", "block"]
_POINT_COLUMNS = ["slot_no", "load_mw"]
_MATCH_SCHEMA = "start int, squares double, match int"
_ALL_BLOCKS = 2**30
_QUERY_BLOCKS_PER_PACK = 16
_QUERY_BATCH_SIZE = 128
# Relative tolerance for relaxing lower bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-12


def find_top_discords(
    points: DataFrame, length: int, top_k: int, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Return up to ``top_k`` discords of ``length`` consecutive points for each site.

    Discords are selected by descending ``distance_mw``, the root mean squared load difference from
    their match, skipping any that overlap one already selected. ``start`` and ``match`` are slot
    numbers; all ties go to the earlier subsequence. Subsequences without a match are excluded.
    ``block_slots`` does not affect the result.
    """
    blocks = _Blocks(points, length, block_slots)
    # A discord excludes only the subsequences it overlaps, which bounds the candidates needed.
    max_overlaps = 2 * length - 1
    max_candidates = (top_k - 1) * max_overlaps + 1

    pending = materialise_to_scratch(blocks.own_matches())
    blocks_searched = 0
    resolved = pending.limit(0)
    while not pending.isEmpty():
        top_candidates = materialise_to_scratch(
            _select_top_candidates(pending, 2 * max_candidates + max_overlaps)
        )
        exact_results = blocks.visit(
            top_candidates, blocks_searched, _ALL_BLOCKS
        ).where(col("match") >= 0)
        resolved = materialise_to_scratch(
            _select_top_candidates(resolved.unionByName(exact_results), max_candidates)
        )
        candidates = _prune_candidates(pending, resolved, max_candidates)
        remaining = materialise_to_scratch(
            candidates.join(top_candidates, ["site_id", "start"], "anti")
        )
        if remaining.isEmpty():
            break
        num_blocks = 3 * (blocks_searched + 1)
        pending = materialise_to_scratch(
            _prune_candidates(
                blocks.visit(remaining, blocks_searched, num_blocks),
                resolved,
                max_candidates,
            )
        )
        blocks_searched += num_blocks
    return _select_discords(resolved, length, top_k)


class _Blocks:
    """A time series split into blocks, each with enough overlap to complete its last subsequence.

    Subsequence DataFrames hold ``start``, the best ``match`` so far, and ``squares``, the squared
    Euclidean distance to it. If there is no match, ``match`` is -1 and ``squares`` is infinity.
    """

    def __init__(self, points: DataFrame, length: int, block_slots: int) -> None:
        self._length = length
        self._block_slots = block_slots
        slot, block = col("slot_no"), col("block")
        block_ids = sequence(self._block_of(slot - length + 1), self._block_of(slot))
        packs = pack(
            points.withColumn("block", explode(block_ids)), _BLOCK_KEYS, _POINT_COLUMNS
        )
        self._packs = materialise_to_scratch(packs.where(size("slot_no") >= length))

        other_blocks = array_remove(
            collect_list(block).over(Window.partitionBy("site_id")), block
        )
        block_distances = transform(
            "others", lambda other: array(F.abs(other - block), other)
        )
        search_order = transform(sort_array(block_distances), lambda pair: pair[1])
        block_neighbours = self._packs.select(
            *_BLOCK_KEYS, other_blocks.alias("others")
        )
        self._tours = block_neighbours.select(*_BLOCK_KEYS, search_order.alias("tour"))

    def own_matches(self) -> DataFrame:
        """Return every subsequence with its best match within the same block."""
        search = partial(_match_within_block, self._length)
        return map_packs(
            self._packs, ["site_id"], search, _POINT_COLUMNS, _MATCH_SCHEMA
        )

    def visit(
        self, candidates: DataFrame, blocks_searched: int, num_blocks: int
    ) -> DataFrame:
        """Refine matches using ``num_blocks`` more blocks after the nearest ``blocks_searched``."""

        def slice_loads(start: Column) -> Column:
            return F.slice(
                "load_mw", array_position("slot_no", start).cast("int"), self._length
            )

        keyed_candidates = candidates.withColumn("block", self._block_of(col("start")))
        candidate_packs = pack(keyed_candidates, _BLOCK_KEYS, ["start", "squares"])
        queries = (
            candidate_packs.join(self._tours, _BLOCK_KEYS)
            .join(self._packs, _BLOCK_KEYS)
            .select(
                "site_id",
                floor(col("block") / _QUERY_BLOCKS_PER_PACK).alias("origin"),
                F.slice("tour", blocks_searched + 1, num_blocks).alias("tour"),
                "start",
                "squares",
                flatten(transform("start", slice_loads)).alias("loads"),
            )
        )
        query_columns = ["start", "squares", "loads"]
        exploded_queries = queries.withColumn("block", explode("tour"))
        query_packs = pack(exploded_queries, [*_BLOCK_KEYS, "origin"], query_columns)
        search = partial(_match_across_blocks, self._length)
        joined = query_packs.join(self._packs, _BLOCK_KEYS)
        matches = map_packs(
            joined,
            ["site_id"],
            search,
            [*query_columns, *_POINT_COLUMNS],
            _MATCH_SCHEMA,
        )
        best_match = F.min(struct("squares", "match")).alias("best")
        merged = (
            candidates.unionByName(matches).groupBy("site_id", "start").agg(best_match)
        )
        return merged.select("site_id", "start", "best.*")

    def _block_of(self, slot_no: Column) -> Column:
        return floor(slot_no / self._block_slots)


def _discord_sort_key() -> Column:
    return struct((-col("squares")).alias("nearness"), "start")


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("site_id").orderBy(desc("squares"), "start")
    )
    return (
        candidates.withColumn("place", rank).where(col("place") <= top_k).drop("place")
    )


def _prune_candidates(
    candidates: DataFrame, resolved: DataFrame, max_candidates: int
) -> DataFrame:
    """Keep candidates that could still rank among their site's top ``resolved`` results."""
    threshold = when(count("*") == max_candidates, F.max(_discord_sort_key())).alias(
        "bar"
    )
    with_threshold = lookup(
        candidates, resolved.groupBy("site_id").agg(threshold), ["site_id"], "left"
    )
    return with_threshold.where(
        isnull("bar") | (_discord_sort_key() < col("bar"))
    ).drop("bar")


def _select_discords(candidates: DataFrame, length: int, top_k: int) -> DataFrame:
    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        overlaps = exists(
            selected, lambda other: F.abs(other["start"] - candidate["start"]) < length
        )
        return when(overlaps, selected).otherwise(array_append(selected, candidate))

    sorted_candidates = sort_array(
        collect_list(struct(_discord_sort_key(), "start", "match", "squares"))
    )
    discords = F.slice(
        aggregate("ranked", F.slice("ranked", 1, 1), append_if_disjoint), 1, top_k
    )
    ranked = candidates.groupBy("site_id").agg(sorted_candidates.alias("ranked"))
    return ranked.select("site_id", posexplode(discords).alias("place", "pick")).select(
        "site_id",
        (col("place") + 1).alias("unusual_rank"),
        "pick.start",
        "pick.match",
        sqrt(col("pick.squares") / length).alias("distance_mw"),
    )


def _extract_subsequences(
    length: int, slots: np.ndarray, loads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start slot and loads of every gap-free subsequence."""
    start_indices = np.flatnonzero(
        slots[length - 1 :] - slots[: len(slots) - length + 1] == length - 1
    )
    return slots[start_indices], loads[start_indices[:, None] + np.arange(length)]


def _match_within_block(
    length: int, slots: np.ndarray, loads: np.ndarray
) -> Iterator[tuple]:
    starts, values = _extract_subsequences(length, slots, loads)
    # Subsequences one day apart are usually similar, so they give tight initial upper bounds.
    shift = max(SLOTS_PER_DAY, length)
    bounds = np.full(len(starts), np.inf)
    bounds[shift:] = ((values[shift:] - values[:-shift]) ** 2).sum(axis=1)
    bounds[:-shift] = np.minimum(bounds[:-shift], bounds[shift:])
    yield starts, *_find_nearest_within_bounds(starts, values, bounds, starts, values)


def _match_across_blocks(
    length: int,
    starts: np.ndarray,
    bounds: np.ndarray,
    values: np.ndarray,
    *points: np.ndarray,
) -> Iterator[tuple]:
    references = _extract_subsequences(length, *points)
    sq_distances, matches = _find_nearest_within_bounds(
        starts, values.reshape(-1, length), bounds, *references
    )
    within_bounds = (matches >= 0) & (sq_distances <= bounds)
    yield starts[within_bounds], sq_distances[within_bounds], matches[within_bounds]


def _find_nearest_within_bounds(
    starts: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    ref_starts: np.ndarray,
    ref_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance and start slot of each query's nearest reference subsequence.

    A result is only guaranteed to be the nearest if it is within the query's bound. The difference
    in means is a lower bound on the RMS distance, so queries are batched by mean and compared only
    with references whose means fall within the batch's search range.
    """
    sq_distances = np.full(len(starts), np.inf)
    matches = np.full(len(starts), -1)
    means = values.mean(axis=1)
    ref_means = ref_values.mean(axis=1)
    radius = np.sqrt(bounds / values.shape[1])
    radius += _TOLERANCE * (radius + np.abs(values).max(axis=1))
    mean_order = np.argsort(means)
    for offset in range(0, len(starts), _QUERY_BATCH_SIZE):
        batch = mean_order[offset : offset + _QUERY_BATCH_SIZE]
        low = (means[batch] - radius[batch]).min()
        high = (means[batch] + radius[batch]).max()
        ref_indices = np.flatnonzero((ref_means >= low) & (ref_means <= high))
        allowed = (
            np.abs(starts[batch, None] - ref_starts[ref_indices]) >= values.shape[1]
        )
        if allowed.any():
            rows, cols, batch_sq_distances = _find_nearest_allowed(
                values[batch], ref_values[ref_indices], allowed
            )
            sq_distances[batch[rows]], matches[batch[rows]] = (
                batch_sq_distances,
                ref_starts[ref_indices[cols]],
            )
    return sq_distances, matches


def _find_nearest_allowed(
    values: np.ndarray, ref_values: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, their nearest allowed reference indices and the squared distances.

    Queries with no allowed reference are omitted, and ties go to the first reference. A matrix
    product gives lower bounds on all distances, so only near ties are computed directly.
    """
    left = values - values[0, 0]
    right = ref_values - values[0, 0]
    lower_bounds = np.add.outer(
        *((1 - _TOLERANCE) * (matrix**2).sum(axis=1) for matrix in (left, right))
    )
    lower_bounds = np.where(
        allowed, np.maximum(lower_bounds - (2 * left) @ right.T, 0), np.inf
    )
    all_rows = np.arange(len(values))
    approx_nearest = lower_bounds.argmin(axis=1)
    is_candidate = (
        lower_bounds < ((values - ref_values[approx_nearest]) ** 2).sum(axis=1)[:, None]
    )
    is_candidate[all_rows, approx_nearest] = allowed[all_rows, approx_nearest]
    rows, cols = np.nonzero(is_candidate)
    sq_distances = ((values[rows] - ref_values[cols]) ** 2).sum(axis=1)
    order = np.lexsort((sq_distances, rows))
    best = order[np.unique(rows[order], return_index=True)[1]]
    return rows[best], cols[best], sq_distances[best]
