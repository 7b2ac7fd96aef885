"""Exact Hamming-distance edges via the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into ``m`` partitions, and assign them thresholds of -1 or more that sum to
``distance - m + 1``. Two values within the distance then differ, in some partition, by no more than
its threshold. Thresholds are allocated per value by dynamic programming on estimated candidate
counts: a partition with many candidates is skipped in exchange for a larger radius in another.
Correlated bits are grouped together so that skew is confined to one partition and can be avoided.

Values that still fall in an oversized bucket are not compared there. They are re-bucketed by the
full 64-bit values within half the distance, so the size of a Hamming ball bounds every bucket.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode, isnotnull, isnull, lit

from wattloom.llm.arrays import is_run_start, concat_ranges, mix64, iter_batch_slices
from wattloom.llm.components import label_components
from wattloom.llm.frames import sum_over_tasks
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialise_to_scratch

_CELL_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
# Thresholds that need more probes than this are not worth estimating.
_MAX_PROBES = 600
_PAIRS_PER_BATCH = 2**20
_ENTRIES_SCHEMA = "bucket long, value long, stored boolean, probing boolean"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions. ``flips[t]`` holds all masks with at most ``t`` of them set."""

    bits: tuple[int, ...]
    flips: tuple[np.ndarray, ...]

    def project(self, values: np.ndarray) -> np.ndarray:
        return values & np.uint64(sum(1 << bit for bit in self.bits))

    def cells(self, values: np.ndarray) -> np.ndarray:
        """XOR-fold the partition's bits into a histogram bin. Folding commutes with bit flips."""
        bins = np.zeros(len(values), np.int64)
        for i, bit in enumerate(self.bits):
            bins ^= (values.view(np.int64) >> bit & 1) << i % _CELL_BITS
        return bins


def find_hamming_edges(
    values_df: DataFrame, distance: int, max_bucket_size: int = 2_048, min_bits: int = 1
) -> DataFrame:
    """Return edges (node, other) with the same connectivity as all pairs within ``distance`` bits.

    ``values_df`` has one column of distinct longs, ``value``, and is scanned several times. Each
    task reduces its verified pairs to a spanning forest. Neither ``max_bucket_size`` nor
    ``min_bits`` (per bit partition) affects the connected components.
    """
    partitions = choose_bit_partitions(values_df, distance, min_bits)
    entries_df = materialise_to_scratch(
        _entries(
            values_df, partitions, _estimate_costs(values_df, partitions), distance
        )
    )
    sizes_df = entries_df.groupBy("bucket").count()
    flagged_df = lookup(
        entries_df, sizes_df.where(col("count") > max_bucket_size), ["bucket"], "left"
    )
    non_skewed_df = flagged_df.where(isnull("count")).drop("count")
    skewed_df = flagged_df.where(isnotnull("count")).select("value").distinct()
    return _verify_candidates(
        non_skewed_df.unionByName(_build_half_radius_entries(skewed_df, distance)),
        distance,
    )


def choose_bit_partitions(
    values_df: DataFrame, distance: int, min_bits: int = 1
) -> list[BitPartition]:
    """Group correlated bits into partitions wide enough to distinguish the values."""

    def compute_moments(blocks: Iterator[list[pa.Array]]) -> np.ndarray:
        total = np.zeros((65, 65))
        for (block,) in blocks:
            bits = np.column_stack((unpack_bits(block.to_numpy()), np.ones(len(block))))
            total += bits.T @ bits
        return total

    moments = sum_over_tasks(values_df, compute_moments, 65 * 65).reshape(65, 65)
    count = max(moments[64, 64], 1)
    covariance = (
        moments[:64, :64] / count
        - np.outer(moments[64, :64], moments[64, :64]) / count**2
    )
    stddev = np.sqrt(np.diag(covariance)) + 1e-9
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)

    target_partitions = 64 // max(int(count).bit_length(), min_bits)
    num_partitions = min(distance + 1, max(target_partitions, distance // 2 + 1))
    unassigned, partitions = list(range(64)), []
    for remaining in range(num_partitions, 0, -1):
        width, selected = len(unassigned) // remaining, []
        while len(selected) < width:
            affinity = abs_correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(affinity.argmax())))
        probe_counts = np.cumsum(
            [comb(width, num_flips) for num_flips in range(distance + 1)]
        )
        radii = np.flatnonzero(probe_counts <= _MAX_PROBES)
        partitions.append(
            BitPartition(
                tuple(selected),
                tuple(_hamming_ball(selected, radius) for radius in radii),
            )
        )
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and value.

    Costs are indexed as ``costs[partition][threshold, value]``. A threshold ``t`` uses ``t + 1``
    units of a budget of ``distance + 1``; -1 skips the partition at no cost.
    """
    budget = distance + 1
    num_values = costs[0].shape[1]
    min_costs = np.full((budget + 1, num_values), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        option_costs = np.full((len(cost) + 1, *min_costs.shape), np.inf)
        option_costs[0] = min_costs
        for units in range(1, len(cost) + 1):
            option_costs[units, units:] = min_costs[:-units] + cost[units - 1]
        choices.append(option_costs.argmin(axis=0))
        min_costs = option_costs.min(axis=0)
    remaining = np.full(num_values, budget)
    thresholds = []
    for choice in reversed(choices):
        units = choice[remaining, np.arange(num_values)]
        thresholds.append(units - 1)
        remaining -= units
    return np.array(thresholds[::-1])


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Return the 64 bits of each value, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _hamming_ball(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of ``bits`` set, starting with the zero mask."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _estimate_costs(
    values_df: DataFrame, partitions: Sequence[BitPartition]
) -> list[np.ndarray]:
    """Estimate each bit partition's probe and verification cost by threshold and histogram bin."""
    bins = np.arange(2**_CELL_BITS)

    def compute_histograms(blocks: Iterator[list[pa.Array]]) -> np.ndarray:
        total = np.zeros((len(partitions), len(bins)))
        for (block,) in blocks:
            for counts, partition in zip(total, partitions, strict=True):
                counts += np.bincount(
                    partition.cells(block.to_numpy()), minlength=len(bins)
                )
        return total

    histograms = sum_over_tasks(
        values_df, compute_histograms, len(partitions) * len(bins)
    )
    costs = []
    for partition, counts in zip(
        partitions, histograms.reshape(len(partitions), -1), strict=True
    ):
        # Spread a bin's baseline count over all of its keys; attribute any excess to one hot key.
        baseline = np.minimum(counts, np.median(counts))
        per_key = (
            counts - baseline + baseline / 2 ** max(len(partition.bits) - _CELL_BITS, 0)
        )
        candidates = [
            sum(per_key[bins ^ mask] for mask in partition.cells(flips))
            for flips in partition.flips
        ]
        probe_costs = [[_PROBE_COST * (len(flips) - 1)] for flips in partition.flips]
        costs.append(np.add(candidates, probe_costs).astype(np.float32))
    return costs


def _entries(
    values_df: DataFrame,
    partitions: Sequence[BitPartition],
    costs: Sequence[np.ndarray],
    distance: int,
) -> DataFrame:
    """Index each value by its key in every bit partition, and emit probes within its thresholds."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["value"].to_numpy().view(np.uint64)
            value_costs = [
                cost[:, partition.cells(values)]
                for partition, cost in zip(partitions, costs, strict=True)
            ]
            allocation = allocate_thresholds(value_costs, distance)
            for partition_idx, (partition, thresholds) in enumerate(
                zip(partitions, allocation, strict=True)
            ):
                sizes = np.array([len(flips) for flips in partition.flips])[
                    np.maximum(thresholds, 0)
                ]
                flips, repeated = partition.flips[-1][
                    concat_ranges(0, sizes)
                ], np.repeat(values, sizes)
                buckets = mix64(partition.project(repeated ^ flips)) + np.uint64(
                    partition_idx
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets.view(np.int64),
                        "value": repeated.view(np.int64),
                        "stored": flips == 0,
                        "probing": np.repeat(thresholds >= 0, sizes),
                    }
                )

    return values_df.mapInArrow(generate_entries, _ENTRIES_SCHEMA)


def _build_half_radius_entries(values_df: DataFrame, distance: int) -> DataFrame:
    """Emit entries for all keys within half the distance, rounded down to index and up to probe."""
    flips = _hamming_ball(range(64), distance - distance // 2).view(np.int64)
    return values_df.select("value", explode(lit(flips)).alias("flip")).select(
        col("value").bitwiseXOR(col("flip")).alias("bucket"),
        "value",
        (bit_count("flip") <= distance // 2).alias("stored"),
        lit(True).alias("probing"),
    )


def _verify_candidates(entries_df: DataFrame, distance: int) -> DataFrame:
    """Compare each bucket's probes with its stored values, streaming over sorted buckets."""

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            buckets = batch["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            carryover = [batch[last_bucket_start:]]
            yield from _build_spanning_forests(batch[:last_bucket_start], distance)
        for batch in carryover:
            yield from _build_spanning_forests(batch, distance)

    sorted_df = entries_df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(verify_buckets, "node long, other long")


def _build_spanning_forests(
    entries: pa.RecordBatch, distance: int
) -> Iterator[pa.RecordBatch]:
    values, value_ids = np.unique(entries["value"].to_numpy(), return_inverse=True)
    buckets = np.cumsum(is_run_start(entries["bucket"].to_numpy()))
    stored_idx, probe_idx = (
        np.flatnonzero(entries[flag]) for flag in ("stored", "probing")
    )
    starts = np.searchsorted(buckets[stored_idx], buckets[probe_idx])
    sizes = np.searchsorted(buckets[stored_idx], buckets[probe_idx], "right") - starts
    for batch_slice in iter_batch_slices(sizes, _PAIRS_PER_BATCH):
        left = np.repeat(value_ids[probe_idx[batch_slice]], sizes[batch_slice])
        right = value_ids[
            stored_idx[concat_ranges(starts[batch_slice], sizes[batch_slice])]
        ]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= distance
        )
        roots = values[label_components(left[is_match], right[is_match], len(values))]
        yield pa.record_batch(
            {"node": values[roots != values], "other": roots[roots != values]}
        )
