"""Deterministic data-parallel training whose result depends only on the input rows.

A model replica trained per partition would vary with the input files, their splits and the cluster
size. Instead, rows are assigned to *shards* and sorted by a seeded hash, then split into blocks at
fixed byte counts. Per-shard results are summed as integers, so aggregation order does not matter.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from wattloom.llm.arrays import is_run_start
from wattloom.llm.frames import sum_over_tasks

#: A batch of rows, stored as one Arrow array per column.
Block = list[pa.Array]

_SHARDS_PER_TASK = 2


def sum_over_shards(
    df: DataFrame,
    n_shards: int,
    compute: Callable[[Iterator[Block]], np.ndarray],
    size: int,
    block_bytes: int,
) -> np.ndarray:
    """Apply ``compute`` to each shard's blocks and sum the resulting vectors of length ``size``.

    The first column of ``df`` must be binary. Its ``draw`` column must be a hash that differs
    between distinct rows, and is not passed to ``compute``. Each vector is rounded to integers, so
    the sum is exact up to 2**53.
    """

    def sum_partition(batches: Iterator[Block]) -> np.ndarray:
        total = np.zeros(size)
        for _, shard_chunks in groupby(
            _split_batches_by_block(batches, block_bytes), itemgetter(0)
        ):
            total += np.rint(
                compute(
                    _concat_chunks(chunks)
                    for _, chunks in groupby(shard_chunks, itemgetter(1))
                )
            )
        return total

    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_shards, max(shuffle_partitions, n_shards // _SHARDS_PER_TASK))
    sharded = df.withColumn("shard", pmod("draw", lit(n_shards)))
    # Hash-partitioning the shards would cause skew, giving some tasks several times more work.
    partitioned = sharded.repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
    ordered = partitioned.sortWithinPartitions("shard", "draw").drop("draw")
    return sum_over_tasks(ordered, sum_partition, size)


def _split_batches_by_block(
    batches: Iterator[Block], block_bytes: int
) -> Iterator[tuple[int, int, Block]]:
    """Yield (shard id, block id, columns) chunks. Block ids do not depend on batch boundaries."""
    shard = bytes_seen = None
    for *columns, shard_col in batches:
        shard_ids = shard_col.to_numpy()
        sizes = pc.binary_length(columns[0]).to_numpy() + 64
        for rows in _find_run_slices(shard_ids):
            if shard_ids[rows.start] != shard:
                shard, bytes_seen = shard_ids[rows.start], 0
            block_ids = (
                bytes_seen + np.cumsum(sizes[rows]) - sizes[rows]
            ) // block_bytes
            bytes_seen += sizes[rows].sum()
            for chunk in _find_run_slices(block_ids):
                yield shard, block_ids[chunk.start], [
                    values[rows][chunk] for values in columns
                ]


def _find_run_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_run_start(values)), len(values)])
    ]


def _concat_chunks(chunks: Iterator[tuple[int, int, Block]]) -> Block:
    return [
        pa.concat_arrays(parts) for parts in zip(*(columns for _, _, columns in chunks))
    ]
