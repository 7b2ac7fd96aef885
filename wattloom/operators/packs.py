"""Apply NumPy functions to many small groups of rows.

``applyInArrow`` incurs a Python round trip per group. Here Spark first aggregates each group into
one row of arrays (a *pack*), and a task receives thousands of these rows per batch. A pack is held
in memory as a single value, so its grouping keys must bound its size, e.g. a site and a date range.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

_BATCH_BYTES = 2**22


def pack(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collect each group into one row with an array per column, sorted by the first column.

    Array columns are flattened. Values must not be null.
    """
    sorted_structs = sort_array(collect_list(struct(*columns))).alias("_members")
    arrays = {name: col("_members")[name] for name in columns}
    nested_columns = (
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    )
    arrays |= {name: flatten(arrays[name]) for name in nested_columns}
    return df.groupBy(*keys).agg(sorted_structs).withColumns(arrays).drop("_members")


def map_packs(
    packed_df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each pack, returning ``passthrough_cols`` and then the ``schema`` columns.

    ``func`` receives the pack's ``input_cols`` as scalars and NumPy arrays, and yields tuples of
    columns with one entry per output row. A 2D array becomes an array column, and NaN becomes null.
    """
    output_schema = StructType(
        [
            *(packed_df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(schema),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_index, args in enumerate(
            zip(*(_unpack_column(batch[name]) for name in input_cols))
        ):
            for columns in func(*args):
                passthrough_arrays = [
                    pa.repeat(batch[name][row_index], len(columns[0]))
                    for name in passthrough_cols
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *map(_to_arrow, columns)], arrow_schema
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            result for batch in batches for result in process_batch(batch)
        )

    return packed_df.select(
        *dict.fromkeys((*passthrough_cols, *input_cols))
    ).mapInArrow(process_partition, output_schema)


def _unpack_column(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    end_offsets = np.cumsum(column.value_lengths().to_numpy())
    return np.split(column.flatten().to_numpy(zero_copy_only=False), end_offsets)[:-1]


def _to_arrow(column: Sequence) -> pa.Array:
    values = np.asarray(column)
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small record batches into batches of a few MB."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
