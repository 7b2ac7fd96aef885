"""Shared Spark helpers for running NumPy code on blocks of rows and for lookup joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.functions.cells import column
from wattloom.llm.arrays import iter_batch_slices
from wattloom.operators.joins import lookup, make_unique_column_name

BLOCK_BYTES = 2**19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**24

#: Maps the input columns of a block of rows to output columns.
BlockFunction = Callable[..., Sequence]


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def digest(data: Column | str) -> Column:
    """Return SHA-256 truncated to 96 bits, enough to distinguish a trillion texts."""
    return substring(unhex(sha2(data, 256)), 1, 12)


def blocks(columns: Sequence[pa.Array], target_size: int) -> Iterator[list[pa.Array]]:
    """Split columns into blocks with about ``target_size`` bytes or elements in the first column."""
    first_column = columns[0]
    if pa.types.is_primitive(first_column.type):
        sizes = np.zeros(len(first_column), np.int64)
    else:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        sizes = length_fn(first_column).fill_null(0).to_numpy()
    for row_slice in iter_batch_slices(sizes + 64, target_size):
        yield [values[row_slice] for values in columns]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert NumPy arrays, lists or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the Arrow batch size from Spark's 64 MB default, unless the session already sets it.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_task_blocks(
    batches: Iterator[Sequence[pa.Array]], target_size: int
) -> Iterator[list[pa.Array]]:
    """Split a task's batches into blocks, releasing unused Arrow memory after each batch."""
    for columns in batches:
        yield from blocks(columns, target_size)
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    block_fn: BlockFunction,
    inputs: Sequence[Column],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``block_fn`` to blocks of ``inputs``.

    Only the inputs are sent to Python; all other columns stay in the JVM.
    """
    _limit_arrow_batch_size(df)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_task_blocks(
            (batch.flatten() for batch in batches), block_bytes
        ):
            yield to_record_batch(block_fn(*block), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again in a downstream filter.
    compute_udf = arrow_udf(
        compute_columns, StructType.fromDDL(schema)
    ).asNondeterministic()
    input_struct = struct(*(value.alias(f"input{i}") for i, value in enumerate(inputs)))
    result_col = make_unique_column_name(df, "_computed")
    output_cols = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_blocks(
    df: DataFrame, block_fn: BlockFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``block_fn`` to each block of ``df``. A block may produce any number of rows."""
    _limit_arrow_batch_size(df)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_task_blocks(
            (batch.columns for batch in batches), block_bytes
        ):
            yield to_record_batch(block_fn(*block), arrow_schema)

    return df.mapInArrow(compute_rows, schema)


def sum_over_tasks(
    df: DataFrame,
    task_fn: Callable[[Iterator[list[pa.Array]]], np.ndarray],
    size: int,
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray:
    """Apply ``task_fn`` to each task's blocks and sum the resulting vectors of length ``size``.

    The sum is a Spark aggregation, so the driver collects one vector regardless of task count.
    """
    _limit_arrow_batch_size(df)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_blocks = _iter_task_blocks(
            (batch.columns for batch in batches), block_bytes
        )
        vector = np.ravel(task_fn(task_blocks)).astype(np.float64)
        nonzero_idx = np.flatnonzero(vector)
        yield pa.record_batch({"cell": nonzero_idx, "value": vector[nonzero_idx]})

    partial_sums_df = df.mapInArrow(compute_partial_sums, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matched values as a struct, or null for unmatched rows.
    ``join_keys`` maps each key column of ``lookup_df`` to an expression on ``df``. The lookup
    table is broadcast only if its measured size is small; otherwise hot keys are salted.
    """
    key_aliases = {key: make_unique_column_name(df, f"_{key}") for key in join_keys}
    match_col = make_unique_column_name(df, "_match")
    value_struct = struct(
        *(name for name in lookup_df.columns if name not in join_keys)
    ).alias(match_col)
    left_df = df.withColumns(
        {key_aliases[key]: value for key, value in join_keys.items()}
    )
    right_df = lookup_df.select(
        *(col(key).alias(name) for key, name in key_aliases.items()), value_struct
    )
    joined_df = lookup(left_df, right_df, list(key_aliases.values()), "left")
    return joined_df.withColumns(dict(derive_columns(col(match_col)))).drop(
        match_col, *key_aliases.values()
    )
