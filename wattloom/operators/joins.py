"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from wattloom.functions.cells import column
from wattloom.sources.workspace import checkpoint_with_metric

BROADCAST_BYTES_SETTING = "spark.wattloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Hash partitioning distributes a hot key's splits unevenly, so size each at a fraction of a task.
_SPLITS_PER_TASK = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
    large: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key (inner, left, semi or anti).

    The table is checkpointed and sized in one pass. If it fits the broadcast limit, it is
    broadcast to avoid shuffling ``rows``. Otherwise a sort-merge join is used, with hot keys
    salted. Pass ``skewed=False`` to skip salting when the keys of ``rows`` cannot be skewed. Pass
    ``large=True`` to go straight to the shuffle join without checkpointing or sizing the table.
    """
    if not large:
        row_bytes = sum(map(_cell_bytes, table.schema.fields), lit(16))
        table, table_bytes = checkpoint_with_metric(table, F.sum(row_bytes))
        broadcast_limit = rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        if table_bytes <= int(broadcast_limit):
            return rows.join(broadcast(table), list(on), how)
    if skewed:
        key_counts_df = rows.groupBy(*on).agg(count("*").alias("_rows"))
        return salted_join(
            rows,
            table,
            list(on),
            how,
            *checkpoint_with_metric(key_counts_df, F.sum("_rows")),
        )
    return rows.join(table.hint("merge"), list(on), how)


def balanced_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides. Each side is read twice.

    A key's cost is its input rows plus its output pairs. A key costing more than a quarter of an
    average task is split over a 2D salt grid: each row is salted on one axis and replicated along
    the other, so every pair matches in exactly one cell. There are at most four hot keys per
    task, which bounds the broadcast size.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_dfs = [
        df.select(*on, lit(i).alias("_side")) for i, df in enumerate((left, right))
    ]
    left_count = col("_lefts")
    right_count = col("_rights")
    key_costs_df, total_cost = checkpoint_with_metric(
        DataFrame.union(*tagged_dfs)
        .groupBy(*on)
        .agg(F.sum(1.0 - col("_side")).alias("_lefts"), F.sum("_side").alias("_rights"))
        .withColumn("_work", left_count + right_count + left_count * right_count),
        F.sum("_work"),
    )
    num_splits = col("_work") / max(total_cost / (_SPLITS_PER_TASK * num_partitions), 1)
    left_splits = least(
        ceil(sqrt(num_splits * (left_count + 1) / (right_count + 1))), ceil(num_splits)
    )
    grid_shape = array(left_splits, ceil(num_splits / left_splits))
    hot_keys_df = key_costs_df.where(num_splits > 1).select(
        *on, grid_shape.alias("_grid")
    )

    def salt_and_replicate(rows: DataFrame, salt_axis: int) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(get("_grid", axis), lit(1)) for axis in (salt_axis, 1 - salt_axis)
        )
        salted_df = (
            rows.join(broadcast(hot_keys_df), list(on), "left")
            .withColumn(f"_line{salt_axis}", pmod(_deterministic_salt(rows), num_salts))
            .withColumn(
                f"_line{1 - salt_axis}", explode(sequence(lit(0), num_replicas - 1))
            )
        )
        # An explicit count stops AQE from coalescing small partitions that produce many pairs.
        return salted_df.drop("_grid").repartition(
            num_partitions, *on, "_line0", "_line1"
        )

    joined_df = salt_and_replicate(left, 0).join(
        salt_and_replicate(right, 1).hint("merge"), [*on, "_line0", "_line1"]
    )
    return joined_df.drop("_line0", "_line1")


def make_unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that collides with no existing column, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def _cell_bytes(field: StructField) -> Column:
    """Estimate a value's size in bytes. Unlike Spark, use the actual string and array lengths."""
    if isinstance(field.dataType, StringType | BinaryType):
        content = column(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(8)
    else:
        content = to_json(array(column(field.name)))
    return 8 + coalesce(octet_length(content), lit(0)).cast("long")


def _deterministic_salt(rows: DataFrame) -> Column:
    """Hash each row with its partition id, so duplicates across partitions get different salts.

    Unlike a random salt, this is stable when a retried task reads its rows in a different order.
    """
    hashable_cols = [
        column(field.name)
        for field in rows.schema
        if "map<" not in field.simpleString()
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    key_counts_df: DataFrame,
    total_rows: int,
) -> DataFrame:
    """Join, salting keys larger than an average shuffle partition in proportion to their size.

    ``key_counts_df`` holds each key's row count (``_rows``) out of ``total_rows`` and may omit
    small keys. There are fewer hot keys than partitions, which bounds the broadcast size.
    """
    salt_col = make_unique_column_name(rows, "_salt")
    num_salts_col = make_unique_column_name(rows, "_ways")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(total_rows, 1) / num_partitions
    hot_keys_df = broadcast(
        key_counts_df.where(col("_rows") > rows_per_partition).select(
            *on,
            ceil(col("_rows") / rows_per_partition * _SPLITS_PER_TASK).alias(
                num_salts_col
            ),
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))
    salted_df = rows.join(hot_keys_df, on, "left").withColumn(
        salt_col, pmod(_deterministic_salt(rows), num_salts)
    )
    replicated_df = table.join(hot_keys_df, on, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col).hint("merge"), [*on, salt_col], how)
        .drop(salt_col)
    )
