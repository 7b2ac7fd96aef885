"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source supplies a share of the word budget proportional to its weight, capped at ``max_epochs``
passes. Sources over the cap are clamped and the excess is redistributed by weight until none
exceeds it. Every document is repeated once per full epoch of its source. For the final partial
epoch, documents are ordered by a seeded hash and sampled up to the cutoff closest to the target.

The plan has one row per source and is computed from word counts without shuffling any text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattloom.functions.cells import column
from wattloom.llm.frames import with_lookup_columns
from wattloom.llm.words import WORD_PATTERN
from wattloom.operators.joins import lookup, make_unique_column_name
from wattloom.sources.workspace import materialise_to_scratch

# Narrow down the cutoff by bucketing on the first 10 and then 20 bits of the sampling hash, so that
# no task sorts more than a millionth of a source.
_BUCKET_BITS = (10, 20)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by name with nulls last."""
    sources_df = docs.select(column(source).cast("string").alias("source")).distinct()
    order = col("source").asc_nulls_last()
    partitioned_df = materialise_to_scratch(
        sources_df.repartitionByRange(order).withColumn("part", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = broadcast(
        partitioned_df.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    index = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(value) for value in cycle]), (index % len(cycle)).cast("int")
    )
    return partitioned_df.join(offsets_df, "part").select(
        "source", weight.alias("weight")
    )


def with_repetitions(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repetitions`` columns to each document.

    Sizes are word counts. ``weights`` has the columns ``source`` and ``weight``, and the budget is
    ``budget_share`` times the total word count. Each source is within half a document of its
    target.

    Null is treated as a regular source. Sources with no positive weight or no words are not
    sampled. If the caps sum to less than the budget, every source stops at its cap. Null and empty
    texts have size 0, and long texts are not truncated. Duplicate rows are all counted; rows with
    the same source and key, including a null key, are sampled together. Empty input gives an empty
    result.
    """
    size = coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0)).cast("long")
    sample_hash = xxhash64(lit(seed), column(key))
    source_key = _pool(column(source))

    candidates_df = materialise_to_scratch(
        docs.select(
            source_key.alias("pool"), sample_hash.alias("draw"), size.alias("size")
        )
    )
    source_weights_df = weights.groupBy(_pool(col("source")).alias("pool")).agg(
        F.sum(when(col("weight") > 0, col("weight").cast("double"))).alias("weight")
    )
    sizes_df = candidates_df.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources_df = materialise_to_scratch(
        sizes_df.join(source_weights_df, "pool", "left").fillna({"weight": 0.0})
    )
    targets_df = _allocate_targets(sources_df, budget_share, max_epochs)

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    cutoffs_df = _compute_cutoffs(
        candidates_df, targets_df.select("pool", remainder.alias("room"))
    )
    plan_df = targets_df.select(
        "pool", "source_size", "target", full_epochs.alias("whole")
    )

    def derive_columns(source_plan: Column) -> dict[str, Column]:
        extra_repetition = when(sample_hash <= source_plan["cutoff"], 1).otherwise(0)
        return {
            "size": size,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "repetitions": source_plan["whole"] + extra_repetition,
        }

    return with_lookup_columns(
        docs,
        plan_df.join(cutoffs_df, "pool", "left"),
        {"pool": source_key},
        derive_columns,
    )


def mix_corpus(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row, unchanged, the number of times computed by :func:`with_repetitions`."""
    row_col = make_unique_column_name(docs, "_row")
    planned_df = with_repetitions(
        docs.withColumn(row_col, struct("*")), weights, **options
    )
    repeats = explode(array_repeat(lit(0), col("repetitions").cast("int")))
    return planned_df.select(row_col, repeats).select(f"{row_col}.*")


def _pool(source: Column) -> Column:
    """Build a non-null join key for a source."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _allocate_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    ``level`` is the number of words per unit of weight and never decreases.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-14):
            return sources_df.withColumn("target", least(weight * level, cap))
        level = next_level


def _compute_cutoffs(candidates_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Return each source's sampling cutoff for the partial epoch.

    This is the largest hash with at least half of its words inside the remaining budget (``room``).
    """
    words = col("words")
    prior_words = (
        F.sum(words).over(Window.partitionBy("pool").orderBy("stretch")) - words
    )
    selected_dfs = []
    for bits in (*_BUCKET_BITS, 64):
        candidates_df = candidates_df.withColumn(
            "stretch", shiftright("draw", 64 - bits)
        )
        totals_df = candidates_df.groupBy("pool", "stretch").agg(
            F.sum("size").alias("words"), F.max("draw").alias("draw")
        )
        buckets_df = totals_df.join(budgets_df, "pool").withColumn(
            "room", col("room") - prior_words
        )
        eligible_df = buckets_df.where(col("room") > 0)
        if bits < 64:
            eligible_df = materialise_to_scratch(eligible_df)
            boundary_df = eligible_df.where(words > col("room"))
            candidates_df = lookup(
                candidates_df,
                boundary_df.select("pool", "stretch"),
                ["pool", "stretch"],
            )
            budgets_df = boundary_df.select("pool", "room")
        selected_dfs.append(
            eligible_df.where(words * (1 if bits < 64 else 0.5) <= col("room"))
        )
    return (
        reduce(DataFrame.union, selected_dfs)
        .groupBy("pool")
        .agg(F.max("draw").alias("cutoff"))
    )
