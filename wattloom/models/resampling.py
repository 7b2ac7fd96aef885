"""Block-bootstrap confidence intervals for the difference in error between models.

Errors within a day are correlated across hours and sites, so whole days are resampled. One pass
aggregates the examples into daily error sums. All resamples are then drawn at once by hashing and
joined to those sums, so the draws are independent of row order and partitioning.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    percentile,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.models.base import SEED
from wattloom.models.examples import TARGET
from wattloom.operators.joins import lookup
from wattloom.operators.windows import with_global_windows, sum_before
from wattloom.sources.workspace import materialise_to_scratch

# Each metric is mean(abs(error) ** p) ** (1 / p) for its exponent p.
_METRIC_EXPONENTS = {"mae": 1, "rmse": 2}


def bootstrap_gap_intervals(
    examples: DataFrame,
    predictions: Mapping[str, Column],
    resample_count: int = 2_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return the MAE and RMSE differences for each pair of models, with confidence intervals.

    ``gap_mw`` is the error of ``model_a``, whose name sorts first, minus that of ``model_b``. Only
    examples with a prediction from every model are used; if there are none, the result is empty.
    Each resample draws the original number of days with replacement and is shared by all models.
    ``low_mw`` and ``high_mw`` bound the percentile interval, and a difference is ``significant``
    if that interval excludes zero.
    """
    if len(predictions) < 2:
        raise ValueError("A gap needs two models.")
    model_names = sorted(predictions)
    daily_errors = materialise_to_scratch(
        _aggregate_daily_errors(examples, [predictions[name] for name in model_names])
    )
    day_count = daily_errors.count()
    sum_exprs = (
        F.sum(name).alias(name) for name in daily_errors.columns if name != "day_no"
    )
    sampled_days = _draw_bootstrap_samples(
        daily_errors, day_count, resample_count, seed
    )
    totals = (
        lookup(sampled_days, daily_errors, ["day_no"], skewed=False)
        .groupBy("resample")
        .agg(*sum_exprs)
    )

    def compute_metric(metric: str, model_idx: int) -> Column:
        return (col(f"{metric}{model_idx}") / col("example_count")) ** (
            1 / _METRIC_EXPONENTS[metric]
        )

    gaps = [
        struct(
            *map(lit, (metric, model_names[a], model_names[b])),
            compute_metric(metric, a) - compute_metric(metric, b),
        )
        for metric in _METRIC_EXPONENTS
        for a, b in combinations(range(len(model_names)), 2)
    ]
    group_cols = ("metric", "model_a", "model_b")
    tail_probability = (1 - confidence) / 2
    resampled_gap = when(col("resample") > 0, col("gap"))
    return (
        totals.select(
            "resample", "example_count", inline(array(*gaps)).alias(*group_cols, "gap")
        )
        .groupBy(*group_cols)
        .agg(
            min_by("example_count", "resample").alias("example_count"),
            lit(day_count).cast("long").alias("day_count"),
            min_by("gap", "resample").alias("gap_mw"),
            percentile(resampled_gap, tail_probability).alias("low_mw"),
            percentile(resampled_gap, 1 - tail_probability).alias("high_mw"),
        )
        .withColumn("significant", (col("low_mw") > 0) | (col("high_mw") < 0))
    )


def _aggregate_daily_errors(
    examples: DataFrame, predictions: list[Column]
) -> DataFrame:
    """Return ``example_count`` and error sums by metric and model, per zero-based ``day_no``."""
    errors = {
        f"error{i}": F.abs(prediction - col(TARGET))
        for i, prediction in enumerate(predictions)
    }
    sum_exprs = (
        F.sum(col(error_col) ** exponent).alias(f"{metric}{model_idx}")
        for metric, exponent in _METRIC_EXPONENTS.items()
        for model_idx, error_col in enumerate(errors)
    )
    daily_errors = (
        examples.withColumns(errors)
        .dropna(subset=list(errors))
        .groupBy(col("slot").cast("date").alias("day"))
        .agg(count("*").alias("example_count"), *sum_exprs)
    )
    return with_global_windows(daily_errors, ["day"], day_no=sum_before(lit(1))).drop(
        "day"
    )


def _draw_bootstrap_samples(
    daily_errors: DataFrame, day_count: int, resample_count: int, seed: int
) -> DataFrame:
    """Return the sampled ``day_no`` values per ``resample``. Resample 0 is the original sample."""
    draw_idx = explode(sequence(lit(0).cast("long"), lit(max(day_count, 1) - 1)))
    sampled_day = pmod(
        xxhash64(lit(seed).cast("long"), "id", "turn"), lit(max(day_count, 1))
    )
    day_no = when(col("id") > 0, sampled_day).otherwise(col("turn"))
    draws = daily_errors.sparkSession.range(resample_count + 1).withColumn(
        "turn", draw_idx
    )
    return draws.select(col("id").alias("resample"), day_no.alias("day_no"))
