"""Aggregate expressions for forecast error metrics and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

METRIC_NAMES = ("mae", "mse", "rmse", "r2")


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether a group has two different values.

    A computed variance cannot tell: merging partial results may leave a trace above zero.
    """
    return F.min(value) < F.max(value)


def exact_mean(value: Column) -> Column:
    """Compute the group mean, with no rounding error when all values are equal."""
    return when(has_multiple_values(value), avg(value)).otherwise(F.min(value))


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, returning exactly 0 when all values are equal."""
    return stddev_samp(value) * has_multiple_values(value).cast("int")


def rmse(predicted: Column, actual: Column) -> Column:
    """Compute the root mean squared error of a group."""
    return sqrt(avg((predicted - actual) * (predicted - actual)))


def regression_metrics(
    predicted: Column, actual: Column, *metric_names: str
) -> list[Column]:
    """Build the requested aggregates: any of ``bias``, ``mae``, ``mse``, ``rmse`` and ``r2``.

    Rows where either value is null are ignored. ``r2`` is 1 - SSE/SST, so unlike a squared
    correlation it penalises bias. It is null if the actual values are constant.
    """
    error = predicted - actual
    paired_actual = when(predicted.isNotNull(), actual)
    mse = avg(error * error)
    metrics = {
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": rmse(predicted, actual),
        "r2": when(
            has_multiple_values(paired_actual),
            1 - try_divide(mse, var_pop(paired_actual)),
        ),
    }
    return [metrics[name].alias(name) for name in metric_names]


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of complete pairs; null if either column is constant.

    Spark's built-in ``corr`` raises an error on a constant column in ANSI mode.
    """
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
