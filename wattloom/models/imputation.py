"""Imputation of missing values from the other columns of a row, using a multivariate normal model.

Rows with the same missing columns share a *missingness pattern*. Expectation-maximisation (EM) only
needs each pattern's sufficient statistics (count, sums and sums of products), so Spark aggregates
the table once and all iterations run on that summary. Within a pattern, the conditional mean of a
missing value is linear in the observed values, so imputation is one join with a small table of
coefficients.

The sizes of the summary and the coefficient table are bounded by the number of patterns, which
depends on the column count rather than the row count.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    stddev_pop,
    when,
    xxhash64,
)

from wattloom.functions.cells import sum_columns, column, nan_to_null
from wattloom.functions.scores import (
    regression_metrics,
    exact_mean,
    rmse,
    has_multiple_values,
)
from wattloom.models.base import SEED
from wattloom.sources.files import read_json, write_json
from wattloom.sources.tables import create_small_dataframe

MAX_COLUMNS = 14
RIDGE = 1e-4
_MAX_ITERATIONS = 200_000
_CONVERGENCE_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointNormal:
    """The ``mean`` and ``covariance`` of the non-constant columns, standardised by ``scales``.

    ``centres`` holds the mean of every column, or None if all of its values were missing.
    """

    centres: dict[str, float | None]
    scales: dict[str, float]
    mean: list[float]
    covariance: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the distribution as ``model.json`` in the directory ``path``."""
        write_json(spark, f"{path}/model.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JointNormal":
        """Load a saved distribution."""
        return cls(**read_json(spark, f"{path}/model.json"))


def fit(df: DataFrame, columns: Sequence[str], ridge: float = RIDGE) -> JointNormal:
    """Fit a multivariate normal to ``columns`` in two passes, including incomplete rows.

    Each iteration adds ``ridge`` to the variances to handle collinear columns. Columns that are
    constant or entirely missing are excluded from the fit.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The patterns of more than {MAX_COLUMNS} columns may be too many."
        )

    def mean_and_stddev(value: Column) -> Column:
        return array(
            exact_mean(value), when(has_multiple_values(value), stddev_pop(value))
        )

    column_stats = dict(
        zip(
            columns,
            df.agg(*(mean_and_stddev(_as_double(name)) for name in columns)).first(),
        )
    )
    centres = {name: centre for name, (centre, _) in column_stats.items()}
    scales = {name: scale for name, (_, scale) in column_stats.items() if scale}
    if not scales:
        return JointNormal(centres, scales, [], [])
    mean, covariance = _run_em(*_compute_pattern_moments(df, centres, scales), ridge)
    return JointNormal(centres, scales, mean.tolist(), covariance.tolist())


def impute_missing(
    df: DataFrame, model: JointNormal, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per missing value, with its imputed value and the ``passthrough_cols``.

    ``filled_value`` and ``filled_std`` are the conditional mean and standard deviation given the
    row's ``known_count`` observed values. A constant column yields its value and 0, and an entirely
    missing column yields nulls. ``df`` may contain rows and patterns not seen during fitting.
    """
    inputs = _standardise_inputs(model.centres, model.scales)
    incomplete_df = df.select(
        *passthrough_cols, _pattern(list(model.centres)), *inputs
    ).where("_pattern > 0")
    patterns = [
        pattern for (pattern,) in incomplete_df.select("_pattern").distinct().collect()
    ]
    coefficients_df = create_small_dataframe(
        df.sparkSession,
        _compute_imputation_coefficients(model, np.array(patterns, int)),
        "_pattern int, column_name string, known_count int, _weights array<double>, "
        "filled_std double",
    )
    imputed = sum_columns(
        get("_weights", i) * col(f"_input{i}") for i in range(len(inputs))
    )
    return incomplete_df.join(broadcast(coefficients_df), "_pattern").select(
        *passthrough_cols,
        "column_name",
        "known_count",
        imputed.alias("filled_value"),
        "filled_std",
    )


def hidden_cell_errors(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mask_one_in: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Score imputation per column by masking observed values and fitting a model on the rest.

    About one in ``mask_one_in`` values is masked, selected by a hash of the row's ``keys``.
    ``mean_rmse`` is the error of a mean-imputation baseline, and ``coverage`` is the fraction of
    masked values within their 95% prediction interval.
    """

    def mask_column(name: str) -> Column:
        return when(
            xxhash64(lit(seed), lit(name), *keys) % mask_one_in != 0, _as_double(name)
        )

    def to_column_map(values: Sequence[Column]) -> Column:
        return map_from_arrays(lit(list(columns)), array(*values).cast("array<double>"))

    original_values = to_column_map([_as_double(name) for name in columns]).alias(
        "_known"
    )
    masked_df = df.select(
        original_values, *(mask_column(name).alias(name) for name in columns)
    )
    model = fit(masked_df, columns)
    actual = col("_known")[col("column_name")]
    imputed = col("filled_value")
    mean = to_column_map([lit(centre) for centre in model.centres.values()])[
        col("column_name")
    ]
    is_covered = F.abs(imputed - actual) <= col("filled_std") * NormalDist().inv_cdf(
        0.975
    )
    return (
        impute_missing(masked_df, model, ["_known"])
        .where(actual.isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("hidden_count"),
            *regression_metrics(imputed, actual, "bias", "mae", "rmse"),
            rmse(mean, actual).alias("mean_rmse"),
            avg(is_covered.cast("int")).alias("coverage"),
        )
    )


def _as_double(name: str) -> Column:
    return nan_to_null(column(name).cast("double"))


def _pattern(columns: Sequence[str]) -> Column:
    """Return a bitmask with one bit per column, set where the value is missing."""
    bits = (
        _as_double(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(columns)
    )
    return sum_columns(bits).alias("_pattern")


def _decode_presence_mask(patterns: np.ndarray, column_count: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(column_count) & 1 == 0


def _standardise_inputs(centres: dict, scales: dict) -> list[Column]:
    """Return an intercept term of 1, then each non-constant column's z-score (0 if missing)."""
    z_scores = (
        (_as_double(name) - centres[name]) / scale for name, scale in scales.items()
    )
    inputs = [lit(1.0), *(coalesce(value, lit(0.0)) for value in z_scores)]
    return [value.alias(f"_input{i}") for i, value in enumerate(inputs)]


def _compute_pattern_moments(
    df: DataFrame, centres: dict, scales: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's presence mask and the summed outer products of its inputs."""
    input_count = len(scales) + 1
    row_idx, col_idx = np.triu_indices(input_count)
    sum_exprs = (expr(f"sum(_input{a} * _input{b})") for a, b in zip(row_idx, col_idx))
    inputs = df.select(_pattern(list(scales)), *_standardise_inputs(centres, scales))
    summary = inputs.groupBy("_pattern").agg(*sum_exprs).toArrow().sort_by("_pattern")
    patterns, *upper_triangle = (values.to_numpy() for values in summary.columns)
    products = np.zeros((len(patterns), input_count, input_count))
    products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = np.transpose(
        upper_triangle
    )
    return _decode_presence_mask(patterns, len(scales)), products


def _compute_conditionals(
    mean: np.ndarray, covariance: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's conditional-mean coefficient matrix and conditional covariance."""
    both_present = present[:, :, None] & present[:, None, :]
    slopes = covariance @ (
        np.linalg.inv(np.where(both_present, covariance, np.eye(len(mean))))
        * both_present
    )
    return np.dstack((mean - slopes @ mean, slopes)), covariance - slopes @ covariance


def _run_em(
    present: np.ndarray, products: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM until convergence, starting from zero mean and identity covariance."""
    products = products / products[:, 0, 0].sum()
    mean = np.zeros(present.shape[1])
    covariance = np.eye(present.shape[1])
    for _ in range(_MAX_ITERATIONS):
        coefficients, conditional_cov = _compute_conditionals(mean, covariance, present)
        cross_moments = coefficients @ products
        new_mean = cross_moments[:, :, 0].sum(axis=0)
        second_moments = (
            cross_moments @ coefficients.transpose(0, 2, 1)
            + conditional_cov * products[:, :1, :1]
        )
        raw_covariance = second_moments.sum(axis=0) - np.outer(new_mean, new_mean)
        new_covariance = (raw_covariance + raw_covariance.T) / 2 + ridge * np.eye(
            len(mean)
        )
        max_change = max(
            np.abs(new_mean - mean).max(), np.abs(new_covariance - covariance).max()
        )
        mean, covariance = new_mean, new_covariance
        if max_change < _CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "The joint distribution still moved by %g in its last iteration", max_change
        )
    return mean, covariance


def _compute_imputation_coefficients(
    model: JointNormal, patterns: np.ndarray
) -> list[tuple]:
    """Return the weights and conditional standard deviation per pattern and missing column."""
    columns = list(model.centres)
    fitted_columns = list(model.scales)
    present = _decode_presence_mask(patterns, len(columns))
    covariance = np.reshape(model.covariance, (len(fitted_columns),) * 2)
    fitted_present = present[:, [columns.index(name) for name in fitted_columns]]
    coefficients, conditional_cov = _compute_conditionals(
        np.array(model.mean), covariance, fitted_present
    )
    intercept_basis = np.eye(len(fitted_columns) + 1)[0]

    def get_weights_and_stddev(pattern_idx: int, name: str) -> tuple:
        centre = model.centres[name]
        if name not in fitted_columns:
            return (None, None) if centre is None else (centre * intercept_basis, 0.0)
        i = fitted_columns.index(name)
        scale = model.scales[name]
        return (
            centre * intercept_basis + scale * coefficients[pattern_idx, i],
            scale * conditional_cov[pattern_idx, i, i] ** 0.5,
        )

    return [
        (
            patterns[pattern_idx],
            columns[col_idx],
            present[pattern_idx].sum(),
            *get_weights_and_stddev(pattern_idx, columns[col_idx]),
        )
        for pattern_idx, col_idx in np.argwhere(~present)
    ]
