"""Huber and quantile regression by iteratively reweighted least squares (IRLS).

These losses have a bounded derivative (the ``pull`` column), so an outlier has no more influence
than any other large error. Their kinks are smoothed by a parameter (``blur``) that decreases as
the fit converges. Each iteration runs two aggregations, shared by all losses being fitted:

1. The normal equations, weighted by the curvature of the smoothed loss, give a search direction.
2. A line search evaluates the directional derivative at several step sizes to choose the step.

The second also yields a dual feasible point, whose objective is a lower bound on the loss. The
solver stops when the duality gap is within tolerance, which certifies the accuracy of the fit.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from wattloom.functions.cells import sum_columns
from wattloom.models.examples import DAY_AHEAD, TARGET, Task
from wattloom.models.linear import LinearModel, Moments
from wattloom.sources.workspace import materialise_to_scratch

MAX_ITERATIONS = 100
_STEP_SIZES = (0, 4**-5, 4**-4, 4**-3, 4**-2, 0.25, 0.5, 1, 2, 4)
_SMOOTHING_FACTOR = 0.25
_NEGLIGIBLE_LOSS = 5e-7

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loss:
    """A loss whose derivative is ``residual / softness``, clipped to ``[low, high]``.

    ``tolerance`` is the maximum relative gap between a fit's mean loss and the optimum.
    """

    name: str
    low: float
    high: float
    softness: float
    tolerance: float

    def __post_init__(self) -> None:
        if not self.low < 0 < self.high:
            raise ValueError(
                "A loss must fall up to a residual of zero, and rise after it."
            )

    def of(self, residual: Column) -> Column:
        """Return the loss for each residual (actual minus predicted)."""
        return _loss(residual, *map(lit, (self.low, self.high, self.softness)))


def huber(threshold: float) -> Loss:
    """Return the Huber loss: half the squared residual up to ``threshold``, and linear beyond."""
    return Loss("huber", -threshold, threshold, softness=1.0, tolerance=5e-6)


def quantile(level: float) -> Loss:
    """Return the pinball loss, which is minimised by predicting the ``level`` quantile."""
    return Loss(f"q{100 * level:02g}", level - 1, level, softness=0.0, tolerance=5e-4)


@dataclass(frozen=True)
class Robust:
    """Estimator that fits a :class:`LinearModel` by minimising the mean ``loss``."""

    loss: Loss
    features: tuple[str, ...] = DAY_AHEAD.features

    model_type = "Linear regression with a loss of bounded slope"
    is_random = False

    @property
    def name(self) -> str:
        """The name of the loss."""
        return self.loss.name

    def hyperparameters(self) -> dict:
        """Return the hyperparameters for the model card."""
        return {
            "features": list(self.features),
            "intercept": True,
            "loss": asdict(self.loss),
        }

    def for_task(self, task: Task) -> "Robust":
        """Return a copy of this estimator that uses the features of ``task``."""
        return replace(self, features=task.features)

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit a model on the training examples."""
        return fit_for_losses(train_df, self.features, [self.loss])[0]

    def load(self, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved linear model."""
        return LinearModel.load(spark, path)


def fit_for_losses(
    train_df: DataFrame, features: Sequence[str], losses: Sequence[Loss]
) -> list[LinearModel]:
    """Fit one model per loss, sharing the passes over the training data.

    Constant features get weight 0, and duplicate features share their weight. If the training data
    is empty, every model predicts null.
    """
    moments = Moments.of(
        train_df.withColumn("everything", lit(0)), ["everything"], features
    )
    initial_model = moments.fit()
    if initial_model.intercept is None:
        return [initial_model] * len(losses)

    # Refine the least-squares fit along whitened axes to keep the linear systems well conditioned.
    axes = [
        LinearModel(1.0, dict.fromkeys(features, 0.0)),
        *moments.uncorrelated_axes(),
    ]
    coordinates = [axis.prediction().alias(f"axis{i}") for i, axis in enumerate(axes)]
    residual = (col(TARGET) - initial_model.prediction()).alias("error")
    whitened_df = materialise_to_scratch(train_df.select(residual, *coordinates))
    residual_stddev = whitened_df.agg(stddev_pop("error")).first()[0] + _NEGLIGIBLE_LOSS
    solvers = [
        _SolverState(loss, len(axes), residual_stddev * _SMOOTHING_FACTOR)
        for loss in losses
    ]

    reweighting_pass, line_search_pass, active = (
        _build_reweighting_pass(len(axes)),
        _build_line_search_pass(len(axes)),
        solvers,
    )
    for _ in range(MAX_ITERATIONS):
        for solver, stats in zip(
            active, reweighting_pass.run(whitened_df, active), strict=True
        ):
            solver.aim(stats)
        for solver, stats in zip(
            active, line_search_pass.run(whitened_df, active), strict=True
        ):
            solver.advance(stats)
        if not (active := [solver for solver in active if not solver.is_done]):
            break
    for solver in active:
        duality_gap = solver.least_loss - solver.bound
        log.warning(
            "The loss of %s may be %g above the least possible",
            solver.loss.name,
            duality_gap,
        )
    return [initial_model.plus(axes, solver.best) for solver in solvers]


class _SolverState:
    """State for one loss: the current iterate (``place``), the ``best`` one and a lower bound."""

    def __init__(self, loss: Loss, size: int, blur: float) -> None:
        self.loss, self.blur = loss, blur
        self.place = self.direction = self.best = np.zeros(size)
        self.least_loss, self.bound = np.inf, 0.0

    @property
    def is_done(self) -> bool:
        return (
            self.least_loss <= self.bound * (1 + self.loss.tolerance) + _NEGLIGIBLE_LOSS
        )

    def settings(self) -> dict[str, float]:
        """Return the solver parameters used by the aggregation passes."""
        return {
            **{name: getattr(self.loss, name) for name in ("low", "high", "softness")},
            "blur": self.blur,
            **{f"place{i}": value for i, value in enumerate(self.place)},
            **{f"direction{i}": value for i, value in enumerate(self.direction)},
        }

    def aim(self, stats: Row) -> None:
        """Solve the weighted normal equations for the search direction."""
        if stats.loss < self.least_loss:
            self.least_loss, self.best = stats.loss, self.place
        hessian = np.zeros((len(self.place),) * 2)
        hessian[np.triu_indices(len(hessian))] = stats.products
        self.direction = np.linalg.lstsq(hessian + np.triu(hessian, 1).T, stats.pulls)[
            0
        ]

    def advance(self, stats: Row) -> None:
        """Step to the zero of the directional derivative, and reduce smoothing near the minimum."""
        scale = 1 / max(stats.overshoot, 1)
        dual_value = (
            scale * stats.work - self.loss.softness * scale**2 * stats.square / 2
        )
        self.bound = max(self.bound, dual_value)
        step_size = np.interp(0, -np.array(stats.pulls), _STEP_SIZES)
        self.place = self.place + step_size * self.direction
        if (
            step_size > 0.5
            or stats.pulls[0] < self.loss.tolerance * self.least_loss / 100
        ):
            self.blur *= _SMOOTHING_FACTOR


@dataclass(frozen=True)
class _AggregationPass:
    """Derived columns in dependency order, and the aggregates computed from them."""

    layers: Sequence[Mapping[str, Column]]
    sums: Sequence[Column]

    def run(self, df: DataFrame, solvers: Sequence[_SolverState]) -> list[Row]:
        """Aggregate per solver. Parameters are passed as data so Spark reuses generated code."""
        solver_params = [
            {"search": i, **solver.settings()} for i, solver in enumerate(solvers)
        ]
        records = (
            ", ".join(f"{float(v)!r}D AS {k}" for k, v in params.items())
            for params in solver_params
        )
        df = df.selectExpr(
            "*", f"inline(array({', '.join(f'struct({r})' for r in records)}))"
        )
        for layer in self.layers:
            df = df.withColumns(dict(layer))
        return sorted(df.groupBy("search").agg(*self.sums).collect())


def _build_reweighting_pass(size: int) -> _AggregationPass:
    """Build the pass for the mean loss and both sides of the weighted normal equations."""
    axes = [col(f"axis{i}") for i in range(size)]
    products = (
        avg(col("weight") * axes[a] * axes[b]) for a, b in zip(*np.triu_indices(size))
    )
    return _AggregationPass(
        _build_state_columns(size),
        [
            avg(_loss(*map(col, ("residual", "low", "high", "softness")))).alias(
                "loss"
            ),
            array(*products).alias("products"),
            array(*(avg(col("pull") * axis) for axis in axes)).alias("pulls"),
        ],
    )


def _build_line_search_pass(size: int) -> _AggregationPass:
    """Build the pass for the directional derivative at each step size and the dual objective.

    The linearised loss derivatives after a full step (the ``balanced`` column) are orthogonal to
    every axis. Scaling them into the derivative's bounds makes them dual feasible.
    """
    prediction_delta = col("change")
    dual_variable = col("balanced")
    residual = col("residual")
    directional_derivatives = (
        avg(
            _smoothed_loss_derivatives(residual - prediction_delta * step_size)[0]
            * prediction_delta
        )
        for step_size in _STEP_SIZES
    )
    return _AggregationPass(
        [
            *_build_state_columns(size),
            {"change": _dot_product("direction", size)},
            {"balanced": col("pull") - col("weight") * prediction_delta},
        ],
        [
            array(*directional_derivatives).alias("pulls"),
            F.max(
                greatest(dual_variable / col("low"), dual_variable / col("high"))
            ).alias("overshoot"),
            avg(dual_variable * residual).alias("work"),
            avg(dual_variable * dual_variable).alias("square"),
        ],
    )


def _build_state_columns(size: int) -> list[dict[str, Column]]:
    slope, curvature = _smoothed_loss_derivatives(col("residual"))
    return [
        {"residual": col("error") - _dot_product("place", size)},
        {"pull": slope, "weight": curvature},
    ]


def _dot_product(column_prefix: str, size: int) -> Column:
    return sum_columns(
        col(f"{column_prefix}{i}") * col(f"axis{i}") for i in range(size)
    )


def _loss(residual: Column, low: Column, high: Column, softness: Column) -> Column:
    slope = (
        when(residual >= softness * high, high)
        .when(residual <= softness * low, low)
        .otherwise(try_divide(residual, softness))
    )
    return slope * (residual - softness * slope / 2)


def _smoothed_loss_derivatives(residual: Column) -> tuple[Column, Column]:
    """Return the loss's first and second derivatives, with hyperbolic smoothing at each kink."""
    low = col("low")
    high = col("high")
    smoothing = col("blur")
    low_offset, high_offset = (
        residual - col("softness") * bound for bound in (low, high)
    )
    low_distance, high_distance = (
        sqrt(offset * offset + smoothing * smoothing)
        for offset in (low_offset, high_offset)
    )
    smooth_sign = (low_offset + high_offset) / (low_distance + high_distance)
    sign_derivative = (
        2 - smooth_sign * (low_offset / low_distance + high_offset / high_distance)
    ) / (low_distance + high_distance)
    return (high + low + (high - low) * smooth_sign) / 2, (high - low) * greatest(
        sign_derivative, lit(0.0)
    ) / 2
