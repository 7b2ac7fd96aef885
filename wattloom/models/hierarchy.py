"""Hierarchical forecast reconciliation across sites, areas and the whole grid.

The coherent forecasts closest to the base forecasts solve a constrained least-squares problem with
one unknown per site. On a tree, this can be solved without a matrix. A bottom-up pass combines each
node's base forecast with the sum of its children's estimates by inverse-variance weighting. A
top-down pass then distributes each node's adjustment to its children in proportion to their
variances. This costs one aggregation and two joins per level.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.functions.clock import day_no
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import materialise_to_scratch


class Level(NamedTuple):
    """One level of a hierarchy, with one row per value of its ``keys``, which must not be null.

    Each row has a forecast ``base_mw``, a positive ``variance`` and the keys of the parent level.
    """

    keys: Sequence[str]
    rows: DataFrame


def build_grid_levels(points: DataFrame) -> list[Level]:
    """Build the site, area and total levels per slot, bias-correcting ``day_ahead_mw`` in each.

    The correction factor is the ratio of the node's load to its forecast on the previous day, if
    both are positive. Forecast variance is assumed to be proportional to ``site_count``.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("site_count", "load_mw", "day_ahead_mw")
    ]
    sites = materialise_to_scratch(points.withColumn("site_count", lit(1).cast("long")))
    areas = materialise_to_scratch(sites.groupBy("slot_no", "area").agg(*sum_exprs))
    total = areas.groupBy("slot_no").agg(*sum_exprs)
    return [
        _build_corrected_level(sites, ["site_id"]),
        _build_corrected_level(areas, ["area"]),
        _build_corrected_level(total, []),
    ]


def reconcile(levels: Sequence[Level]) -> list[DataFrame]:
    """Return each level, leaves first, with a ``reconciled_mw`` where children sum to their parent.

    The result minimises the sum of squared adjustments, weighted by inverse variance. Forecasts
    that are already coherent are unchanged. Every non-leaf row must have a child.
    """
    leaves = levels[0].rows.selectExpr(
        "*", "base_mw AS _estimate", "variance AS _doubt"
    )
    reconciled_levels = zip(_reconcile_levels(leaves, levels[1:]), levels, strict=True)
    return [
        df.select(*level.rows.columns, "reconciled_mw")
        for df, level in reconciled_levels
    ]


def _build_corrected_level(df: DataFrame, node_keys: list[str]) -> Level:
    day = day_no(col("slot_no"))
    load = F.sum("load_mw")
    forecast = F.sum("day_ahead_mw")
    correction_factors = df.groupBy(*node_keys, (day + 1).alias("day_no")).agg(
        when((load > 0) & (forecast > 0), load / forecast).alias("factor")
    )
    # A node has at most 48 rows per day, so the join key is not skewed.
    joined = df.withColumn("day_no", day).join(
        correction_factors, [*node_keys, "day_no"], "left"
    )
    base_forecast = (col("day_ahead_mw") * coalesce("factor", lit(1.0))).alias(
        "base_mw"
    )
    variance = col("site_count").cast("double").alias("variance")
    return Level(
        ["slot_no", *node_keys], joined.select(*df.columns, base_forecast, variance)
    )


def _reconcile_levels(
    nodes: DataFrame, ancestor_levels: Sequence[Level]
) -> list[DataFrame]:
    """Recursively reconcile ``nodes`` and their ancestor levels.

    In ``nodes``, ``_estimate`` is the best estimate from each subtree and ``_doubt`` its variance.
    """
    nodes = materialise_to_scratch(nodes)
    if not ancestor_levels:
        return [nodes.withColumn("reconciled_mw", col("_estimate"))]

    (parent_keys, parents), *remaining_levels = ancestor_levels
    child_sum = col("_below")
    child_variance = col("_doubt_below")
    child_totals = nodes.groupBy(*parent_keys).agg(
        F.sum("_estimate").alias("_below"), F.sum("_doubt").alias("_doubt_below")
    )
    base_weight = child_variance / (child_variance + col("variance"))
    estimate_cols = {
        "_estimate": child_sum + base_weight * (col("base_mw") - child_sum),
        "_doubt": base_weight * col("variance"),
    }
    reconciled = _reconcile_levels(
        parents.join(child_totals, list(parent_keys)).withColumns(estimate_cols),
        remaining_levels,
    )

    adjustment_rates = reconciled[0].select(
        *parent_keys,
        ((col("reconciled_mw") - child_sum) / child_variance).alias("_rate")
    )
    adjusted_estimate = col("_estimate") + col("_rate") * col("_doubt")
    return [
        lookup(nodes, adjustment_rates, parent_keys).withColumn(
            "reconciled_mw", adjusted_estimate
        ),
        *reconciled,
    ]
