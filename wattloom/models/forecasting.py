"""Forecasting several slots ahead by feeding predictions back as inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    element_at,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from wattloom.models.examples import PREDICTION
from wattloom.models.linear import YearlyMoments
from wattloom.operators.joins import lookup
from wattloom.operators.readings import with_slot_time
from wattloom.operators.series import with_lags
from wattloom.sources.workspace import checkpointed


def forecast_ahead(points: DataFrame, lags: Sequence[int], steps: int) -> DataFrame:
    """Fit the load on its own ``lags`` over all sites, then continue each series by ``steps``.

    A site is forecast only if its latest points have no gap as far back as the longest lag. The
    recursion runs inside that site's one row, so it needs no job per step.
    """
    points = checkpointed(points)
    features = {f"lag_{lag}": lag for lag in lags}
    depth = max(lags)
    examples = with_slot_time(with_lags(points, features)).dropna()
    model = YearlyMoments(examples, list(features)).fit()

    ends = points.groupBy("site_id").agg(F.max("slot_no").alias("last_no"))
    tails = (
        lookup(points, ends, ["site_id"])
        .where(col("slot_no") > col("last_no") - depth)
        .groupBy("site_id", "last_no")
        .agg(
            sort_array(collect_list(struct("slot_no", "load_mw"))).load_mw.alias(
                "loads"
            )
        )
        .where(size("loads") == depth)
    )

    def extend(loads: Column, _: Column) -> Column:
        inputs = {name: element_at(loads, -lag) for name, lag in features.items()}
        return array_append(loads, model.prediction(inputs))

    continued = aggregate(sequence(lit(1), lit(steps)), col("loads"), extend)
    step_no = col("position") + 1
    forecasts = tails.select(
        "*",
        posexplode(F.slice(continued, depth + 1, steps)).alias("position", PREDICTION),
    ).select(
        "site_id",
        step_no.alias("step_no"),
        (col("last_no") + step_no).alias("slot_no"),
        PREDICTION,
    )
    return with_slot_time(forecasts.where(isnotnull(PREDICTION)))
