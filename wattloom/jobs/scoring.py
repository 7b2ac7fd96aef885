"""Score new readings with a saved load model, without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    isnull,
    lit,
    minute,
    month,
    when,
)

from wattloom.columns import FORECASTS
from wattloom.functions.cells import any_true
from wattloom.functions.clock import day_of_week
from wattloom.functions.scores import METRIC_NAMES, regression_metrics
from wattloom.models.examples import (
    FROM_TRAINING_TABLE,
    PREDICTION,
    TARGET,
    with_calendar_features,
)
from wattloom.models.regions import COORDINATES, located
from wattloom.models.saved import SavedModel, load_model
from wattloom.operators.joins import lookup
from wattloom.operators.readings import replace_nan_with_null
from wattloom.sources.tables import save_table

_KEY_COLUMNS = ("site_id", "slot")
_CALENDAR_FEATURES = ("hour", "weekend", "obs_month", "day_of_week", "half_hour")
_PUBLISHED_FORECASTS = (*FORECASTS, FROM_TRAINING_TABLE.forecast)


def score_readings(model_dir: str, readings: DataFrame, output_dir: str) -> DataFrame:
    """Predict the load of each reading using a saved model of any type from ``model_dir``.

    ``readings`` must contain ``site_id``, ``slot`` and the model's features, except for calendar
    features, which are derived from the slot. Nothing is written if a required column is missing.
    Models with geographic clusters also require the columns added by :func:`with_coordinates`;
    readings without valid coordinates are scored as belonging to no cluster.

    Overwrites the ``predictions`` and ``scores`` tables in ``output_dir`` and returns the
    predictions. Metrics cover readings whose actual load is known. A prediction is null unless its
    ``outcome`` is ``scored``. The other outcomes are ``no_model`` for a model with no training
    examples, and ``no_slot``, ``no_forecast`` or ``no_history`` for a missing feature.
    """
    saved_model = load_model(readings.sparkSession, model_dir)
    required_columns = [
        *_KEY_COLUMNS,
        *(name for name in saved_model.features if name not in _CALENDAR_FEATURES),
        *saved_model.nullable,
    ]
    if missing_columns := [
        name for name in required_columns if name not in readings.columns
    ]:
        raise ValueError(
            f"The readings lack the columns {missing_columns}, which {saved_model.name} needs."
        )

    actual_load = (col(TARGET) if TARGET in readings.columns else lit(None)).cast(
        "double"
    )
    examples = _with_calendar(
        replace_nan_with_null(
            readings.select(*required_columns, actual_load.alias(TARGET))
        )
    )
    predictions = save_table(
        _predict(saved_model, examples), f"{output_dir}/predictions"
    )
    metrics = predictions.agg(
        lit(saved_model.name).alias("model_name"),
        count("*").alias("reading_count"),
        count(PREDICTION).alias("scored_count"),
        *regression_metrics(col(PREDICTION), col(TARGET), *METRIC_NAMES),
    )
    save_table(metrics, f"{output_dir}/scores")
    return predictions


def with_coordinates(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``latitude`` and ``longitude`` to each reading; null if missing or invalid."""
    return lookup(readings.drop(*COORDINATES), located(sites), ["site_id"], "left")


def _with_calendar(df: DataFrame) -> DataFrame:
    return with_calendar_features(df).withColumns(
        {
            "obs_month": month("slot"),
            "day_of_week": day_of_week(col("slot")),
            "half_hour": 2 * hour("slot") + (minute("slot") >= 30).cast("int"),
        }
    )


def _predict(saved_model: SavedModel, examples: DataFrame) -> DataFrame:
    """Score the examples, returning a null prediction for rows with missing features.

    Tree models reject nulls, so missing features are zero-filled and those predictions discarded.
    """
    skip_reason = (
        when(isnull("slot"), "no_slot")
        .when(
            any_true(
                isnull(name)
                for name in saved_model.features
                if name in _PUBLISHED_FORECASTS
            ),
            "no_forecast",
        )
        .when(any_true(map(isnull, saved_model.features)), "no_history")
    )
    imputed_features = {name: coalesce(name, lit(0)) for name in saved_model.features}
    predictions = saved_model.model.predict(
        examples.withColumns({"obstacle": skip_reason, **imputed_features})
    )
    outcome = coalesce(when(isnull(PREDICTION), "no_model"), "obstacle", lit("scored"))
    return predictions.select(
        lit(saved_model.name).alias("model_name"),
        *_KEY_COLUMNS,
        TARGET,
        outcome.alias("outcome"),
        when(isnull("obstacle"), col(PREDICTION)).alias(PREDICTION),
    )
