"""Streaming jobs that monitor the feed's live readings, deduplicated by message ID.

Messages can arrive months late and must still be counted, so the jobs retain every message ID and
window in an on-disk state store.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, when, window
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions.clock import as_instant, from_instant
from wattloom.functions.scores import regression_metrics
from wattloom.models.base import Model
from wattloom.models.examples import PREDICTION
from wattloom.operators.readings import drop_missing_area
from wattloom.operators.revisions import READING_KEY, live
from wattloom.sources.versioned import UpsertTable
from wattloom.streaming.base import StreamJob, append_rows, upsert_changes
from wattloom.streaming.deliveries import deduplicate_messages


def _deduplicate_with_event_time(updates_df: DataFrame) -> DataFrame:
    return deduplicate_messages(updates_df).withColumn(
        "instant", as_instant(col("slot"))
    )


def _with_window_start(windowed_df: DataFrame, column_name: str) -> DataFrame:
    window_start_df = windowed_df.withColumn(
        "window", from_instant(col("window.start"))
    )
    return window_start_df.withColumnRenamed("window", column_name)


class HourlyLoadMonitor(StreamJob):
    """Aggregates live load by area and hour into ``hours``.

    Messages arriving more than two hours after their slot are counted and appended to ``late``,
    but excluded from the load statistics.
    """

    GRACE = "INTERVAL 2 HOURS"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "area string, hour_start timestamp_ntz, on_time_count bigint, late_count bigint, "
            "mean_load_mw double, max_load_mw double"
        )
        self.hours = UpsertTable(
            spark, f"{folder}/hours", schema, keys=["area", "hour_start"]
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``hours`` and ``late`` writers for the update stream."""
        updates_df = drop_missing_area(live(stream))
        is_late = col("received_at") > col("slot") + expr(self.GRACE)
        on_time_load = when(~is_late, col("load_mw")).alias("on_time_mw")
        hourly_df = (
            _deduplicate_with_event_time(
                updates_df.select("update_id", "area", "slot", on_time_load)
            )
            .groupBy("area", window("instant", "1 hour"))
            .agg(
                count("on_time_mw").alias("on_time_count"),
                count_if(isnull("on_time_mw")).alias("late_count"),
                avg("on_time_mw").alias("mean_load_mw"),
                F.max("on_time_mw").alias("max_load_mw"),
            )
        )
        late_df = deduplicate_messages(updates_df.where(is_late))
        return {
            "hours": upsert_changes(
                _with_window_start(hourly_df, "hour_start"), self.hours
            ),
            "late": append_rows(late_df, f"{self.folder}/late"),
        }

    def result(self) -> DataFrame:
        """Return the load statistics, with one row per area and hour."""
        return self.hours.read().drop("version")


class ForecastErrorMonitor(StreamJob):
    """Maintains day-ahead forecast error metrics per area in ``windows``.

    Metrics are computed over 24-hour windows that slide every six hours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "area string, window_start timestamp_ntz, update_count bigint, bias double, "
            "mae double, rmse double"
        )
        self.windows = UpsertTable(
            spark, f"{folder}/windows", schema, ["area", "window_start"]
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``windows`` writer for the update stream."""
        forecast = col("day_ahead_mw")
        load = col("load_mw")
        updates_df = drop_missing_area(live(stream)).where(forecast.isNotNull())
        metrics_df = (
            _deduplicate_with_event_time(
                updates_df.select("update_id", "area", "slot", forecast, load)
            )
            .groupBy("area", window("instant", "24 hours", "6 hours"))
            .agg(
                count("*").alias("update_count"),
                *regression_metrics(forecast, load, "bias", "mae", "rmse"),
            )
        )
        return {
            "windows": upsert_changes(
                _with_window_start(metrics_df, "window_start"), self.windows
            )
        }

    def result(self) -> DataFrame:
        """Return the error metrics, with one row per area and window."""
        return self.windows.read().drop("version")


class ModelScoring(StreamJob):
    """Appends each live reading to ``scores`` with the load predicted by a fitted model."""

    _SCHEMA = f"update_id bigint, site_id bigint, slot timestamp_ntz, load_mw double, {PREDICTION} double"

    def __init__(self, spark: SparkSession, folder: str, model: Model) -> None:
        super().__init__(spark, folder)
        self.model = model

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``scores`` writer for the update stream."""
        predictions_df = self.model.predict(live(stream))
        scores_df = deduplicate_messages(
            predictions_df.select("update_id", *READING_KEY, "load_mw", PREDICTION)
        )
        return {"scores": append_rows(scores_df, f"{self.folder}/scores")}

    def result(self) -> DataFrame:
        """Return the predictions, with one row per live update."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/scores")
