"""Queries that run the streaming jobs end to end over the stored tables.

Each query replays its table in micro-batches and returns the job's final output. Rerunning with
the same ``output_dir`` resumes from the previous run and processes any new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, size

from wattloom.columns import FORECASTS
from wattloom.functions.cells import column
from wattloom.functions.clock import parse_date, wall_clock_micros
from wattloom.functions.units import total_mwh
from wattloom.models.examples import is_training
from wattloom.models.linear import LeastSquares
from wattloom.operators.loaded_tables import number_in, text_in
from wattloom.operators.readings import get_series_points, with_slot_time
from wattloom.sources import files
from wattloom.sources.exports import get_stored_headers
from wattloom.sources.tables import read_table
from wattloom.sources.workspace import resolve_output_folder
from wattloom.streaming.base import StreamJob
from wattloom.streaming.ingest import ExportIngest
from wattloom.streaming.monitors import (
    ForecastErrorMonitor,
    HourlyLoadMonitor,
    ModelScoring,
)
from wattloom.streaming.pairs import RevisionPairs
from wattloom.streaming.profile import RunningProfile
from wattloom.streaming.replay import replay_exports, replay_table
from wattloom.streaming.reporting import ReportingRuns
from wattloom.streaming.versions import AnnualEnergy, LatestReadings


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_table(
        job, data_dir, "reading_updates", wall_clock_micros(col("received_at"))
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each final export exactly once on arrival, and summarise the loaded rows per file."""
    job = ExportIngest(spark, resolve_output_folder(spark, output_dir, "export_ingest"))
    df = replay_exports(job, data_dir)
    non_null_count = size(
        array_compact(array(*map(column, get_stored_headers(df.schema))))
    )
    obs_date = parse_date(text_in(df, "obs_date"))
    return df.groupBy("file_name").agg(
        count("*").alias("kept_rows"),
        F.sum(non_null_count).alias("present_cells"),
        total_mwh(number_in(df, "load_mw")).alias("load_mwh"),
        total_mwh(number_in(df, "gas_mw")).alias("gas_mwh"),
        F.min(obs_date).alias("first_date"),
        F.max(obs_date).alias("last_date"),
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current version of each reading, ranked by status and then by arrival time."""
    job = LatestReadings(
        spark, resolve_output_folder(spark, output_dir, "latest_readings")
    )
    return _replay_updates(job, data_dir)


def stream_annual_energy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly TWh per source. A revision replaces its slot's previous contribution."""
    job = AnnualEnergy(spark, resolve_output_folder(spark, output_dir, "annual_energy"))
    return _replay_updates(job, data_dir)


def stream_revision_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each live reading to its consolidated revisions to measure its error."""
    job = RevisionPairs(
        spark, resolve_output_folder(spark, output_dir, "revision_pairs")
    )
    return _replay_updates(job, data_dir)


def stream_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor live load per area and hour, excluding late messages from the load statistics."""
    job = HourlyLoadMonitor(
        spark, resolve_output_folder(spark, output_dir, "hourly_load")
    )
    return _replay_updates(job, data_dir)


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each area's day-ahead forecast error in 24-hour sliding windows."""
    job = ForecastErrorMonitor(
        spark, resolve_output_folder(spark, output_dir, "forecast_error")
    )
    return _replay_updates(job, data_dir)


def stream_reporting_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionise each site's live readings, starting a new run after a gap of over an hour."""
    job = ReportingRuns(
        spark, resolve_output_folder(spark, output_dir, "reporting_runs")
    )
    return _replay_updates(job, data_dir)


def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each measure's counts and summary statistics as rows are loaded."""
    job = RunningProfile(
        spark, resolve_output_folder(spark, output_dir, "running_profile")
    )
    return replay_table(job, data_dir, "grid_readings", col("reading_id"))


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the load of each live reading from its two forecasts.

    The linear model is fitted on the stored readings of the training years and saved as ``model``.
    A resumed job reuses it, so all predictions come from the same model.
    """
    folder = resolve_output_folder(spark, output_dir, "model_scoring")
    estimator = LeastSquares(FORECASTS)
    model_path = f"{folder}/model"
    if not files.exists(spark, f"{model_path}/model.json"):
        points = get_series_points(
            read_table(spark, data_dir, "grid_readings"), ["load_mw", *FORECASTS]
        )
        estimator.fit(with_slot_time(points).where(is_training()).dropna()).save(
            spark, model_path
        )
    job = ModelScoring(spark, folder, estimator.load(spark, model_path))
    return _replay_updates(job, data_dir)
