"""Batch processing for the update feed of live, consolidated and final readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, month, when, year

from wattloom.functions.cells import column
from wattloom.functions.maturity import CONSOLIDATED, FINAL, LIVE, precedence
from wattloom.functions.scores import regression_metrics
from wattloom.jobs.study import fingerprint, run_stage
from wattloom.jobs.upkeep import VALUE_COLUMNS, DailyEnergy, ReadingStore
from wattloom.operators.reshape import aggregate_columns
from wattloom.operators.revisions import (
    READING_KEY,
    build_revision_history,
    build_point_in_time_features,
    get_invalid_updates,
    get_valid_updates,
)
from wattloom.sources.exports import list_files
from wattloom.sources.tables import read_table, save_table, table_path
from wattloom.sources.workspace import resolve_output_folder


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored readings without downgrading a reading's status.

    The table is stored in ``readings``. Updates without a slot or a load go to ``quarantine``.
    Reruns with the same ``output_dir`` are incremental: they write only the changes from new
    readings and updates, and skip scanning the source readings if their files are unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_revisions")
    updates = read_table(spark, data_dir, "reading_updates")
    store = ReadingStore(spark, f"{folder}/readings")

    def ingest_readings(stage_folder: str) -> dict:
        store.add_readings(read_table(spark, data_dir, "grid_readings"))
        return {}

    source_fingerprint = fingerprint(
        list_files(spark, table_path(data_dir, "grid_readings"))
    )
    run_stage(spark, store.path, "_base", source_fingerprint, ingest_readings)
    save_table(get_invalid_updates(updates).distinct(), f"{folder}/quarantine")
    store.merge(updates)
    return store.read().select(*READING_KEY, *VALUE_COLUMNS, "outcome")


def refresh_daily_energy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily energy per site from live updates, then refresh it with all other updates.

    ``first_load_mwh`` is a day's load before the refresh, and ``touched`` flags the days that
    received an update in the refresh. Reruns with the same ``output_dir`` recompute only the
    days changed by new updates.
    """
    daily = DailyEnergy(
        spark, resolve_output_folder(spark, output_dir, "refresh_daily_energy")
    )
    daily.refresh(read_table(spark, data_dir, "reading_updates"))
    return daily.read().drop("version")


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build lagged load features as of one hour before each slot and save them as ``features``."""
    features = build_point_in_time_features(
        read_table(spark, data_dir, "reading_updates")
    )
    return save_table(
        features,
        f"{resolve_output_folder(spark, output_dir, 'point_in_time')}/features",
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each slot's load and save it as ``history``.

    This allows backtesting a model on the values known at the time rather than later corrections.
    """
    versions = build_revision_history(read_table(spark, data_dir, "reading_updates"))
    return save_table(
        versions,
        f"{resolve_output_folder(spark, output_dir, 'revision_history')}/history",
    )


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for live and consolidated loads against the final load.

    This shows whether recent, provisional data can be analysed together with the final exports.
    Only the latest update received for each site, slot and status is used.
    """

    def get_latest_load(status: str) -> Column:
        return max_by("load_mw", when(col("status") == status, precedence())).alias(
            status
        )

    def build_metrics(status: str) -> list[Column]:
        provisional, final = column(status), column(FINAL)
        return [
            count(provisional - final).alias("slot_count"),
            count_if(provisional != final).alias("changed_count"),
            *regression_metrics(provisional, final, "bias", "mae", "rmse"),
        ]

    loads = (
        get_valid_updates(read_table(spark, data_dir, "reading_updates"))
        .groupBy(*READING_KEY)
        .agg(*map(get_latest_load, (LIVE, CONSOLIDATED, FINAL)))
        .withColumns({"obs_year": year("slot"), "obs_month": month("slot")})
    )
    keys = ["obs_year", "obs_month"]
    monthly = aggregate_columns(
        loads, keys, (LIVE, CONSOLIDATED), build_metrics, label="status"
    )
    return monthly.where(col("slot_count") > 0)
