"""Incrementally update stored readings and their daily totals as revisions arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wattloom.columns import SOURCES
from wattloom.functions.maturity import LIVE, precedence, status_rank
from wattloom.functions.units import sum_power_columns, total_mwh
from wattloom.operators.readings import get_series_points, with_slot_time
from wattloom.operators.revisions import current_versions
from wattloom.sources.tables import columns_ddl
from wattloom.sources.versioned import UpsertTable
from wattloom.sources.workspace import checkpointed

VALUE_COLUMNS = ("area", "status", "load_mw", *SOURCES)


def _slot_day() -> Column:
    return col("slot").cast("date")


class ReadingStore(UpsertTable):
    """Upsert table holding the highest-precedence version of each reading.

    ``outcome`` records how a row relates to the raw readings: it is a raw series point (``kept``),
    an update that ``replaced`` one, or an update ``inserted`` where no raw point exists.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "site_id bigint, obs_day date, slot timestamp_ntz, reading_id bigint, "
            "update_id bigint, received_at timestamp_ntz, area string, status string, "
            f"{columns_ddl(('load_mw', *SOURCES), 'double')}, outcome string"
        )
        super().__init__(spark, path, schema, keys=["site_id", "obs_day", "slot"])

    def add_readings(self, readings: DataFrame) -> None:
        """Upsert the series points of raw readings in a single commit.

        A point replaces a stored raw point with a lower ``reading_id``, but replaces an update
        only if its status ranks higher. After the initial load, empty commits are skipped.
        """
        incoming = with_slot_time(
            get_series_points(readings, ["reading_id", *VALUE_COLUMNS])
        ).withColumns({"obs_day": _slot_day(), "outcome": lit("kept")})
        if not self.has(0):
            self.commit(incoming)
            return

        incoming = checkpointed(incoming)
        existing = self.rows_for(incoming.select(*self.keys)).drop("version")
        joined = incoming.join(
            existing.select(*self.keys, struct("*").alias("old")), self.keys, "left"
        )
        should_upsert = coalesce(
            col("reading_id") > col("old.reading_id"),
            isnull("old")
            | (status_rank(col("status")) > status_rank(col("old.status"))),
        )
        changed = checkpointed(
            joined.where(should_upsert | (col("old.outcome") == "inserted"))
        )
        if not changed.isEmpty():
            upserts = changed.where(should_upsert).drop("old")
            retained = changed.where(~should_upsert).select("old.*")
            relabelled = retained.withColumn("outcome", lit("replaced"))
            self.commit(relabelled.unionByName(upserts, allowMissingColumns=True))

    def changes(self, updates: DataFrame, before: int | None = None) -> DataFrame:
        """Return the updates that are new or take precedence over the stored rows.

        If ``before`` is given, compare against the table as it was before that version.
        """
        columns = ["site_id", "slot", "update_id", "received_at", *VALUE_COLUMNS]
        deduplicated = current_versions(updates.select(*columns))
        incoming = checkpointed(deduplicated.withColumn("obs_day", _slot_day()))
        existing = self.rows_for(incoming.select(*self.keys), before).select(
            *self.keys, precedence().alias("to_beat"), "outcome"
        )
        has_raw_point = col("outcome").isin("kept", "replaced")
        return (
            incoming.join(existing, self.keys, "left")
            .where(isnull("to_beat") | (precedence() > col("to_beat")))
            .withColumn(
                "outcome", when(has_raw_point, "replaced").otherwise("inserted")
            )
            .drop("to_beat")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates in a single commit, skipping the commit if no row changes."""
        changes = checkpointed(self.changes(updates))
        if not changes.isEmpty():
            self.commit(changes)


class DailyEnergy(UpsertTable):
    """Energy totals per site and day, stored in ``<base_dir>/daily``.

    ``first_load_mwh`` is the daily load from live readings only, and ``touched`` flags days with
    any non-live reading. The current live and non-live versions are stored separately, in
    ``live`` and ``revised``.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            "site_id bigint, obs_day date, slot_count bigint, load_mwh double, "
            "production_mwh double, first_load_mwh double, touched boolean"
        )
        super().__init__(
            spark, f"{base_dir}/daily", schema, keys=["site_id", "obs_day"]
        )
        self.live = ReadingStore(spark, f"{base_dir}/live")
        self.revised = ReadingStore(spark, f"{base_dir}/revised")

    def refresh(self, updates: DataFrame) -> None:
        """Apply live updates, then non-live updates, recomputing only the affected days.

        Daily totals are committed before the updates. If the job fails between the two commits,
        the same updates are still detected as changes, so a retry completes the refresh.
        """
        is_live = col("status").eqNullSafe(LIVE)
        for store, status_filter in ((self.live, is_live), (self.revised, ~is_live)):
            changes = checkpointed(store.changes(updates.where(status_filter)))
            if not changes.isEmpty():
                self.commit(self._days_with(changes, is_live))
                store.commit(changes)

    def _days_with(self, changes: DataFrame, is_live: Column) -> DataFrame:
        affected_keys = checkpointed(changes.select(*self.keys).distinct())
        versions = changes
        for store in (self.live, self.revised):
            versions = versions.unionByName(
                store.rows_for(affected_keys), allowMissingColumns=True
            )
        slots = versions.groupBy(*self.keys, "slot").agg(
            max_by("load_mw", precedence()).alias("load_mw"),
            max_by(sum_power_columns(SOURCES), precedence()).alias("production_mw"),
            max_by("load_mw", when(is_live, precedence())).alias("live_mw"),
            bool_or(~is_live).alias("touched"),
        )
        return slots.groupBy(*self.keys).agg(
            count("*").alias("slot_count"),
            total_mwh("load_mw").alias("load_mwh"),
            total_mwh("production_mw").alias("production_mwh"),
            when(count("live_mw") > 0, total_mwh("live_mw")).alias("first_load_mwh"),
            bool_or("touched").alias("touched"),
        )
