"""Streaming jobs that track the versions of each reading in the update feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, year
from pyspark.sql.streaming import DataStreamWriter

from wattloom.columns import SOURCES, column_name_for_unit
from wattloom.functions.maturity import FINAL
from wattloom.functions.units import MWH_PER_TWH, SLOT_HOURS
from wattloom.jobs.upkeep import ReadingStore
from wattloom.operators.revisions import (
    READING_KEY,
    get_invalid_updates,
    get_valid_updates,
)
from wattloom.sources.tables import SCHEMAS, columns_ddl
from wattloom.sources.versioned import (
    AppendTable,
    UpsertTable,
    collect_partition_months,
)
from wattloom.sources.workspace import checkpointed
from wattloom.streaming.base import StreamJob


class LatestReadings(StreamJob):
    """Maintains the best known version of every reading in ``readings``.

    A revision may arrive years late, so the table itself is the state. Each batch looks up only
    the affected days. Updates missing a slot or a load are appended to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = ReadingStore(spark, f"{folder}/readings")
        schema = f"{SCHEMAS['reading_updates']}, reason string"
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a single writer that upserts readings and quarantines invalid updates."""
        return {"readings": stream.writeStream.foreachBatch(self._apply)}

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(get_invalid_updates(updates), batch_id)
        self.readings.commit(self.readings.changes(updates, before=batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return the current reading for each site and slot."""
        return self.readings.read().select(
            *READING_KEY, "update_id", "received_at", "status", "load_mw", *SOURCES
        )


class AnnualEnergy(StreamJob):
    """Maintains annual production in ``totals``, using the current version of each reading.

    Each batch recomputes the affected per-site ``days`` aggregates and their ``months`` rollups.
    Nothing is ever subtracted, so replacing an extreme value leaves no floating-point error behind.
    """

    _AMOUNTS = ("slot_count", "final_count", *SOURCES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        measures_ddl = (
            f"slot_count bigint, final_count bigint, {columns_ddl(SOURCES, 'double')}"
        )

        def create_rollup_table(name: str, **key_types: str) -> UpsertTable:
            schema = ", ".join([*map(" ".join, key_types.items()), measures_ddl])
            return UpsertTable(spark, f"{folder}/{name}", schema, list(key_types))

        self.readings = ReadingStore(spark, f"{folder}/readings")
        self.days = create_rollup_table("days", site_id="bigint", obs_day="date")
        self.months = create_rollup_table("months", month_start="date")
        self.totals = create_rollup_table("totals", obs_year="int")

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a single writer that rolls valid updates up into the annual totals."""
        return {
            "totals": get_valid_updates(stream).writeStream.foreachBatch(self._apply)
        }

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        def roll_up(df: DataFrame, table: UpsertTable, **derived_cols: Column) -> None:
            sums = (F.sum(name).alias(name) for name in self._AMOUNTS)
            table.commit(
                df.withColumns(derived_cols).groupBy(*table.keys).agg(*sums), batch_id
            )

        changes = checkpointed(self.readings.changes(updates, before=batch_id))
        self.readings.commit(changes, batch_id)
        day_readings = self.readings.rows_for(
            changes.select(*self.days.keys).distinct()
        )
        is_final = col("status").eqNullSafe(FINAL).cast("int")
        roll_up(day_readings, self.days, slot_count=lit(1), final_count=is_final)
        daily_totals = self.days.rows_in(collect_partition_months(changes))
        roll_up(daily_totals, self.months, month_start=trunc("obs_day", "month"))
        roll_up(self.months.read(), self.totals, obs_year=year("month_start"))

    def result(self) -> DataFrame:
        """Return TWh per year and source, with the counts of slots and final readings."""

        def to_twh(name: str) -> Column:
            power = coalesce(name, lit(0.0))
            return (power * SLOT_HOURS / MWH_PER_TWH).alias(
                column_name_for_unit(name, "twh")
            )

        totals = self.totals.read()
        return totals.select(
            "obs_year", "slot_count", "final_count", *map(to_twh, SOURCES)
        )
