"""Sessionize each site's live readings into runs of continuous reporting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from wattloom.operators.joins import lookup
from wattloom.operators.revisions import live
from wattloom.operators.runs import merge_runs
from wattloom.sources.versioned import UpsertTable
from wattloom.sources.workspace import checkpointed
from wattloom.streaming.base import StreamJob


class ReportingRuns(StreamJob):
    """Maintains each site's sequences of slots that are at most an hour apart in ``runs``.

    Spark's session windows must either drop late rows or rewrite all sessions in every batch.
    This job merges each batch with the nearby stored runs instead, so arbitrarily late data can
    still close a gap. ``slots`` tracks the slots already counted, and a run that was merged into
    an earlier one is soft-deleted by setting its count to 0.
    """

    LONGEST_SILENCE = "INTERVAL 60 MINUTES"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.slots = UpsertTable(
            spark,
            f"{folder}/slots",
            "site_id bigint, obs_day date, slot timestamp_ntz",
            keys=["site_id", "obs_day", "slot"],
        )
        self.runs = UpsertTable(
            spark,
            f"{folder}/runs",
            "site_id bigint, run_start timestamp_ntz, run_end timestamp_ntz, slot_count bigint, "
            "max_load_mw double",
            keys=["site_id", "run_start"],
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return a single writer that updates the runs from the stream's live readings."""
        readings = live(stream).select(
            "site_id", col("slot").cast("date").alias("obs_day"), "slot", "load_mw"
        )
        return {"runs": readings.writeStream.foreachBatch(self._apply)}

    def _apply(self, readings: DataFrame, batch_id: int) -> None:
        max_gap = expr(self.LONGEST_SILENCE)
        max_load = F.max("max_load_mw").alias("max_load_mw")
        single_slot_runs = self._count_slots(readings, batch_id)
        daily_runs = merge_runs(
            single_slot_runs, ["site_id", "obs_day"], max_gap, max_load
        )
        new_runs = checkpointed(daily_runs.drop("obs_day"))
        nearby = checkpointed(self._runs_near(new_runs, batch_id))
        merged = merge_runs(
            new_runs.unionByName(nearby), ["site_id"], max_gap, max_load
        )
        tombstones = nearby.join(merged, self.runs.keys, "anti").withColumn(
            "slot_count", lit(0)
        )
        self.runs.commit(merged.unionByName(tombstones), batch_id)

    def _count_slots(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's slots and return one run per slot, with count 0 if already seen."""
        keys = self.slots.keys
        slots = checkpointed(
            readings.groupBy(*keys).agg(F.max("load_mw").alias("max_load_mw"))
        )
        existing_slots = self.slots.rows_for(slots.select(*keys), before=batch_id)
        self.slots.commit(slots.select(*keys), batch_id)
        return slots.join(existing_slots, keys, "left").withColumns(
            {
                "run_start": col("slot"),
                "run_end": col("slot"),
                "slot_count": isnull("version").cast("int"),
            }
        )

    def _runs_near(self, new_runs: DataFrame, batch_id: int) -> DataFrame:
        """Return stored runs within the maximum gap of the batch's time range for their site."""
        max_gap = expr(self.LONGEST_SILENCE)
        site_ranges = new_runs.groupBy("site_id").agg(
            (F.min("run_start") - max_gap).alias("since"),
            (F.max("run_end") + max_gap).alias("until"),
        )
        first_day = site_ranges.agg(F.min("since").cast("date")).first()[0]
        is_recent = col("run_end") >= lit(first_day).cast("timestamp_ntz")
        stored = self.runs.read(before=batch_id, where=is_recent).where(
            col("slot_count") > 0
        )
        return (
            lookup(stored, site_ranges, ["site_id"])
            .where(
                (col("run_end") >= col("since")) & (col("run_start") <= col("until"))
            )
            .select(*new_runs.columns)
        )

    def result(self) -> DataFrame:
        """Return one row per run, excluding soft-deleted runs."""
        return self.runs.read().where(col("slot_count") > 0).drop("version")
