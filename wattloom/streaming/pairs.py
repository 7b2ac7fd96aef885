"""Incremental join of live readings with their consolidated revisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions.clock import wall_clock_micros
from wattloom.functions.maturity import CONSOLIDATED, LIVE
from wattloom.operators.joins import balanced_join
from wattloom.operators.revisions import READING_KEY, get_valid_updates
from wattloom.sources.versioned import AppendTable, UpsertTable
from wattloom.sources.workspace import checkpointed
from wattloom.streaming.base import StreamJob

JOIN_WINDOW_HOURS = 720

_MICROS_PER_SECOND = 1_000_000
_JOIN_WINDOW_MICROS = JOIN_WINDOW_HOURS * 3600 * _MICROS_PER_SECOND
_SLOT_KEYS = ("site_id", "obs_day", "slot")


class RevisionPairs(StreamJob):
    """Joins each live reading to every consolidated revision received in the next 30 days.

    Each batch is joined with the updates in ``seen`` for its slots, and a match is appended to
    ``pairs`` by the batch that completes it. Unlike a stream-stream join, this is independent of
    arrival order, spreads a skewed slot's pairs across tasks, and needs no state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = UpsertTable(
            spark,
            f"{folder}/seen",
            "site_id bigint, obs_day date, slot timestamp_ntz, update_id bigint, is_live boolean, "
            "arrival bigint, load_mw double",
            keys=[*_SLOT_KEYS, "update_id"],
        )
        self.pairs = AppendTable(
            spark,
            f"{folder}/pairs",
            "live_update_id bigint, revised_update_id bigint, site_id bigint, slot timestamp_ntz, "
            "live_mw double, revised_mw double, delay_seconds bigint",
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``pairs`` writer for the update stream."""
        updates_df = get_valid_updates(
            stream.where(col("status").isin(LIVE, CONSOLIDATED))
        ).select(
            *READING_KEY,
            col("slot").cast("date").alias("obs_day"),
            "update_id",
            (col("status") == LIVE).alias("is_live"),
            wall_clock_micros(col("received_at")).alias("arrival"),
            "load_mw",
        )
        return {"pairs": updates_df.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpointed(batch_df.distinct())
        existing_df = self.seen.rows_for(
            incoming_df.select(*_SLOT_KEYS).distinct(), before=batch_id
        )
        merged_df = checkpointed(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*incoming_df.columns)
            .agg((count("version") == 0).alias("is_new"))
        )
        self.seen.commit(merged_df.where("is_new").drop("is_new"), batch_id)
        self.pairs.commit(_find_new_pairs(merged_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per pair of live and consolidated readings."""
        return self.pairs.read().drop("version")


def _find_new_pairs(updates_df: DataFrame) -> DataFrame:
    """Return the pairs in which at least one side is new.

    Matching updates arrive in the same or consecutive 30-day periods. Adding the period to the join
    key limits comparisons to recent updates, even for a slot revised for years. The key also has
    ``live_is_new``: new live readings match all revisions, while existing ones match only new ones.
    """
    period = expr(f"arrival DIV {_JOIN_WINDOW_MICROS}")
    payload = struct("update_id", "load_mw", "arrival")
    is_new = col("is_new")
    live_df = updates_df.where("is_live").select(
        *READING_KEY,
        period.alias("period"),
        is_new.alias("live_is_new"),
        payload.alias("live"),
    )
    live_is_new_values = when(is_new, lit([True, False])).otherwise(lit([True]))
    revised_df = (
        updates_df.where(~col("is_live"))
        .withColumn("period", explode(array(period - 1, period)))
        .withColumn("live_is_new", explode(live_is_new_values))
        .select(*READING_KEY, "period", "live_is_new", payload.alias("revised"))
    )
    delay = col("revised.arrival") - col("live.arrival")
    return (
        balanced_join(live_df, revised_df, [*READING_KEY, "period", "live_is_new"])
        .where(delay.between(0, _JOIN_WINDOW_MICROS))
        .select(
            col("live.update_id").alias("live_update_id"),
            col("revised.update_id").alias("revised_update_id"),
            *READING_KEY,
            col("live.load_mw").alias("live_mw"),
            col("revised.load_mw").alias("revised_mw"),
            floor(delay / _MICROS_PER_SECOND).alias("delay_seconds"),
        )
    )
