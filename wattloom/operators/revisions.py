"""Track reading revisions through the live, consolidated and final statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
)

from wattloom.functions.cells import is_present
from wattloom.functions.maturity import LIVE, precedence, status_rank
from wattloom.operators import windows
from wattloom.operators.readings import replace_nan_with_null
from wattloom.sources.workspace import checkpointed

READING_KEY = ("site_id", "slot")


def _is_valid_update() -> Column:
    return isnotnull("slot") & is_present("load_mw")


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a slot and a load, replacing NaN with null."""
    return replace_nan_with_null(updates.where(_is_valid_update()))


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that lack a slot or a load, with a ``reason`` column added."""
    reason = when(isnull("slot"), "no_slot").otherwise("no_load")
    return updates.where(~_is_valid_update()).withColumn("reason", reason)


def live(updates: DataFrame) -> DataFrame:
    """Return the valid real-time updates."""
    return get_valid_updates(updates.where(col("status") == LIVE))


def current_versions(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest precedence for each site and slot."""
    version = struct(*updates.drop(*READING_KEY).columns)
    return (
        get_valid_updates(updates)
        .groupBy(*READING_KEY)
        .agg(max_by(version, precedence()).alias("best"))
        .select(*READING_KEY, "best.*")
    )


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the effective updates and their validity intervals.

    An update takes effect unless one with a higher status rank arrived earlier for the same slot.
    """
    order_by = ["received_at", "update_id"]
    deduped = (
        get_valid_updates(updates)
        .select(*READING_KEY, *order_by, "status", "load_mw")
        .distinct()
    )
    rank = status_rank(col("status"))
    effective_updates = (
        windows.split_large_groups(deduped, READING_KEY, order_by)
        .transform(
            windows.over_pieces,
            READING_KEY,
            order_by,
            best_rank=windows.max_before(rank),
        )
        .where(rank >= coalesce("best_rank", lit(0)))
    )
    versions = windows.over_pieces(
        effective_updates,
        READING_KEY,
        order_by,
        earlier_versions=windows.sum_before(lit(1)),
        load_before=windows.previous(col("load_mw")),
        valid_to=windows.next_value(col("received_at")),
    )
    return versions.select(
        "update_id",
        *READING_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "status",
        "load_mw",
        col("received_at").alias("valid_from"),
        "valid_to",
        (col("load_mw") - col("load_before")).alias("change_mw"),
    )


def build_point_in_time_features(updates: DataFrame, lead_hours: int = 1) -> DataFrame:
    """Return the current load per site and slot, with features as of ``lead_hours`` before it.

    An update is available once it has arrived and its own slot has started. The features are the
    latest available slot and its load, plus the available one-day and one-week lagged loads.
    ``hindsight_1d_mw`` is the current version of the one-day lag, which shows what a backtest on
    revised data would have used.
    """

    def hours(count: int) -> Column:
        return make_dt_interval(hours=lit(count))

    def load_as_of_cutoff(lag_hours: int) -> Column:
        is_available = available_at <= col("slot") + hours(lag_hours - lead_hours)
        return max_by("load_mw", when(is_available, precedence()))

    def shift_slots(lag_hours: int, *columns: Column | str) -> DataFrame:
        return slots.select(
            "site_id", (col("slot") + hours(lag_hours)).alias("slot"), *columns
        )

    updates = get_valid_updates(updates)
    available_at = greatest("received_at", "slot")
    slots = checkpointed(
        updates.groupBy(*READING_KEY).agg(
            max_by("load_mw", precedence()).alias("load_mw"),
            load_as_of_cutoff(24).alias("lag_1d_mw"),
            load_as_of_cutoff(168).alias("lag_7d_mw"),
        )
    )
    # As-of join: union arrivals and cutoffs into one timeline, so that each cutoff picks up the
    # highest-precedence update for the latest slot available at that time.
    arrivals = updates.groupBy("site_id", available_at.alias("moment")).agg(
        F.max(struct("slot", precedence().alias("precedence"), "load_mw")).alias("news")
    )
    cutoff = col("slot") - hours(lead_hours)
    cutoffs = slots.select(*READING_KEY, "load_mw", cutoff.alias("moment"))
    timeline = cutoffs.unionByName(arrivals, allowMissingColumns=True)
    with_latest_reading = windows.with_group_windows(
        timeline, ["site_id"], ["moment", "slot"], last=windows.max_before(col("news"))
    )
    return (
        with_latest_reading.where(isnotnull("slot"))
        .join(
            shift_slots(24, "lag_1d_mw", col("load_mw").alias("hindsight")),
            [*READING_KEY],
            "left",
        )
        .join(shift_slots(168, "lag_7d_mw"), [*READING_KEY], "left")
        .select(
            *READING_KEY,
            "load_mw",
            col("last.slot").alias("last_slot"),
            col("last.load_mw").alias("last_load_mw"),
            "lag_1d_mw",
            "lag_7d_mw",
            col("hindsight").alias("hindsight_1d_mw"),
        )
    )
