"""Publication status ranking and precedence between versions of a reading."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

# Publication statuses of a reading, from initial estimate to final value.
LIVE = "temps réel"
CONSOLIDATED = "consolidé"
FINAL = "définitif"


def status_rank(status: Column) -> Column:
    """Rank a status: 3 for final, 2 for consolidated, 1 for live and 0 otherwise."""
    return (
        when(status == FINAL, 3)
        .when(status == CONSOLIDATED, 2)
        .when(status == LIVE, 1)
        .otherwise(0)
    )


def precedence() -> Column:
    """Build a sort key for versions of a reading: status rank, arrival time, then update ID."""
    return struct(status_rank(col("status")).alias("rank"), "received_at", "update_id")
