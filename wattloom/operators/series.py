"""Per-site time series operations that avoid processing an entire site in one task.

Each series is partitioned into ten-week blocks. Bounded windows replicate the points they need
from neighbouring blocks. Windows with unbounded lookback carry state forward from earlier blocks
through :mod:`wattloom.operators.windows`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from wattloom.functions.cells import count_true
from wattloom.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK, day_no, half_hour
from wattloom.functions.scores import correlation
from wattloom.operators.joins import lookup
from wattloom.operators.quantiles import exact_quantiles
from wattloom.operators.reshape import melt, name_at
from wattloom.operators.runs import merge_runs
from wattloom.operators.windows import (
    CHUNK_COLUMN,
    ChunkedWindowFunction,
    over_pieces,
    previous,
)
from wattloom.sources.workspace import checkpointed

BLOCK_SLOTS = 10 * SLOTS_PER_WEEK


def _block_id(slot_no: Column) -> Column:
    return floor(slot_no / BLOCK_SLOTS).cast("int")


def _block_window() -> WindowSpec:
    return Window.partitionBy("site_id", CHUNK_COLUMN).orderBy("slot_no")


def slot_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-site window over slot offsets ``start`` to ``end``, inclusive.

    For use with :func:`with_bounded_windows`.
    """
    return _block_window().rangeBetween(start, end)


def previous_day_window() -> WindowSpec:
    """Return a per-site window over the previous calendar day.

    For use with :func:`with_bounded_windows`.
    """
    day_window = Window.partitionBy("site_id", CHUNK_COLUMN).orderBy(
        day_no(col("slot_no"))
    )
    return day_window.rangeBetween(-1, -1)


def load_before(lag_slots: int) -> Column:
    """Return the load exactly ``lag_slots`` slots earlier, or null if that slot is missing.

    For use with :func:`with_bounded_windows`.
    """
    return first("load_mw").over(slot_range_window(-lag_slots, -lag_slots))


def with_bounded_windows(
    points: DataFrame, columns: Mapping[str, Column], back: int, ahead: int = 0
) -> DataFrame:
    """Add window columns that look at most ``back`` slots back and ``ahead`` slots ahead."""
    slot_no = col("slot_no")
    target_blocks = sequence(_block_id(slot_no - ahead), _block_id(slot_no + back))
    return (
        points.withColumn(CHUNK_COLUMN, explode(target_blocks))
        .withColumns(dict(columns))
        .where(col(CHUNK_COLUMN) == _block_id(slot_no))
        .drop(CHUNK_COLUMN)
    )


def with_lags(points: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Add lagged load columns. ``lags`` maps each column name to its lag in slots."""
    columns = {name: load_before(lag_slots) for name, lag_slots in lags.items()}
    return with_bounded_windows(points, columns, back=max(lags.values()))


def _with_series_windows(
    points: DataFrame, **columns: ChunkedWindowFunction
) -> DataFrame:
    blocks = checkpointed(points).withColumn(CHUNK_COLUMN, _block_id(col("slot_no")))
    return over_pieces(blocks, ["site_id"], ["slot_no"], **columns).drop(CHUNK_COLUMN)


def with_gap_before(points: DataFrame) -> DataFrame:
    """Add the previous point's load (``load_before_mw``) and the gap length (``missing_slots``)."""
    lagged = _with_series_windows(
        points,
        slot_before=previous(col("slot_no")),
        load_before_mw=previous(col("load_mw")),
    )
    missing_slots = col("slot_no") - col("slot_before") - 1
    return lagged.withColumn("missing_slots", missing_slots).drop("slot_before")


def forward_fill(points: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Forward-fill nulls, recording the number of values filled per row in ``filled_count``."""
    with_last_values = _with_series_windows(
        points, **{f"last_{name}": previous(col(name)) for name in column_names}
    )
    was_filled = (
        col(name).isNull() & col(f"last_{name}").isNotNull() for name in column_names
    )
    return (
        with_last_values.withColumn("filled_count", count_true(was_filled))
        .withColumns({name: coalesce(name, f"last_{name}") for name in column_names})
        .select(*points.columns, "filled_count")
    )


def interpolate(points: DataFrame, max_gap: int) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap`` slots, flagging new rows as ``imputed``."""
    missing_slots = col("missing_slots")
    offset = col("back")
    slots_to_fill = when(missing_slots <= max_gap, missing_slots).otherwise(0)
    load_delta = col("load_mw") - col("load_before_mw")
    interpolated = col("load_before_mw") + load_delta * (missing_slots + 1 - offset) / (
        missing_slots + 1
    )
    gap_columns = {
        "load_before_mw": F.lag("load_mw").over(_block_window()),
        "missing_slots": col("slot_no") - F.lag("slot_no").over(_block_window()) - 1,
    }
    return (
        with_bounded_windows(points, gap_columns, back=max_gap + 1)
        .withColumn("back", explode(sequence(lit(0), slots_to_fill)))
        .select(
            "site_id",
            (col("slot_no") - offset).alias("slot_no"),
            when(offset > 0, interpolated).otherwise(col("load_mw")).alias("load_mw"),
            (offset > 0).alias("imputed"),
        )
    )


def compute_seasonal_medians(
    points: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Compute a fill value for each null cell: its column's median at that time of day.

    ``basis`` is ``site`` for the site's own median, ``all`` for the fallback across all sites, or
    ``none`` if neither exists. Only the medians needed to fill a null are computed.
    """
    cells = melt(
        checkpointed(points),
        ["site_id", "slot_no", half_hour(col("slot_no")).alias("half_hour")],
        column_names,
    )
    null_cells = cells.where(col("value").isNull()).drop("value")

    def with_median(
        df: DataFrame, cells_to_fill: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        matching_cells = lookup(
            cells, cells_to_fill.select(*keys).distinct(), keys, "semi"
        )
        return lookup(
            df,
            exact_quantiles(matching_cells, keys, "value", {output_column: 0.5}),
            keys,
            "left",
        )

    null_cells = checkpointed(
        with_median(
            null_cells, null_cells, ["site_id", "half_hour", "position"], "site"
        )
    )
    null_cells = with_median(
        null_cells, null_cells.where(isnull("site")), ["half_hour", "position"], "all"
    )
    basis = (
        when(isnotnull("site"), "site").when(isnotnull("all"), "all").otherwise("none")
    )
    return null_cells.select(
        "site_id",
        "slot_no",
        name_at(column_names).alias("column_name"),
        coalesce("site", "all").alias("filled_value"),
        basis.alias("basis"),
    )


def find_constant_runs(points: DataFrame, min_slots: int) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive slots in which a site's load is constant.

    Runs are first detected within each block. Only those that already meet the minimum length or
    touch a block boundary are then merged across blocks.
    """
    single_slot_runs = points.select(
        "site_id",
        "load_mw",
        _block_id(col("slot_no")).alias(CHUNK_COLUMN),
        col("slot_no").alias("run_start"),
        col("slot_no").alias("run_end"),
        lit(1).alias("slot_count"),
    )
    meets_min_length = col("slot_count") >= min_slots
    touches_boundary = _block_id(col("run_start") - 1) != _block_id(col("run_end") + 1)
    block_runs = merge_runs(
        single_slot_runs, ["site_id", "load_mw", CHUNK_COLUMN], lit(1)
    )
    candidate_runs = block_runs.where(meets_min_length | touches_boundary)
    return merge_runs(candidate_runs, ["site_id", "load_mw"], lit(1)).where(
        meets_min_length
    )


def decompose(points: DataFrame) -> DataFrame:
    """Decompose each load into the product of ``trend_mw``, ``daily_factor`` and ``remainder``.

    The trend is a centred one-day moving average with half-weighted endpoints. It is null unless
    all 49 points are present and the average is positive. The seasonal factor is the site's mean
    load-to-trend ratio at that time of day.
    """
    half_day = SLOTS_PER_DAY // 2
    centred_window = slot_range_window(-half_day, half_day)
    endpoint_sum = load_before(half_day) + load_before(-half_day)
    mean = (F.sum("load_mw").over(centred_window) - endpoint_sum / 2) / SLOTS_PER_DAY
    is_complete = count("*").over(centred_window) == SLOTS_PER_DAY + 1
    columns = {
        "trend_mw": when(is_complete & (mean > 0), mean),
        "half_hour": half_hour(col("slot_no")),
    }
    trends = checkpointed(
        with_bounded_windows(points, columns, back=half_day, ahead=half_day)
    )
    factors = trends.groupBy("site_id", "half_hour").agg(
        avg(col("load_mw") / col("trend_mw")).alias("daily_factor")
    )
    remainder = try_divide("load_mw", col("trend_mw") * col("daily_factor"))
    return (
        lookup(trends, factors, ["site_id", "half_hour"])
        .withColumn("remainder", remainder)
        .drop("half_hour")
    )


def compute_autocorrelations(
    points: DataFrame, num_lags: int, extra_lags: Sequence[int]
) -> DataFrame:
    """Compute each site's load autocorrelation at lags 1 to ``num_lags`` and at ``extra_lags``.

    Lags are measured in slots, so gaps drop pairs rather than misaligning them.
    """
    slot_no = col("slot_no")
    point = struct("slot_no", "load_mw")
    lag_windows = [
        slot_range_window(-num_lags, -1),
        *(slot_range_window(-lag, -lag) for lag in extra_lags),
    ]
    lagged_points = concat(
        *(collect_list(point).over(window) for window in lag_windows)
    )
    return (
        with_bounded_windows(
            points, {"earlier": lagged_points}, back=max([num_lags, *extra_lags])
        )
        .withColumn("earlier", explode("earlier"))
        .groupBy("site_id", (slot_no - col("earlier.slot_no")).alias("lag_slots"))
        .agg(
            count("*").alias("pair_count"),
            correlation(col("earlier.load_mw"), col("load_mw")).alias("correlation"),
        )
    )
