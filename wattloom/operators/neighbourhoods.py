"""Exact k-nearest-neighbour search and spatial autocorrelation, without a cross join.

Positions are converted to 3D Cartesian coordinates, so the poles and the date line need no special
handling. The bounding box of all sites is split into grid *cells*. Each cell contributes its
lowest-id sites as candidates, and each site keeps its nearest candidates so far. A site then
searches only the cells that could hold a better candidate, which are subdivided in turn.

Subdividing a cell's tight bounding box skips empty space, so a dense cluster adds only a few
iterations. Taking the lowest ids first resolves ties early: a million co-located sites cost their
neighbours a single cell visit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.cells import sum_columns
from wattloom.functions.scores import has_multiple_values
from wattloom.operators.joins import lookup
from wattloom.operators.proximity import AXES, EARTH_RADIUS_M, cartesian_coordinates
from wattloom.sources.tables import create_small_dataframe
from wattloom.sources.workspace import materialise_to_scratch

# Number of child cells along the longest axis of a bounding box.
_PER_AXIS = 4
_CELL = ["parent", "cube"]
_OFFER = ("site_id", "distance_m", "neighbour_id")


def find_nearest_sites(sites: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each geolocated site, or all if there are fewer.

    Each row has the ``neighbour_id``, its 1-based ``rank`` and the great-circle ``distance_m`` in
    whole metres. Ties are broken by the lower id.
    """
    points_df = materialise_to_scratch(
        sites.withColumns(cartesian_coordinates()).selectExpr(
            "site_id", *AXES, "0L AS parent"
        )
    )
    root_bounds = points_df.agg(*_bounding_box_aggregates()).first().asDict()
    members_df = points_df.withColumns(
        {name: lit(bound).cast("double") for name, bound in root_bounds.items()}
    )
    probes_df = points_df.withColumn("reach_m", lit(float("inf")))
    nearest_df = create_small_dataframe(
        sites.sparkSession, [], ", ".join(f"{name} bigint" for name in _OFFER)
    )
    while True:
        members_df = members_df.select(
            "site_id", *AXES, "parent", _child_cell_index().alias("cube")
        )
        cells_df = materialise_to_scratch(_summarise_cells(members_df, offers=2 * k))
        site_cells_df = lookup(probes_df, cells_df, ["parent"]).withColumn(
            "least_m", _distance_to_box()
        )
        site_cells_df = site_cells_df.where(col("least_m") <= col("reach_m"))
        nearest_df = materialise_to_scratch(
            _keep_k_nearest(nearest_df.select(*_OFFER).union(_offers(site_cells_df)), k)
        )
        probes_df = materialise_to_scratch(
            _prune_cells(site_cells_df, nearest_df.where(col("rank") == k))
        )
        if probes_df.isEmpty():
            return nearest_df

        active_cells_df = probes_df.select(col("parent").alias("last_id")).distinct()
        active_members_df = lookup(
            members_df, cells_df.drop("offered").join(active_cells_df, "last_id"), _CELL
        )
        remaining_df = active_members_df.where(col("site_id") > col("last_id"))
        members_df = materialise_to_scratch(
            remaining_df.withColumn("parent", col("last_id"))
        )


def compute_local_moran(
    values_df: DataFrame, neighbours_df: DataFrame, name: str
) -> DataFrame:
    """Add each site's neighbour ids, their mean value, and the local and global Moran's I.

    ``local_i`` is the product of the site's and the neighbour mean's deviations from the global
    mean, divided by the variance. ``moran_i`` is the mean of ``local_i`` and is positive when
    neighbours have similar values. Both are null if all values are equal.
    """
    value = col(name)
    neighbour_values_df = values_df.select(col("site_id").alias("neighbour_id"), name)
    ranked_ids = sort_array(collect_list(struct("rank", "neighbour_id")))[
        "neighbour_id"
    ]
    neighbour_stats_df = (
        lookup(neighbours_df, neighbour_values_df, ["neighbour_id"])
        .groupBy("site_id")
        .agg(
            ranked_ids.alias("neighbour_ids"),
            F.max("distance_m").alias("reach_m"),
            avg(value).alias("neighbour_mean"),
        )
    )
    global_stats = values_df.agg(
        avg(value), when(has_multiple_values(value), var_pop(value))
    ).first()
    mean, variance = (lit(stat).cast("double") for stat in global_stats)
    local_i = try_divide((value - mean) * (col("neighbour_mean") - mean), variance)
    scored_df = materialise_to_scratch(
        values_df.join(neighbour_stats_df, "site_id", "left").withColumn(
            "local_i", local_i
        )
    )
    (moran_i,) = scored_df.agg(avg("local_i")).first()
    return scored_df.withColumn("moran_i", lit(moran_i).cast("double"))


def _bounding_box_aggregates() -> list[Column]:
    bounds = (("low", F.min), ("high", F.max))
    return [
        agg_func(axis).alias(f"{axis}_{suffix}")
        for axis in AXES
        for suffix, agg_func in bounds
    ]


def _child_cell_index() -> Column:
    """Return the index of the child cell containing a site, within its parent's bounding box."""
    longest_side = greatest(
        *(col(f"{axis}_high") - col(f"{axis}_low") for axis in AXES)
    )
    relative_offsets = (
        try_divide(col(axis) - col(f"{axis}_low"), longest_side) for axis in AXES
    )
    axis_indices = (
        least(floor(offset * _PER_AXIS), lit(_PER_AXIS - 1))
        for offset in relative_offsets
    )
    return sum_columns(
        index * _PER_AXIS**power for power, index in enumerate(axis_indices)
    )


def _summarise_cells(members_df: DataFrame, offers: int) -> DataFrame:
    """Return each cell's bounding box and up to ``offers`` candidate sites (``offered``).

    ``last_id`` is the highest candidate id and also identifies the cell. Spark applies the limit
    before the shuffle too, so no single task receives all the rows of a dense cell.
    """
    row_number = F.row_number().over(Window.partitionBy(*_CELL).orderBy("site_id"))
    candidates_df = (
        members_df.withColumn("turn", row_number)
        .where(col("turn") <= offers)
        .groupBy(*_CELL)
        .agg(
            collect_list(struct("site_id", *AXES)).alias("offered"),
            F.max("site_id").alias("last_id"),
        )
    )
    boxes_df = members_df.groupBy(*_CELL).agg(
        *_bounding_box_aggregates(), (count("*") > offers).alias("has_more")
    )
    return boxes_df.join(candidates_df, _CELL)


def _great_circle_distance_m(offsets: list[Column]) -> Column:
    """Convert Cartesian offsets to a great-circle distance in whole metres.

    Every step is monotonic in each offset's magnitude, so a bounding box gives a true lower bound.
    """
    chord = sqrt(sum_columns(offset * offset for offset in offsets))
    arc = 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(arc + 0.5)


def _distance_to_box() -> Column:
    nearest_point = {
        axis: least(greatest(axis, f"{axis}_low"), f"{axis}_high") for axis in AXES
    }
    return _great_circle_distance_m([nearest_point[axis] - col(axis) for axis in AXES])


def _offers(met: DataFrame) -> DataFrame:
    distance = _great_circle_distance_m(
        [col("other")[axis] - col(axis) for axis in AXES]
    )
    return (
        met.withColumn("other", explode("offered"))
        .withColumns({"distance_m": distance, "neighbour_id": col("other.site_id")})
        .where("neighbour_id != site_id AND distance_m <= reach_m")
        .select(*_OFFER)
    )


def _keep_k_nearest(offers: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy("distance_m", "neighbour_id")
    )
    return offers.withColumn("rank", rank).where(col("rank") <= k)


def _prune_cells(met: DataFrame, kth_neighbours_df: DataFrame) -> DataFrame:
    """Keep the cells whose remaining, higher-id sites could outrank a site's k-th neighbour."""
    return (
        met.where("has_more")
        .select("site_id", *AXES, "least_m", "last_id")
        .join(kth_neighbours_df, "site_id")
        .where(
            "least_m < distance_m OR (least_m = distance_m AND last_id < neighbour_id)"
        )
        .selectExpr("site_id", *AXES, "last_id AS parent", "distance_m AS reach_m")
    )
