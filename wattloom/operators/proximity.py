"""Fixed-radius neighbour search and clustering of sites, without a cross join.

Positions are converted to 3D Cartesian coordinates, where great-circle distances map to chord
lengths and the poles and the date line need no special handling. Sites with identical coordinates
are aggregated into one weighted location (``place``).

Space is split into grid cells small enough that all locations in a cell are linked: *cliques*.
Each location is compared with the bounding boxes of nearby cells. A box fully inside the search
radius contributes all its sites at once, a box outside it is pruned, and only a box crossing the
boundary is subdivided. In a dense cluster, a location is therefore compared individually only
with the locations near that boundary.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
)

from wattloom.functions.cells import sum_columns
from wattloom.operators.components import connected_components
from wattloom.operators.joins import lookup
from wattloom.sources.workspace import checkpointed, materialise_to_scratch

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

_INDEX_BITS = 21
# A box is split into individual locations once it reaches either the count or the size threshold.
_MAX_LEAF_LOCATIONS = 16
_LEAF_SIDE_M = 1e-6


def group_by_proximity(sites_df: DataFrame, distance_m: float) -> DataFrame:
    """Link geolocated sites at most ``distance_m`` apart and group them by connected component.

    Each site gets its group's smallest ``site_id`` as ``group_id``, the ``group_size``, and the
    ``neighbour_count`` of other sites linked to it directly.
    """
    radius = 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
    cell_size = radius / 2
    if EARTH_RADIUS_M / cell_size >= 2 ** (_INDEX_BITS - 1) - 1:
        raise ValueError("The distance must be at least 13 metres.")

    locations_df = checkpointed(_places(sites_df, cell_size))
    links_df = _find_clique_links(locations_df, radius, cell_size)
    components_df = connected_components(
        links_df.selectExpr("home AS node", "clique AS other")
    )
    labelled_df = checkpointed(
        links_df.groupBy("place", col("home").alias("node"))
        .agg((F.sum("weight") - 1).alias("neighbour_count"))
        .join(locations_df.select("place", "latitude", "longitude", "weight"), "place")
        .transform(lookup, components_df, ["node"], "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups_df = labelled_df.groupBy("component").agg(
        F.min("place").alias("group_id"), F.sum("weight").alias("group_size")
    )
    output_cols = ["group_id", "group_size", "neighbour_count"]
    location_groups_df = lookup(labelled_df, groups_df, ["component"]).select(
        "latitude", "longitude", *output_cols
    )
    site_groups_df = lookup(
        sites_df, location_groups_df, ["latitude", "longitude"], large=True
    )
    return site_groups_df.select("site_id", *output_cols)


def cartesian_coordinates() -> dict[str, Column]:
    """Return a site's Earth-centred Cartesian coordinates in metres, keyed by ``AXES``."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def _places(sites_df: DataFrame, cell_size: float) -> DataFrame:
    shifted_indices = (
        floor(col(axis) / cell_size) * 2 ** (_INDEX_BITS * n)
        for n, axis in enumerate(AXES)
    )
    return (
        sites_df.groupBy("latitude", "longitude")
        .agg(F.min("site_id").alias("place"), count("*").alias("weight"))
        .withColumns(cartesian_coordinates())
        .withColumn("clique", sum_columns(shifted_indices))
    )


def _grid_cell(cell_size: float, offsets: tuple[float, ...] = (0, 0, 0)) -> Column:
    """Return the grid cell containing a location shifted by ``offsets``, given in cell units."""
    return struct(
        *(
            floor(col(axis) / cell_size + offset).alias(axis)
            for axis, offset in zip(AXES, offsets)
        )
    )


def _compute_bounding_boxes(
    locations_df: DataFrame, cell_size: float, singly: Column
) -> DataFrame:
    """Compute a bounding box per cell of each ``parent``, or per location if ``singly`` is true."""
    leaf_id = when(singly, col("place")).alias("alone")
    return (
        locations_df.groupBy(
            "parent", "clique", _grid_cell(cell_size).alias("cube"), leaf_id
        )
        .agg(
            F.sum("weight").alias("weight"),
            count("*").alias("place_count"),
            *(F.min(axis).alias(f"{axis}_low") for axis in AXES),
            *(F.max(axis).alias(f"{axis}_high") for axis in AXES),
        )
        .drop("alone")
    )


def _find_clique_links(
    locations_df: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Link each location (``place``) and its ``home`` clique to every ``clique`` within ``radius``.

    ``weight`` counts the linked clique's sites that lie within the radius.
    """
    low_offsets = [col(f"{axis}_low") - col(axis) for axis in AXES]
    high_offsets = [col(axis) - col(f"{axis}_high") for axis in AXES]
    intersects = (
        sum_columns(
            greatest(a, b, lit(0.0)) ** 2 for a, b in zip(low_offsets, high_offsets)
        )
        <= radius**2
    )
    is_contained = (
        sum_columns(least(a, b) ** 2 for a, b in zip(low_offsets, high_offsets))
        <= radius**2
    )
    probe_cols = ["place", "home", *AXES]

    # With a cell size of twice the radius, a search sphere overlaps at most two cells per axis.
    nearby_cells = array(
        *(_grid_cell(2 * radius, offsets) for offsets in product((-0.5, 0.5), repeat=3))
    )
    probes_df = locations_df.withColumnRenamed("clique", "home").select(
        *probe_cols, explode(nearby_cells).alias("parent")
    )
    boxes_df = _compute_bounding_boxes(
        locations_df.withColumn("parent", _grid_cell(2 * radius)),
        cell_size,
        singly=lit(False),
    )
    link_dfs = []
    while True:
        matches_df = materialise_to_scratch(
            lookup(probes_df, boxes_df, ["parent"])
            .where(intersects)
            .groupBy(
                *probe_cols, "clique", when(~is_contained, col("cube")).alias("parent")
            )
            .agg(
                F.sum("weight").alias("weight"),
                F.max("place_count").alias("place_count"),
            )
        )
        link_dfs.append(
            matches_df.where(isnull("parent")).select(
                "place", "home", "clique", "weight"
            )
        )
        boundary_df = matches_df.where(isnotnull("parent"))
        if boundary_df.isEmpty():
            return reduce(DataFrame.union, link_dfs)

        cells_to_split_df = boundary_df.select("parent", "place_count").distinct()
        members_df = lookup(
            locations_df.withColumn("parent", _grid_cell(cell_size)),
            cells_to_split_df,
            ["parent"],
        )
        cell_size /= 4
        is_leaf = (col("place_count") <= _MAX_LEAF_LOCATIONS) | lit(
            cell_size < _LEAF_SIDE_M
        )
        probes_df = boundary_df.select(*probe_cols, "parent")
        boxes_df = _compute_bounding_boxes(members_df, cell_size, singly=is_leaf)
