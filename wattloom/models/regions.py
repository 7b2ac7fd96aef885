"""Geographic clustering of sites, and assignment of sites to the nearest cluster centre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col

from wattloom.models.clustering import PointSet, nearest
from wattloom.sources.tables import create_small_dataframe

COORDINATES = ("latitude", "longitude")
SITE_CLUSTERS = 8
TOLERANCE_DEGREES = 0.005
CENTRE_SCHEMA = (
    "cluster_id int, centre_latitude double, centre_longitude double, site_count bigint"
)


def has_valid_coordinates() -> Column:
    """Return whether a row has valid coordinates. NaN and the sentinel 999 are out of range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def located(sites: DataFrame) -> DataFrame:
    """Return the sites with valid coordinates."""
    return sites.where(has_valid_coordinates()).select("site_id", *COORDINATES)


def position() -> Column:
    """Return a site's coordinates as a ``[latitude, longitude]`` array."""
    return array(*COORDINATES)


def fit_centres(sites: DataFrame, k: int = SITE_CLUSTERS) -> DataFrame:
    """Fit ``k`` cluster centres, numbered south to north, to the sites with valid coordinates."""
    clusters = PointSet(located(sites), position(), 2).cluster(k, TOLERANCE_DEGREES)
    records = (
        (index, *cluster.centre, cluster.size) for index, cluster in enumerate(clusters)
    )
    return create_small_dataframe(sites.sparkSession, records, CENTRE_SCHEMA)


def assign_sites(sites: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each site with valid coordinates to its nearest centre.

    Adds the centre's ``cluster_id`` and coordinates. ``centres`` is the output of
    :func:`fit_centres`, newly fitted or loaded, and may have been fitted on different sites.
    """
    centres = centres.select("cluster_id", "centre_latitude", "centre_longitude")
    nearest_centre = nearest(position(), [row[1:] for row in sorted(centres.collect())])
    assigned = located(sites).withColumn("cluster_id", nearest_centre.cluster_id)
    return assigned.join(broadcast(centres), "cluster_id").select(
        *assigned.columns, *centres.columns[1:]
    )
