"""DuckDB reference SQL for the spatial queries that have a unique expected result."""

from wattloom.plans.shared_sql import READINGS_CTES, expand_template

_LOCATED_CTE = """
located AS (
    SELECT site_id, latitude, longitude FROM grid_sites
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
)"""

_HAVERSINE_METRES = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
)))"""

SPATIAL_ENERGY_GRID_SQL = f"""
WITH {READINGS_CTES}, {_LOCATED_CTE}
SELECT floor(latitude * 2)::INT AS lat_cell, floor(longitude * 2)::INT AS lon_cell, obs_year,
    count(*) AS reading_count, count(DISTINCT site_id) AS site_count,
    {expand_template("coalesce(sum($name), 0) * 0.5 AS $stem_mwh", ["load_mw", "wind_mw", "solar_mw"])}
FROM dated JOIN located USING (site_id) GROUP BY ALL
"""

# The latitude prefilter is safe: sites more than 0.003 degrees apart are more than 300 m apart.
SITE_PROXIMITY_GROUPS_SQL = f"""
WITH RECURSIVE {_LOCATED_CTE},
links AS (
    SELECT a.site_id, b.site_id AS other_id
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE {_HAVERSINE_METRES} <= 300
),
reached AS (
    SELECT site_id, site_id AS origin FROM located
    UNION SELECT other_id, origin FROM reached JOIN links USING (site_id) WHERE origin < other_id
),
grouped AS (SELECT site_id, min(origin) AS group_id FROM reached GROUP BY site_id),
counted AS (SELECT site_id, count(*) - 1 AS neighbour_count FROM links GROUP BY site_id)
SELECT site_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, neighbour_count
FROM grouped JOIN counted USING (site_id)
"""

SPATIAL_DEPENDENCE_SQL = f"""
WITH {READINGS_CTES}, {_LOCATED_CTE},
sites AS (
    SELECT site_id, latitude, longitude, avg(load_mw) AS mean_load_mw
    FROM points JOIN located USING (site_id) GROUP BY ALL
),
nearest AS (
    SELECT a.site_id, b.site_id AS other_id, b.mean_load_mw, round({_HAVERSINE_METRES})::BIGINT AS metres
    FROM sites a JOIN sites b ON a.site_id <> b.site_id
    QUALIFY row_number() OVER (PARTITION BY a.site_id ORDER BY metres, other_id) <= 8
),
around AS (
    SELECT site_id, string_agg(other_id, ',' ORDER BY metres, other_id) AS neighbour_ids,
        max(metres) AS reach_m, avg(mean_load_mw) AS neighbour_mean_mw
    FROM nearest GROUP BY site_id
),
overall AS (
    SELECT avg(mean_load_mw) AS m,
        CASE WHEN min(mean_load_mw) < max(mean_load_mw) THEN var_pop(mean_load_mw) END AS v
    FROM sites
)
SELECT site_id, mean_load_mw, neighbour_ids, reach_m, neighbour_mean_mw,
    (mean_load_mw - m) * (neighbour_mean_mw - m) / v AS local_i, avg(local_i) OVER () AS moran_i
FROM sites LEFT JOIN around USING (site_id), overall
"""
