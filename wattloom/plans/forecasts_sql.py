"""DuckDB SQL versions of the forecast reports."""

from wattloom.columns import FORECASTS
from wattloom.plans.shared_sql import (
    READINGS_CTES,
    earlier,
    least_squares_ctes,
    predicted,
    scores,
    union,
)

_PUBLISHED_FORECASTS = union(
    "SELECT obs_year, '$name' AS forecast_name, $name AS forecast, load_mw FROM dated",
    FORECASTS,
)

FORECAST_METRICS_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, forecast_name, count(*) AS pair_count, avg(forecast - load_mw) AS bias,
    {scores("forecast")}
FROM ({_PUBLISHED_FORECASTS}) WHERE forecast IS NOT NULL GROUP BY obs_year, forecast_name
"""

COMPARE_FORECASTS_SQL = f"""
WITH {READINGS_CTES},
comparable AS (
    SELECT p.area, p.load_mw, p.day_ahead_mw, p.same_day_mw, s.load_mw AS previous_slot,
        d.load_mw AS previous_day
    FROM points p {earlier("s", 1)} {earlier("d", 48)}
    WHERE p.area IS NOT NULL AND p.day_ahead_mw IS NOT NULL AND p.same_day_mw IS NOT NULL
),
scored AS (
    SELECT area, forecast_name, count(*) AS point_count, {scores("forecast")}
    FROM (
        UNPIVOT comparable ON COLUMNS(* EXCLUDE (area, load_mw))
        INTO NAME forecast_name VALUE forecast
    ) GROUP BY area, forecast_name
)
SELECT area, forecast_name, point_count, mae, rmse,
    rank() OVER (PARTITION BY area ORDER BY mse)::INT AS forecast_rank,
    rmse / nullif(max(rmse) FILTER (forecast_name = 'previous_day') OVER (PARTITION BY area), 0)
        AS relative_rmse
FROM scored
"""

AREA_LOAD_MODELS_SQL = f"""
WITH {READINGS_CTES},
pairs AS (SELECT * FROM points WHERE area IS NOT NULL AND day_ahead_mw IS NOT NULL),
lines AS (
    SELECT area, count(*) AS point_count, regr_slope(load_mw, day_ahead_mw) AS slope,
        regr_intercept(load_mw, day_ahead_mw) AS intercept
    FROM pairs GROUP BY area HAVING count(*) >= 48 AND count(DISTINCT day_ahead_mw) > 1
)
SELECT area, point_count, slope, intercept, raw_rmse, rmse AS fitted_rmse, r2
FROM (
    SELECT lines.*, sqrt(avg(pow(day_ahead_mw - load_mw, 2))) AS raw_rmse,
        {scores("intercept + slope * day_ahead_mw")}
    FROM lines JOIN pairs USING (area) GROUP BY ALL
)
"""

FORECAST_INTERVALS_SQL = f"""
WITH {READINGS_CTES},
errors AS (
    SELECT hour(slot)::INT AS obs_hour, obs_year, load_mw - day_ahead_mw AS miss
    FROM points WHERE day_ahead_mw IS NOT NULL
),
bands AS (
    SELECT obs_hour, count(*) AS train_count,
        list(miss ORDER BY miss)[(count(*) + 19) // 20] AS low_error_mw,
        list(miss ORDER BY miss)[(19 * count(*) + 19) // 20] AS high_error_mw
    FROM errors WHERE obs_year < 2022 GROUP BY obs_hour
),
counted AS (
    SELECT bands.*, count(miss) AS test_count,
        count(*) FILTER (miss BETWEEN low_error_mw AND high_error_mw) AS covered_count
    FROM bands LEFT JOIN (FROM errors WHERE obs_year >= 2022) USING (obs_hour) GROUP BY ALL
)
SELECT *, covered_count / nullif(test_count, 0) AS coverage FROM counted
"""

RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {READINGS_CTES},
training AS (
    SELECT 1 AS fit, p.load_mw, a.load_mw AS lag_1, b.load_mw AS lag_48, c.load_mw AS lag_49
    FROM points p {earlier("a", 1)} {earlier("b", 48)} {earlier("c", 49)}
),
{least_squares_ctes("training", ["lag_1", "lag_48", "lag_49"])},
last_day AS (
    SELECT * FROM points QUALIFY slot >= max(slot) OVER (PARTITION BY site_id) - INTERVAL 24 HOUR
),
continued AS (
    SELECT site_id, 0 AS step_no, max(slot) AS slot, list(load_mw ORDER BY slot) AS loads
    FROM last_day GROUP BY site_id HAVING count(*) = 49
    UNION ALL
    SELECT site_id, step_no + 1, slot + INTERVAL 30 MINUTE,
        list_append(loads, {predicted(["loads[-1]", "loads[-48]", "loads[-49]"])})
    FROM continued JOIN fits ON fit = 1 WHERE step_no < 48
)
SELECT site_id, step_no, slot, loads[-1] AS predicted_mw FROM continued WHERE step_no > 0
"""

# With these weights, an area's initial estimate is the mean of its own forecast and the sum of its
# site forecasts, and the reconciled total is the mean of the sums at all three levels.
RECONCILE_FORECASTS_SQL = f"""
WITH {READINGS_CTES},
nodes AS (
    SELECT slot, area,
        CASE grouping(area, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'area' ELSE 'total' END
            AS node_kind,
        coalesce(site_id::VARCHAR, area, 'all') AS node_name, count(*) AS site_count,
        sum(load_mw) AS load_mw, sum(day_ahead_mw) AS day_ahead_mw
    FROM (FROM points WHERE area IS NOT NULL AND day_ahead_mw IS NOT NULL)
    GROUP BY slot, ROLLUP (area, site_id)
),
factors AS (
    SELECT node_kind, node_name, slot::DATE + 1 AS day, sum(load_mw) / sum(day_ahead_mw) AS factor
    FROM nodes GROUP BY ALL HAVING sum(load_mw) > 0 AND sum(day_ahead_mw) > 0
),
based AS (
    SELECT *, day_ahead_mw * coalesce(factor, 1) AS base_mw
    FROM (SELECT *, slot::DATE AS day FROM nodes)
    LEFT JOIN factors USING (node_kind, node_name, day)
),
summed AS (
    SELECT *, sum(base_mw) OVER whole / 3 AS total,
        sum(base_mw) FILTER (node_kind <> 'total') OVER whole / 2 AS all_halfway,
        sum(base_mw) OVER own / 2 AS halfway,
        sum(base_mw) FILTER (node_kind = 'site') OVER own AS own_sites,
        max(site_count) OVER whole AS all_count, max(site_count) OVER own AS own_count
    FROM based WINDOW whole AS (PARTITION BY slot), own AS (PARTITION BY slot, area)
)
SELECT slot, node_kind, node_name, site_count, load_mw, day_ahead_mw, base_mw,
    (total - all_halfway) * site_count / all_count + CASE node_kind
        WHEN 'site' THEN base_mw + (halfway - own_sites) / own_count
        WHEN 'area' THEN halfway ELSE all_halfway END AS reconciled_mw
FROM summed
"""
