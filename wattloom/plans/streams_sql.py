"""DuckDB reference SQL that computes the streaming jobs' final results as batch queries."""

from wattloom.columns import FORECASTS, NUMERIC_COLUMNS, SOURCES, TEXT_MEASURES
from wattloom.plans.shared_sql import (
    EXPORTS_CTES,
    READINGS_CTES,
    UPDATES_CTES,
    cell,
    day,
    expand_template,
    least_squares_ctes,
    number,
    predicted,
    union,
)

STREAM_EXPORT_INGEST_SQL = f"""
WITH {EXPORTS_CTES}
SELECT file_name, count(*) AS kept_rows,
    sum(list_count(cells[:len(headers)]))::BIGINT AS present_cells,
    coalesce(sum({number(cell("Consommation"))}), 0) * 0.5 AS load_mwh,
    coalesce(sum({number(cell("Gaz"))}), 0) * 0.5 AS gas_mwh,
    min({day(cell("Date"))}) AS first_date, max({day(cell("Date"))}) AS last_date
FROM kept_rows GROUP BY file_name
"""

STREAM_LATEST_READINGS_SQL = f"""
WITH {UPDATES_CTES}
SELECT site_id, slot, update_id, received_at, status, load_mw, {expand_template("$name", SOURCES)}
FROM current_versions
"""

STREAM_ANNUAL_ENERGY_SQL = f"""
WITH {UPDATES_CTES}
SELECT year(slot)::INT AS obs_year, count(*) AS slot_count,
    count(*) FILTER (status = 'définitif') AS final_count,
    {expand_template("coalesce(sum($name), 0) * 0.5 / 1e6 AS $stem_twh", SOURCES)}
FROM current_versions GROUP BY obs_year
"""

STREAM_REVISION_PAIRS_SQL = f"""
WITH {UPDATES_CTES}
SELECT live.update_id AS live_update_id, revised.update_id AS revised_update_id, site_id, slot,
    live.load_mw AS live_mw, revised.load_mw AS revised_mw,
    date_sub('second', live.received_at, revised.received_at) AS delay_seconds
FROM live JOIN updates revised USING (site_id, slot)
WHERE revised.status = 'consolidé'
    AND revised.received_at BETWEEN live.received_at AND live.received_at + INTERVAL 720 HOUR
"""

STREAM_HOURLY_LOAD_SQL = f"""
WITH {UPDATES_CTES}
SELECT area, date_trunc('hour', slot) AS hour_start, count(*) FILTER (NOT late) AS on_time_count,
    count(*) FILTER (late) AS late_count, avg(load_mw) FILTER (NOT late) AS mean_load_mw,
    max(load_mw) FILTER (NOT late) AS max_load_mw
FROM (SELECT *, received_at > slot + INTERVAL 2 HOUR AS late FROM live)
WHERE area IS NOT NULL GROUP BY area, hour_start
"""

STREAM_FORECAST_ERROR_SQL = f"""
WITH {UPDATES_CTES},
windowed AS (
    SELECT area, day_ahead_mw - load_mw AS miss,
        time_bucket(INTERVAL 6 HOUR, slot) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM live WHERE area IS NOT NULL AND day_ahead_mw IS NOT NULL
)
SELECT area, window_start, count(*) AS update_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM windowed GROUP BY area, window_start
"""

STREAM_REPORTING_RUNS_SQL = f"""
WITH {UPDATES_CTES},
slots AS (
    SELECT site_id, slot, max(load_mw) AS load_mw,
        lag(slot) OVER (PARTITION BY site_id ORDER BY slot) AS slot_before
    FROM live GROUP BY site_id, slot
),
numbered AS (
    SELECT *, count(*) FILTER (slot > slot_before + INTERVAL 60 MINUTE)
        OVER (PARTITION BY site_id ORDER BY slot) AS run_no
    FROM slots
)
SELECT site_id, min(slot) AS run_start, max(slot) AS run_end, count(*) AS slot_count,
    max(load_mw) AS max_load_mw
FROM numbered GROUP BY site_id, run_no
"""

_NUMERIC_CELLS = union(
    "SELECT '$name' AS column_name, $name IS NULL AS missing, $name AS number FROM loaded",
    NUMERIC_COLUMNS,
)
_TEXT_CELLS = union(
    f"SELECT '$name', $name IS NULL, {number('$name')} FROM loaded", TEXT_MEASURES
)

STREAM_COLUMN_PROFILE_SQL = f"""
WITH {READINGS_CTES}
SELECT column_name, count(*) AS instance_count, count(*) FILTER (missing) AS missing_count,
    count(number) AS number_count, avg(number) AS mean, stddev_samp(number) AS std,
    min(number) AS min_value, max(number) AS max_value
FROM ({_NUMERIC_CELLS} UNION ALL {_TEXT_CELLS}) GROUP BY column_name
"""

STREAM_MODEL_SCORING_SQL = f"""
WITH {READINGS_CTES}, {UPDATES_CTES},
training AS (
    SELECT 1 AS fit, * FROM points
    WHERE obs_year < 2022 AND day_ahead_mw IS NOT NULL AND same_day_mw IS NOT NULL
),
{least_squares_ctes("training", FORECASTS)}
SELECT update_id, site_id, slot, load_mw, {predicted(FORECASTS)} AS predicted_mw
FROM live LEFT JOIN fits ON fit = 1
"""
