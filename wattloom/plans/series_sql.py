"""DuckDB SQL for the time series queries, using plain windows over each site's full history."""

from wattloom.columns import NUMERIC_COLUMNS, SOURCES
from wattloom.plans.energy_sql import SEASON
from wattloom.plans.shared_sql import READINGS_CTES, expand_template, earlier, union

_STEPS_CTE = """
steps AS (
    SELECT site_id, slot, load_mw, lag(slot) OVER site AS slot_before,
        lag(load_mw) OVER site AS load_before,
        date_diff('minute', slot_before, slot) // 30 - 1 AS missing_slots
    FROM points WINDOW site AS (PARTITION BY site_id ORDER BY slot)
)"""

SERIES_GAPS_SQL = f"""
WITH {READINGS_CTES}, {_STEPS_CTE}
SELECT site_id, slot_before + INTERVAL 30 MINUTE AS gap_start, slot - INTERVAL 30 MINUTE AS gap_end,
    missing_slots, load_before AS load_before_mw, load_mw AS load_after_mw
FROM steps WHERE missing_slots > 0
"""

SITE_COVERAGE_SQL = f"""
WITH {READINGS_CTES}
SELECT site_id, obs_year, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS point_count,
    count(*) / (date_diff('minute', first_slot, last_slot) / 30 + 1) AS coverage,
    count(DISTINCT obs_day) AS day_count,
    count(DISTINCT obs_day) FILTER (points_that_day = 48) AS complete_days
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, obs_day) AS points_that_day FROM points)
GROUP BY site_id, obs_year
"""

LOAD_RAMPS_SQL = f"""
WITH {READINGS_CTES}, {_STEPS_CTE}
SELECT {SEASON} AS season, (hour(slot) * 2 + minute(slot) // 30)::INT AS half_hour,
    count(*) AS ramp_count, avg(ramp) AS mean_ramp_mw, avg(abs(ramp)) AS mean_size_mw,
    min(ramp) AS min_ramp_mw, max(ramp) AS max_ramp_mw
FROM (SELECT *, month(slot) AS obs_month, load_mw - load_before AS ramp FROM steps)
WHERE missing_slots = 0 GROUP BY ALL
"""

STUCK_READINGS_SQL = f"""
WITH {READINGS_CTES}, {_STEPS_CTE},
numbered AS (
    SELECT *, sum(CASE WHEN missing_slots = 0 AND load_mw = load_before THEN 0 ELSE 1 END)
        OVER (PARTITION BY site_id ORDER BY slot) AS run_no
    FROM steps
)
SELECT site_id, min(slot) AS run_start, max(slot) AS run_end, count(*) AS slot_count, load_mw
FROM numbered GROUP BY site_id, run_no, load_mw HAVING count(*) >= 6
"""

LOAD_OUTLIERS_SQL = f"""
WITH {READINGS_CTES},
quartiles AS (
    SELECT site_id, quantile_cont(load_mw, 0.25) AS q1, quantile_cont(load_mw, 0.75) AS q3
    FROM points GROUP BY site_id
)
SELECT site_id, slot, reading_id, load_mw, q1 - 1.5 * (q3 - q1) AS low_fence_mw,
    q3 + 1.5 * (q3 - q1) AS high_fence_mw, if(load_mw < q1, 'low', 'high') AS side
FROM points JOIN quartiles USING (site_id)
WHERE load_mw NOT BETWEEN low_fence_mw AND high_fence_mw
"""

_FORWARD_FILL_TEMPLATE = "last_value(points.$name IGNORE NULLS) OVER site"

IMPUTE_FORWARD_FILL_SQL = f"""
WITH {READINGS_CTES}
SELECT site_id, slot, {expand_template(f"{_FORWARD_FILL_TEMPLATE} AS $name", SOURCES)},
    {expand_template(f"(points.$name IS NULL AND {_FORWARD_FILL_TEMPLATE} IS NOT NULL)::INT", SOURCES, " + ")} AS filled_count
FROM points WINDOW site AS (PARTITION BY site_id ORDER BY slot)
"""

IMPUTE_INTERPOLATE_SQL = f"""
WITH {READINGS_CTES}, {_STEPS_CTE}
SELECT site_id, slot, load_mw, false AS imputed FROM points
UNION ALL
SELECT site_id, slot_before + to_minutes(30 * step),
    load_before + (load_mw - load_before) * step / (missing_slots + 1), true
FROM (SELECT *, unnest(range(1, missing_slots + 1)) AS step FROM steps WHERE missing_slots <= 12)
"""

_POINT_CELLS = union(
    "SELECT site_id, slot, clock, '$name' AS column_name, $name AS value FROM points",
    NUMERIC_COLUMNS,
)

IMPUTE_SEASONAL_MEDIAN_SQL = f"""
WITH {READINGS_CTES},
cells AS ({_POINT_CELLS}),
own AS (SELECT site_id, clock, column_name, median(value) AS of_site FROM cells GROUP BY ALL),
pooled AS (SELECT clock, column_name, median(value) AS of_all FROM cells GROUP BY ALL)
SELECT site_id, slot, column_name, coalesce(of_site, of_all) AS filled_value,
    CASE WHEN of_site IS NOT NULL THEN 'site' WHEN of_all IS NOT NULL THEN 'all' ELSE 'none' END
        AS basis
FROM cells JOIN own USING (site_id, clock, column_name) JOIN pooled USING (clock, column_name)
WHERE value IS NULL
"""

TREND_FEATURES_SQL = f"""
WITH {READINGS_CTES}
SELECT p.site_id, p.slot, p.load_mw, (p.obs_day - DATE '2012-01-01')::INT AS day_index,
    dayofyear(p.slot)::INT AS day_of_year, isodow(p.slot) > 5 AS is_weekend,
    a.load_mw AS lag_30m_mw, b.load_mw AS lag_1d_mw, c.load_mw AS lag_7d_mw,
    count(*) OVER past_day AS count_1d, avg(p.load_mw) OVER past_day AS mean_1d_mw,
    min(p.load_mw) OVER past_day AS min_1d_mw, max(p.load_mw) OVER past_day AS max_1d_mw,
    avg(p.load_mw) OVER past_week AS mean_7d_mw
FROM points p LEFT {earlier("a", 1)} LEFT {earlier("b", 48)} LEFT {earlier("c", 336)}
WINDOW past_day AS (PARTITION BY p.site_id ORDER BY p.slot
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
    past_week AS (PARTITION BY p.site_id ORDER BY p.slot
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
"""

_Z_SCORE_TEMPLATE = """($name - (SELECT avg($name) FROM training))
    / (SELECT stddev_samp($name) FROM training HAVING min($name) < max($name)) AS $name"""

STANDARDISE_MEASURES_SQL = f"""
WITH {READINGS_CTES},
training AS (SELECT * FROM points WHERE obs_year < 2022)
SELECT site_id, slot, obs_year < 2022 AS is_training, {expand_template(_Z_SCORE_TEMPLATE, NUMERIC_COLUMNS)} FROM points
"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH {READINGS_CTES},
means AS (
    SELECT site_id, slot, clock, load_mw, count(*) OVER wide AS point_count,
        (sum(load_mw) OVER wide + sum(load_mw) OVER narrow) / 96 AS mean
    FROM points
    WINDOW wide AS (PARTITION BY site_id ORDER BY slot
            RANGE BETWEEN INTERVAL 720 MINUTE PRECEDING AND INTERVAL 720 MINUTE FOLLOWING),
        narrow AS (PARTITION BY site_id ORDER BY slot
            RANGE BETWEEN INTERVAL 690 MINUTE PRECEDING AND INTERVAL 690 MINUTE FOLLOWING)
),
trends AS (SELECT *, CASE WHEN point_count = 49 AND mean > 0 THEN mean END AS trend_mw FROM means)
SELECT site_id, slot, load_mw, trend_mw,
    avg(load_mw / trend_mw) OVER (PARTITION BY site_id, clock) AS daily_factor,
    load_mw / nullif(trend_mw * daily_factor, 0) AS remainder
FROM trends
"""

LOAD_AUTOCORRELATION_SQL = f"""
WITH {READINGS_CTES},
lagged AS (SELECT site_id, slot, load_mw, unnest(range(1, 49) || [336]) AS lag FROM points)
SELECT p.site_id, lag::INT AS lag_slots, count(*) AS pair_count,
    CASE WHEN min(p.load_mw) < max(p.load_mw) AND min(e.load_mw) < max(e.load_mw)
        THEN corr(p.load_mw, e.load_mw) END AS correlation
FROM lagged p JOIN points e ON e.site_id = p.site_id AND e.slot = p.slot - to_minutes(30 * lag)
GROUP BY p.site_id, lag HAVING count(*) >= 10
"""

BUILD_TRAINING_TABLE_SQL = f"""
WITH {READINGS_CTES},
days AS (SELECT site_id, obs_day, avg(load_mw) AS mean FROM points GROUP BY ALL)
SELECT p.site_id, p.slot, p.load_mw, coalesce(p.day_ahead_mw, d.load_mw) AS forecast_mw,
    coalesce(d.load_mw, forecast_mw) AS lag_1d_mw, coalesce(w.load_mw, lag_1d_mw) AS lag_7d_mw,
    coalesce(mean, forecast_mw) AS prev_day_mean_mw,
    (4 - list_count([p.day_ahead_mw, d.load_mw, w.load_mw, mean]))::INT AS filled_count,
    p.obs_year, p.obs_month, isodow(p.slot)::INT AS day_of_week,
    (hour(p.slot) * 2 + minute(p.slot) // 30)::INT AS half_hour
FROM points p LEFT {earlier("d", 48)} LEFT {earlier("w", 336)}
LEFT JOIN days ON days.site_id = p.site_id AND days.obs_day = p.obs_day - 1
WHERE forecast_mw IS NOT NULL
"""

SMOOTHED_LOAD_TREND_SQL = f"""
WITH RECURSIVE {READINGS_CTES},
numbered AS MATERIALIZED (
    SELECT site_id, slot, load_mw, row_number() OVER onwards AS place,
        pow(0.98, date_diff('minute', lag(slot) OVER onwards, slot) / 30) AS faded,
        0.98 * (1 - faded) / (1 - 0.98) AS carried
    FROM points WINDOW onwards AS (PARTITION BY site_id ORDER BY slot)
),
states AS (
    SELECT place, site_id, slot, load_mw, NULL::DOUBLE AS expected_mw, load_mw AS level_mw,
        0::DOUBLE AS trend
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.place, n.site_id, n.slot, n.load_mw, s.level_mw + s.trend * carried AS guess,
        guess + 0.05 * (n.load_mw - guess), s.trend * faded + 0.001 * (n.load_mw - guess)
    FROM states s JOIN numbered n ON n.site_id = s.site_id AND n.place = s.place + 1
)
SELECT * EXCLUDE (place, trend), if(abs(trend) < 1e-4, 0, trend) AS trend_mw FROM states
"""
