"""DuckDB SQL for data cleaning and data quality checks."""

from wattloom.columns import NUMERIC_COLUMNS, SOURCES, SUPPLY, TEXT_MEASURES
from wattloom.plans.shared_sql import (
    READINGS_CTES,
    STATUS_RANK,
    expand_template,
    number,
    union,
)

_NUMBER_EXPR = number("$name")
_IS_INVALID_TOKEN = f"coalesce($name <> 'ND' AND {_NUMBER_EXPR} IS NULL, false)"

CLEAN_READINGS_SQL = f"""
WITH {READINGS_CTES}
SELECT reading_id, site_id, area, status, slot, {expand_template("$name", NUMERIC_COLUMNS)},
    {expand_template(f"{_NUMBER_EXPR} AS $name", TEXT_MEASURES)},
    {expand_template("($name IS NOT DISTINCT FROM 'ND')::INT", TEXT_MEASURES, " + ")} AS nd_cells,
    {expand_template(f"{_IS_INVALID_TOKEN}::INT", TEXT_MEASURES, " + ")} AS rejected_cells
FROM loaded WHERE slot IS NOT NULL
"""

VALIDATE_READINGS_SQL = f"""
WITH {READINGS_CTES},
checked AS (
    SELECT reading_id, site_id, obs_day IS NULL AS bad_date, clock IS NULL AS bad_time,
        minute(clock) NOT IN (0, 30) AS off_grid, area IS NULL OR area = '' AS no_area,
        {STATUS_RANK} = 0 AS unknown_status,
        least(load_mw, day_ahead_mw, same_day_mw) <= 0 AS not_positive,
        least({expand_template("$name", SOURCES)}) < 0 AS negative_source,
        {expand_template(_IS_INVALID_TOKEN, TEXT_MEASURES, " OR ")} AS bad_number
    FROM loaded
)
SELECT reading_id, rule_name, site_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (reading_id, site_id)) INTO NAME rule_name VALUE broken)
WHERE broken
"""

_TOKENS = union(
    "SELECT '$name' AS column_name, $name AS token, site_id, reading_id FROM grid_readings",
    TEXT_MEASURES,
)

NON_NUMERIC_TOKENS_SQL = f"""
SELECT column_name, token, count(*) AS cell_count, count(DISTINCT site_id) AS site_count,
    min(reading_id) AS first_reading_id
FROM ({_TOKENS}) WHERE token IS NOT NULL AND {number("token")} IS NULL GROUP BY ALL
"""

DROPPED_ROWS_AUDIT_SQL = f"""
WITH {READINGS_CTES}
SELECT coalesce(obs_year, 0) AS obs_year,
    CASE WHEN minute(clock) IN (0, 30) THEN 'half_hour'
        WHEN minute(clock) IN (15, 45) THEN 'quarter_hour' ELSE 'other' END AS time_class,
    count(load_mw) AS kept_rows, count(*) - count(load_mw) AS dropped_rows,
    count(coalesce({expand_template("$name", SOURCES)})) FILTER (load_mw IS NULL) AS dropped_with_production
FROM parsed GROUP BY ALL
"""

REPEATED_SLOTS_SQL = f"""
WITH {READINGS_CTES},
marked AS (
    SELECT *, reading_id = max(reading_id) OVER (PARTITION BY site_id, slot) AS is_last
    FROM loaded WHERE slot IS NOT NULL
)
SELECT site_id, slot, count(*) AS copies, count(DISTINCT load_mw) AS distinct_loads,
    min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    max(load_mw) FILTER (is_last) AS load_mw, sum(load_mw) FILTER (NOT is_last) * 0.5 AS excess_mwh
FROM marked GROUP BY site_id, slot HAVING count(*) > 1
"""

SUPPLY_BALANCE_SQL = f"""
WITH {READINGS_CTES}
SELECT area, obs_year, count(*) AS reading_count, avg(gap) AS mean_imbalance_mw,
    max(gap) AS max_imbalance_mw, count(*) FILTER (gap > 5) AS unbalanced_count
FROM (SELECT *, abs(load_mw - ({expand_template("$name", SUPPLY, " + ")})) AS gap FROM dated)
WHERE area IS NOT NULL AND gap IS NOT NULL GROUP BY area, obs_year
"""

_NUMERIC_CELL_FLAGS = union(
    """SELECT obs_year, obs_day, '$name' AS column_name, $name IS NULL AS missing,
        $name IS NOT NULL AS usable, false AS no_data FROM dated""",
    NUMERIC_COLUMNS,
)
_TEXT_CELL_FLAGS = union(
    f"""SELECT obs_year, obs_day, '$name', $name IS NULL, {_NUMBER_EXPR} IS NOT NULL, $name = 'ND'
    FROM dated""",
    TEXT_MEASURES,
)

YEARLY_AVAILABILITY_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, column_name, count(*) FILTER (missing) AS missing_count,
    count(*) FILTER (usable) AS usable_count, count(*) FILTER (no_data) AS nd_count,
    count(*) - missing_count - usable_count - nd_count AS junk_count,
    usable_count / count(*) AS usable_share, min(obs_day) FILTER (usable) AS first_usable_date
FROM ({_NUMERIC_CELL_FLAGS} UNION ALL {_TEXT_CELL_FLAGS}) GROUP BY obs_year, column_name
"""

MISSING_PATTERNS_SQL = f"""
WITH {READINGS_CTES},
flagged AS (
    SELECT site_id, obs_day, [
        {expand_template("($name IS NULL)::INT", NUMERIC_COLUMNS)},
        {expand_template(f"({_NUMBER_EXPR} IS NULL)::INT", TEXT_MEASURES)}
    ] AS flags FROM loaded
)
SELECT array_to_string(flags, '') AS gap_pattern, list_sum(flags)::INT AS gap_columns,
    count(*) AS reading_count, count(DISTINCT site_id) AS site_count,
    min(obs_day) AS first_date, max(obs_day) AS last_date
FROM flagged GROUP BY flags
"""
