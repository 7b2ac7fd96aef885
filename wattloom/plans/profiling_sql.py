"""DuckDB SQL for the exact data profiling queries."""

from itertools import combinations

from wattloom.columns import DATA_COLUMNS, NUMERIC_COLUMNS
from wattloom.plans.shared_sql import READINGS_CTES, rounded_ratio, summary, union

_TEXT_COLUMNS = [name for name in DATA_COLUMNS if name not in NUMERIC_COLUMNS]

_NUMBER_CELLS = union(
    """SELECT reading_id, area, obs_year, '$name' AS column_name, NULL::VARCHAR AS value_text,
        $name AS value_number FROM loaded""",
    NUMERIC_COLUMNS,
)
_TEXT_CELLS = union(
    "SELECT reading_id, area, obs_year, '$name', $name, NULL FROM loaded", _TEXT_COLUMNS
)
_CELLS = f"""
numbers AS (SELECT * FROM ({_NUMBER_CELLS}) WHERE value_number IS NOT NULL),
cells AS (
    SELECT *, value_text IS NOT NULL OR value_number IS NOT NULL AS present
    FROM ({_NUMBER_CELLS} UNION ALL {_TEXT_CELLS})
)"""

DESCRIBE_NUMERIC_SQL = f"WITH {READINGS_CTES}\n" + union(
    f"SELECT '$name' AS column_name, count($name) AS present_count, {summary('$name')} FROM loaded",
    NUMERIC_COLUMNS,
)

COLUMN_PROFILE_SQL = f"WITH {READINGS_CTES}\n" + union(
    f"""SELECT '$name' AS column_name, $position AS column_position, count($name) AS present_count,
        count(DISTINCT $name) AS unique_count, present_count - unique_count AS duplicate_count,
        {rounded_ratio("duplicate_count", "present_count")} AS duplicate_ratio,
        count(*) - present_count AS missing_count,
        {rounded_ratio("missing_count", "count(*)")} AS missing_ratio FROM loaded""",
    DATA_COLUMNS,
)

DISTINCT_VALUES_SQL = f"""
WITH {READINGS_CTES}, {_CELLS}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY min(reading_id)) AS appearance,
    value_text, value_number, count(*) AS value_count, min(reading_id) AS first_reading_id
FROM cells WHERE present GROUP BY column_name, value_text, value_number
"""

AREA_DATA_CARDS_SQL = f"""
WITH {READINGS_CTES}, {_CELLS}
SELECT area, column_name, count(*) AS instance_count,
    count(*) FILTER (NOT present) AS missing_count,
    count(DISTINCT value_text) + count(DISTINCT value_number) AS unique_count,
    {summary("value_number")}
FROM cells WHERE area IS NOT NULL GROUP BY area, column_name
"""

PROFILE_ANY_TABLE_SQL = f"""
WITH listed AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position,
        regexp_matches(column_type, 'INT$|INTEGER|DOUBLE|FLOAT|DECIMAL') AS is_numeric
    FROM (DESCRIBE lineitem)
),
texts AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lineitem) ON COLUMNS(*)
    INTO NAME column_name VALUE text
),
cells AS (
    SELECT column_name, CASE WHEN is_numeric THEN TRY_CAST(text AS DOUBLE) END AS number,
        CASE WHEN number = 0 THEN '0' ELSE text END AS value
    FROM texts JOIN listed USING (column_name) WHERE coalesce(isfinite(number), true)
)
SELECT column_name, column_position, is_numeric, count(value) AS present_count,
    (SELECT count(*) FROM lineitem) - present_count AS missing_count,
    count(DISTINCT value) AS unique_count, {summary("number")}
FROM listed LEFT JOIN cells USING (column_name) GROUP BY column_name, column_position, is_numeric
"""

MEASURE_HISTOGRAMS_SQL = f"""
WITH {READINGS_CTES}, {_CELLS},
extremes AS (
    SELECT column_name, min(value_number) AS lo, max(value_number) AS hi FROM numbers GROUP BY ALL
),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 20)))::INT AS bin_no FROM extremes),
binned AS (
    SELECT column_name, value_number,
        if(lo = hi, 0, least(floor((value_number - lo) * 20 / (hi - lo)), 19)) AS bin_no
    FROM numbers JOIN extremes USING (column_name)
)
SELECT column_name, bins.bin_no, lo + bins.bin_no * (hi - lo) / 20 AS lower_edge,
    lo + (bins.bin_no + 1) * (hi - lo) / 20 AS upper_edge, count(value_number) AS value_count
FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = f"WITH {READINGS_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM loaded WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)

DISTRIBUTION_SHIFT_SQL = f"""
WITH {READINGS_CTES}, {_CELLS},
both_years AS (
    SELECT column_name, obs_year, value_number, value_number AS new, NULL::DOUBLE AS old
    FROM numbers
    UNION ALL SELECT column_name, obs_year + 1, value_number, NULL, value_number FROM numbers
),
walked AS (
    SELECT *, count(new) OVER upto / count(new) OVER whole
        - count(old) OVER upto / count(old) OVER whole AS gap
    FROM both_years WHERE obs_year IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name, obs_year),
        upto AS (PARTITION BY column_name, obs_year ORDER BY value_number)
)
SELECT column_name, obs_year, count(new) AS value_count, count(old) AS prev_count,
    avg(new) AS mean, avg(old) AS prev_mean, max(abs(gap)) AS ks_distance
FROM walked GROUP BY column_name, obs_year HAVING count(new) > 0 AND count(old) > 0
"""
