"""DuckDB reference queries for the energy reports."""

from wattloom.columns import BORDERS, SOURCES, SUPPLY, TECHNOLOGIES
from wattloom.plans.shared_sql import (
    TOTAL_PRODUCTION_EXPR,
    READINGS_CTES,
    expand_template,
    number,
    union,
)

MONTH_LABEL = (
    "['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc']"
    "[obs_month]"
)

SEASON = """CASE WHEN obs_month IN (12, 1, 2) THEN 'winter' WHEN obs_month <= 5 THEN 'spring'
    WHEN obs_month <= 8 THEN 'summer' ELSE 'autumn' END"""

ANNUAL_ENERGY_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, count(*) AS reading_count,
    {expand_template("coalesce(sum($name), 0) * 0.5 / 1e6 AS $stem_twh", SOURCES)}
FROM dated GROUP BY obs_year ORDER BY obs_year
"""

MONTHLY_MEAN_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_month, {MONTH_LABEL} AS month_label, count(*) AS reading_count,
    {expand_template("avg($name) AS $name", SOURCES)}
FROM dated GROUP BY obs_month ORDER BY obs_month
"""

ENERGY_SUBTOTALS_SQL = f"""
WITH {READINGS_CTES}
SELECT CASE grouping(area, obs_year, obs_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'area' ELSE 'total' END AS grain,
    area, obs_year, obs_month, count(*) AS reading_count, count(DISTINCT site_id) AS site_count,
    sum(load_mw) * 0.5 AS load_mwh, sum({TOTAL_PRODUCTION_EXPR}) * 0.5 AS production_mwh
FROM dated WHERE area IS NOT NULL
GROUP BY ROLLUP (area, obs_year, obs_month) HAVING count(*) > 0
"""

_DAILY_SUPPLY = union(
    """SELECT obs_day, '$name' AS series_name, $position AS series_position,
        coalesce(sum($name), 0) * 0.5 AS mwh FROM dated GROUP BY obs_day""",
    SUPPLY,
)

SIGNED_SUPPLY_STACK_SQL = f"""
WITH {READINGS_CTES},
stacked AS (
    SELECT *, sum(mwh) OVER (PARTITION BY obs_day, mwh > 0 ORDER BY series_position) AS edge
    FROM ({_DAILY_SUPPLY})
)
SELECT * EXCLUDE (edge), least(edge, edge - mwh) AS lower_mwh,
    greatest(edge, edge - mwh) AS upper_mwh
FROM stacked
"""

_YEARLY_SOURCES = union(
    """SELECT area, obs_year, '$name' AS source_name, coalesce(sum($name), 0) * 0.5 AS mwh
    FROM dated WHERE area IS NOT NULL GROUP BY area, obs_year""",
    SOURCES,
)

YEARLY_MIX_CHANGE_SQL = f"""
WITH {READINGS_CTES},
mix AS (
    SELECT *, mwh / nullif(sum(mwh) OVER (PARTITION BY area, obs_year), 0) AS mix_share,
        rank() OVER (PARTITION BY area, obs_year ORDER BY mwh DESC)::INT AS source_rank
    FROM ({_YEARLY_SOURCES})
)
SELECT mix.*, earlier.mix_share AS prev_share
FROM mix LEFT JOIN mix earlier ON earlier.area = mix.area
    AND earlier.source_name = mix.source_name AND earlier.obs_year = mix.obs_year - 1
"""

_TECHNOLOGY_CELLS = "\nUNION ALL ".join(
    f"""SELECT obs_year, '{name}' AS technology, '{source}' AS source_name,
        {number(name)} AS part, {source} AS whole FROM dated"""
    for name, source in TECHNOLOGIES.items()
)

TECHNOLOGY_BREAKDOWN_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, technology, source_name, count(*) AS reading_count, sum(part) * 0.5 AS mwh,
    sum(whole) * 0.5 AS source_mwh, mwh / nullif(source_mwh, 0) AS source_share
FROM ({_TECHNOLOGY_CELLS}) WHERE part IS NOT NULL AND whole IS NOT NULL
GROUP BY obs_year, technology, source_name
"""

_FLOWS = union(
    f"SELECT obs_year, '$name' AS border, {number('$name')} AS mw FROM dated", BORDERS
)

BORDER_TRADE_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, border,
    coalesce(sum(mw) FILTER (mw > 0), 0) * 0.5 AS import_mwh,
    coalesce(sum(-mw) FILTER (mw < 0), 0) * 0.5 AS export_mwh,
    import_mwh - export_mwh AS net_mwh,
    count(*) FILTER (mw > 0) / 2 AS import_hours,
    count(*) - count(mw) AS unknown_count
FROM ({_FLOWS}) GROUP BY obs_year, border
"""

CO2_EMISSIONS_SQL = f"""
WITH {READINGS_CTES}
SELECT obs_year, obs_month, count(*) AS reading_count, sum(energy) AS production_mwh,
    sum(energy * co2_rate) / 1000 AS co2_tonnes,
    co2_tonnes * 1000 / nullif(production_mwh, 0) AS weighted_rate
FROM (SELECT *, ({TOTAL_PRODUCTION_EXPR} + coalesce(bio_mw, 0)) * 0.5 AS energy FROM dated)
WHERE co2_rate IS NOT NULL GROUP BY obs_year, obs_month
"""

PEAK_LOADS_SQL = f"""
WITH {READINGS_CTES},
slots AS (
    SELECT area, obs_year, slot, sum(load_mw) AS load_mw, count(*) AS site_count
    FROM points WHERE area IS NOT NULL GROUP BY area, obs_year, slot
)
SELECT area, obs_year,
    row_number() OVER (PARTITION BY area, obs_year ORDER BY load_mw DESC, slot)::INT AS peak_rank,
    slot, load_mw, site_count
FROM slots QUALIFY peak_rank <= 10
"""

LOAD_DURATION_CURVE_SQL = f"""
WITH {READINGS_CTES},
levels AS (
    SELECT area, load_mw, count(*) / 2 AS hours_at
    FROM points WHERE area IS NOT NULL GROUP BY area, load_mw
)
SELECT *, sum(hours_at) OVER (PARTITION BY area ORDER BY load_mw DESC) AS hours_reached,
    hours_reached / sum(hours_at) OVER (PARTITION BY area) AS time_share
FROM levels
"""

TEMPORAL_PATTERN_SQL = f"""
WITH {READINGS_CTES}
SELECT {SEASON} AS season,
    isodow(slot)::INT AS day_of_week, hour(slot)::INT AS obs_hour, count(*) AS reading_count,
    avg(load_mw) AS mean_load_mw, max(load_mw) AS max_load_mw,
    avg(wind_mw) AS mean_wind_mw, avg(solar_mw) AS mean_solar_mw
FROM loaded WHERE slot IS NOT NULL GROUP BY ALL
"""

RENEWABLE_SHARE_SQL = f"""
WITH {READINGS_CTES},
slots AS (
    SELECT area, obs_year, slot, sum(load_mw) AS demand,
        sum(coalesce(wind_mw, 0) + coalesce(solar_mw, 0) + coalesce(hydro_mw, 0)) AS supply
    FROM points WHERE area IS NOT NULL GROUP BY ALL
)
SELECT area, obs_year, sum(demand) / 2 AS load_mwh, sum(supply) / 2 AS renewable_mwh,
    renewable_mwh / nullif(load_mwh, 0) AS renewable_share,
    max(demand - supply) AS peak_residual_mw, count(*) FILTER (supply > demand) / 2 AS surplus_hours
FROM slots GROUP BY area, obs_year
"""

_DAILY_MEANS = union(
    """SELECT area, '$name' AS source_name, (obs_day - DATE '2012-01-01') / 365.25 AS years,
        avg($name) AS mw
    FROM dated WHERE area IS NOT NULL AND $name IS NOT NULL GROUP BY area, obs_day""",
    SOURCES,
)

SOURCE_TRENDS_SQL = f"""
WITH {READINGS_CTES}
SELECT area, source_name, count(*) AS day_count, avg(mw) AS mean_mw,
    CASE WHEN abs(regr_slope(mw, years)) < 1e-6 THEN 0 ELSE regr_slope(mw, years) END
        AS slope_mw_per_year
FROM ({_DAILY_MEANS}) GROUP BY area, source_name HAVING count(*) >= 2
"""
