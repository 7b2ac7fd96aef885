"""DuckDB SQL versions of the export file queries, run against the table of raw export lines."""

from wattloom.columns import FORECASTS, HEADERS, NUMERIC_COLUMNS, SOURCES
from wattloom.plans.energy_sql import MONTH_LABEL
from wattloom.plans.shared_sql import (
    EXPORTS_CTES,
    cell,
    day,
    expand_template,
    earlier,
    number,
    rounded_ratio,
    summary,
    union,
)

_DATA_COLUMNS = ", ".join(
    f"{number(cell(header)) if name in NUMERIC_COLUMNS else cell(header)} AS {name}"
    for name, header in HEADERS.items()
)

LOAD_EXPORTS_SQL = f"""
WITH {EXPORTS_CTES}
SELECT row_index, file_name, {_DATA_COLUMNS} FROM kept_rows
"""

PREVIEW_EXPORTS_SQL = f"""
WITH {EXPORTS_CTES}
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY row_index)::INT AS row_position,
    row_index, file_name, {cell("Date")} AS obs_date, {cell("Heures")} AS obs_time,
    {cell("Consommation")} AS load_text, list_count(cells[:len(headers)])::INT AS present_cells
FROM (SELECT 'loaded' AS stage, * FROM data_rows UNION ALL SELECT 'kept', * FROM kept_rows)
QUALIFY row_position <= 10
"""

_SOURCE_CELLS = union(
    f"""SELECT {day(cell("Date"))} AS obs_day, '$name' AS source_name,
        $position AS source_position, {number(cell("$name"))} AS mw FROM kept_rows""",
    [HEADERS[name] for name in SOURCES],
)

_CHARTS = f"""
production AS (SELECT * FROM ({_SOURCE_CELLS}) WHERE obs_day IS NOT NULL),
annual AS (
    SELECT year(obs_day)::INT AS obs_year, source_name, source_position,
        coalesce(sum(mw), 0) * 0.5 / 1e6 AS twh
    FROM production GROUP BY ALL
),
monthly AS (
    SELECT month(obs_day)::INT AS obs_month, source_name, source_position, avg(mw) AS mean_mw,
        coalesce(avg(mw), 0) AS height
    FROM production GROUP BY ALL
)"""

ANNUAL_PRODUCTION_MIX_SQL = f"""
WITH {EXPORTS_CTES}, {_CHARTS}
SELECT * EXCLUDE (edge), least(edge, edge - twh) AS lower_twh,
    greatest(edge, edge - twh) AS upper_twh, round_even(twh, 0)::BIGINT || ' TWh' AS unit_label
FROM (
    SELECT *, sum(twh) OVER (PARTITION BY obs_year, twh > 0 ORDER BY source_position) AS edge
    FROM annual
)
ORDER BY obs_year, source_position
"""

MONTHLY_PRODUCTION_MIX_SQL = f"""
WITH {EXPORTS_CTES}, {_CHARTS}
SELECT obs_month, {MONTH_LABEL} AS month_label, source_name, source_position, mean_mw,
    least(edge, edge - height) AS lower_mw, greatest(edge, edge - height) AS upper_mw,
    mean_mw::VARCHAR::DECIMAL(30, 4) || ' MW' AS unit_label
FROM (
    SELECT *,
        sum(height) OVER (PARTITION BY obs_month, height > 0 ORDER BY source_position) AS edge
    FROM monthly
)
ORDER BY obs_month, source_position
"""

_CELLS = f"""
long_cells AS (
    SELECT *, {number("text")} AS number FROM (
        SELECT row_index, {cell("Consommation")} IS NOT NULL AS is_kept,
            unnest(headers) AS column_name, unnest(cells[:len(headers)]) AS text
        FROM data_rows
    ) WHERE text IS NOT NULL
)"""

EXPORT_DATA_CARD_SQL = f"""
WITH {EXPORTS_CTES}, {_CELLS},
listed AS (
    SELECT column_name,
        row_number() OVER (ORDER BY min((file_name, place)))::INT AS column_position
    FROM file_columns GROUP BY column_name
),
typed AS (
    SELECT column_name, column_position,
        CASE WHEN count(number) = count(text) THEN 'float64' WHEN count(number) = 0 THEN 'str'
            ELSE 'object' END AS type_label
    FROM listed LEFT JOIN long_cells USING (column_name) GROUP BY ALL
),
kept_cells AS (
    SELECT column_name, row_index, text,
        CASE WHEN type_label = 'float64' THEN number END AS number,
        CASE WHEN type_label <> 'float64' THEN text END AS word
    FROM long_cells JOIN typed USING (column_name) WHERE is_kept
),
numbers AS (
    SELECT column_name, count(*) AS present, {summary("number")} FROM kept_cells GROUP BY ALL
),
firsts AS (
    SELECT column_name, count(*) AS distinct_count,
        array_to_string(list(text ORDER BY first_seen)[:5], '|') AS texts
    FROM (
        SELECT column_name, arg_min(text, row_index) AS text, min(row_index) AS first_seen
        FROM kept_cells GROUP BY column_name, number, word
    ) GROUP BY column_name
)
SELECT column_name, column_position, coalesce(description, '') AS description, type_label,
    instance_count, coalesce(present, 0) AS present_count,
    coalesce(distinct_count, 0) AS unique_count, present_count - unique_count AS duplicate_count,
    {rounded_ratio("duplicate_count", "present_count")} AS duplicate_ratio,
    instance_count - present_count AS missing_count,
    {rounded_ratio("missing_count", "instance_count")} AS missing_ratio,
    mean, std, min_value, p25, p50, p75, max_value, coalesce(texts, '') AS sample_values
FROM (SELECT *, (SELECT count(*) FROM kept_rows) AS instance_count FROM typed)
LEFT JOIN numbers USING (column_name) LEFT JOIN firsts USING (column_name)
LEFT JOIN column_dictionary ON header_text = column_name
"""

EXPLORATION_RUN_SQL = f"""
WITH {EXPORTS_CTES}, {_CHARTS}, {_CELLS}
SELECT 'readings' AS output_name, count(*) AS row_count,
    coalesce(sum({number(cell("Consommation"))}), 0) AS control_total
FROM kept_rows
UNION ALL SELECT 'annual', count(DISTINCT obs_year), coalesce(sum(twh), 0) FROM annual
UNION ALL SELECT 'monthly', count(DISTINCT obs_month), coalesce(sum(mean_mw), 0) FROM monthly
UNION ALL SELECT 'card', (SELECT count(DISTINCT column_name) FROM file_columns), count(*)
FROM long_cells WHERE is_kept
"""

CHECK_AGAINST_CARD_SQL = f"""
WITH {EXPORTS_CTES},
card AS MATERIALIZED ({EXPORT_DATA_CARD_SQL}),
live_files AS (SELECT DISTINCT file_name FROM export_lines WHERE file_name GLOB 'grid_live_*.xls'),
checked AS (
    SELECT file_name, column_name, if(count(*) = 2, 'both', min(side)) AS presence
    FROM (
        SELECT file_name, column_name, 'card_only' AS side FROM live_files, card
        UNION ALL
        SELECT file_name, unnest(headers), 'file_only'
        FROM header_lines JOIN live_files USING (file_name)
    ) GROUP BY ALL
),
checked_cells AS (
    SELECT checked.*, line_no, cells[list_position(headers, column_name)] AS text
    FROM checked
    LEFT JOIN (FROM all_rows WHERE {cell("Consommation")} IS NOT NULL) USING (file_name)
)
SELECT file_name, column_name, presence, count(line_no) AS row_count,
    count(line_no) - count(text) AS missing_count,
    count(text) FILTER (type_label = 'float64' AND number IS NULL) AS non_number_count,
    count(*) FILTER (number < min_value) AS below_count,
    count(*) FILTER (number > max_value) AS above_count,
    presence = 'both' AND non_number_count + below_count + above_count = 0 AS passed
FROM (SELECT *, {number("text")} AS number FROM checked_cells) LEFT JOIN card USING (column_name)
GROUP BY file_name, column_name, presence
"""

_SERIES_MEASURES = ("load_mw", *FORECASTS, *SOURCES)

IMPORT_SITE_SERIES_SQL = f"""
WITH {EXPORTS_CTES.replace("export_lines", "series_lines")},
usable AS (
    SELECT site_id, file_name, row_index,
        {day(cell("Date"))} + TRY_CAST({cell("Heures")} || ':00' AS TIME) AS slot,
        {", ".join(f"{number(cell(HEADERS[name]))} AS {name}" for name in _SERIES_MEASURES)}
    FROM data_rows JOIN file_sites USING (file_name)
    WHERE regexp_full_match({cell("Heures")}, '([01][0-9]|2[0-3]):[03]0')
),
points AS (
    SELECT *, count(DISTINCT file_name) OVER (PARTITION BY site_id, slot) AS file_count
    FROM usable WHERE site_id IS NOT NULL AND slot IS NOT NULL AND load_mw IS NOT NULL
    QUALIFY row_index = max(row_index) OVER (PARTITION BY site_id, slot)
)
SELECT p.site_id, p.slot, site_name, p.file_name, p.file_count, {expand_template("p.$name", _SERIES_MEASURES)},
    e.load_mw AS lag_1d_mw
FROM points p LEFT {earlier("e", 48)} LEFT JOIN grid_sites s ON s.site_id = p.site_id
"""
