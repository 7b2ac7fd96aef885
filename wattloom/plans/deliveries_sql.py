"""DuckDB reference queries for the data quality checks on delivered files."""

from wattloom.plans.shared_sql import EXPORTS_CTES, cell, number

EXPORT_FILE_AUDIT_SQL = f"""
WITH {EXPORTS_CTES},
files AS (
    SELECT file_name, count(*) FILTER (trim(line_text, ' ' || chr(9)) = '') AS blank_lines
    FROM export_lines GROUP BY file_name
),
measured AS (
    SELECT file_name, len(texts) - len(headers) AS surplus, {cell("Consommation")} AS load_text,
        len([t FOR t IN texts[len(headers) + 1:] IF t <> '']) > 0 AS loses_text
    FROM all_rows
)
SELECT file_name, file_name GLOB 'grid_final_*.xls' AS selected,
    coalesce(max(len(headers)), 0)::INT AS header_cells, blank_lines, count(surplus) AS data_rows,
    count(*) FILTER (surplus < 0) AS short_rows,
    count(*) FILTER (surplus > 0 AND NOT loses_text) AS padded_rows,
    count(*) FILTER (loses_text) AS overlong_rows, count(load_text) AS kept_rows
FROM files LEFT JOIN header_lines USING (file_name) LEFT JOIN measured USING (file_name)
GROUP BY file_name, blank_lines
"""

HEADER_DRIFT_SQL = f"""
WITH {EXPORTS_CTES},
sizes AS (SELECT file_name, count(*) AS row_count FROM data_rows GROUP BY file_name)
SELECT column_name, count(*) AS file_count, min(file_name) AS first_file,
    max(file_name) AS last_file, min(place)::INT AS min_position, max(place)::INT AS max_position,
    (SELECT count(DISTINCT file_name) FROM export_lines WHERE file_name GLOB 'grid_final_*.xls')
        - count(*) AS files_lacking,
    ((SELECT count(*) FROM data_rows) - coalesce(sum(row_count), 0))::BIGINT AS rows_lacking
FROM file_columns LEFT JOIN sizes USING (file_name) GROUP BY column_name
"""

INFER_FILE_TYPES_SQL = f"""
WITH {EXPORTS_CTES},
counts AS (
    SELECT file_name, column_name, count(cells[place]) AS present_count,
        count({number("cells[place]")}) AS number_count
    FROM file_columns LEFT JOIN data_rows USING (file_name) GROUP BY ALL
)
SELECT *,
    CASE number_count WHEN present_count THEN 'float64' WHEN 0 THEN 'str' ELSE 'object' END
        AS type_label,
    CASE sum(number_count) OVER files WHEN sum(present_count) OVER files THEN 'float64'
        WHEN 0 THEN 'str' ELSE 'object' END AS combined_label
FROM counts WINDOW files AS (PARTITION BY column_name)
"""

MATCH_DESCRIPTIONS_SQL = f"""
WITH {EXPORTS_CTES}
SELECT column_name,
    CASE WHEN header_text IS NULL THEN 'none' WHEN header_text = column_name THEN 'exact'
        ELSE 'loose' END AS match_kind,
    header_text, coalesce(description, '') AS description
FROM (SELECT DISTINCT column_name FROM file_columns) LEFT JOIN column_dictionary
    ON replace(lower(trim(column_name, ' ')), '?', '''')
        = replace(lower(trim(header_text, ' ')), '?', '''')
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY match_kind, header_text) = 1
"""
