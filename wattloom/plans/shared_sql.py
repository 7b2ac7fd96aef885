"""Shared DuckDB SQL fragments for the reference queries used in tests."""

from collections.abc import Iterable, Sequence

from wattloom.columns import FORECASTS, NUMERIC_COLUMNS, SOURCES
from wattloom.functions.cells import MISSING_MARKERS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render a template per name, substituting ``$name``, ``$stem`` and 1-based ``$position``."""
    return separator.join(
        template.replace("$name", name)
        .replace("$stem", name.removesuffix("_mw"))
        .replace("$position", str(position))
        for position, name in enumerate(names, 1)
    )


def union(template: str, names: Iterable[str]) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return expand_template(template, names, "\nUNION ALL ")


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def day(expr: str) -> str:
    """Build SQL that parses a YYYY-MM-DD or DD/MM/YYYY date, or null if invalid or before 1900."""
    parsed = f"try_strptime({expr}, ['%Y-%m-%d', '%d/%m/%Y'])::DATE"
    pattern = r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) >= 1900 "
        f"THEN {parsed} END"
    )


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half to even at two decimal places."""
    return (
        f"round_even(({numerator})::DOUBLE / nullif({denominator}, 0) * 100, 0) / 100"
    )


def summary(expr: str) -> str:
    """Build SQL for the mean, standard deviation, min, max and quartiles of a numeric column."""
    return f"""avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min_value,
        quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50,
        quantile_cont({expr}, 0.75) AS p75, max({expr}) AS max_value"""


def scores(prediction: str) -> str:
    """Build SQL for the MAE, MSE, RMSE and R-squared of a ``load_mw`` prediction."""
    mse = f"avg(pow({prediction} - load_mw, 2))"
    return f"""avg(abs({prediction} - load_mw)) AS mae, {mse} AS mse, sqrt({mse}) AS rmse,
        CASE WHEN min(load_mw) < max(load_mw) THEN 1 - {mse} / var_pop(load_mw) END AS r2"""


def earlier(alias: str, lag_slots: int) -> str:
    """Build a self-join from points ``p`` to the same site's points ``lag_slots`` earlier."""
    return (
        f"JOIN points {alias} ON {alias}.site_id = p.site_id "
        f"AND {alias}.slot = p.slot - INTERVAL {30 * lag_slots} MINUTE"
    )


def least_squares_ctes(
    training_table: str, features: Sequence[str], penalty: str = "0"
) -> str:
    """Build CTEs that fit a linear model of ``load_mw`` per ``fit`` group of a training table.

    The final CTE, ``fits``, has the ``intercept`` and one weight per feature (``w1``, ``w2``...).
    The normal equations are solved by Gauss-Jordan elimination, with one CTE per pivot.
    """
    n_features = len(features)
    variables = dict(enumerate([*features, "load_mw"], 1))
    matrix_indices = [
        (row, col) for row in range(1, n_features + 1) for col in variables
    ]

    def build_covariance_expr(row: int, col: int) -> str:
        a, b = variables[row], variables[col]
        ridge = f" * (1 + {penalty})" if row == col else ""
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"if({has_variance}, covar_pop({a}, {b}){ridge}, {int(row == col)}) AS m{row}_{col}"

    def build_elimination_expr(pivot: int, row: int, col: int) -> str:
        scaled = f"s.m{pivot}_{col} / s.m{pivot}_{pivot}"
        value = (
            scaled if row == pivot else f"s.m{row}_{col} - s.m{row}_{pivot} * {scaled}"
        )
        return f"{value} AS m{row}_{col}"

    ctes = [f"""step0 AS (
        SELECT fit, count(*) AS train_count, {expand_template("avg($name) AS mean$position", variables.values())},
            {", ".join(build_covariance_expr(*index) for index in matrix_indices)}
        FROM {training_table} GROUP BY fit)"""]
    for pivot in range(1, n_features + 1):
        replacements = ", ".join(
            build_elimination_expr(pivot, *index) for index in matrix_indices
        )
        ctes.append(
            f"step{pivot} AS (SELECT * REPLACE ({replacements}) FROM step{pivot - 1} s)"
        )
    ctes.append(f"""fits AS (
        SELECT fit, train_count, {expand_template(f"m$position_{n_features + 1} AS w$position", features)},
            mean{n_features + 1} - {expand_template("w$position * mean$position", features, " - ")} AS intercept
        FROM step{n_features})""")
    return ",\n".join(ctes)


def predicted(features: Sequence[str]) -> str:
    """Build SQL for a linear prediction from the features and the coefficients in ``fits``."""
    return f"(intercept + {expand_template('w$position * $name', features, ' + ')})"


STATUS_RANK = (
    "CASE status WHEN 'définitif' THEN 3 WHEN 'consolidé' THEN 2 WHEN 'temps réel' THEN 1 "
    "ELSE 0 END"
)

TOTAL_PRODUCTION_EXPR = expand_template("coalesce($name, 0)", SOURCES, " + ")

_NAN_TO_NULL = "CASE WHEN NOT isnan($name) THEN $name END AS $name"

READINGS_CTES = f"""
parsed AS (
    SELECT * REPLACE ({expand_template(_NAN_TO_NULL, NUMERIC_COLUMNS)}),
        {day("obs_date")} AS obs_day,
        year(obs_day)::INT AS obs_year,
        month(obs_day)::INT AS obs_month,
        CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN TRY_CAST(obs_time || ':00' AS TIME) END AS clock,
        obs_day + clock AS slot
    FROM grid_readings
),
loaded AS (SELECT * FROM parsed WHERE load_mw IS NOT NULL),
dated AS (SELECT * FROM loaded WHERE obs_day IS NOT NULL),
points AS (
    SELECT * FROM loaded WHERE minute(slot) IN (0, 30)
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY site_id, slot)
)"""

UPDATES_CTES = f"""
updates AS (
    SELECT DISTINCT * REPLACE ({expand_template(_NAN_TO_NULL, FORECASTS + SOURCES)}),
        {STATUS_RANK} AS status_rank
    FROM reading_updates WHERE slot IS NOT NULL AND NOT isnan(load_mw)
),
live AS (SELECT * FROM updates WHERE status = 'temps réel'),
current_versions AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY site_id, slot ORDER BY status_rank DESC, received_at DESC, update_id DESC
    ) = 1
)"""

_MISSING_MARKER_LITERALS = expand_template("'$name'", MISSING_MARKERS)

EXPORTS_CTES = f"""
filled_lines AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS texts,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
        file_name GLOB 'grid_final_*.xls' AS selected
    FROM export_lines WHERE trim(line_text, ' ' || chr(9)) <> ''
),
header_lines AS (SELECT file_name, selected, texts AS headers FROM filled_lines WHERE is_header),
all_rows AS (
    SELECT file_name, h.selected, line_no, headers, texts,
        [CASE WHEN t NOT IN ({_MISSING_MARKER_LITERALS}) THEN t END FOR t IN texts] AS cells
    FROM filled_lines JOIN header_lines h USING (file_name) WHERE NOT is_header
),
data_rows AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index
    FROM all_rows WHERE selected
),
kept_rows AS (
    SELECT * FROM data_rows WHERE cells[list_position(headers, 'Consommation')] IS NOT NULL
),
file_columns AS (
    SELECT file_name, unnest(headers) AS column_name, generate_subscripts(headers, 1) AS place
    FROM header_lines WHERE selected
)"""


def cell(header: str) -> str:
    """Build SQL that looks up a data row's cell by header name."""
    return f"cells[list_position(headers, '{header}')]"
