"""DuckDB SQL versions of the linear load models."""

from wattloom.plans.shared_sql import (
    READINGS_CTES,
    expand_template,
    earlier,
    least_squares_ctes,
    predicted,
    scores,
)

_FEATURES = ("day_ahead_mw", "lag_1d_mw", "hour", "weekend")
_PREDICTION_EXPR = predicted(_FEATURES)

EXAMPLES_CTES = f"""{READINGS_CTES},
examples AS (
    SELECT p.site_id, p.slot, p.obs_year, p.load_mw, p.day_ahead_mw, d.load_mw AS lag_1d_mw,
        hour(p.slot) AS hour, (isodow(p.slot) > 5)::INT AS weekend
    FROM points p {earlier("d", 48)} WHERE p.day_ahead_mw IS NOT NULL
)"""

LINEAR_LOAD_MODEL_SQL = f"""
WITH {EXAMPLES_CTES},
training AS (SELECT 1 AS fit, * FROM examples WHERE obs_year < 2022),
{least_squares_ctes("training", _FEATURES)}
SELECT site_id, slot, load_mw, {_PREDICTION_EXPR} AS predicted_mw
FROM examples LEFT JOIN fits ON fit = 1 WHERE obs_year >= 2022
"""

CROSS_VALIDATE_SQL = f"""
WITH {EXAMPLES_CTES},
training AS (
    SELECT * FROM examples JOIN (SELECT DISTINCT obs_year AS fit FROM examples) ON obs_year < fit
),
{least_squares_ctes("training", _FEATURES)}
SELECT fit AS test_year, train_count, count(*) AS test_count, {scores(_PREDICTION_EXPR)}
FROM examples JOIN fits ON obs_year = fit WHERE train_count >= 100 GROUP BY fit, train_count
"""

TUNE_RIDGE_SQL = f"""
WITH {EXAMPLES_CTES},
grid (grid_position, penalty) AS (VALUES (1, 1e-4), (2, 1e-3), (3, 1e-2), (4, 1e-1), (5, 1e0)),
folds AS (
    SELECT struct_pack(penalty, year) AS fit
    FROM (SELECT penalty, unnest([2019, 2020, 2021]) AS year FROM grid)
),
training AS (SELECT * FROM examples JOIN folds ON obs_year < fit.year),
{least_squares_ctes("training", _FEATURES, penalty="max(fit.penalty)")},
errors AS (
    SELECT fit.penalty AS penalty, fit.year, sqrt(avg(pow({_PREDICTION_EXPR} - load_mw, 2))) AS rmse
    FROM examples JOIN fits ON obs_year = fit.year GROUP BY ALL
)
SELECT grid_position, penalty, count(rmse)::INT AS fold_count, avg(rmse) AS cv_rmse,
    cv_rmse IS NOT NULL AND row_number() OVER (ORDER BY cv_rmse, penalty DESC) = 1 AS best
FROM grid LEFT JOIN errors USING (penalty) GROUP BY grid_position, penalty
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH {EXAMPLES_CTES},
variants AS (
    SELECT * REPLACE ({expand_template("if(fit = '$name', 0, $name) AS $name", _FEATURES)})
    FROM (SELECT *, unnest(['full', {expand_template("'$name'", _FEATURES)}]) AS fit FROM examples)
),
training AS (SELECT * FROM variants WHERE obs_year < 2022),
{least_squares_ctes("training", _FEATURES)},
errors AS (
    SELECT fit AS feature_name, sqrt(avg(pow({_PREDICTION_EXPR} - load_mw, 2))) AS rmse
    FROM variants JOIN fits USING (fit) WHERE obs_year >= 2022 GROUP BY fit
)
SELECT feature_name,
    CASE feature_name {expand_template("WHEN '$name' THEN w$position", _FEATURES, " ")} END AS weight,
    (SELECT rmse FROM errors WHERE feature_name = 'full') AS full_rmse, rmse AS rmse_without,
    row_number() OVER (ORDER BY rmse DESC, feature_name)::INT AS importance_rank
FROM errors JOIN fits ON fit = 'full' WHERE feature_name <> 'full'
"""

MODEL_SCORES_SQL = f"""
WITH {EXAMPLES_CTES},
training AS (SELECT 1 AS fit, * FROM examples WHERE obs_year < 2022),
{least_squares_ctes("training", _FEATURES)},
hourly AS (SELECT hour, weekend, avg(load_mw) AS usual FROM training GROUP BY ALL),
guesses AS (
    SELECT load_mw, (SELECT avg(load_mw) FROM training) AS overall_mean,
        coalesce(usual, (SELECT avg(load_mw) FROM training)) AS seasonal_mean,
        {_PREDICTION_EXPR} AS linear
    FROM examples LEFT JOIN hourly USING (hour, weekend) LEFT JOIN fits ON fit = 1
    WHERE obs_year >= 2022
)
SELECT model_name, (SELECT count(*) FROM training) AS train_count, count(*) AS test_count,
    {scores("guess")}, row_number() OVER (ORDER BY rmse, model_name) = 1 AS recommended
FROM (UNPIVOT guesses ON overall_mean, seasonal_mean, linear INTO NAME model_name VALUE guess)
GROUP BY model_name
"""

MODEL_ERRORS_CTES = f"""{EXAMPLES_CTES},
training AS (SELECT 1 AS fit, * FROM examples WHERE obs_year < 2022),
{least_squares_ctes("training", _FEATURES)},
guesses AS (
    SELECT slot::DATE AS day, load_mw, day_ahead_mw, {_PREDICTION_EXPR} AS linear,
        lag_1d_mw AS previous_day, same_day_mw
    FROM examples JOIN (SELECT site_id, slot, same_day_mw FROM points) USING (site_id, slot), fits
    WHERE obs_year >= 2022 AND same_day_mw IS NOT NULL
),
errors AS (
    SELECT day, model, guess - load_mw AS error
    FROM (UNPIVOT guesses ON COLUMNS(* EXCLUDE (day, load_mw)) INTO NAME model VALUE guess)
)"""

MODEL_GAPS_SQL = f"""
WITH {MODEL_ERRORS_CTES},
scored AS (
    SELECT model, count(*) AS example_count, count(DISTINCT day) AS day_count,
        unnest(['mae', 'rmse']) AS metric,
        unnest([avg(abs(error)), sqrt(avg(error * error))]) AS score
    FROM errors GROUP BY model
)
SELECT metric, a.model AS model_a, b.model AS model_b, a.example_count, a.day_count,
    a.score - b.score AS gap_mw
FROM scored a JOIN scored b USING (metric) WHERE a.model < b.model
"""
