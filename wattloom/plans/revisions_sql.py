"""DuckDB SQL for the revision queries, computed as full rebuilds."""

from wattloom.columns import SOURCES
from wattloom.plans.shared_sql import (
    TOTAL_PRODUCTION_EXPR,
    READINGS_CTES,
    STATUS_RANK,
    UPDATES_CTES,
    expand_template,
)

_READING_COLUMNS = (
    f"site_id, slot, area, status, load_mw, {expand_template('$name', SOURCES)}"
)

MERGE_REVISIONS_SQL = f"""
WITH {READINGS_CTES}, {UPDATES_CTES},
offers AS (
    SELECT {_READING_COLUMNS}, false AS is_update FROM points
    UNION ALL SELECT {_READING_COLUMNS}, true FROM current_versions
)
SELECT {_READING_COLUMNS},
    CASE WHEN NOT is_update THEN 'kept'
        WHEN count(*) OVER (PARTITION BY site_id, slot) = 1 THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY site_id, slot ORDER BY {STATUS_RANK} DESC, is_update DESC
) = 1
"""

REFRESH_DAILY_ENERGY_SQL = f"""
WITH {UPDATES_CTES},
first_stage AS (
    SELECT site_id, slot::DATE AS obs_day, sum(load_mw) * 0.5 AS first_load_mwh
    FROM (
        SELECT site_id, slot, arg_max(load_mw, (received_at, update_id)) AS load_mw
        FROM live GROUP BY site_id, slot
    ) GROUP BY ALL
),
touches AS (
    SELECT site_id, slot::DATE AS obs_day, bool_or(status_rank <> 1) AS touched
    FROM updates GROUP BY ALL
),
rebuilt AS (
    SELECT site_id, slot::DATE AS obs_day, count(*) AS slot_count, sum(load_mw) * 0.5 AS load_mwh,
        sum({TOTAL_PRODUCTION_EXPR}) * 0.5 AS production_mwh
    FROM current_versions GROUP BY ALL
)
SELECT * FROM rebuilt
LEFT JOIN first_stage USING (site_id, obs_day) JOIN touches USING (site_id, obs_day)
"""

REVISION_HISTORY_SQL = f"""
WITH {UPDATES_CTES},
effective AS (
    SELECT * FROM updates
    QUALIFY status_rank = max(status_rank) OVER (
        PARTITION BY site_id, slot ORDER BY received_at, update_id
    )
)
SELECT update_id, site_id, slot, (row_number() OVER arrivals)::INT AS version_no, status, load_mw,
    received_at AS valid_from, lead(received_at) OVER arrivals AS valid_to,
    load_mw - lag(load_mw) OVER arrivals AS change_mw
FROM effective WINDOW arrivals AS (PARTITION BY site_id, slot ORDER BY received_at, update_id)
"""

REVISION_SIZES_SQL = f"""
WITH {UPDATES_CTES},
last_of_status AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY site_id, slot, status ORDER BY received_at DESC, update_id DESC
    ) = 1
),
misses AS (
    SELECT slot, early.status, early.load_mw - settled.load_mw AS miss
    FROM last_of_status early JOIN last_of_status settled USING (site_id, slot)
    WHERE early.status_rank IN (1, 2) AND settled.status_rank = 3
)
SELECT year(slot)::INT AS obs_year, month(slot)::INT AS obs_month, status, count(*) AS slot_count,
    count(*) FILTER (miss <> 0) AS changed_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM misses GROUP BY ALL
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH {UPDATES_CTES},
known AS (
    SELECT c.site_id, c.slot, c.load_mw, u.slot AS known_slot, u.load_mw AS known_mw,
        (u.slot, u.status_rank, u.received_at, u.update_id) AS precedence
    FROM current_versions c LEFT JOIN updates u
        ON u.site_id = c.site_id AND greatest(u.slot, u.received_at) <= c.slot - INTERVAL 1 HOUR
),
features AS (
    SELECT site_id, slot, load_mw, max(known_slot) AS last_slot,
        arg_max(known_mw, precedence) AS last_load_mw,
        arg_max(known_mw, precedence) FILTER (known_slot = slot - INTERVAL 1 DAY) AS lag_1d_mw,
        arg_max(known_mw, precedence) FILTER (known_slot = slot - INTERVAL 7 DAY) AS lag_7d_mw
    FROM known GROUP BY ALL
)
SELECT f.*, h.load_mw AS hindsight_1d_mw
FROM features f LEFT JOIN current_versions h
    ON h.site_id = f.site_id AND h.slot = f.slot - INTERVAL 1 DAY
"""
