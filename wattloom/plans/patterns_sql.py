"""DuckDB SQL versions of the periodogram (direct formula) and discord search (all pairs)."""

from wattloom.plans.shared_sql import READINGS_CTES, expand_template

LOAD_PERIODOGRAM_SQL = f"""
WITH {READINGS_CTES},
sites AS (
    SELECT site_id, min(obs_day) AS first_day, (max(obs_day) - first_day + 7) // 7 * 7 AS days
    FROM points GROUP BY site_id HAVING count(*) >= 48
),
frequencies AS (SELECT site_id, unnest(range(1, 12 * days + 1))::INT AS frequency_no FROM sites),
timed AS (
    SELECT site_id, days, load_mw, date_diff('minute', first_day, slot) // 30 AS step
    FROM points JOIN sites USING (site_id)
),
waves AS (
    SELECT *, 2 * pi() * (step * frequency_no % (48 * days)) / (48 * days) AS angle,
        cos(angle) AS c, sin(angle) AS s
    FROM frequencies JOIN timed USING (site_id)
),
fits AS (
    SELECT site_id, frequency_no, 24 * days / frequency_no AS period_hours, count(*) AS point_count,
        var_pop(c) AS cc, var_pop(s) AS ss, covar_pop(c, s) AS cs, cc * ss - cs * cs AS determinant,
        covar_pop(load_mw, c) AS yc, covar_pop(load_mw, s) AS ys,
        CASE WHEN min(load_mw) < max(load_mw) AND determinant >= 1e-4 THEN
            (ss * yc * yc + cc * ys * ys - 2 * cs * yc * ys) / determinant / var_pop(load_mw)
        END AS share
    FROM waves GROUP BY site_id, frequency_no, days
)
SELECT site_id, frequency_no, period_hours, point_count, if(share < 1e-8, 0, share) AS power,
    power IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY site_id ORDER BY round(power, 12) DESC, frequency_no
    ) AS strongest
FROM fits
"""

_OFFSETS = [str(offset) for offset in range(12)]


def _select_discord_sql(rank: int) -> str:
    """Build a CTE selecting each site's top discord that does not overlap a higher-ranked one."""
    anti_joins = "".join(
        f"""ANTI JOIN pick{prior_rank} p{prior_rank} ON p{prior_rank}.site_id = m.site_id
            AND abs(date_diff('minute', p{prior_rank}.start_slot, m.start_slot)) < 360 """
        for prior_rank in range(1, rank)
    )
    return f"""pick{rank} AS (
    SELECT m.site_id, {rank} AS unusual_rank, m.start_slot, m.match_slot,
        sqrt(squares / 12) AS distance_mw
    FROM matched m {anti_joins}
    QUALIFY row_number() OVER (PARTITION BY m.site_id ORDER BY squares DESC, m.start_slot) = 1
)"""


UNUSUAL_STRETCHES_SQL = f"""
WITH {READINGS_CTES},
stretches AS (
    SELECT site_id, slot, {expand_template("lead(load_mw, $name) OVER onwards AS load$name", _OFFSETS)}
    FROM points WINDOW onwards AS (PARTITION BY site_id ORDER BY slot)
    QUALIFY lead(slot, 11) OVER onwards = slot + INTERVAL 330 MINUTE
),
pairs AS (
    SELECT site_id, a.slot AS start_slot, b.slot AS match_slot,
        {expand_template("pow(a.load$name - b.load$name, 2)", _OFFSETS, " + ")} AS squares
    FROM stretches a JOIN stretches b USING (site_id)
    WHERE abs(date_diff('minute', a.slot, b.slot)) >= 360
),
matched AS MATERIALIZED (
    SELECT site_id, start_slot, unnest(min(struct_pack(squares, match_slot)))
    FROM pairs GROUP BY site_id, start_slot
),
{_select_discord_sql(1)}, {_select_discord_sql(2)}, {_select_discord_sql(3)}
FROM pick1 UNION ALL FROM pick2 UNION ALL FROM pick3
"""
