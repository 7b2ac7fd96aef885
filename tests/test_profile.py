"""Test table profiling on data types that do not occur in the stored readings."""

from wattloom.operators.profile import profile_table

UNUSUAL_TYPES_SQL = """
SELECT id % 2 = 0 AS flag, unhex(hex(254 + id % 2)) AS bytes, map('k', id % 3) AS lookup,
    array(id % 2) AS list, named_struct('a', id) AS record, date_add(DATE '2020-01-01', 1) AS day,
    timestamp_seconds(1729989000 + 3600 * id) AS instant, CAST(id AS float) / 4 AS value,
    CAST(id AS tinyint) AS position, NULL AS nothing
FROM range(4)
"""


def test_profile_counts_distinct_values_for_any_data_type(spark):
    profile = {
        row.column_name: row
        for row in profile_table(spark.sql(UNUSUAL_TYPES_SQL)).collect()
    }
    assert {name: row.unique_count for name, row in profile.items()} == {
        "flag": 2,
        "bytes": 2,
        "lookup": 3,
        "list": 2,
        "record": 4,
        "day": 1,
        "instant": 4,
        "value": 4,
        "position": 4,
        "nothing": 0,
    }
    assert {name: row.p50 for name, row in profile.items() if row.is_numeric} == {
        "value": 0.375,
        "position": 1.5,
    }
    assert (profile["nothing"].missing_ratio, profile["nothing"].duplicate_ratio) == (
        1,
        None,
    )


def test_stddev_is_numerically_stable_with_large_offset(spark):
    (profile,) = profile_table(
        spark.range(3).selectExpr("1e12 + id AS meter")
    ).collect()
    assert (profile.mean, profile.std) == (1e12 + 1, 1)
