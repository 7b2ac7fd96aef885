"""Test that approximate profiles stay within their error bounds against exact pandas results."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.tables import make_series, write_tables
from wattloom.columns import LABEL_COLUMNS, NUMERIC_COLUMNS, TEXT_MEASURES
from wattloom.operators import sketches
from wattloom.plans import estimates


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def loaded(data_dir):
    return pd.read_parquet(f"{data_dir}/grid_readings.parquet").dropna(subset="load_mw")


def assert_rank(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_distinct_counts(spark, data_dir, loaded):
    result = estimates.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(loaded.columns)
    for name, non_null_count, null_count, distinct_count, duplicate_count in result:
        assert (non_null_count, null_count) == (
            loaded[name].count(),
            loaded[name].isna().sum(),
        )
        assert distinct_count == pytest.approx(loaded[name].nunique(), rel=0.05, abs=2)
        assert duplicate_count == non_null_count - distinct_count >= 0


def test_distinct_counts_are_accurate_from_low_to_high_cardinality(spark):
    cardinalities = [1, 3, 40, 900, 16_000, 50_000, 2_000_000]
    df = spark.range(2_000_000).select(
        *((col("id") % n).alias(str(n)) for n in cardinalities)
    )
    for row in sketches.estimate_distinct(df).collect():
        assert row.approx_unique == pytest.approx(int(row.column_name), rel=0.03)


def test_quantiles(spark, data_dir, loaded):
    by_area = loaded.groupby("area")[list(NUMERIC_COLUMNS)]
    result = estimates.approx_quantiles(spark, data_dir).toPandas()
    assert len(result) == (by_area.count() > 0).sum().sum() * len(estimates.PERCENTILES)
    for (area, name), rows in result.sort_values("pct").groupby(
        ["area", "column_name"]
    ):
        values = by_area.get_group(area)[name].dropna()
        assert rows.approx_value.is_monotonic_increasing
        for row in rows.itertuples():
            assert row.present_count == len(values)
            assert_rank(values, row.approx_value, row.pct / 100, 0.005)


def test_frequent_values(spark, data_dir, loaded):
    result = estimates.frequent_values(spark, data_dir).toPandas()
    for name in LABEL_COLUMNS + TEXT_MEASURES:
        counts = loaded[name].value_counts()
        actual = result[result.column_name == name]
        assert set(counts[counts >= 0.01 * counts.sum()].index) <= set(
            actual.value_text
        )
        for row in actual.itertuples():
            assert row.present_count == counts.sum()
            assert counts[row.value_text] >= 0.005 * counts.sum()
            assert (
                abs(row.approx_count - counts[row.value_text]) <= 0.005 * counts.sum()
            )


def test_detects_frequent_value_in_high_cardinality_column(spark):
    text = when(col("id") % 100 == 0, "often").when(col("id") % 250 == 1, "rare")
    df = spark.range(200_000).select(
        text.otherwise(col("id").cast("string")).alias("text")
    )
    (row,) = sketches.estimate_frequent_values(df, ["text"], 0.01).collect()
    assert (row.value_text, row.approx_count) == ("often", pytest.approx(2000, abs=400))


def test_merged_yearly_profiles(spark, data_dir, loaded):
    date_strings = loaded.obs_date.where(loaded.obs_date.str.len() == 10)
    year_first, day_first = (
        pd.to_datetime(date_strings, format=date_format, errors="coerce").dt.year
        for date_format in ("%Y-%m-%d", "%d/%m/%Y")
    )
    years = year_first.fillna(day_first).where(lambda year: year >= 1900)
    result = estimates.merged_yearly_profiles(spark, data_dir).collect()
    assert len(result) == years.nunique() * len(NUMERIC_COLUMNS)
    for row in result:
        values = loaded.loc[years <= row.through_year, row.column_name].dropna()
        assert row.present_count == len(values)
        assert row.approx_unique == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.empty:
            assert (row.mean, row.min_value, row.approx_median) == (None, None, None)
        else:
            assert np.allclose(row[3:6], (values.mean(), values.min(), values.max()))
            assert_rank(values, row.approx_median, 0.5, 0.02)


def test_yearly_profile_updates_incrementally_without_historical_readings(
    spark, tmp_path
):
    for year, loads in ((2020, [1.0, 2.0, 3.0]), (2021, [3.0, 11.0])):
        rows = make_series(datetime(year, 1, 1), loads)
        data_dir = write_tables(tmp_path / str(year), grid_readings=rows)
        profiles = estimates.merged_yearly_profiles(
            spark, data_dir, str(tmp_path / "out")
        )
    assert sorted(profiles.where(col("column_name") == "load_mw").collect()) == [
        (2020, "load_mw", 3, 2.0, 1.0, 3.0, 3, 2.0),
        (2021, "load_mw", 5, 4.0, 1.0, 11.0, 4, 3.0),
    ]
