"""Tests for the output files written by the cleaning and transformation jobs."""

import json
from datetime import datetime

import pytest
import yaml
from pyspark.sql.functions import col

from tests.tables import make_reading, make_series, write_tables
from wattloom.columns import DATA_COLUMNS
from wattloom.operators.features import apply_scaling
from wattloom.plans.profiling import area_data_cards
from wattloom.plans.quality import clean_readings, validate_readings
from wattloom.plans.series import (
    build_training_table,
    standardise_measures,
    trend_features,
)
from wattloom.sources.tables import read_table

NOON = datetime(2020, 6, 1, 12)


def test_cleaning_overwrites_output_and_quarantines_malformed_rows(spark, tmp_path):
    # The invalid dates and times are synthetic test data.
    rows = [
        make_reading(NOON, 1.0, obs_date="2020-02-30", trade_spain="ND"),
        make_reading(NOON, 2.0, obs_date=None, obs_time="25:00"),
        make_reading(NOON, None, obs_time="25:00"),
        make_reading(NOON, 3.0),
    ]
    output_dir = tmp_path / "out"
    previous_data_dir = write_tables(
        tmp_path / "earlier", grid_readings=[make_reading(datetime(2012, 1, 1), 1.0)]
    )
    clean_readings(spark, previous_data_dir, str(output_dir))
    clean_readings(
        spark, write_tables(tmp_path / "later", grid_readings=rows), str(output_dir)
    )

    assert [
        partition.name for partition in (output_dir / "clean").glob("obs_year=*")
    ] == ["obs_year=2020"]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert sorted(
        quarantine_df.select("load_mw", "trade_spain", "reason").collect()
    ) == [
        (1.0, "ND", "bad_date"),
        (2.0, None, "bad_date,bad_time"),
    ]


def test_validation_marks_rows_as_passed_or_quarantined(spark, tmp_path):
    rows = [
        make_reading(NOON, 5.0),
        make_reading(NOON, -1.0, area=""),
        make_reading(NOON, None, area=""),
    ]
    validate_readings(
        spark, write_tables(tmp_path, grid_readings=rows), str(tmp_path / "out")
    )
    validated_df = spark.read.parquet(str(tmp_path / "out" / "validated"))
    assert sorted(
        validated_df.select("verdict", "load_mw", "broken_rules").collect()
    ) == [
        ("passed", 5.0, []),
        ("quarantined", -1.0, ["no_area", "not_positive"]),
    ]


def test_writes_one_nested_data_card_per_area(spark, tmp_path):
    rows = make_series(NOON, [1.0, 2.0, 3.0, 4.0]) + make_series(
        NOON, [9.0], area="Sud-Est"
    )
    area_data_cards(
        spark, write_tables(tmp_path, grid_readings=rows), str(tmp_path / "out")
    )
    json_parts = [
        path.read_text() for path in (tmp_path / "out" / "area_cards").glob("*.json")
    ]
    cards = {
        card["area"]: card["data"]
        for card in map(json.loads, "".join(json_parts).splitlines())
    }

    row_counts = {area: card["instance_count"] for area, card in cards.items()}
    assert row_counts == {"North": 4, "Sud-Est": 1}
    feature_stats = {
        feature["name"]: feature["stats"] for feature in cards["North"]["feature_list"]
    }
    assert tuple(feature_stats) == DATA_COLUMNS
    assert [feature_stats["load_mw"][name] for name in ("p25", "p50", "p75")] == [
        1.75,
        2.5,
        3.25,
    ]


def test_training_table_is_written_as_csv_with_data_card(spark, tmp_path):
    rows = make_series(
        datetime(2024, 3, 30), [0.1 * i for i in range(60)], day_ahead_mw=1 / 3
    )
    output_dir = tmp_path / "out"
    training_df = build_training_table(
        spark, write_tables(tmp_path, grid_readings=rows), str(output_dir)
    )

    assert training_df.dropna().where(col("forecast_mw") == 1 / 3).count() == 60
    csv_text = next((output_dir / "training_table").glob("*.csv")).read_text()
    assert csv_text.startswith(",".join(training_df.columns))
    assert "2024-03-31 02:30:00" in csv_text
    card = yaml.safe_load((output_dir / "data_card.yaml").read_text("utf-8"))["data"]
    assert (card["instance_count"], list(card["feature_list"])) == (
        60,
        training_df.columns,
    )
    year_feature = card["feature_list"]["obs_year"]
    assert (
        year_feature["type"],
        year_feature["sample"],
        year_feature["stats"]["std"],
    ) == ("int64", [2024], 0)
    assert all(feature["description"] for feature in card["feature_list"].values())


def test_saved_scaling_parameters_apply_to_later_data(spark, tmp_path):
    rows = make_series(NOON, [1.0, 2.0, 3.0]) + [
        make_reading(datetime(2022, 1, 1), 1000.0)
    ]
    data_dir = write_tables(tmp_path, grid_readings=rows)
    standardise_measures(spark, data_dir, str(tmp_path / "out"))
    scaling_df = spark.read.parquet(str(tmp_path / "out" / "scaling"))
    scaled_df = apply_scaling(read_table(spark, data_dir, "grid_readings"), scaling_df)
    assert sorted(row.load_mw for row in scaled_df.collect()) == pytest.approx(
        [-1, 0, 1, 998]
    )


def test_rolling_weekly_mean_recovers_after_spike_leaves_window(spark, tmp_path):
    rows = make_series(NOON, [3.4e38] + [100.1] * 340)
    features_df = trend_features(spark, write_tables(tmp_path, grid_readings=rows))
    means = [row.mean_7d_mw for row in features_df.orderBy("slot").tail(5)]
    assert means == pytest.approx([3.4e38 / 336, 100.1, 100.1, 100.1, 100.1])
