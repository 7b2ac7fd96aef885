"""Tests for column expressions against known results. The malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from wattloom.functions import cells, clock, lines, scores, units
from wattloom.sources.tables import create_small_dataframe


def evaluate(spark, column_fn, inputs, schema="a string"):
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_small_dataframe(spark, records, schema)
    results = df.select(column_fn(*map(col, df.columns))).collect()
    return {value: row[0] for value, row in zip(inputs, results)}


def test_to_number_accepts_only_finite_decimals(spark):
    expected = {
        "7": 7,
        "-12": -12,
        " 14 ": 14,
        "007": 7,
        "+6": 6,
        "1e2": 100,
        ".5": 0.5,
        "5.": 5,
    }
    expected |= {"99999999999999999999": 1e20}
    expected |= dict.fromkeys(
        ["ND", "1d", "2f", "0x1F", "12,5", "1 204", "--4", "-", ".", ""]
    )
    expected |= dict.fromkeys(["7\n", "\t7", "1e999", "Infinity", "NaN", "٣", None])
    assert evaluate(spark, cells.to_number, expected) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(st.sets(st.text("0123456789+-. eEd", max_size=11), min_size=40))
def test_to_number_matches_python_float(spark, texts):
    def parse_number(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert evaluate(spark, cells.to_number, texts) == {
        text: parse_number(text) for text in texts
    }


def test_null_markers_become_null_but_nd_is_preserved(spark):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "ND": "ND",
        " NA": " NA",
        "na": "na",
    }
    assert evaluate(spark, cells.marker_to_null, expected) == expected


def test_type_labels(spark):
    expected = {(2, 2): "float64", (0, 0): "float64", (2, 1): "object", (2, 0): "str"}
    assert evaluate(spark, cells.type_label, expected, "a int, b int") == expected


def test_parse_date_accepts_iso_and_day_first_formats(spark):
    expected = {"2012-01-02": date(2012, 1, 2), "02/01/2012": date(2012, 1, 2)}
    expected |= {"29/02/2020": date(2020, 2, 29), "9999-12-31": date(9999, 12, 31)}
    expected |= dict.fromkeys(
        ["2019-02-29", "1899-12-31", "2012-1-2", "2012-01-02\n", "2012"]
    )
    expected |= {None: None}
    assert evaluate(spark, clock.parse_date, expected) == expected


def test_slots_ignore_daylight_saving(spark):
    expected = {
        ("2024-03-31", "02:30"): datetime(2024, 3, 31, 2, 30),
        ("27/10/2024", "23:30"): datetime(2024, 10, 27, 23, 30),
        ("1900-01-01", "00:00"): datetime(1900, 1, 1),
        ("2024-01-01", "24:00"): None,
    }

    def parse_via_slot_number(day, time):
        return clock.slot_to_timestamp(clock.parse_slot_no(day, time))

    for parse in (clock.parse_slot, parse_via_slot_number):
        assert evaluate(spark, parse, expected, "a string, b string") == expected


def test_instant_round_trip_preserves_wall_clock_time(spark):
    timestamps = [datetime(2024, 3, 31, 2, 30), datetime(1900, 1, 1), datetime.max]

    def round_trip(timestamp):
        return clock.from_instant(clock.as_instant(timestamp)).cast("string")

    expected = {timestamp: str(timestamp) for timestamp in timestamps}
    assert evaluate(spark, round_trip, timestamps, "a timestamp_ntz") == expected


def test_ratios_round_half_to_even_in_double_precision(spark):
    expected = {(1, 8): 0.12, (23, 40): 0.57, (109, 200): 0.55, (0, 0): None}
    assert (
        evaluate(spark, units.rounded_ratio, expected, "a bigint, b bigint") == expected
    )


def test_formats_energy_power_and_month_labels(spark):
    energy = {2.5: "2 TWh", 3.5: "4 TWh", -0.2: "0 TWh", -1.5: "-2 TWh"}
    power = {1234.5: "1234.5000 MW", None: None}
    assert evaluate(spark, units.twh_label, energy, "a double") == energy
    assert evaluate(spark, units.mw_label, power, "a double") == power
    assert evaluate(spark, clock.month_label, [3, 8], "a int") == {3: "Mar", 8: "Aoû"}


def test_glob_must_match_entire_file_name(spark):
    expected = {"a_1.xls": True, "a_.xls": True, "a_1.xls.bak": False, "A_1.xls": False}
    expected |= {"a_1Xxls": False, "ba_1.xls": False}
    assert (
        evaluate(spark, lambda name: lines.name_matches(name, "a_*.xls"), expected)
        == expected
    )


def test_r2_penalizes_bias_and_is_null_for_constant_target(spark):
    rows = [("biased", y + 2.0, y) for y in (1.0, 3.0)]
    rows += [("flat", y, 0.1) for y in (1.0, 2.0, 4.0)]
    predicted = col("predicted")
    actual = col("actual")
    metrics_df = (
        create_small_dataframe(
            spark, rows, "name string, predicted double, actual double"
        )
        .groupBy("name")
        .agg(
            *scores.regression_metrics(predicted, actual, "r2"),
            scores.correlation(predicted, actual)
        )
    )
    assert sorted(metrics_df.collect()) == [("biased", -3.0, 1.0), ("flat", None, None)]
