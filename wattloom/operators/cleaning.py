"""Parse raw readings into typed columns and validate them against data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    isnotnull,
    lit,
    when,
)

from wattloom.columns import FORECASTS, NUMERIC_COLUMNS, SOURCES, TEXT_MEASURES
from wattloom.functions.cells import (
    NO_DATA,
    any_true,
    count_true,
    is_present,
    to_number,
    to_numbers,
)
from wattloom.functions.clock import SLOT_MINUTES, parse_date, parse_minutes
from wattloom.functions.maturity import status_rank
from wattloom.operators.readings import get_timestamped_readings


def parse_readings(readings: DataFrame) -> DataFrame:
    """Return rows with a load and a parseable slot, casting every measure to a number or null.

    ``nd_cells`` counts text measures equal to ``ND``, and ``rejected_cells`` counts the other
    non-numeric values. Duplicates and outliers are retained.
    """
    text_cols = [col(name) for name in TEXT_MEASURES]
    parsed_cols = [
        get("numbers", index).alias(name) for index, name in enumerate(TEXT_MEASURES)
    ]
    parsed = get_timestamped_readings(readings).withColumns(
        {
            "numbers": to_numbers(text_cols),
            "nd_cells": count_true(text == NO_DATA for text in text_cols),
            "other_cells": count_true(text != NO_DATA for text in text_cols),
        }
    )
    return parsed.select(
        "reading_id",
        "site_id",
        "area",
        "status",
        "slot",
        *NUMERIC_COLUMNS,
        *parsed_cols,
        "nd_cells",
        (col("other_cells") - count_true(map(isnotnull, parsed_cols))).alias(
            "rejected_cells"
        ),
    )


def get_unparseable_rows(readings: DataFrame) -> DataFrame:
    """Return raw rows that have a load but no parseable slot, adding a ``reason`` column."""
    violations = _rule_violation_conditions()
    reason = concat_ws(
        ",", *(when(violations[name], name) for name in ("bad_date", "bad_time"))
    )
    return readings.where(is_present("load_mw") & (reason != "")).withColumn(
        "reason", reason
    )


def with_broken_rules(readings: DataFrame) -> DataFrame:
    """Return raw rows that have a load, adding a ``broken_rules`` array of violated rule names."""
    violated_rules = array(
        *(
            when(is_violated, name)
            for name, is_violated in _rule_violation_conditions().items()
        )
    )
    return readings.where(is_present("load_mw")).withColumn(
        "broken_rules", array_compact(violated_rules)
    )


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition.

    Spark treats NaN as greater than any number, so NaN passes the lower-bound checks.
    """
    minutes = parse_minutes(col("obs_time"))
    return {
        "bad_date": parse_date(col("obs_date")).isNull(),
        "bad_time": minutes.isNull(),
        "off_grid": minutes % SLOT_MINUTES != 0,
        "no_area": coalesce("area", lit("")) == "",
        "unknown_status": status_rank(col("status")) == 0,
        "not_positive": any_true(col(name) <= 0 for name in ("load_mw", *FORECASTS)),
        "negative_source": any_true(col(name) < 0 for name in SOURCES),
        "bad_number": exists(
            array(*TEXT_MEASURES),
            lambda text: (text != NO_DATA) & to_number(text).isNull(),
        ),
    }
