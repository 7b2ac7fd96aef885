"""Column expressions for null handling, numeric parsing and type inference of cell values."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    isnan,
    lit,
    nanvl,
    octet_length,
    transform,
    when,
)

# Strings treated as null in export files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The publisher's "no data" sentinel. Kept as a value to distinguish it from a missing cell.
NO_DATA = "ND"

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def is_present(name: str) -> Column:
    """Check that a double is neither null nor NaN, in a form that allows Parquet pushdown."""
    return col(name).isNotNull() & ~isnan(name)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_number(text: Column) -> Column:
    """Parse a string as a finite decimal number, returning null if it is invalid.

    A plain cast would accept ``1d`` and ``Infinity``, and incur an exception for each rejected
    cell. Most cells are short integers, which ``conv`` recognises at half the cost of the full
    regex.
    """
    is_integer = (octet_length(text) < 10) & (conv(text, 10, -10) == text)
    is_number = (text != NO_DATA) & text.rlike(_NUMBER_PATTERN)
    return when(is_integer, text.try_cast("int")).when(
        is_number, finite_or_null(text.try_cast("double"))
    )


def to_numbers(text_columns: Sequence[Column | str]) -> Column:
    """Apply :func:`to_number` to several string columns and return the results as an array.

    A single loop over an array keeps the generated code small. Dozens of separate conversions
    generate a method that is too large for the JVM to compile.
    """
    return transform(array(*text_columns).cast("array<string>"), to_number)


def marker_to_null(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def type_label(present_count: Column, number_count: Column) -> Column:
    """Infer ``float64`` if all non-null cells are numeric, ``str`` if none are, else ``object``."""
    return (
        when(number_count == present_count, "float64")
        .when(number_count == 0, "str")
        .otherwise("object")
    )


def text_array(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return lit(list(values)).cast("array<string>")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, returning null if any value is null."""
    return reduce(operator.add, columns, lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum_columns(when(condition, 1).otherwise(0) for condition in conditions)


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
