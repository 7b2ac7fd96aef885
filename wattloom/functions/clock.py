"""Column expressions for dates, times of day and half-hour slots.

Readings use wall-clock time with no time zone, so every day has 48 half-hour slots. Calculations
avoid time zone conversions, so the session time zone cannot shift a reading.

Time series are computed on the *slot number*, the count of half hours since 1900-01-01, which is
converted back to a timestamp for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    datediff,
    element_at,
    expr,
    floor,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from wattloom.functions.cells import text_array

SLOT_MINUTES = 30
SLOTS_PER_DAY = 48
SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY

# French month abbreviations used as labels on the monthly chart.
MONTH_LABELS = (
    "Jan",
    "Fév",
    "Mar",
    "Avr",
    "Mai",
    "Jun",
    "Jul",
    "Aoû",
    "Sep",
    "Oct",
    "Nov",
    "Déc",
)
SEASONS = ("winter", "spring", "summer", "autumn")

_EPOCH_DATE = "1900-01-01"
_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9][0-9]"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"
_DAY_FIRST_PATTERN = rf"\A[0-9][0-9]/[0-9][0-9]/{_YEAR_PATTERN}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def _epoch_timestamp() -> Column:
    return lit(_EPOCH_DATE).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date; null if invalid or before 1900."""
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_date = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN), reordered
    )
    return iso_date.try_cast("date")


def parse_minutes(text: Column) -> Column:
    """Parse an ``HH:mm`` time into minutes since midnight; null if invalid."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return when(text.rlike(_TIME_PATTERN), minutes)


def parse_slot(date_text: Column, time_text: Column) -> Column:
    """Parse a date and time into a ``timestamp_ntz``; null if either is invalid."""
    midnight = parse_date(date_text).cast("timestamp_ntz")
    return midnight + parse_minutes(time_text) * expr("INTERVAL 1 MINUTE")


def parse_slot_no(date_text: Column, time_text: Column) -> Column:
    """Parse a date and time into a slot number; null if invalid or not on a slot boundary."""
    days = datediff(parse_date(date_text), lit(_EPOCH_DATE).cast("date"))
    half_hours = (parse_minutes(time_text) / SLOT_MINUTES).cast("int")
    is_aligned = time_text.endswith(":00") | time_text.endswith(":30")
    return when(is_aligned, days * SLOTS_PER_DAY + half_hours)


def slot_to_timestamp(slot_no: Column) -> Column:
    """Convert a slot number to its start timestamp."""
    return _epoch_timestamp() + slot_no * expr(f"INTERVAL {SLOT_MINUTES} MINUTES")


def day_no(slot_no: Column) -> Column:
    """Convert a slot number to the number of days since 1900-01-01."""
    return floor(slot_no / SLOTS_PER_DAY).cast("int")


def slot_to_date(slot_no: Column) -> Column:
    """Convert a slot number to its date."""
    return date_add(lit(_EPOCH_DATE).cast("date"), day_no(slot_no))


def half_hour(slot_no: Column) -> Column:
    """Return the index of a slot within its day, from 0 to 47."""
    return slot_no % SLOTS_PER_DAY


def wall_clock_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1900-01-01.

    ``timestamp_diff`` would use the session time zone, where daylight saving skips an hour a year.
    """
    seconds = (timestamp - _epoch_timestamp()).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def as_instant(timestamp: Column) -> Column:
    """Encode wall-clock time as a zoned timestamp for watermarks, keeping order and intervals."""
    return timestamp_micros(wall_clock_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a result of :func:`as_instant` back to wall-clock time."""
    return _epoch_timestamp() + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def day_of_week(date: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return day_of_week(date) >= 6


def month_label(month: Column) -> Column:
    """Look up a label by month number, so missing months do not shift the other labels."""
    return element_at(text_array(MONTH_LABELS), month)


def season(month: Column) -> Column:
    """Map a month number to its meteorological season; winter starts in December."""
    return get(text_array(SEASONS), (month % 12 / 3).cast("int"))
