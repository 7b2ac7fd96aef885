"""Power-to-energy conversions and number formatting for reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, rint, try_divide, when

from wattloom.functions.cells import sum_columns

SLOT_HOURS = 0.5
MWH_PER_TWH = 1e6


def total_mwh(power_mw: Column | str) -> Column:
    """Aggregate half-hourly power readings into energy in MWh; 0 if there are no readings."""
    return coalesce(F.sum(power_mw), lit(0.0)) * SLOT_HOURS


def total_twh(power_mw: Column | str) -> Column:
    """Return the :func:`total_mwh` aggregate converted to terawatt hours."""
    return total_mwh(power_mw) / MWH_PER_TWH


def sum_power_columns(column_names: Iterable[str]) -> Column:
    """Sum power columns row-wise, treating nulls as zero."""
    return sum_columns(coalesce(name, lit(0.0)) for name in column_names)


def rounded_ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` rounded to two decimals, or null if ``whole`` is 0.

    To match NumPy, the double is scaled, rounded half to even and scaled back. Spark's ``round``
    gives a different result for 1/8, and ``bround`` for 23/40.
    """
    return rint(try_divide(part, whole) * 100) / 100


def twh_label(twh: Column) -> Column:
    """Format energy as a label such as ``12 TWh``. Adding zero normalises negative zero."""
    return format_string("%.0f TWh", rint(twh) + 0.0)


def mw_label(mw: Column) -> Column:
    """Format power as a label such as ``1234.5000 MW``, preserving nulls."""
    return when(mw.isNotNull(), format_string("%.4f MW", mw))
