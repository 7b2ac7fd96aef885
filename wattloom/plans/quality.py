"""Data cleaning and data quality checks for the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    replace,
    size,
    when,
)

from wattloom.columns import MEASURES, NUMERIC_COLUMNS, SOURCES, SUPPLY, TEXT_MEASURES
from wattloom.functions.cells import (
    NO_DATA,
    sum_columns,
    any_true,
    is_present,
    to_number,
    to_numbers,
)
from wattloom.functions.clock import SLOT_MINUTES, parse_date, parse_minutes
from wattloom.functions.units import SLOT_HOURS
from wattloom.operators.cleaning import (
    parse_readings,
    get_unparseable_rows,
    with_broken_rules,
)
from wattloom.operators.readings import (
    get_dated_readings,
    loaded,
    get_timestamped_readings,
    drop_missing_area,
)
from wattloom.operators.reshape import melt, name_at
from wattloom.operators.texts import count_cells_where, count_text_values
from wattloom.sources.tables import read_table, save_table
from wattloom.sources.workspace import resolve_output_folder

BALANCE_TOLERANCE_MW = 5


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw readings into a typed table with one timestamp and 36 numeric measures.

    The result is saved as ``clean``, partitioned by year. Rows with a load but an unparseable date
    or time are written unchanged to ``quarantine``, along with the rejection reason.
    """
    readings = read_table(spark, data_dir, "grid_readings")
    folder = resolve_output_folder(spark, output_dir, "clean_readings")
    save_table(get_unparseable_rows(readings), f"{folder}/quarantine")
    parsed = parse_readings(readings).withColumn("obs_year", F.year("slot"))
    return save_table(parsed, f"{folder}/clean", partition_by=["obs_year"]).drop(
        "obs_year"
    )


def validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the readings that have a load and return one row per rule violation.

    A single pass writes each reading to either ``validated/verdict=passed`` or, with its
    ``broken_rules``, to ``validated/verdict=quarantined``, so the row counts always reconcile.
    """
    validated = with_broken_rules(read_table(spark, data_dir, "grid_readings"))
    verdict = when(size("broken_rules") == 0, "passed").otherwise("quarantined")
    path = f"{resolve_output_folder(spark, output_dir, 'validate_readings')}/validated"
    return (
        save_table(
            validated.withColumn("verdict", verdict), path, partition_by=["verdict"]
        )
        .where(F.col("verdict") == "quarantined")
        .select("reading_id", explode("broken_rules").alias("rule_name"), "site_id")
    )


def non_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measure's non-numeric tokens with their counts and first occurrence."""
    readings = read_table(spark, data_dir, "grid_readings")
    return (
        melt(readings, ["reading_id", "site_id"], TEXT_MEASURES)
        .where(isnotnull("value") & to_number(F.col("value")).isNull())
        .groupBy(
            name_at(TEXT_MEASURES).alias("column_name"), F.col("value").alias("token")
        )
        .agg(
            count("*").alias("cell_count"),
            count_distinct("site_id").alias("site_count"),
            F.min("reading_id").alias("first_reading_id"),
        )
    )


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether dropping rows without a load removes exactly the :15 and :45 readings.

    Rows with an unparseable date are counted under year 0.
    """
    slot_offset_minutes = parse_minutes(F.col("obs_time")) % SLOT_MINUTES
    time_class = (
        when(F.col("past") == 0, "half_hour")
        .when(F.col("past") == SLOT_MINUTES / 2, "quarter_hour")
        .otherwise("other")
    )
    year = coalesce(F.year(parse_date(F.col("obs_date"))), lit(0))
    has_load = is_present("load_mw")
    return (
        read_table(spark, data_dir, "grid_readings")
        .withColumn("past", slot_offset_minutes)
        .groupBy(year.alias("obs_year"), time_class.alias("time_class"))
        .agg(
            count_if(has_load).alias("kept_rows"),
            count_if(~has_load).alias("dropped_rows"),
            count_if(~has_load & any_true(map(is_present, SOURCES))).alias(
                "dropped_with_production"
            ),
        )
    )


def repeated_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate slots per site and the energy that is overcounted without deduplication."""
    latest_load = max_by("load_mw", "reading_id")
    return (
        get_timestamped_readings(read_table(spark, data_dir, "grid_readings"))
        .groupBy("site_id", "slot")
        .agg(
            count("*").alias("copies"),
            count_distinct("load_mw").alias("distinct_loads"),
            F.min("reading_id").alias("first_reading_id"),
            F.max("reading_id").alias("last_reading_id"),
            latest_load.alias("load_mw"),
            ((F.sum("load_mw") - latest_load) * SLOT_HOURS).alias("excess_mwh"),
        )
        .where(F.col("copies") > 1)
    )


def supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the imbalance between load and supply per area and year.

    Supply is the sum of production, pumping and exchange. Rows missing any of these values or
    the load are excluded.
    """
    imbalance = F.abs(F.col("load_mw") - sum_columns(map(F.col, SUPPLY)))
    return (
        drop_missing_area(
            get_dated_readings(read_table(spark, data_dir, "grid_readings"))
        )
        .where(imbalance.isNotNull())
        .groupBy("area", "obs_year")
        .agg(
            count("*").alias("reading_count"),
            avg(imbalance).alias("mean_imbalance_mw"),
            F.max(imbalance).alias("max_imbalance_mw"),
            count_if(imbalance > BALANCE_TOLERANCE_MW).alias("unbalanced_count"),
        )
    )


def yearly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable, null, ``ND`` and invalid values of each measure per year."""
    # Any non-null numeric value is usable, so the string "0" works as a placeholder.
    string_columns = [
        *(when(isnotnull(name), "0") for name in NUMERIC_COLUMNS),
        *TEXT_MEASURES,
    ]
    readings = get_dated_readings(read_table(spark, data_dir, "grid_readings"))
    cells = melt(readings, ["obs_year", "obs_day"], string_columns)
    raw_value = F.col("value")
    is_usable = isnotnull("number")
    return (
        count_text_values(cells, ["obs_year"], F.min("obs_day").alias("first_day"))
        .groupBy("obs_year", name_at(MEASURES).alias("column_name"))
        .agg(
            count_cells_where(raw_value.isNull()).alias("missing_count"),
            count_cells_where(is_usable).alias("usable_count"),
            count_cells_where(raw_value == NO_DATA).alias("nd_count"),
            count_cells_where((raw_value != NO_DATA) & ~is_usable).alias("junk_count"),
            (count_cells_where(is_usable) / F.sum("cell_count")).alias("usable_share"),
            F.min(when(is_usable, F.col("first_day"))).alias("first_usable_date"),
        )
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings by missingness pattern to show which measures are missing together.

    A pattern has one character per measure in schema order: ``1`` for a null or non-numeric value.
    """
    parsed = [get("numbers", index) for index in range(len(TEXT_MEASURES))]
    null_flags = (
        when(isnull(col), "1").otherwise("0") for col in (*NUMERIC_COLUMNS, *parsed)
    )
    return (
        loaded(read_table(spark, data_dir, "grid_readings"))
        .withColumn("numbers", to_numbers(TEXT_MEASURES))
        .select(
            concat(*null_flags).alias("gap_pattern"),
            "site_id",
            parse_date(F.col("obs_date")).alias("obs_day"),
        )
        .groupBy("gap_pattern")
        .agg(
            length(replace("gap_pattern", lit("0"))).alias("gap_columns"),
            count("*").alias("reading_count"),
            count_distinct("site_id").alias("site_count"),
            F.min("obs_day").alias("first_date"),
            F.max("obs_day").alias("last_date"),
        )
    )
