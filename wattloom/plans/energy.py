"""Energy reports over the stored readings.

Unless stated otherwise, a report uses every row that has a load and a parseable date, and treats
it as a half-hour reading. Rows are not deduplicated, so a row delivered twice counts twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    get,
    isnotnull,
    rank,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    when,
    year,
)

from wattloom.columns import BORDERS, RENEWABLES, SOURCES, SUPPLY, TECHNOLOGIES
from wattloom.functions.clock import (
    day_of_week,
    parse_minutes,
    season,
    slot_to_date,
    slot_to_timestamp,
)
from wattloom.functions.units import SLOT_HOURS, sum_power_columns, total_mwh
from wattloom.operators.readings import (
    get_dated_readings,
    get_series_points,
    drop_missing_area,
)
from wattloom.operators.reshape import aggregate_columns, melt, name_at
from wattloom.operators.rollups import energy_by_year, power_by_month, stack_series
from wattloom.operators.texts import count_cells_where, count_text_values
from wattloom.operators.windows import group_sum, with_group_windows, sum_before
from wattloom.sources.tables import read_table

PEAKS_PER_YEAR = 10
DAYS_PER_YEAR = 365.25
FLAT_SLOPE_MW_PER_YEAR = 1e-6
KG_PER_TONNE = 1000


def _read_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_dated_readings(read_table(spark, data_dir, "grid_readings"))


def _read_area_loads(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    readings = read_table(spark, data_dir, "grid_readings")
    return drop_missing_area(
        get_series_points(readings, ["area", "load_mw", *extra_columns])
    )


def annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual production in TWh for each of the seven sources."""
    return energy_by_year(_read_dated_readings(spark, data_dir)).orderBy("obs_year")


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal production profile: mean MW per source and month of the year."""
    return power_by_month(_read_dated_readings(spark, data_dir)).orderBy("obs_month")


def energy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum energy consumed and produced per area, year and month, with a subtotal at each grain.

    Rows are pre-aggregated per site and month, so the rollup expands only those aggregates.
    """
    rollup_keys = ["area", "obs_year", "obs_month"]
    monthly_site_totals = (
        drop_missing_area(_read_dated_readings(spark, data_dir))
        .groupBy(*rollup_keys, "site_id")
        .agg(
            count("*").alias("readings"),
            F.sum("load_mw").alias("load_mw"),
            F.sum(sum_power_columns(SOURCES)).alias("production_mw"),
        )
    )
    subtotals = monthly_site_totals.rollup(*rollup_keys).agg(
        F.sum("readings").alias("reading_count"),
        count_distinct("site_id").alias("site_count"),
        total_mwh("load_mw").alias("load_mwh"),
        total_mwh("production_mw").alias("production_mwh"),
    )
    grain = (
        when(col("area").isNull(), "total")
        .when(col("obs_year").isNull(), "area")
        .when(col("obs_month").isNull(), "year")
        .otherwise("month")
    )
    return subtotals.select(grain.alias("grain"), "*")


def signed_supply_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data for daily supply, with pumping and exports below the axis."""
    daily_supply = (
        _read_dated_readings(spark, data_dir)
        .groupBy("obs_day")
        .agg(*(total_mwh(name).alias(name) for name in SUPPLY))
    )
    stacked = stack_series(daily_supply, ["obs_day"], {name: name for name in SUPPLY})
    return stacked.withColumnsRenamed(
        {"value": "mwh", "lower": "lower_mwh", "upper": "upper_mwh"}
    )


def yearly_mix_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's production share, rank and prior-year share per area and year."""
    yearly_production = aggregate_columns(
        drop_missing_area(_read_dated_readings(spark, data_dir)),
        ["area", "obs_year"],
        SOURCES,
        lambda name: [total_mwh(name).alias("mwh")],
        label="source_name",
    )
    area_year_window = Window.partitionBy("area", "obs_year")
    prior_year_window = (
        Window.partitionBy("area", "source_name")
        .orderBy("obs_year")
        .rangeBetween(-1, -1)
    )
    return yearly_production.withColumns(
        {
            "mix_share": try_divide("mwh", F.sum("mwh").over(area_year_window)),
            "source_rank": rank().over(area_year_window.orderBy(desc("mwh"))),
        }
    ).withColumn("prev_share", first("mix_share").over(prior_year_window))


def technology_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of its source's yearly energy.

    The technology columns are strings. A non-numeric value is treated as unknown rather than
    zero, so its row is excluded from both the numerator and the denominator.
    """
    sources = list(TECHNOLOGIES.values())
    id_columns = ["obs_year", array(*sources).alias("sources")]
    source_mw = get("sources", col("position"))
    value_counts = count_text_values(
        melt(
            _read_dated_readings(spark, data_dir), id_columns, list(TECHNOLOGIES)
        ).where(source_mw.isNotNull()),
        ["obs_year"],
        F.sum(source_mw).alias("source_mw"),
    )
    return (
        value_counts.where(isnotnull("number"))
        .groupBy(
            "obs_year",
            name_at(list(TECHNOLOGIES)).alias("technology"),
            name_at(sources).alias("source_name"),
        )
        .agg(
            F.sum("cell_count").alias("reading_count"),
            total_mwh(col("number") * col("cell_count")).alias("mwh"),
            total_mwh("source_mw").alias("source_mwh"),
        )
        .withColumn("source_share", try_divide("mwh", "source_mwh"))
    )


def border_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly imports and exports per border, and count the unparseable values."""
    cells = melt(_read_dated_readings(spark, data_dir), ["obs_year"], BORDERS)
    flow = col("number") * col("cell_count")
    import_mwh = total_mwh(when(flow > 0, flow))
    export_mwh = total_mwh(when(flow < 0, -flow))
    return (
        count_text_values(cells, ["obs_year"])
        .groupBy("obs_year", name_at(BORDERS).alias("border"))
        .agg(
            import_mwh.alias("import_mwh"),
            export_mwh.alias("export_mwh"),
            (import_mwh - export_mwh).alias("net_mwh"),
            (count_cells_where(flow > 0) * SLOT_HOURS).alias("import_hours"),
            count_cells_where(flow.isNull()).alias("unknown_count"),
        )
    )


def co2_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly CO2 emissions and the production-weighted CO2 rate.

    The rate is in g/kWh, which is equivalent to kg/MWh. Bioenergy counts as production.
    """
    production_mwh = sum_power_columns([*SOURCES, "bio_mw"]) * SLOT_HOURS
    emissions_kg = F.sum(production_mwh * col("co2_rate"))
    return (
        _read_dated_readings(spark, data_dir)
        .where(col("co2_rate").isNotNull())
        .groupBy("obs_year", "obs_month")
        .agg(
            count("*").alias("reading_count"),
            F.sum(production_mwh).alias("production_mwh"),
            (emissions_kg / KG_PER_TONNE).alias("co2_tonnes"),
            try_divide(emissions_kg, F.sum(production_mwh)).alias("weighted_rate"),
        )
    )


def peak_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten half-hour slots with the highest total load per area and year.

    Readings are deduplicated by site and slot. Spark also applies the limit before the shuffle,
    so a large area shuffles only ten rows per task and year.
    """
    slot_totals = (
        _read_area_loads(spark, data_dir)
        .groupBy("area", "slot_no")
        .agg(F.sum("load_mw").alias("load_mw"), count("*").alias("site_count"))
        .withColumn("obs_year", year(slot_to_date(col("slot_no"))))
    )
    rank_window = Window.partitionBy("area", "obs_year").orderBy(
        desc("load_mw"), "slot_no"
    )
    return (
        slot_totals.withColumn("peak_rank", row_number().over(rank_window))
        .where(col("peak_rank") <= PEAKS_PER_YEAR)
        .withColumn("slot", slot_to_timestamp(col("slot_no")))
        .select("area", "obs_year", "peak_rank", "slot", "load_mw", "site_count")
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site-hours at or above each load level per area.

    Readings are deduplicated by site and slot.
    """
    load_levels = (
        _read_area_loads(spark, data_dir)
        .groupBy("area", "load_mw")
        .agg((count("*") * SLOT_HOURS).alias("hours_at"))
    )
    hours = col("hours_at")
    curve = with_group_windows(
        load_levels,
        ["area"],
        ["load_mw"],
        hours_below=sum_before(hours),
        all_hours=group_sum(hours),
    )
    hours_at_or_above = col("all_hours") - col("hours_below")
    return curve.select(
        "area",
        "load_mw",
        "hours_at",
        hours_at_or_above.alias("hours_reached"),
        (hours_at_or_above / col("all_hours")).alias("time_share"),
    )


def temporal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load, wind and solar power by season, day of the week and hour."""
    return (
        _read_dated_readings(spark, data_dir)
        .withColumn("obs_hour", (parse_minutes(col("obs_time")) / 60).cast("int"))
        .where(col("obs_hour").isNotNull())
        .groupBy(
            season(col("obs_month")).alias("season"),
            day_of_week(col("obs_day")).alias("day_of_week"),
            "obs_hour",
        )
        .agg(
            count("*").alias("reading_count"),
            avg("load_mw").alias("mean_load_mw"),
            F.max("load_mw").alias("max_load_mw"),
            avg("wind_mw").alias("mean_wind_mw"),
            avg("solar_mw").alias("mean_solar_mw"),
        )
    )


def renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind, solar and hydro share of load, and the residual load, per area and year.

    Residual load is an area's total load minus its renewable production in a half-hour slot. Its
    peak determines the capacity needed from other plants, and ``surplus_hours`` counts the hours
    in which it was negative. Readings are deduplicated by site and slot.
    """
    renewable_mw = sum_power_columns(RENEWABLES)
    slot_totals = (
        _read_area_loads(spark, data_dir, *RENEWABLES)
        .groupBy("area", "slot_no")
        .agg(
            F.sum("load_mw").alias("load_mw"), F.sum(renewable_mw).alias("renewable_mw")
        )
    )
    residual_mw = col("load_mw") - col("renewable_mw")
    return slot_totals.groupBy(
        "area", year(slot_to_date(col("slot_no"))).alias("obs_year")
    ).agg(
        total_mwh("load_mw").alias("load_mwh"),
        total_mwh("renewable_mw").alias("renewable_mwh"),
        try_divide(F.sum("renewable_mw"), F.sum("load_mw")).alias("renewable_share"),
        F.max(residual_mw).alias("peak_residual_mw"),
        (count_if(residual_mw < 0) * SLOT_HOURS).alias("surplus_hours"),
    )


def source_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term linear trend of each source per area, in MW per year.

    The regression is fitted to daily means, so days are weighted equally whatever their row count.
    """
    daily_means = (
        drop_missing_area(_read_dated_readings(spark, data_dir))
        .groupBy("area", "obs_day")
        .agg(*(avg(name).alias(name) for name in SOURCES))
    )

    def build_trend_aggregates(name: str) -> list[Column]:
        slope = regr_slope(name, unix_date("obs_day")) * DAYS_PER_YEAR
        is_flat = F.abs(slope) < FLAT_SLOPE_MW_PER_YEAR
        return [
            count(name).alias("day_count"),
            avg(name).alias("mean_mw"),
            when(is_flat, 0.0).otherwise(slope).alias("slope_mw_per_year"),
        ]

    trends = aggregate_columns(
        daily_means, ["area"], SOURCES, build_trend_aggregates, label="source_name"
    )
    return trends.where(col("day_count") >= 2)
