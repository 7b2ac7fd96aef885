"""Validate incoming export files against a saved data card before they are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from wattloom.functions.cells import to_number
from wattloom.functions.lines import ExportFormat
from wattloom.operators.joins import lookup
from wattloom.sources.exports import header_key, list_file_names, read_exports
from wattloom.sources.files import read_yaml
from wattloom.sources.tables import save_table, create_small_dataframe, columns_ddl
from wattloom.sources.workspace import checkpointed

_VIOLATION_COLUMNS = ("non_number_count", "below_count", "above_count")
REPORT_SCHEMA = (
    "file_name string, column_name string, presence string, "
    f"{columns_ddl(('row_count', 'missing_count', *_VIOLATION_COLUMNS), 'bigint')}, passed boolean"
)


def validate_files(
    spark: SparkSession,
    pattern: str,
    card_path: str,
    output_dir: str,
    form: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Write and return a validation ``report`` with one row per file and file or card column.

    A column has ``passed`` if it exists in both the file and the data card and, when the card
    declares it numeric, all its values in the kept rows are numbers within the card's range.
    Missing values are counted but do not fail validation.
    """
    features = read_yaml(spark, card_path)["data"]["feature_list"]
    numeric_ranges = create_small_dataframe(
        spark,
        (
            (header, feature["stats"]["min"], feature["stats"]["max"])
            for header, feature in features.items()
            if feature["type"] == "float64"
        ),
        "header string, low double, high double",
    ).withColumn("position", header_key(col("header")))

    exports = read_exports(spark, pattern, form)
    is_numeric = isnotnull("header")
    number = col("number")
    with exports.cells() as cells:
        column_stats = checkpointed(
            lookup(cells.where("is_kept"), numeric_ranges, ["position"], "left")
            .withColumn("number", when(is_numeric, to_number(col("value"))))
            .groupBy("file_name", "position")
            .agg(
                count("*").alias("present_count"),
                count_if(is_numeric & number.isNull()).alias("non_number_count"),
                count_if(number < col("low")).alias("below_count"),
                count_if(number > col("high")).alias("above_count"),
            )
        )
    row_counts = column_stats.where(
        col("position") == header_key(lit(form.required))
    ).select("file_name", col("present_count").alias("row_count"))

    card_header = explode(lit(list(features)).cast("array<string>")).alias("header")
    expected_headers = list_file_names(spark, pattern).select(
        "*", card_header, lit(True).alias("on_card")
    )
    actual_headers = exports.file_headers().select(
        "file_name", "header", lit(True).alias("in_file")
    )
    presence = (
        when(isnull("in_file"), "card_only")
        .when(isnull("on_card"), "file_only")
        .otherwise("both")
    )
    report = (
        expected_headers.join(
            actual_headers.distinct(), ["file_name", "header"], "full"
        )
        .withColumn("position", header_key(col("header")))
        .join(column_stats, ["file_name", "position"], "left")
        .join(row_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            col("header").alias("column_name"),
            presence.alias("presence"),
            "row_count",
            (col("row_count") - col("present_count")).alias("missing_count"),
            *_VIOLATION_COLUMNS,
            ((presence == "both") & (greatest(*_VIOLATION_COLUMNS) == 0)).alias(
                "passed"
            ),
        )
    )
    return save_table(report, f"{output_dir}/report")
