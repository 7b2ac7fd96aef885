"""Pre-load data quality checks on delivered files, run against their archived lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    rtrim,
    size,
    struct,
    translate,
    trim,
    when,
)

from wattloom.columns import HEADERS
from wattloom.functions.cells import marker_to_null, type_label
from wattloom.functions.lines import (
    cell_at,
    cell_index,
    is_blank,
    name_matches,
    split_cells,
)
from wattloom.operators.joins import lookup
from wattloom.operators.texts import count_cells_where, count_text_values
from wattloom.sources.archive import FINAL_EXPORTS_GLOB, summarise_files
from wattloom.sources.tables import read_table
from wattloom.sources.workspace import checkpointed


def _is_final_export() -> Column:
    return name_matches(col("file_name"), FINAL_EXPORTS_GLOB)


def _read_final_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines").where(_is_final_export())


def _explode_headers(file_summaries: DataFrame) -> DataFrame:
    """Return one row per file and header, with the header's zero-based ``position``."""
    headers = posexplode(split_cells(col("header_line"))).alias(
        "position", "column_name"
    )
    return file_summaries.select("file_name", "data_rows", headers)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would be loaded, and count its blank, ragged and usable lines.

    A padded row has only empty cells beyond the last header. An overlong row has non-empty cells
    there, which are lost on load.
    """
    lines = read_table(spark, data_dir, "export_lines")
    headers = split_cells(col("header_line"))
    layouts = summarise_files(lines).select(
        "file_name",
        "header_no",
        coalesce(array_size(headers), lit(0)).alias("header_cells"),
        cell_index(headers, HEADERS["load_mw"]).alias("load_index"),
    )
    line_text = col("line_text")
    header_count = col("header_cells")
    parsed_lines = lookup(lines, layouts, ["file_name"]).withColumns(
        {"is_blank": is_blank(line_text), "cells": split_cells(line_text)}
    )
    is_data_row = ~col("is_blank") & (col("line_no") > col("header_no"))
    cell_count = size("cells")
    trailing_empty_count = octet_length(line_text) - octet_length(
        rtrim(line_text, lit("\t"))
    )
    is_overlong = cell_count - trailing_empty_count > header_count
    has_load = cell_at(col("cells"), col("load_index")).isNotNull()
    return parsed_lines.groupBy("file_name").agg(
        _is_final_export().alias("selected"),
        F.max(header_count).alias("header_cells"),
        count_if("is_blank").alias("blank_lines"),
        count_if(is_data_row).alias("data_rows"),
        count_if(is_data_row & (cell_count < header_count)).alias("short_rows"),
        count_if(is_data_row & (cell_count > header_count) & ~is_overlong).alias(
            "padded_rows"
        ),
        count_if(is_data_row & is_overlong).alias("overlong_rows"),
        count_if(is_data_row & has_load).alias("kept_rows"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header's presence and position in the final exports, and the data missing it."""
    file_summaries = checkpointed(summarise_files(_read_final_lines(spark, data_dir)))
    total_files, total_rows = file_summaries.agg(count("*"), F.sum("data_rows")).first()
    return (
        _explode_headers(file_summaries)
        .groupBy("column_name")
        .agg(
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            (F.min("position") + 1).alias("min_position"),
            (F.max("position") + 1).alias("max_position"),
            (total_files - count("*")).alias("files_lacking"),
            (lit(total_rows) - F.sum("data_rows")).alias("rows_lacking"),
        )
    )


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file and overall, to find the files that make it non-numeric."""
    lines = _read_final_lines(spark, data_dir)
    file_summaries = checkpointed(summarise_files(lines))
    line_text = col("line_text")
    cells = (
        lookup(lines, file_summaries.select("file_name", "header_no"), ["file_name"])
        .where((col("line_no") > col("header_no")) & ~is_blank(line_text))
        .select(
            "file_name", posexplode(split_cells(line_text)).alias("position", "value")
        )
        .where(col("value") != "")
    )
    counts = (
        count_text_values(cells, ["file_name"])
        .groupBy("file_name", "position")
        .agg(
            count_cells_where(marker_to_null(col("value")).isNotNull()).alias(
                "present_count"
            ),
            count_cells_where(isnotnull("number")).alias("number_count"),
        )
    )
    per_file_counts = checkpointed(
        _explode_headers(file_summaries)
        .join(counts, ["file_name", "position"], "left")
        .fillna(0)
    )
    combined_types = per_file_counts.groupBy("column_name").agg(
        type_label(F.sum("present_count"), F.sum("number_count")).alias(
            "combined_label"
        )
    )
    return lookup(per_file_counts, combined_types, ["column_name"]).select(
        "file_name",
        "column_name",
        "present_count",
        "number_count",
        type_label(col("present_count"), col("number_count")).alias("type_label"),
        "combined_label",
    )


def match_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each header in the column dictionary, preferring an exact match to a loose one.

    A loose match ignores case and surrounding spaces, and treats a question mark as an apostrophe
    that was lost when the file was encoded.
    """

    def normalise_header(column_name: str) -> Column:
        return translate(lower(trim(column_name)), "?", "'")

    headers = _explode_headers(
        summarise_files(_read_final_lines(spark, data_dir))
    ).select("column_name")
    dictionary = read_table(spark, data_dir, "column_dictionary")
    is_exact = col("header_text") == col("column_name")
    best_matches = (
        headers.distinct()
        .join(
            dictionary,
            normalise_header("column_name") == normalise_header("header_text"),
            "left",
        )
        .groupBy("column_name")
        .agg(F.min(struct(~is_exact, "header_text", "description")).alias("entry"))
        .select("column_name", "entry.header_text", "entry.description")
    )
    return best_matches.select(
        "column_name",
        when(is_exact, "exact")
        .when(~is_exact, "loose")
        .otherwise("none")
        .alias("match_kind"),
        "header_text",
        coalesce("description", lit("")).alias("description"),
    )
