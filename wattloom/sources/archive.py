"""The raw file archive: a table of ``file_name``, ``line_no`` and ``line_text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    encode,
    explode,
    greatest,
    least,
    lit,
    lpad,
    min_by,
    sequence,
    url_encode,
    when,
    width_bucket,
)

from wattloom.functions.lines import ExportFormat, is_blank
from wattloom.operators.joins import lookup

FINAL_EXPORTS_GLOB = "grid_final_*.xls"
LIVE_EXPORTS_GLOB = "grid_live_*.xls"
LINES_PER_VOLUME = 50_000


def summarise_files(lines: DataFrame, form: ExportFormat = ExportFormat()) -> DataFrame:
    """Return one row per archived file with its header text and line number (null if all lines
    are blank), its first and last line numbers, and its line and data row counts.
    """
    non_blank_line_no = when(~is_blank(col("line_text"), form), col("line_no"))
    return (
        lines.withColumn("filled_no", non_blank_line_no)
        .groupBy("file_name")
        .agg(
            min_by("line_text", "filled_no").alias("header_line"),
            F.min("filled_no").alias("header_no"),
            F.min("line_no").alias("first_no"),
            F.max("line_no").alias("last_no"),
            count("*").alias("line_count"),
            greatest(count("filled_no") - 1, lit(0)).alias("data_rows"),
        )
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    lines_per_volume: int = LINES_PER_VOLUME,
    form: ExportFormat = ExportFormat(),
) -> None:
    """Write archived lines as files in the format ``form``. ``folder`` must not exist yet.

    Each file is written by a single task, so large exports are split into volumes that each start
    with the header line: ``<folder>/volume=<number>/export=<file name>/<part>.txt``.
    ``subfolders`` lists additional columns of ``lines`` to partition the output by.
    """
    file_summaries = summarise_files(lines, form).withColumn(
        "volumes", ceil(col("line_count") / lines_per_volume)
    )
    start_line_no = coalesce("header_no", "first_no")
    bucket = width_bucket("line_no", start_line_no, "last_no", "volumes")
    volume_id = least(greatest(bucket, lit(1)), col("volumes"))
    is_header = col("line_no") == col("header_no")
    volume_ids = when(is_header, sequence(lit(1), "volumes")).otherwise(
        array(volume_id)
    )
    (
        lookup(lines, file_summaries.drop("header_line"), ["file_name"])
        .withColumn("volume", explode(volume_ids))
        .select(
            *subfolders,
            url_encode("file_name").alias("export"),
            lpad("volume", 9, "0").alias("volume"),
            "line_no",
            # The text sink writes a string's bytes unchanged, which preserves the encoding.
            encode("line_text", form.encoding).cast("string").alias("value"),
        )
        .repartition("volume", "export")
        .sortWithinPartitions(*subfolders, "volume", "export", "line_no")
        .drop("line_no")
        .write.partitionBy(*subfolders, "volume", "export")
        .text(folder)
    )


def restored_pattern(folder: str, file_glob: str = FINAL_EXPORTS_GLOB) -> str:
    """Return the path glob that matches restored exports by file name."""
    return f"{folder}/volume=*/export={file_glob}"
