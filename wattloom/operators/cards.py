"""Build data cards with each column's description, type, statistics and sample values."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from wattloom.functions.cells import type_label
from wattloom.operators import profile
from wattloom.operators.joins import lookup
from wattloom.operators.reshape import name_at
from wattloom.operators.texts import count_text_values
from wattloom.operators.windows import with_global_windows, sum_before
from wattloom.sources.exports import Exports, header_key
from wattloom.sources.files import write_yaml
from wattloom.sources.workspace import checkpointed

ENTRY_COLUMNS = (
    "column_name",
    "column_position",
    "description",
    "type_label",
    "instance_count",
    *profile.QUALITY_COLUMNS,
    *profile.SUMMARY_COLUMNS,
    "sample",
)

# Maps statistic column names to their keys in the saved card, where the two differ.
_CARD_KEYS = {
    "present_count": "count",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
}


@dataclass(frozen=True)
class CardMetadata:
    """Dataset-level metadata for a data card."""

    name: str = "grid_final"
    version: str = "1.0"
    domain: str = "energy"
    period: str = "2012-2024"


def build_export_entries(
    exports: Exports, data_dictionary: DataFrame | None = None
) -> DataFrame:
    """Build a data card entry for each header in the export files.

    Types are inferred from all data rows; everything else uses only rows flagged ``is_kept``. In
    numeric columns, equivalent representations such as ``7`` and ``7.0`` count as one value.
    Headers are processed as rows (long format), so there is no limit on their number.
    """
    valid_cell_count = count_if("is_kept").alias("value_count")
    first_valid_index = F.min(when(col("is_kept"), col("row_index"))).alias(
        "first_seen"
    )
    with exports.cells(numbered=True) as cells:
        text_counts = checkpointed(
            count_text_values(cells, [], valid_cell_count, first_valid_index)
        )
    inferred_type = type_label(count("value"), count("number")).alias("type_label")
    column_types = checkpointed(
        text_counts.groupBy("position").agg(
            inferred_type, F.sum("value_count").alias("kept")
        )
    )
    is_required = col("position") == header_key(lit(exports.form.required))
    valid_row_count = sum(row.kept for row in column_types.where(is_required).collect())

    is_numeric = col("type_label") == "float64"
    value_counts = checkpointed(
        lookup(text_counts.where(col("value_count") > 0), column_types, ["position"])
        .groupBy(
            "position",
            when(is_numeric, col("number")).alias("value_number"),
            when(~is_numeric, col("value")).alias("word"),
        )
        .agg(
            min_by("value", "first_seen").alias("value_text"),
            F.sum("value_count").alias("value_count"),
            F.min("first_seen").alias("first_seen"),
        )
        .drop("word")
    )
    headers = with_global_windows(
        exports.headers(), ["first_seen"], earlier=sum_before(lit(1))
    ).select(
        header_key(col("header")).alias("position"),
        col("header").alias("column_name"),
        (col("earlier") + 1).cast("int").alias("column_position"),
    )
    entries = (
        headers.join(column_types, "position", "left")
        .join(profile.summarise(value_counts), "position", "left")
        .fillna({"type_label": "float64", "present_count": 0, "unique_count": 0})
        .withColumn("missing_count", valid_row_count - col("present_count"))
    )
    return _with_samples_and_descriptions(
        profile.with_quality_metrics(entries), value_counts, data_dictionary
    )


def build_table_entries(
    df: DataFrame, order_by: str, data_dictionary: DataFrame | None = None
) -> DataFrame:
    """Build a data card entry per column of a typed table, ordering samples by ``order_by``."""
    column_names = df.columns
    type_labels = [_get_type_label(field.dataType) for field in df.schema]
    value_counts = checkpointed(profile.value_counts(df, column_names, order=order_by))
    entries = profile.build_column_profiles(
        profile.summarise(value_counts), column_names
    )
    return _with_samples_and_descriptions(
        entries.withColumn("type_label", name_at(type_labels)),
        value_counts,
        data_dictionary,
    )


def _get_type_label(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "int64" if isinstance(data_type, IntegralType) else "float64"
    return "str" if isinstance(data_type, StringType) else data_type.simpleString()


def _with_samples_and_descriptions(
    entries: DataFrame, value_counts: DataFrame, data_dictionary: DataFrame | None
) -> DataFrame:
    """Add each column's sample values and description to its statistics."""
    entries = entries.join(profile.get_sample_values(value_counts), "position", "left")
    description = lit("")
    if data_dictionary is not None:
        descriptions = data_dictionary.select(
            col("header_text").alias("column_name"), "description"
        )
        entries = entries.join(descriptions, "column_name", "left")
        description = coalesce("description", description)
    filled_columns = {"description": description, "sample": coalesce("sample", array())}
    return entries.withColumns(filled_columns).select(*ENTRY_COLUMNS)


def build_card_document(
    entries: Sequence[Row], metadata: CardMetadata, created_at: datetime | None = None
) -> dict:
    """Combine the metadata and per-column entries into a nested data card document."""
    entries = sorted(entries, key=lambda entry: entry.column_position)
    return {
        "name": metadata.name,
        "version": metadata.version,
        "created": (created_at or datetime.now()).isoformat(" ", "seconds"),
        "domain": metadata.domain,
        "period": metadata.period,
        "data": {
            "instance_count": entries[0].instance_count if entries else 0,
            "feature_count": len(entries),
            "feature_list": {
                entry.column_name: _format_feature_entry(entry) for entry in entries
            },
        },
    }


def _format_feature_entry(entry: Row) -> dict:
    value_type = {"float64": float, "int64": int}.get(entry.type_label, str)
    stat_columns = (
        profile.QUALITY_COLUMNS
        if value_type is str
        else profile.QUALITY_COLUMNS + profile.SUMMARY_COLUMNS
    )
    return {
        "description": entry.description,
        "type": entry.type_label,
        "stats": {_CARD_KEYS.get(name, name): entry[name] for name in stat_columns},
        "sample": [value_type(text) for text in entry.sample],
    }


def save_card(entries: DataFrame, metadata: CardMetadata, path: str) -> None:
    """Save a data card as YAML, overwriting any existing file.

    Only one row per column is collected to the driver.
    """
    write_yaml(
        entries.sparkSession, path, build_card_document(entries.collect(), metadata)
    )
