"""Incremental ingestion that processes each row of a growing table exactly once across runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, unix_micros
from pyspark.sql.types import StructType

from wattloom.operators.joins import lookup
from wattloom.sources import files
from wattloom.sources.exports import list_files
from wattloom.sources.tables import SCHEMAS, save_table, table_path
from wattloom.sources.versioned import AppendTable
from wattloom.sources.workspace import materialise_to_scratch

# Deduplication key columns for each table. The leading column is never null and tends to
# increase from one delivery to the next.
_KEY_SCHEMAS = {
    "export_lines": "file_name string",
    "grid_readings": "reading_id bigint, site_id bigint, obs_date string, obs_time string",
    "reading_updates": "update_id bigint",
}
# Tables in which many rows share the same key.
_LOW_CARDINALITY_TABLES = {"export_lines"}


class IngestLedger:
    """Tracks which files and rows of a stored table a job has ingested, in ``<folder>/intake``.

    Files in the ledger are skipped. Rows from new files are deduplicated against it, so the
    source table can be compacted or rewritten without any row being ingested twice.

    The ledger has one row per file, holding the path and range of the keys ingested with that
    file. A run reads only the key files whose range overlaps that of its incoming rows.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark, self.name = spark, name
        key_schema = StructType.fromDDL(_KEY_SCHEMAS[name])
        self._keys = key_schema.names
        key_type = key_schema[0].dataType.simpleString()
        self._range_type = f"struct<low: {key_type}, high: {key_type}>"
        schema = f"stamp string, keys_path string, key_range {self._range_type}"
        self._ledger = AppendTable(spark, f"{folder}/intake", schema)

    def latest(self) -> str | None:
        """Return the output folder most recently written by :meth:`take`, if any."""
        return self._ledger.last_step().get("written")

    def take(
        self, data_dir: str, output_dir: str, write: Callable[[DataFrame, str], None]
    ) -> None:
        """If the table has new files, ``write`` their new rows to a new folder in ``output_dir``.

        The output folder and the ledger entry are committed atomically.
        """
        source_path = table_path(data_dir, self.name)
        fingerprint = concat_ws(" ", "path", "length", unix_micros("modificationTime"))
        files_df = list_files(self.spark, source_path).select(
            "path", fingerprint.alias("stamp")
        )
        new_files_df = files_df.join(self._ledger.read(), "stamp", "anti")
        paths = [row.path for row in new_files_df.collect()]
        if not paths and self.latest():
            return

        reader = self.spark.read.schema(SCHEMAS[self.name])
        if files.is_folder(self.spark, source_path):
            # Without basePath, reading individual files would drop the partition columns.
            reader = reader.option("basePath", source_path)
        incoming_df = reader.parquet(*paths)
        new_rows_df = self._new_rows(incoming_df) if self.latest() else incoming_df
        output_path = files.make_unique_path(
            output_dir, str(self._ledger.next_version())
        )
        write(new_rows_df, output_path)

        keys_path = files.make_unique_path(f"{self._ledger.path}/keys", "rows")
        bounds = map(
            lit, self._range(save_table(self._identities(new_rows_df), keys_path))
        )
        entry = {
            "keys_path": lit(keys_path),
            "key_range": struct(*bounds).cast(self._range_type),
        }
        self._ledger.commit(
            new_files_df.select("stamp").withColumns(entry), written=output_path
        )

    def _identities(self, df: DataFrame) -> DataFrame:
        """Select the keys to record as ingested. Duplicate keys are harmless.

        High-cardinality keys are written straight from the scan. Grouping or sorting them would
        make each task buffer its share of the whole table.
        """
        keys_df = df.select(*self._keys)
        return keys_df.distinct() if self.name in _LOW_CARDINALITY_TABLES else keys_df

    def _range(self, df: DataFrame) -> tuple:
        return df.agg(F.min(self._keys[0]), F.max(self._keys[0])).first()

    def _new_rows(self, df: DataFrame) -> DataFrame:
        """Drop already ingested rows, shuffling only the stored keys that could match ``df``."""
        (low, high), leading_key = self._range(df), self._keys[0]
        overlaps = (col("key_range.low") <= high) & (col("key_range.high") >= low)
        overlapping = (
            self._ledger.read().where(overlaps).select("keys_path").distinct().collect()
        )
        if not overlapping:
            return df
        reader = self.spark.read.schema(_KEY_SCHEMAS[self.name])
        keys_df = reader.parquet(*(row.keys_path for row in overlapping))
        keys_df = keys_df.where(col(leading_key).between(low, high))
        matched_df = lookup(
            keys_df, df.select(leading_key).distinct(), [leading_key], "semi"
        ).distinct()
        join_condition = [
            col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in self._keys
        ]
        return materialise_to_scratch(
            df.alias("new").join(
                materialise_to_scratch(matched_df).alias("old"), join_condition, "anti"
            )
        )
