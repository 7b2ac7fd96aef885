"""Streaming ingestion of export files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattloom.functions.lines import ExportFormat
from wattloom.sources.exports import (
    SCAN_SETTINGS,
    Exports,
    scan_lines,
    get_stored_headers,
)
from wattloom.sources.versioned import AppendTable
from wattloom.streaming.base import StreamJob

FILES_PER_BATCH = 10_000
# By default Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_export_stream(
    spark: SparkSession,
    pattern: str,
    form: ExportFormat = ExportFormat(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of the files matching a glob pattern. Files must be added atomically."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return scan_lines(reader.text(pattern, recursiveFileLookup=True), form.encoding)


class ExportIngest(StreamJob):
    """Appends rows that have the cell required by ``form`` to ``readings``, as strings.

    A stream's schema is fixed at startup, but later files can add columns. To support schema
    evolution, the stream carries raw lines and each batch matches them to their headers. Every
    batch writes all columns known so far, so the latest batch defines the table schema.
    """

    settings = SCAN_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, form: ExportFormat = ExportFormat()
    ):
        super().__init__(spark, folder)
        self.form = form
        self._table = AppendTable(spark, f"{folder}/readings", "file_name string")

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``readings`` writer for a stream from :func:`read_export_stream`."""
        return {"readings": stream.writeStream.foreachBatch(self._load)}

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        exports = Exports(lines_df, self.form)
        columns = exports.column_names(known=get_stored_headers(self._schema()))
        with exports.table(columns, numbered=False) as readings_df:
            self._table.commit(readings_df, batch_id)

    def _schema(self) -> StructType:
        latest_version = self._table.last_step()["version"]
        if latest_version < 0:
            return StructType.fromDDL(self._table.schema)
        return self.spark.read.parquet(self._table.folder(latest_version)).schema

    def result(self) -> DataFrame:
        """Return all rows ingested so far. Columns missing from a row's source file are null."""
        folders = [self._table.folder(version) for version in self._table.versions()]
        return self.spark.read.schema(self._schema()).parquet(*folders)
