"""Shared startup, checkpoint recovery and sink logic for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.session import temporary_settings
from wattloom.sources.versioned import UpsertTable

STATE_PARTITIONS_SETTING = "spark.wattloom.statePartitions"
_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Default to RocksDB unless the session sets a provider: years of state would outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in one folder.

    When restarted on the same folder, a job resumes from its checkpoints without losing or
    duplicating rows. ``settings`` holds the session settings applied when its queries start.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the stream writers by query name, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the job's queries, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The number of state partitions is fixed on the first run. It comes from
        ``spark.wattloom.statePartitions``, falling back to the session's shuffle partitions.
        """
        state_conf = (
            {}
            if self.spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None)
            else dict(_ROCKSDB_STATE_SETTINGS)
        )
        if num_partitions := self.spark.conf.get(STATE_PARTITIONS_SETTING, None):
            state_conf["spark.sql.shuffle.partitions"] = num_partitions
        with temporary_settings(self.spark, {**state_conf, **self.settings}):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def append_rows(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to Parquet using Spark's exactly-once file sink."""
    return stream.writeStream.format("parquet").option("path", path)


def upsert_changes(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into a table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits state only when a batch is evaluated, so replayed batches must run too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
