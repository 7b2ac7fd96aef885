"""Replay stored data through a streaming job in several batches, for backfills or testing.

A replay stages the rows that the job has not ingested yet in batches (``wave`` partitions), and
moves these into the job's input directory one at a time. The job always reads that directory,
whatever the size and layout of the table, so a replay can be rerun incrementally as the table
grows, and an interrupted replay resumes where it stopped.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod, size, xxhash64

from wattloom.sources import files
from wattloom.sources.archive import restore_files, restored_pattern
from wattloom.sources.intake import IngestLedger
from wattloom.sources.tables import SCHEMAS
from wattloom.streaming.base import StreamJob
from wattloom.streaming.ingest import MAX_FILE_AGE, ExportIngest, read_export_stream

MIN_BATCHES = 3
ROWS_PER_BATCH = 10**10


def replay_table(
    job: StreamJob, data_dir: str, table_name: str, order_col: Column
) -> DataFrame:
    """Stream a stored table through a job in ``order_col`` order and return the job's result."""

    def stage_batches(df: DataFrame, staging_dir: str) -> None:
        num_batches = _batch_count(df)
        quantiles = lit([batch / num_batches for batch in range(1, num_batches)])
        bounds = df.agg(percentile_approx(order_col, quantiles)).first()[0] or []
        batch_index = size(
            F.filter(lit(bounds).cast("array<bigint>"), lambda x: order_col > x)
        )
        df.withColumn("wave", batch_index).write.parquet(
            staging_dir, partitionBy="wave"
        )

    reader = job.spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return _replay(job, data_dir, table_name, stage_batches, reader.parquet)


def replay_exports(job: ExportIngest, data_dir: str) -> DataFrame:
    """Replay the archived exports through a job as whole files, in no particular order."""

    def stage_batches(df: DataFrame, path: str) -> None:
        batch_index = pmod(xxhash64("file_name"), lit(_batch_count(df)))
        restore_files(
            df.withColumn("wave", batch_index), path, subfolders=["wave"], form=job.form
        )

    def read_stream(input_path: str) -> DataFrame:
        return read_export_stream(job.spark, restored_pattern(input_path), job.form)

    return _replay(job, data_dir, "export_lines", stage_batches, read_stream)


def _batch_count(df: DataFrame) -> int:
    return max(MIN_BATCHES, math.ceil(df.count() / ROWS_PER_BATCH))


def _replay(
    job: StreamJob,
    data_dir: str,
    table_name: str,
    stage_batches: Callable[[DataFrame, str], None],
    read_stream: Callable[[str], DataFrame],
) -> DataFrame:
    spark = job.spark
    input_dir = f"{job.folder}/inbox"
    ledger = IngestLedger(spark, job.folder, table_name)

    def process_pending_batches() -> int:
        """Run the job from its checkpoint on each pending batch and return the batch count."""
        staging_dir = ledger.latest()
        batch_paths = (
            files.matching(spark, f"{staging_dir}/wave=*") if staging_dir else []
        )
        for index in sorted(int(path.rpartition("=")[2]) for path in batch_paths):
            ingest_id = staging_dir.rpartition("/")[2]
            files.move(
                spark, f"{staging_dir}/wave={index}", f"{input_dir}/{ingest_id}-{index}"
            )
            job.catch_up(read_stream(f"{input_dir}/*"))
        return len(batch_paths)

    resumed_count = process_pending_batches()
    ledger.take(data_dir, f"{job.folder}/pending", stage_batches)
    if not resumed_count + process_pending_batches():
        job.catch_up(read_stream(f"{input_dir}/*"))
    return job.result()
