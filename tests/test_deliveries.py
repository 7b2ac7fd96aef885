"""Test that streaming deduplication emits each message once, whichever file or run duplicates it."""

from pyspark.sql.functions import col, when

from wattloom.streaming.base import append_rows
from wattloom.streaming.deliveries import deduplicate_messages


def test_deduplicates_within_file_across_files_and_after_restart(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "kept", "progress")
    )
    update_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("update_id")
    for start, stop in ((0, 600), (300, 900)):
        spark.range(start, stop, 1, 3).select(update_id).write.parquet(
            input_dir, mode="append"
        )
        messages = spark.readStream.schema("update_id bigint").parquet(input_dir)
        writer = append_rows(deduplicate_messages(messages), output_dir).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint_dir).awaitTermination()
        actual_ids = sorted(
            row.update_id for row in spark.read.parquet(output_dir).collect()
        )
        assert actual_ids == [0, *(i for i in range(stop) if i % 3)]
