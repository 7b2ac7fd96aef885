"""Deduplication of redelivered stream messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(messages_df: DataFrame, key: str = "update_id") -> DataFrame:
    """Deduplicate rows by ``key`` over the stream's entire history, with no watermark.

    Spark shuffles all duplicates of a key to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(key).to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates([key])
