"""Incremental profiling of the measure columns in a stream of readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from wattloom.columns import MEASURES, NUMERIC_COLUMNS, TEXT_MEASURES
from wattloom.functions.cells import to_number
from wattloom.functions.scores import sample_stddev
from wattloom.operators.readings import loaded
from wattloom.operators.reshape import name_at
from wattloom.sources.versioned import UpsertTable
from wattloom.streaming.base import StreamJob, upsert_changes


class RunningProfile(StreamJob):
    """Maintains counts and summary statistics for each measure in ``profile``.

    The state holds one row of running moments per measure, and each batch updates all of them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "column_name string, instance_count bigint, missing_count bigint, number_count bigint, "
            "mean double, std double, min_value double, max_value double"
        )
        self.profile = UpsertTable(
            spark, f"{folder}/profile", schema, keys=["column_name"]
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the ``profile`` writer for a stream of raw readings."""
        position = col("position")
        number = col("number")
        measures_df = loaded(stream).select(
            array(*NUMERIC_COLUMNS).alias("numbers"),
            array(*TEXT_MEASURES).alias("texts"),
        )
        numeric_value = get("numbers", position)
        text_value = get("texts", position - len(NUMERIC_COLUMNS))
        cells_df = measures_df.withColumn(
            "position", explode(lit(list(range(len(MEASURES)))))
        ).select(
            position,
            (numeric_value.isNull() & text_value.isNull()).alias("is_missing"),
            coalesce(numeric_value, to_number(text_value)).alias("number"),
        )
        profile_df = cells_df.groupBy(position).agg(
            name_at(MEASURES).alias("column_name"),
            count("*").alias("instance_count"),
            count_if("is_missing").alias("missing_count"),
            count(number).alias("number_count"),
            avg(number).alias("mean"),
            sample_stddev(number).alias("std"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
        return {"profile": upsert_changes(profile_df.drop("position"), self.profile)}

    def result(self) -> DataFrame:
        """Return one row per measure. Empty until a reading with a load value has arrived."""
        return self.profile.read().drop("version")
