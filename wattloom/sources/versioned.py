"""Versioned Parquet tables with atomic commits.

A commit writes the folder ``version=<number>`` and becomes visible once the head file points to it.
Committed data is immutable, so a failure at any point leaves either the old or the new snapshot.
Versions increase and commits are idempotent, which makes ``foreachBatch`` exactly-once.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, trunc

from wattloom.operators.joins import lookup
from wattloom.session import limit_listing_parallelism
from wattloom.sources import files
from wattloom.sources.tables import create_small_dataframe

_COMPACTION_FACTOR = 16


class AppendTable:
    """An append-only table in which each version adds rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def last_step(self, before: int | None = None) -> dict:
        """Return the latest commit's ``version`` and metadata, optionally ``before`` a version.

        The version is -1 if there is no such commit.
        """
        head_path = f"{self.path}/_head.json"
        commit = (
            files.read_json(self.spark, head_path)
            if files.exists(self.spark, head_path)
            else None
        )
        while commit and before is not None and commit["version"] >= before:
            previous_path = f"{self.folder(commit['previous'])}/_step.json"
            commit = (
                files.read_json(self.spark, previous_path)
                if commit["previous"] >= 0
                else None
            )
        return commit or {"version": -1}

    def next_version(self) -> int:
        """Return the lowest version available for a new commit."""
        return self.last_step()["version"] + 1

    def has(self, version: int) -> bool:
        """Return whether the table is at or past the given version."""
        return version < self.next_version()

    def versions(self) -> list[int]:
        """Return all committed versions in ascending order. Requires a directory listing."""
        next_version = self.next_version()
        markers = files.matching(self.spark, f"{self.folder('*')}/_step.json")
        versions = (
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )
        return sorted(version for version in versions if version < next_version)

    def folder(self, version: int | str) -> str:
        """Return the data folder for a version."""
        return f"{self.path}/version={version}"

    def commit(
        self, df: DataFrame, version: int | None = None, **metadata: object
    ) -> None:
        """Commit ``df`` as ``version`` (default: the next), unless the table has reached it."""
        last_commit = self.last_step()
        version = last_commit["version"] + 1 if version is None else version
        if version > last_commit["version"]:
            metadata |= self._write(df, version, last_commit)
            commit = {
                "version": version,
                "previous": last_commit["version"],
                **metadata,
            }
            files.write_json(self.spark, f"{self.folder(version)}/_step.json", commit)
            files.write_json(self.spark, f"{self.path}/_head.json", commit)

    def read(self) -> DataFrame:
        """Read the whole table, including each row's ``version``."""
        return self._scan([self.folder(version) for version in self.versions()])

    def _write(self, df: DataFrame, version: int, last_commit: dict) -> dict:
        """Write a version's rows and return the metadata to add to its commit."""
        df.write.parquet(self.folder(version), mode="overwrite")
        return {}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, in which each version upserts rows.

    A commit writes only changed rows, and reads select the latest row per key. To limit read
    amplification, every 16th version compacts the previous 15, every 256th the previous 255, and
    so on. The folders replaced by compaction are :meth:`superseded`. Each commit records the
    active ones as its ``parts``, so no batch has to list the table's history.

    If ``obs_day`` is a key, each version is partitioned by month, and lookups scan only the
    partitions they need. A month too large for one task is split across several.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a version, with each row's ``version``.

        ``where`` is pushed down to the Parquet scan. Once true for a key, it must stay true for all
        later rows of that key. The first version usually holds most rows, and is not shuffled as
        long as few keys have changed since.
        """
        parts = self._parts(before)
        condition = lit(True) if where is None else where
        base_df = self._scan_parts(parts[:1]).where(condition)
        if len(parts) < 2:
            return base_df
        changes_df = self._scan_parts(parts[1:]).where(condition)
        return self._newest(changes_df).unionByName(
            base_df.join(changes_df, self.keys, "anti")
        )

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``keys_df``, which has a subset of the keys including ``obs_day``.

        Other month partitions are pruned, and only the matching rows are shuffled.
        """
        parts = self._parts(before)
        if not parts:
            return self._scan([])
        pruned_df = self._scan_parts(parts, collect_partition_months(keys_df))
        return self._newest(
            lookup(pruned_df, keys_df, keys_df.columns, "semi", skewed=False)
        )

    def rows_in(self, months: Collection[str]) -> DataFrame:
        """Read the given month partitions, as returned by :func:`collect_partition_months`."""
        return self._newest(self._scan_parts(self._parts(), months))

    def superseded(self) -> list[str]:
        """Return the folders unused by the last two snapshots, for a retention job to delete."""
        recent_parts = self._parts() + self._parts(before=self.last_step()["version"])
        in_use = {part["version"] for part in recent_parts}
        return [
            self.folder(version) for version in self.versions() if version not in in_use
        ]

    def _write(self, df: DataFrame, version: int, last_commit: dict) -> dict:
        parts = last_commit.get("parts", [])
        retained_parts = [
            part for part in parts if part["version"] < _first_covered_version(version)
        ]
        if parts_to_compact := parts[len(retained_parts) :]:
            changes_df = df.withColumn("version", lit(version))
            existing_df = self._scan_parts(parts_to_compact)
            df = self._newest(
                existing_df.unionByName(changes_df, allowMissingColumns=True)
            ).drop("version")
        part = {"version": version}
        if "obs_day" in self.keys:
            part["months"] = self._write_months(df, self.folder(version))
        else:
            super()._write(df, version, last_commit)
        return {"parts": [*retained_parts, part]}

    def _write_months(self, df: DataFrame, folder: str) -> list[str]:
        rebalanced_df = df.withColumn("month", _partition_month()).hint(
            "rebalance", "month"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "month", *self.keys
        ).write.partitionBy("month")
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )
        return [
            path.rpartition("=")[2]
            for path in files.matching(self.spark, f"{folder}/month=*")
        ]

    def _parts(self, before: int | None = None) -> list[dict]:
        """Return metadata for the version folders that make up a snapshot, oldest first."""
        return self.last_step(before).get("parts", [])

    def _scan_parts(
        self, parts: list[dict], months: Collection[str] | None = None
    ) -> DataFrame:
        if "obs_day" not in self.keys:
            return self._scan([self.folder(part["version"]) for part in parts])
        folders = [
            f"{self.folder(part['version'])}/month={month}"
            for part in parts
            for month in part["months"]
            if months is None or month in months
        ]
        return self._scan(folders).drop("month")

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        A key has at most one row per folder, so window partitions stay small.
        """
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return df.withColumn("_age", row_number).where(col("_age") == 1).drop("_age")


def collect_partition_months(df: DataFrame) -> set[str]:
    """Collect the distinct months of ``obs_day``, formatted as partition values."""
    return {month for (month,) in df.select(_partition_month()).distinct().collect()}


def _partition_month() -> Column:
    return trunc("obs_day", "month").cast("string")


def _first_covered_version(version: int) -> int:
    """Return the oldest version whose changes are stored in the given version's folder."""
    span = 1
    while version and version % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return version - span + 1
