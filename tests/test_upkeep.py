"""Tests for versioned upsert tables, revision merges and incremental refreshes."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.tables import HALF_HOUR, make_reading, update, write_tables
from wattloom.jobs.upkeep import ReadingStore
from wattloom.plans.revisions import merge_revisions, refresh_daily_energy
from wattloom.sources import files
from wattloom.sources.tables import create_small_dataframe
from wattloom.sources.versioned import UpsertTable

SCHEMA = "obs_day date, value int"
NOON = datetime(2020, 6, 1, 12)


def day(index: int) -> date:
    return date(2000, 1, 1) + timedelta(45 * index)


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "table"), SCHEMA, keys=["obs_day"])


def commit(table: UpsertTable, version: int, values: dict) -> None:
    rows = [(day(index), value) for index, value in values.items()]
    table.commit(create_small_dataframe(table.spark, rows, SCHEMA).coalesce(1), version)


def content(df) -> dict:
    return {(row.obs_day - day(0)).days // 45: row.value for row in df.collect()}


def test_upsert_keeps_latest_row_per_key_including_nulls(table):
    commit(table, 0, {1: 10, 2: 20})
    commit(table, 1, {2: None, 3: 30})
    commit(table, 1, {2: 99})
    assert content(table.read()) == {1: 10, 2: None, 3: 30}
    assert content(table.read(before=1)) == {1: 10, 2: 20}
    assert content(table.read(before=0)) == {}


def test_failed_commit_leaves_table_unchanged(spark, table):
    commit(table, 0, {1: 10})
    invalid_df = create_small_dataframe(spark, [(day(1), 1)], SCHEMA).repartition(1)
    with pytest.raises(PySparkException):
        table.commit(invalid_df.where(assert_true(col("value") < 0).isNull()), 1)
    Path(table.folder(1)).mkdir(exist_ok=True)
    Path(table.folder(1), "part-cut-short.parquet").write_bytes(b"PAR1")
    assert content(table.read()) == {1: 10}

    commit(table, 1, {1: 11})
    assert content(table.read()) == {1: 11}


def test_versions_are_compacted(table):
    expected = {}
    for version in (0, 1, 15, 16, 17, 32, 250, 256, 257, 258):
        commit(table, version, {version: version, version % 3: -version})
        expected |= {version: version, version % 3: -version}
    assert table.superseded() == [
        table.folder(version) for version in (1, 15, 16, 17, 32, 250)
    ]
    assert content(table.read()) == expected
    assert not [path for path in table.read().inputFiles() if "version=16/" in path]


def test_lookup_finds_non_contiguous_days(spark, table):
    commit(table, 0, {index: index for index in range(200)})
    indices = [root * root for root in range(20)]
    keys_df = create_small_dataframe(
        spark, [(day(index),) for index in indices], "obs_day date"
    )
    assert content(table.rows_for(keys_df)) == {
        index: index for index in indices if index < 200
    }


def test_single_day_batch_prunes_partitions_without_listing_old_versions(
    spark, table, monkeypatch
):
    for version in range(3):
        commit(table, version, {index: version for index in range(6)})
    listed_patterns = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_patterns.append(args[1]) or original_matching(*args),
    )

    matched_df = table.rows_for(
        create_small_dataframe(spark, [(day(1),)], "obs_day date")
    )
    commit(table, 3, {1: 3})
    assert content(matched_df) == {1: 2}
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "month=2000-02-01"
    }
    assert listed_patterns == [f"{table.folder(3)}/month=*"]


def test_merge_revisions_is_idempotent(spark, tmp_path):
    next_slot = NOON + HALF_HOUR
    data_dir = write_tables(
        tmp_path,
        grid_readings=[
            make_reading(NOON, 1.0),
            make_reading(next_slot, 2.0, gas_mw=5.0),
        ],
        reading_updates=[
            update(1, NOON, 10.0),
            update(2, next_slot, 20.0, "définitif"),
            update(3, next_slot + HALF_HOUR, 30.0),
            update(4, next_slot, None, "définitif"),
            update(5, next_slot, 1.0) | {"slot": None},
        ],
    )
    for _ in range(2):
        merged_df = merge_revisions(spark, data_dir, str(tmp_path / "out"))
        assert merged_df.orderBy("slot").select(
            "load_mw", "gas_mw", "outcome"
        ).collect() == [
            (1.0, None, "kept"),
            (20.0, None, "replaced"),
            (30.0, None, "inserted"),
        ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert dict(quarantine_df.select("update_id", "reason").collect()) == {
        4: "no_load",
        5: "no_slot",
    }


def test_refresh_writes_only_affected_days(spark, tmp_path):
    updates = [update(index, NOON + timedelta(index), 10.0) for index in range(5)]
    data_dir = write_tables(
        tmp_path, reading_updates=[*updates, update(9, NOON, 4.0, "consolidé")]
    )
    first_result, second_result = (
        sorted(refresh_daily_energy(spark, data_dir, str(tmp_path / "out")).collect())
        for _ in range(2)
    )
    assert first_result == second_result
    assert first_result[0] == (1, NOON.date(), 1, 2.0, 0.0, 5.0, True)
    assert (
        spark.read.parquet(str(tmp_path / "out" / "daily" / "version=1")).count() == 1
    )


def test_interrupted_refresh_completes_on_rerun(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    data_dir = write_tables(tmp_path, reading_updates=[update(1, NOON, 10.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReadingStore, "commit", simulate_crash)
        refresh_daily_energy(spark, data_dir, f"{tmp_path}/out")
    all_updates = [update(1, NOON, 10.0), update(2, NOON + HALF_HOUR, 4.0)]
    write_tables(tmp_path, reading_updates=all_updates)
    daily_df = refresh_daily_energy(spark, data_dir, f"{tmp_path}/out")
    assert daily_df.collect() == [(1, NOON.date(), 2, 7.0, 0.0, 7.0, False)]
