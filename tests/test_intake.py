"""Tests for incremental ingestion of partitioned and unpartitioned tables, using synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import make_reading, update, write_rows, write_tables
from tests.test_queries_match_sql import QUERIES, get_reference_sql
from wattloom.jobs.upkeep import ReadingStore
from wattloom.plans.estimates import merged_yearly_profiles
from wattloom.plans.revisions import merge_revisions
from wattloom.sources.intake import IngestLedger
from wattloom.sources.tables import read_table, save_table, table_path

NOON = datetime(2020, 6, 1, 12)


def write_partitioned_table(
    spark, data_dir: str, name: str, partition_col: str, output_dir: Path
) -> str:
    save_table(
        read_table(spark, data_dir, name),
        table_path(str(output_dir), name),
        [partition_col],
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "name, column", [("grid_readings", "status"), ("export_lines", "file_name")]
)
def test_ingest_preserves_partition_column(spark, awkward_dir, tmp_path, name, column):
    ledger = IngestLedger(spark, f"{tmp_path}/job", name)
    source_df = read_table(spark, awkward_dir, name)
    ledger.take(
        write_partitioned_table(spark, awkward_dir, name, column, tmp_path),
        str(tmp_path),
        save_table,
    )
    ingested_df = spark.read.parquet(ledger.latest()).select(*source_df.columns)
    assert_same_rows(
        ingested_df.fillna(-1.0).toArrow(), source_df.fillna(-1.0).toArrow()
    )


def test_incremental_query_results_are_independent_of_partitioning(
    spark, awkward_dir, tmp_path
):
    partition_cols = {
        "reading_updates": "site_id",
        "grid_readings": "bio_mw",
        "export_lines": "file_name",
    }
    for name, column in partition_cols.items():
        data_dir = write_partitioned_table(spark, awkward_dir, name, column, tmp_path)

    def assert_matches_reference(name: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        assert_matches_sql(
            QUERIES[name](session, data_dir), get_reference_sql(name), awkward_dir
        )

    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                assert_matches_reference,
                [name for name in QUERIES if name.startswith("stream_")],
            )
        )
    exact_cols = ("through_year", "column_name", "present_count", "mean", "max_value")
    profiles = (
        merged_yearly_profiles(spark, input_dir)
        for input_dir in (data_dir, awkward_dir)
    )
    assert_same_rows(*(df.select(*exact_cols).toArrow() for df in profiles))


def test_deduplication_skips_key_files_outside_new_key_range(spark, tmp_path):
    ledger = IngestLedger(spark, f"{tmp_path}/job", "reading_updates")

    def ingest_batch(*ids: int) -> list[int]:
        path = tmp_path / "reading_updates.parquet" / f"{ids[-1]}.parquet"
        write_rows(
            path, "reading_updates", [update(update_id, NOON, 1.0) for update_id in ids]
        )
        ledger.take(str(tmp_path), f"{tmp_path}/taken", save_table)
        return sorted(
            row.update_id for row in spark.read.parquet(ledger.latest()).collect()
        )

    assert ingest_batch(1, 2) == [1, 2]
    for key_file in (tmp_path / "job" / "intake" / "keys").rglob("*.parquet"):
        # Corrupt the file so that any attempt to read it again fails.
        key_file.write_bytes(b"damaged")
    assert ingest_batch(10, 12) == [10, 12]
    assert ingest_batch(11, 12, 13) == [11, 13]


def test_unchanged_readings_are_not_merged_again(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, grid_readings=[make_reading(NOON, 1.0, status=None)]
    )
    merge_revisions(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.delattr(ReadingStore, "add_readings")
    write_rows(
        tmp_path / "reading_updates.parquet", "reading_updates", [update(1, NOON, 2.0)]
    )
    (merged,) = merge_revisions(spark, data_dir, f"{tmp_path}/out").collect()
    assert (merged.load_mw, merged.outcome) == (2, "replaced")


def test_reading_keys_are_saved_without_aggregation_sort_or_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_save(df, path):
        df.explain()
        return save_table(df, path)

    monkeypatch.setattr("wattloom.sources.intake.save_table", explain_and_save)
    data_dir = write_tables(tmp_path, grid_readings=[make_reading(NOON, 1.0)])
    IngestLedger(spark, f"{tmp_path}/job", "grid_readings").take(
        data_dir, str(tmp_path), save_table
    )
    plan = capsys.readouterr().out
    assert "reading_id" in plan
    assert not any(operator in plan for operator in ("Aggregate", "Sort", "Exchange"))


def test_key_duplicated_within_batch_is_skipped_in_later_batches(spark, tmp_path):
    ledger = IngestLedger(spark, f"{tmp_path}/job", "reading_updates")
    for ids, expected in (((1, 1, 3), [1, 1, 3]), ((1, 2, 2), [2, 2])):
        path = tmp_path / "reading_updates.parquet" / f"{ids[-1]}.parquet"
        write_rows(
            path, "reading_updates", [update(update_id, NOON, 1.0) for update_id in ids]
        )
        ledger.take(str(tmp_path), f"{tmp_path}/taken", save_table)
        ingested_rows = spark.read.parquet(ledger.latest()).collect()
        assert sorted(row.update_id for row in ingested_rows) == expected
