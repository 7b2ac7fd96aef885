"""Tests for streaming jobs with out-of-order data and crash recovery."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.tables import HALF_HOUR, update, write_exports, write_rows, write_tables
from wattloom.models.linear import LinearModel
from wattloom.plans import streams, streams_sql
from wattloom.session import temporary_settings
from wattloom.sources.tables import SCHEMAS
from wattloom.streaming.base import STATE_PARTITIONS_SETTING, StreamJob
from wattloom.streaming.ingest import ExportIngest, read_export_stream
from wattloom.streaming.monitors import HourlyLoadMonitor, ModelScoring
from wattloom.streaming.pairs import RevisionPairs
from wattloom.streaming.profile import RunningProfile
from wattloom.streaming.reporting import ReportingRuns
from wattloom.streaming.versions import AnnualEnergy, LatestReadings

NOON = datetime(2020, 6, 1, 12)


@pytest.fixture(autouse=True)
def little_state(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash after a batch is written but before it is recorded in the commit log."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def ingest_updates(job: StreamJob, updates: list[dict]) -> None:
    input_dir = Path(job.folder) / "feed"
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
        "reading_updates",
        updates,
    )
    job.catch_up(
        job.spark.readStream.schema(SCHEMAS["reading_updates"]).parquet(str(input_dir))
    )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(
            LatestReadings, streams_sql.STREAM_LATEST_READINGS_SQL, id="latest"
        ),
        pytest.param(AnnualEnergy, streams_sql.STREAM_ANNUAL_ENERGY_SQL, id="annual"),
        pytest.param(
            HourlyLoadMonitor, streams_sql.STREAM_HOURLY_LOAD_SQL, id="hourly"
        ),
        pytest.param(ReportingRuns, streams_sql.STREAM_REPORTING_RUNS_SQL, id="runs"),
        pytest.param(RevisionPairs, streams_sql.STREAM_REVISION_PAIRS_SQL, id="pairs"),
    ],
)
def test_result_is_unaffected_by_crash_and_duplicate_delivery(
    spark, awkward_dir, tmp_path, kind, statement
):
    job = kind(spark, str(tmp_path))
    updates = pq.read_table(f"{awkward_dir}/reading_updates.parquet").to_pylist()
    random.Random(4).shuffle(updates)

    ingest_updates(job, updates[:900])
    ingest_updates(job, updates[900:] + updates[:900:3])
    delete_last_commit(job)
    ingest_updates(job, [])
    assert_matches_sql(job.result(), statement, awkward_dir)


def test_late_update_merges_adjacent_runs(spark, tmp_path):
    job = ReportingRuns(spark, str(tmp_path))
    ingest_updates(job, [update(1, NOON, 5.0), update(2, NOON + 4 * HALF_HOUR, 9.0)])
    assert job.result().count() == 2
    ingest_updates(job, [update(3, NOON + 2 * HALF_HOUR, 1.0)])
    assert job.result().collect() == [(1, NOON, NOON + 4 * HALF_HOUR, 3, 9.0)]


@pytest.mark.parametrize("spike", [1e15, 3.4e38])
def test_superseded_version_leaves_no_rounding_error(spark, tmp_path, spike):
    job = AnnualEnergy(spark, str(tmp_path))
    slots = [NOON, NOON + HALF_HOUR]
    ingest_updates(
        job,
        [update(1, slots[0], 5.0, gas_mw=0.1), update(2, slots[1], 5.0, gas_mw=spike)],
    )
    ingest_updates(job, [update(3, slots[1], 5.0, "définitif")])
    assert job.result().select("slot_count", "final_count", "gas_twh").collect() == [
        (2, 1, 0.1 * 0.5 / 1e6)
    ]


def test_revision_pair_is_written_by_batch_that_completes_it(spark, tmp_path):
    job = RevisionPairs(spark, str(tmp_path))
    realtime = update(1, NOON, 5.0, delay=timedelta(0))
    revised = update(2, NOON, 6.0, "consolidé", timedelta(hours=720))
    ingest_updates(job, [revised, update(3, NOON + timedelta(days=900), 1.0)])
    ingest_updates(job, [realtime])
    ingest_updates(job, [realtime, revised])
    assert job.pairs.read().collect() == [(1, 2, 1, NOON, 5.0, 6.0, 720 * 3600, 1)]


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_slot_emits_each_revision_pair_once(spark, tmp_path):
    statuses = ["temps réel", "temps réel", "consolidé"] * 30
    updates = [
        update(i, NOON, 1.0, status, timedelta(i / 2))
        for i, status in enumerate(statuses)
    ]
    updates += [
        row | {"update_id": -1 - row["update_id"], "site_id": 2} for row in updates[:3]
    ]
    data_dir = write_tables(tmp_path, reading_updates=updates)
    pairs_df = streams.stream_revision_pairs(spark, data_dir)
    assert_matches_sql(pairs_df, streams_sql.STREAM_REVISION_PAIRS_SQL, data_dir)


def test_hourly_load_includes_arbitrarily_late_updates(spark, tmp_path):
    job = HourlyLoadMonitor(spark, str(tmp_path))
    later_slot = NOON + timedelta(days=3000)
    with temporary_settings(spark, {STATE_PARTITIONS_SETTING: "1"}):
        ingest_updates(job, [update(1, NOON, 5.0), update(2, later_slot, 5.0)])
    ingest_updates(job, [update(3, NOON, 7.0), update(4, later_slot, 7.0)])
    hourly_df = job.result().select("hour_start", "mean_load_mw")
    assert sorted(hourly_df.collect()) == [(NOON, 6.0), (later_slot, 6.0)]
    assert [path.name for path in tmp_path.glob("progress/hours/state/0/[0-9]*")] == [
        "0"
    ]


def test_updates_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_rows(
        tmp_path / "feed" / "0.parquet",
        "reading_updates",
        [update(1, NOON, 5.0)] * 25_000,
    )
    stream_df = spark.readStream.schema(SCHEMAS["reading_updates"]).parquet(
        f"{tmp_path}/feed"
    )
    job = ModelScoring(spark, str(tmp_path), LinearModel(4.0, {}))
    (query,) = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 5
    )
    assert job.result().collect() == [(1, 1, NOON, 5.0, 4.0)]


def test_late_and_invalid_updates_are_written_to_side_tables(spark, tmp_path):
    late_update = update(2, NOON, 7.0, delay=5 * HALF_HOUR)
    updates = [
        update(1, NOON, 5.0, delay=4 * HALF_HOUR),
        late_update,
        late_update,
        update(3, NOON, None),
    ]
    hourly_job = HourlyLoadMonitor(spark, f"{tmp_path}/a")
    latest_job = LatestReadings(spark, f"{tmp_path}/b")
    ingest_updates(hourly_job, updates)
    ingest_updates(latest_job, updates)
    assert spark.read.parquet(f"{hourly_job.folder}/late").select(
        "update_id"
    ).collect() == [(2,)]
    assert latest_job.quarantine.read().select("update_id", "reason").collect() == [
        (3, "no_load")
    ]


def test_multi_file_table_is_streamed_in_multiple_batches(spark, awkward_dir, tmp_path):
    updates_df = spark.read.parquet(f"{awkward_dir}/reading_updates.parquet")
    updates_df.repartition(3).write.parquet(f"{tmp_path}/reading_updates.parquet")
    result_df = streams.stream_forecast_error(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result_df, streams_sql.STREAM_FORECAST_ERROR_SQL, str(tmp_path))
    assert len(list(tmp_path.glob("out/windows/version=*"))) == 3


def test_interrupted_replay_resumes_with_pending_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def stop_after_one_batch(job, stream_df):
        if job.profile.versions():
            raise InterruptedError
        StreamJob.catch_up(job, stream_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningProfile, "catch_up", stop_after_one_batch)
        streams.stream_column_profile(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = streams.stream_column_profile(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            result_df, streams_sql.STREAM_COLUMN_PROFILE_SQL, awkward_dir
        )


def test_schema_evolves_when_later_files_add_columns(spark, tmp_path):
    job = ExportIngest(spark, str(tmp_path / "out"))
    pattern = write_exports(
        tmp_path / "in", {"b.xls": ["Consommation|Note", "1|é", "|dropped"]}
    )
    job.catch_up(read_export_stream(spark, pattern))
    delete_last_commit(job)
    write_exports(
        tmp_path / "in", {"a.xls": ["note|Consommation", "x|2", "x|2"], "a.bak": ["?"]}
    )
    job.catch_up(read_export_stream(spark, pattern))

    assert job.result().columns == ["file_name", "load_mw", "Note", "note (2)"]
    assert sorted(job.result().collect()) == [
        ("a.xls", "2", None, "x"),
        ("a.xls", "2", None, "x"),
        ("b.xls", "1", "é", None),
    ]
