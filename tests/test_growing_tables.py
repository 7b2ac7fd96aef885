"""Tests that incremental runs in one output directory match a full rebuild as input tables grow."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.tables import (
    HALF_HOUR,
    make_export_lines,
    make_reading,
    make_series,
    update,
    write_rows,
    write_tables,
)
from tests.test_queries_match_sql import QUERIES, get_reference_sql
from wattloom.plans.estimates import merged_yearly_profiles
from wattloom.plans.streams import stream_model_scoring

BASE_TIME = datetime(2020, 6, 1, 12)
LATER_TIME = datetime(2023, 1, 31, 23)
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
JOBS = ["merge_revisions", "refresh_daily_energy", *STREAMING_QUERIES]

FORECASTS = {"day_ahead_mw": 9.0, "same_day_mw": 8.0}
TRAINING_READINGS = [
    make_reading(
        BASE_TIME + i * HALF_HOUR,
        10.0 + i,
        day_ahead_mw=float(i * i),
        same_day_mw=float(i % 2),
    )
    for i in range(5)
]
# Each batch adds newer readings and updates, with statuses ranked above or below the stored ones.
READING_BATCHES = [
    [*TRAINING_READINGS, make_reading(LATER_TIME, 1.0)],
    [
        make_reading(LATER_TIME, 2.0, status="temps réel"),
        make_reading(LATER_TIME + HALF_HOUR, 3.0),
    ],
    [make_reading(LATER_TIME + 2 * HALF_HOUR, 4.0, status=None, gas_mw=7.0)],
]
UPDATE_BATCHES = [
    [
        update(1, LATER_TIME, 20.0, gas_mw=3.4e38, **FORECASTS),
        update(2, LATER_TIME + HALF_HOUR, 6.0),
    ],
    [update(3, LATER_TIME, 40.0, "consolidé", timedelta(days=2), gas_mw=1.0)],
    [
        update(4, LATER_TIME + 2 * HALF_HOUR, 8.0, **FORECASTS),
        update(2, LATER_TIME + HALF_HOUR, 6.0),
    ],
]


def add_files(data_dir: Path, batch_index: int) -> None:
    """Append the given batch to each input table as a new Parquet file."""
    lines = ["Date|Consommation|Gaz", f"2020-01-0{batch_index + 1}|5|{batch_index}"]
    indexed_readings = enumerate(READING_BATCHES[batch_index], 10 * batch_index)
    tables = {
        "grid_readings": [
            {"reading_id": reading_id, **row} for reading_id, row in indexed_readings
        ],
        "reading_updates": UPDATE_BATCHES[batch_index],
        "export_lines": make_export_lines(
            {f"grid_final_2020_{batch_index}.xls": lines}
        ),
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet" / f"{batch_index}.parquet", name, rows)


@pytest.fixture(scope="module")
def histories(spark, request, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def check_incremental_runs(name: str, data_dir: Path) -> None:
        session = spark.newSession()
        output_dir = data_dir / "out"
        session.conf.set("spark.sql.shuffle.partitions", "1")

        def run_and_verify() -> set[Path]:
            result_df = QUERIES[name](session, str(data_dir), str(output_dir))
            assert_matches_sql(result_df, get_reference_sql(name), str(data_dir))
            return {
                path
                for path in output_dir.rglob("*.parquet")
                if path.parent.name != "quarantine"
            }

        for batch_index in range(3):
            add_files(data_dir, batch_index)
            output_files = run_and_verify()
        assert run_and_verify() == output_files

    items = (item for item in request.session.items if "histories" in item.fixturenames)
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in items]
        yield {
            name: pool.submit(
                check_incremental_runs, name, tmp_path_factory.mktemp(name)
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_ingests_new_files_and_writes_nothing_without_new_input(histories, name):
    histories[name].result()


def test_resumed_scoring_job_reuses_saved_model(spark, tmp_path):
    first, second = (
        update(update_id, LATER_TIME, 5.0, **FORECASTS) for update_id in (1, 2)
    )
    doubled_readings = [
        row | {"load_mw": 2 * row["load_mw"]} for row in TRAINING_READINGS
    ]
    for readings, updates in (
        (TRAINING_READINGS, [first]),
        (doubled_readings, [first, second]),
    ):
        data_dir = write_tables(
            tmp_path, grid_readings=readings, reading_updates=updates
        )
        scores = stream_model_scoring(spark, data_dir, f"{tmp_path}/out").collect()
    assert (
        len(scores) == 2
        and scores[0].predicted_mw == scores[1].predicted_mw is not None
    )


def test_yearly_profiles_include_late_rows_without_double_counting(spark, tmp_path):
    first_year = make_series(BASE_TIME, [1.0] * 100)
    late_reading = make_reading(datetime(2020, 12, 31), 203.0)
    next_year = [late_reading, make_reading(datetime(2021, 1, 1), 105.0)]
    batches = [
        ("old", first_year[:60]),
        ("old", first_year),
        ("new", next_year),
        ("copy", next_year),
    ]
    for subdir, rows in batches:
        data_dir = write_tables(tmp_path / subdir, grid_readings=rows)
        profiles_df = merged_yearly_profiles(spark, data_dir, f"{tmp_path}/out")
    load_stats_df = profiles_df.where(col("column_name") == "load_mw")
    actual_df = load_stats_df.select(
        "through_year", "present_count", "mean", "max_value", "approx_unique"
    )
    assert sorted(actual_df.collect()) == [
        (2020, 101, 3, 203, 2),
        (2021, 102, 4, 203, 3),
    ]
