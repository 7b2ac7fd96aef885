"""Tests for the lifecycle of scratch tables in the shared folder."""

from pathlib import Path

import pytest

from wattloom.jobs.study import run_stage
from wattloom.sources import workspace
from wattloom.sources.tables import save_table
from wattloom.sources.workspace import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
    materialise_to_scratch,
)


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def test_scope_removes_its_scratch_tables_and_keeps_saved_results(spark, shared):
    existing_df = materialise_to_scratch(spark.range(3))
    existing_dirs = set(shared.iterdir())
    with scratch_scope():
        output_dir = resolve_output_folder(spark, None, "result")
        saved_df = save_table(
            materialise_to_scratch(
                materialise_to_scratch(existing_df.union(existing_df)).distinct()
            ),
            output_dir,
        )
        assert len(set(shared.iterdir()) - existing_dirs) == 3
    assert set(shared.iterdir()) == existing_dirs | {Path(output_dir)}
    assert sorted(saved_df.collect()) == sorted(existing_df.collect())


def test_failed_inner_scope_removes_only_its_own_folders(spark, shared):
    with scratch_scope():
        first_dir = create_scratch_folder(spark, "outer")
        with pytest.raises(ZeroDivisionError), scratch_scope():
            create_scratch_folder(spark, "inner")
            raise ZeroDivisionError
        second_dir = create_scratch_folder(spark, "outer")
        assert set(shared.iterdir()) == {Path(first_dir), Path(second_dir)}
    unscoped_dir = create_scratch_folder(spark, "lasting")
    assert list(shared.iterdir()) == [Path(unscoped_dir)]


def test_completed_stage_removes_scratch_tables(spark, shared):
    def stage_fn(stage_dir: str) -> dict:
        return {
            "row_count": save_table(
                materialise_to_scratch(spark.range(5)), f"{stage_dir}/rows"
            ).count()
        }

    stage = run_stage(spark, f"{shared}/study", "first", [], stage_fn)
    assert [path.name for path in shared.iterdir()] == ["study"]
    assert (
        spark.read.parquet(f"{stage.folder}/rows").count()
        == stage.outcome["row_count"]
        == 5
    )
