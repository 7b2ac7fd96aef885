"""Tests for the entry points: resumable study runs, working directories and the CLI."""

from datetime import datetime
from types import SimpleNamespace

import pytest
import yaml

from tests.tables import HALF_HOUR, make_export_lines, write_exports, write_tables
from wattloom import cli
from wattloom.jobs import study
from wattloom.jobs.transformation import read_training_table
from wattloom.models.linear import Ridge
from wattloom.plans.exports import full_study_run
from wattloom.sources.tables import SCHEMAS, create_small_dataframe
from wattloom.sources.workspace import shared_folder

HEADER = "Date|Heures|Consommation|Prévision J-1|Fioul|Charbon|Gaz|Nucléaire|Eolien|Solaire|Hydraulique"


def export(year: int) -> list[str]:
    """Build three days of synthetic export lines where the load is 1.1 times the forecast."""
    slots = [datetime(year, 5, 1) + index * HALF_HOUR for index in range(144)]
    forecasts = [1000 + index * 37 % 200 for index in range(144)]
    rows = (
        f"{slot:%Y-%m-%d|%H:%M}|{1.1 * mw}|{mw}" for slot, mw in zip(slots, forecasts)
    )
    return [HEADER, *rows]


def test_study_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    files = {f"grid_final_{year}_a.xls": export(year) for year in (2020, 2021, 2022)}
    data_dir = write_tables(tmp_path, export_lines=make_export_lines(files))
    output_dir = str(tmp_path / "out")

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "train_best", simulate_crash)
        full_study_run(spark, data_dir, output_dir)

    stages = full_study_run(spark, data_dir, output_dir).collect()
    assert [(stage.stage_name, stage.resumed, stage.row_count) for stage in stages] == [
        ("exploration", True, 432),
        ("transformation", True, 432),
        ("training", False, 144),
    ]
    assert (stages[2].model_name, stages[2].r2) == ("linear", pytest.approx(1))
    assert all(
        stage.resumed for stage in full_study_run(spark, data_dir, output_dir).collect()
    )


def test_study_accepts_file_site_mapping_and_tuned_hyperparameters(spark, tmp_path):
    rows = export(2021)[1:]
    files = {"a.xls": [HEADER, *rows[:48]], "b.xls": [HEADER, *rows[48:]]}
    pattern = write_exports(tmp_path, files)
    candidates = [Ridge(penalty=0.1)]
    file_sites_df = create_small_dataframe(
        spark, [("a.xls", 7), ("b.xls", 7)], SCHEMAS["file_sites"]
    )
    study.run_study(
        spark, pattern, str(tmp_path), candidates=candidates, file_sites=file_sites_df
    )

    training_rows = sorted(
        read_training_table(spark, f"{tmp_path}/transformation").collect()
    )
    assert (training_rows[48].site_id, training_rows[48].lag_1d_mw) == (
        7,
        training_rows[0].load_mw,
    )
    card = yaml.safe_load((tmp_path / "training" / "model_card.yaml").read_text())
    assert card["hyperparameters"]["penalty"] == 0.1
    non_feature_columns = set(training_rows[0].asDict()) - set(
        card["hyperparameters"]["features"]
    )
    assert non_feature_columns == {"site_id", "slot", "load_mw"}


def test_stage_reruns_after_input_change_or_failure(spark, tmp_path):
    def run(inputs, stage_fn=lambda stage_dir: {}):
        return study.run_stage(spark, str(tmp_path), "stage", inputs, stage_fn)

    first_run = run("a")
    assert run("a").run_id == first_run.run_id
    with pytest.raises(ZeroDivisionError):
        run("b", lambda stage_dir: 1 / 0)
    assert not run("a").resumed


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=spark_context
    )
    assert shared_folder(configured_spark) == "hdfs:///work"


def test_cli_list_run_and_watch_commands(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "annual_energy" in capsys.readouterr().out

    cli.main(["run", "monthly_mean", "--data", tiny_dir, "--output", str(tmp_path)])
    assert "month_label" in spark.read.parquet(str(tmp_path / "result")).columns

    pattern = write_exports(tmp_path / "in", {"fresh.xls": export(2020)})
    cli.main(["watch", "--files", pattern, "--output", str(tmp_path / "loaded")])
    assert "|fresh.xls|  144|" in capsys.readouterr().out


def test_cli_explore_works_without_yaml_library(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wattloom.sources.files.yaml", None)
    pattern = write_exports(tmp_path / "in", {"fresh.xls": export(2020)})
    cli.main(
        [
            "explore",
            "--files",
            pattern,
            "--output",
            str(tmp_path),
            "--period",
            "été 2020",
        ]
    )
    card = yaml.safe_load((tmp_path / "data_card.yaml").read_text("utf-8"))
    assert (card["period"], card["data"]["instance_count"]) == ("été 2020", 144)

    card_path = f"{tmp_path}/data_card.yaml"
    cli.main(
        ["check", "--files", pattern, "--card", card_path, "--output", str(tmp_path)]
    )
    assert {
        row.passed for row in spark.read.parquet(f"{tmp_path}/report").collect()
    } == {True}
