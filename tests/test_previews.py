"""Test previews of long synthetic export files."""

from pyspark.sql.functions import raise_error, when

from tests.tables import write_exports
from wattloom.functions.lines import split_cells
from wattloom.jobs.exploration import build_previews
from wattloom.sources.exports import read_exports


def collect_preview_rows(spark, export_dir, rows: list[str]) -> list[tuple]:
    path_glob = write_exports(export_dir, {"long.xls": ["Heures|Consommation", *rows]})
    previews_df = build_previews(read_exports(spark, path_glob), size=2)
    return sorted(previews_df.select("stage", "row_index").collect())


def test_rows_far_beyond_preview_limit_are_not_parsed(spark, tmp_path, monkeypatch):
    def guarded_split_cells(line, export_format):
        error_expr = raise_error("The last line was split.")
        return when(line.startswith("last"), error_expr).otherwise(
            split_cells(line, export_format)
        )

    monkeypatch.setattr("wattloom.sources.exports.split_cells", guarded_split_cells)
    actual = collect_preview_rows(
        spark, tmp_path, [*["00:00|5", "00:15|"] * 1_500, "last|5"]
    )
    assert actual == [("kept", 0), ("kept", 2), ("loaded", 0), ("loaded", 1)]


def test_preview_finds_valid_rows_late_in_file(spark, tmp_path):
    actual = collect_preview_rows(
        spark, tmp_path, ["00:00|5", *["00:15|"] * 3_000, "00:30|6", "01:00|7"]
    )
    assert actual == [("kept", 0), ("kept", 3_001), ("loaded", 0), ("loaded", 1)]
