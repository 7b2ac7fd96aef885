"""Test synthetic export files with non-default delimiters, encodings and quote characters."""

import csv
import io
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from wattloom import cli
from wattloom.functions.lines import ExportFormat, is_blank, split_cells
from wattloom.jobs.exploration import save_previews
from wattloom.jobs.importing import import_series
from wattloom.sources.archive import restore_files, restored_pattern
from wattloom.sources.exports import read_exports
from wattloom.sources.tables import read_table, create_small_dataframe

QUOTED_FORMAT = ExportFormat(";", "UTF-8", quote='"')
CLI_OPTIONS = ["--separator", ";", "--encoding", "UTF-8", "--quote", '"']
EXPORT_LINES = [
    'Date;"Heures";Consommation;"Note; en ""Œuvre"""',
    '2020-01-01;00:00;"5";"a;b"',
    '2020-01-01;00:15;"";"no load"',
    '2020-01-01;00:30;6;"NA"',
    '2020-01-01;00:30;7;"12"" pipe;"',
    '2020-01-01;01:00;"1;5";plain',
]


@pytest.fixture
def pattern(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\r\n".join(EXPORT_LINES), "utf-8-sig")
    return f"{tmp_path}/in/*.csv"


def parse_cells(
    spark, lines: list[str], export_format: ExportFormat
) -> list[list[str]]:
    df = create_small_dataframe(spark, zip(lines), "line string")
    return [
        cells
        for (cells,) in df.select(split_cells(col("line"), export_format)).collect()
    ]


@pytest.mark.parametrize(
    "separator, quote", [(";", '"'), ("\t", "'"), ("|", "^"), ("]", "\\")]
)
def test_split_cells_round_trips_csv_writer_output(spark, separator, quote):
    rng = random.Random(1)
    alphabet = f"a é\x85{separator}{quote}{quote}"
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(2 + i % 5)]
        for i in range(400)
    ]
    rows.append([f"x{quote}{separator}" * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=separator, quotechar=quote, lineterminator="\n"
    ).writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert parse_cells(spark, lines, ExportFormat(separator, quote=quote)) == rows


def test_malformed_quotes_preserve_cells_and_quoting_is_off_by_default(spark):
    lines = ['5" pipe;"a"b; "c;d"', '"unclosed;x']
    assert parse_cells(spark, lines, QUOTED_FORMAT) == [
        ['5" pipe', "ab", ' "c', 'd"'],
        ['"unclosed', "x"],
    ]
    assert parse_cells(spark, ['"a\tb"'], ExportFormat()) == [['"a', 'b"']]
    with pytest.raises(ValueError, match="two different"):
        ExportFormat(";", quote=";")


def test_line_of_empty_quoted_cells_is_blank(spark):
    expected_by_line = {
        "": True,
        " ;\t": True,
        '"";" "': True,
        '""""': False,
        '";"': False,
        ";0": False,
    }
    df = create_small_dataframe(spark, zip(expected_by_line), "line string")
    assert (
        dict(df.select("line", is_blank(col("line"), QUOTED_FORMAT)).collect())
        == expected_by_line
    )


def test_previews_match_pandas_read_csv(spark, pattern, tmp_path):
    save_previews(read_exports(spark, pattern, QUOTED_FORMAT), str(tmp_path), size=3)
    expected = pd.read_csv(tmp_path / "in" / "a.csv", sep=";", dtype=str)
    for stage, rows in (
        ("loaded", expected),
        ("kept", expected.dropna(subset="Consommation")),
    ):
        preview = (
            pd.read_parquet(tmp_path / f"preview_{stage}")
            .set_index("row_index")
            .sort_index()
        )
        assert list(preview) == [
            "file_name",
            "obs_date",
            "obs_time",
            "load_mw",
            'Note; en "Œuvre"',
        ]
        assert list(preview.index) == list(rows.index[:3])
        assert (
            preview.iloc[:, 1:].fillna("").values == rows.head(3).fillna("").values
        ).all()


def test_import_series_preserves_raw_cells_of_deduplicated_rows(
    spark, pattern, tmp_path
):
    schema = "file_name string, site_id bigint, site_name string"
    sites = create_small_dataframe(spark, [("a.csv", 1, "A")], schema)
    series = import_series(
        spark, pattern, sites, sites, str(tmp_path), QUOTED_FORMAT, keep_cells=True
    )
    actual = [
        (row.load_mw, row.delivered[-1]) for row in series.orderBy("slot").collect()
    ]
    assert actual == [(5, "a;b"), (7, '12" pipe;')]
    (rejected,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (rejected.load_text, rejected.reason) == ("1;5", "load_not_a_number")


def test_import_and_watch_commands_accept_same_format_options(
    spark, pattern, tmp_path, capsys
):
    cli.main(
        ["import", "--files", pattern, "--output", f"{tmp_path}/data", *CLI_OPTIONS]
    )
    readings = read_table(spark, f"{tmp_path}/data", "grid_readings").orderBy(
        "reading_id"
    )
    assert [row.load_mw for row in readings.collect()] == [5, 6, 7, None]
    archived = read_table(spark, f"{tmp_path}/data", "export_lines").where(
        "line_no = 2"
    )
    assert archived.first().line_text == "2020-01-01\t00:00\t5\ta;b"

    cli.main(
        ["watch", "--files", pattern, "--output", f"{tmp_path}/watched", *CLI_OPTIONS]
    )
    assert "a.csv|    4|" in capsys.readouterr().out


def test_large_file_with_delimiter_only_first_line_keeps_all_rows(spark, tmp_path):
    line_no = col("id")
    export_format = ExportFormat(";")
    text = (
        when(line_no == 0, ";;")
        .when(line_no == 1, "Date;Consommation")
        .otherwise("x;1")
    )
    lines = spark.range(60_002).select(lit("a.csv"), line_no, text)
    restore_files(
        lines.toDF("file_name", "line_no", "line_text"),
        f"{tmp_path}/files",
        form=export_format,
    )
    with read_exports(
        spark, restored_pattern(f"{tmp_path}/files", "*"), export_format
    ).rows() as df:
        assert df.where("is_kept").count() == 60_000
