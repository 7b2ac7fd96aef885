"""End-to-end tests from export files on disk to tables and a data card, using synthetic data."""

import re
from datetime import datetime

import pytest
import yaml
from pyspark.errors import PySparkException

from tests.comparison import get_query_plan
from tests.tables import make_export_lines, write_exports, write_tables
from wattloom.functions.lines import ExportFormat
from wattloom.jobs.checking import validate_files
from wattloom.jobs.exploration import explore
from wattloom.jobs.importing import import_exports, import_series
from wattloom.operators.cards import CardMetadata
from wattloom.operators.rollups import stack_series
from wattloom.plans import exports as export_queries
from wattloom.plans.energy import annual_energy
from wattloom.plans.streams import stream_export_ingest
from wattloom.session import temporary_settings
from wattloom.sources.archive import restore_files, restored_pattern
from wattloom.sources.exports import (
    assign_column_names,
    read_exports,
    get_stored_headers,
)
from wattloom.sources.parsed import ParsedExports
from wattloom.sources.tables import (
    SCHEMAS,
    read_table,
    save_table,
    create_small_dataframe,
    columns_ddl,
)

OTHER_SOURCES = "Fioul|Charbon|Nucléaire|Eolien|Solaire|Hydraulique"
FILES = {
    "a.xls": [
        "Périmètre|Date|Heures|Consommation|Gaz|Gaz - Cogén.",
        "A|2019-01-01|00:00|100|10|ND|",
        "A|2019-01-01|00:15||999||",
        "A|2019-01-01|00:30|200|20|ND|",
        "",
        "A|2019-02-01|00:00|300|30|ND|",
        "A|2019-02-01|00:30|400||ND|",
        "end of export",
    ],
    "b +.xls": [
        f"Périmètre|Date|Heures|Gaz|Consommation|Gaz - Cogén.| Batterie|{OTHER_SOURCES}",
        "A|2020-01-01|00:00|60|500|7|0|",
        "A|2020-01-01|00:30|70|600|5|0.0|",
        "A|2020-01-01|00:45||NA|||",
        "A|29/02/2020|00:00|50|700|7|4|",
        "A|bientôt|02:30|50|800|9|2|",
    ],
    "c.xls.bak": ["Consommation", "1"],
}


@pytest.fixture(scope="module")
def explored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("exploration")
    pattern = write_exports(base_dir / "in", FILES, ending="\r\n")
    descriptions = [("Gaz", "Gaz brûlé"), ("Batterie", "lacks the space")]
    dictionary_df = create_small_dataframe(
        spark, descriptions, SCHEMAS["column_dictionary"]
    )

    def run_job():
        output_dir = str(base_dir / "out")
        return explore(
            spark, pattern, output_dir, CardMetadata(name="trial"), dictionary_df
        ).collect()

    return base_dir / "out", run_job(), run_job


def test_control_totals(explored):
    _, totals, _ = explored
    assert totals == [
        ("readings", 8, 3600),
        ("annual", 2, pytest.approx(120e-6)),
        ("monthly", 2, 80),
        ("card", 13, 51),
    ]


def test_infers_numeric_type_only_when_all_values_are_numeric(spark, explored):
    readings_df = spark.read.parquet(str(explored[0] / "readings"))
    assert {
        ("gas_mw", "double"),
        ("gas_cogen", "string"),
        (" Batterie", "double"),
    } < set(readings_df.dtypes)
    assert sorted(readings_df.select("row_index", "file_name", "gas_mw").collect())[
        3:5
    ] == [
        (4, "a.xls", None),
        (6, "b +.xls", 60),
    ]


def test_reports_unparseable_dates(spark, explored):
    report_df = spark.read.parquet(str(explored[0] / "unreadable_dates"))
    assert report_df.collect() == [("b +.xls", "bientôt", 1)]


def test_data_card_contents(explored):
    text = (explored[0] / "data_card.yaml").read_text("utf-8")
    card = yaml.safe_load(text)
    assert "Gaz brûlé" in text
    assert list(card) == ["name", "version", "created", "domain", "period", "data"]
    assert (card["name"], card["version"]) == ("trial", "1.0")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", card["created"])

    features = card["data"].pop("feature_list")
    assert card["data"] == {"instance_count": 8, "feature_count": 13}
    assert list(features)[3:7] == ["Consommation", "Gaz", "Gaz - Cogén.", " Batterie"]
    assert features["Gaz"]["sample"] == [10, 20, 30, 60, 70]
    assert list(features["Consommation"]["stats"].items())[6:] == [
        ("mean", 450),
        ("std", pytest.approx(244.948974)),
        ("min", 100),
        ("25%", 275),
        ("50%", 450),
        ("75%", 625),
        ("max", 800),
    ]
    assert features[" Batterie"]["stats"]["unique_count"] == 3
    assert features["Gaz - Cogén."] == {
        "description": "",
        "type": "object",
        "stats": {
            "count": 8,
            "unique_count": 4,
            "duplicate_count": 4,
            "duplicate_ratio": 0.5,
            "missing_count": 0,
            "missing_ratio": 0,
        },
        "sample": ["ND", "7", "5", "9"],
    }


def test_rerun_after_interruption_leaves_no_partial_or_duplicate_output(explored):
    output_dir, totals, run_job = explored
    part_file = next((output_dir / "readings").glob("*.parquet"))
    (output_dir / "readings" / "part-left-over.parquet").write_bytes(
        part_file.read_bytes()
    )
    (output_dir / "annual" / "part-cut-short.parquet").write_bytes(b"PAR1")
    (output_dir / "_data_card.yaml.draft").write_text("name: tri")
    assert run_job() == totals
    assert not (output_dir / "_data_card.yaml.draft").exists()


def test_invalid_input_writes_no_output(spark, tmp_path):
    pattern = write_exports(tmp_path / "in", {"a.xls": FILES["a.xls"]})
    with pytest.raises(FileNotFoundError, match="No export file matches"):
        explore(spark, f"{tmp_path}/in/*.csv", str(tmp_path / "out"))
    with pytest.raises(ValueError, match="Fioul"):
        explore(spark, pattern, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_preserves_row_order_across_input_splits(spark, tmp_path):
    lines = [" " * 90, "|" * 90, "Consommation", *map(str, range(300))]
    pattern = write_exports(tmp_path, {"b.xls": lines, "a.xls": lines})
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        with read_exports(spark, pattern).table(
            {"load": "Consommation"}, ["load"]
        ) as df:
            rows = df.collect()
    expected = [(i, "a.xls" if i < 300 else "b.xls", i % 300) for i in range(600)]
    assert sorted(rows) == expected


def test_large_export_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    files = {
        "grid_final_é.xls": [
            "",
            "Consommation|a.`b`|A.`B`",
            *(f"{i}|é|1" for i in range(50)),
        ]
    }
    lines_df = create_small_dataframe(
        spark,
        (row.values() for row in make_export_lines(files, 7)),
        SCHEMAS["export_lines"],
    )
    restore_files(lines_df, str(tmp_path / "files"), lines_per_volume=5)

    chunk_paths = sorted((tmp_path / "files").rglob("*.txt"))
    assert len(chunk_paths) == 11
    assert (
        chunk_paths[0]
        .read_bytes()
        .startswith(b"\nConsommation\ta.`b`\tA.`B`\n0\t\xe9\t1\n")
    )

    exports = read_exports(spark, restored_pattern(str(tmp_path / "files")))
    columns = exports.column_names()
    with exports.table(
        columns, ParsedExports(exports).numeric_columns()
    ) as combined_df:
        saved_df = save_table(combined_df, str(tmp_path / "table"))
    assert sorted(saved_df.collect()) == [
        (i, "grid_final_é.xls", i, "é", 1) for i in range(50)
    ]
    assert (
        get_stored_headers(spark.read.parquet(str(tmp_path / "table")).schema)
        == columns
    )


def test_parsed_exports_return_numbers_or_strings_without_reparsing(spark, tmp_path):
    files = {"grid_final_a.xls": ["Consommation|a|b|c", "1|7.0|2|NA", "|8|ND", "3"]}
    parsed = ParsedExports(read_exports(spark, write_exports(tmp_path / "in", files)))
    # The only non-numeric value in column b is in a row that gets dropped.
    assert parsed.numeric_columns() == {"load_mw", "a", "c"}

    columns = {name: name for name in ("a", "b", "absent")}
    numeric_df = parsed.table(columns, columns)
    string_df = parsed.table(columns, ())
    assert sorted(numeric_df.drop("file_name").collect()) == [
        (0, 7, 2, None),
        (2, *[None] * 3),
    ]
    assert min(string_df.drop("file_name").collect()) == (0, "7.0", "2", None)
    assert all(path.endswith(".parquet") for path in string_df.inputFiles())


def test_imported_files_are_archived_losslessly_and_queryable(spark, tmp_path):
    pattern = write_exports(tmp_path / "in", FILES)
    data_dir = str(tmp_path / "data")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        counts = import_exports(spark, pattern, data_dir).collect()
    assert counts == [("export_lines", 14), ("grid_readings", 8)]
    lines = sorted(read_table(spark, data_dir, "export_lines").collect())
    assert [line.asDict() for line in lines] == make_export_lines(FILES)[:14]
    assert annual_energy(spark, data_dir).select("obs_year", "gas_twh").collect() == [
        (2019, 30e-6),
        (2020, 90e-6),
    ]


def test_import_rejects_duplicate_file_names(spark, tmp_path):
    for subdir in ("one", "two"):
        write_exports(tmp_path / subdir, FILES)
    with pytest.raises(ValueError, match="2 files are named a.xls"):
        import_exports(spark, f"{tmp_path}/*/a.xls", str(tmp_path / "data"))


def test_resolves_column_name_collisions():
    headers = ["Gaz", "Note", "note", "NOTE", "gas_mw", "row_index"]
    assert assign_column_names(headers, known={"note": "note"}) == {
        "note": "note",
        "gas_mw": "Gaz",
        "Note (2)": "Note",
        "NOTE (3)": "NOTE",
        "gas_mw (2)": "gas_mw",
        "row_index (2)": "row_index",
    }


def test_negative_values_stack_below_the_axis(spark):
    bar_df = create_small_dataframe(
        spark, [(5, -2, 3, 0, None)], columns_ddl("abcde", "double")
    )
    bands_df = stack_series(bar_df, [], {name: name for name in bar_df.columns}).select(
        "lower", "upper"
    )
    assert bands_df.collect() == [(0, 5), (-2, 0), (5, 8), (-2, -2), (-2, -2)]


def test_rows_scans_files_without_row_numbering_or_shuffle(spark, tmp_path):
    with read_exports(spark, write_exports(tmp_path, FILES)).rows(["Gaz"]) as df:
        plan = get_query_plan(df)
    assert "Scan text" in plan
    assert not re.search(r"row_index|rows_before|Window|\) Exchange", plan)


def test_rejects_files_modified_between_scans(spark, tmp_path):
    exports = read_exports(
        spark, write_exports(tmp_path, {"a.xls": ["Consommation", "12345"]})
    )
    write_exports(tmp_path, {"a.xls": ["Consommation", "1", "2", "3"]})
    with exports.rows() as df, pytest.raises(
        PySparkException, match="changed between two scans"
    ):
        df.collect()


def test_handles_thousands_of_columns(spark, tmp_path):
    def make_wide_export(prefix: str) -> list[str]:
        extra_headers = "|".join(f"{prefix}{i}" for i in range(700))
        return [
            f"{extra_headers}|Date|Consommation|Gaz",
            "7|" * 700 + "2020-01-01|5|2000000",
        ]

    files = {
        f"grid_final_2020_{prefix}.xls": make_wide_export(prefix) for prefix in "abc"
    }
    data_dir = write_tables(tmp_path, export_lines=make_export_lines(files))
    chart_df = export_queries.annual_production_mix(spark, data_dir)
    assert chart_df.where("twh > 0").select("source_name", "twh").collect() == [
        ("Gaz", 3)
    ]
    card_df = export_queries.export_data_card(spark, data_dir).where(
        "column_name = 'c699'"
    )
    assert card_df.select(
        "column_position", "present_count", "missing_count"
    ).first() == (2103, 1, 2)
    assert export_queries.load_exports(spark, data_dir, f"{tmp_path}/out").count() == 3
    assert len(spark.read.parquet(f"{tmp_path}/out/readings").columns) == 2105
    ingested = stream_export_ingest(spark, data_dir).collect()
    assert [row.present_cells for row in ingested] == [703] * 3


def test_supports_custom_export_format(spark, tmp_path):
    lines = [
        "Date;Prévu;Œuvre",
        ";;",
        "2021-03-01;;9",
        "2021-03-01;1;4e6",
        "01/03/2022;ND;x",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines), "utf-8")
    export_format = ExportFormat(
        ";", "UTF-8", required="Prévu", measures=("Œuvre",), interval_minutes=15
    )
    explore(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", form=export_format)
    assert sorted(spark.read.parquet(f"{tmp_path}/out/periods").collect()) == [
        ("Œuvre", "month", 3, 2, 1, 1.0, 4e6),
        ("Œuvre", "year", 2021, 1, 1, 1.0, 4e6),
        ("Œuvre", "year", 2022, 1, 0, 0.0, None),
    ]
    previews_df = spark.read.parquet(f"{tmp_path}/out/previews")
    assert sorted(previews_df.select("stage", "row_index", "load_text").collect()) == [
        ("kept", 1, "1"),
        ("kept", 2, "ND"),
        ("loaded", 0, None),
        ("loaded", 1, "1"),
        ("loaded", 2, "ND"),
    ]


def test_validates_new_files_against_saved_data_card(spark, explored, tmp_path):
    lines = ["Consommation|Gaz|Neuf", "100|9|x", "800|71", "450|ND", "450|NA", "|-5"]
    pattern = write_exports(tmp_path / "in", {"new.xls": lines})
    report_df = validate_files(
        spark, pattern, str(explored[0] / "data_card.yaml"), str(tmp_path)
    )
    results_by_column = {row.column_name: row[2:] for row in report_df.collect()}
    assert results_by_column["Consommation"] == ("both", 4, 0, 0, 0, 0, True)
    assert results_by_column["Gaz"] == ("both", 4, 1, 1, 1, 1, False)
    assert results_by_column["Neuf"] == ("file_only", 4, 3, 0, 0, 0, False)
    assert results_by_column["Date"] == ("card_only", 4, 4, 0, 0, 0, False)


def test_series_spans_files_and_later_file_takes_precedence(spark, tmp_path):
    header = "Date|Heures|Consommation|Gaz"
    files = {
        "a.xls": [
            header,
            "2019-12-31|12:00|1|5",
            "2020-01-01|12:00|2|5",
            "2020-01-01|12:15|9",
        ],
        "b.xls": [
            header,
            "01/01/2020|12:00|3",
            "2020-01-01|12:00|ND",
            "2020-01-01|noon|9",
        ],
        "c.xls": [header, "2020-01-01|12:00|9"],
    }
    file_sites_df = create_small_dataframe(
        spark, [("a.xls", 7), ("b.xls", 7)], SCHEMAS["file_sites"]
    )
    sites_df = create_small_dataframe(
        spark, [(7, "Seven")], "site_id bigint, site_name string"
    )
    pattern = write_exports(tmp_path / "in", files)
    series_df = import_series(spark, pattern, file_sites_df, sites_df, str(tmp_path))
    actual_df = series_df.select(
        "slot", "site_name", "file_count", "load_mw", "gas_mw", "lag_1d_mw"
    )
    assert sorted(actual_df.collect()) == [
        (datetime(2019, 12, 31, 12), "Seven", 1, 1, 5, None),
        (datetime(2020, 1, 1, 12), "Seven", 2, 3, None, 1),
    ]
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/quarantine").orderBy("row_index").collect()
    )
    expected_reasons = [
        "off_the_half_hour",
        "load_not_a_number",
        "bad_slot",
        "unmapped_file",
    ]
    assert [row.reason for row in quarantined_rows] == expected_reasons
