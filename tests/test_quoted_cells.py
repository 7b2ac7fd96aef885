"""Test importing synthetic files with quoted fields while retaining all source columns."""

from wattloom.functions.lines import ExportFormat
from wattloom.jobs import importing
from wattloom.operators.series import with_lags
from wattloom.sources.tables import create_small_dataframe

HEADER = "Date;Heures;Consommation;Remarque"
FILES = {
    "a.xls": ['2020-01-01;00:00;1;"a;1"', '2020-01-02;00:00;2;"a;2"'],
    "b.xls": [
        '2020-01-01;00:00;4;"b;1"',
        "2020-01-01;00:00;3;",
        "2020-01-01;00:00;ND;late",
    ],
}


def test_source_columns_are_joined_to_deduplicated_rows_after_lags(
    spark, tmp_path, monkeypatch
):
    def guarded_with_lags(points_df, lags):
        assert {dtype for _, dtype in points_df.dtypes} <= {"int", "bigint", "double"}
        return with_lags(points_df, lags)

    monkeypatch.setattr(importing, "with_lags", guarded_with_lags)
    for name, rows in FILES.items():
        (tmp_path / name).write_text("\n".join([HEADER, *rows]))
    file_sites_df = create_small_dataframe(
        spark, [(name, 7) for name in FILES], "file_name string, site_id bigint"
    )
    sites_df = create_small_dataframe(
        spark, [(7, "seven")], "site_id bigint, site_name string"
    )
    export_format = ExportFormat(";", quote='"')
    path_glob = f"{tmp_path}/*.xls"
    series_df = importing.import_series(
        spark,
        path_glob,
        file_sites_df,
        sites_df,
        f"{tmp_path}/out",
        export_format,
        True,
    )
    columns = ("file_name", "file_count", "load_mw", "lag_1d_mw", "delivered.Remarque")
    assert series_df.orderBy("slot").select(*columns).collect() == [
        ("b.xls", 2, 3, None, None),
        ("a.xls", 1, 2, 3, "a;2"),
    ]
