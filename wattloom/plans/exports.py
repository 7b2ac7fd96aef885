"""Queries that build tables, charts and a data card from export files.

Delivered files are archived as tables of lines. Each query restores the files and reads them
exactly as the jobs in :mod:`wattloom.jobs` read a folder of new exports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from wattloom.columns import HEADERS, NUMERIC_COLUMNS
from wattloom.jobs.checking import REPORT_SCHEMA, validate_files
from wattloom.jobs.exploration import compute_daily_totals, explore, build_previews
from wattloom.jobs.importing import import_series
from wattloom.jobs.study import fingerprint, run_stage, run_study
from wattloom.jobs.training import CANDIDATE_LEARNERS
from wattloom.models.base import Learner
from wattloom.operators.cards import CardMetadata, build_export_entries, save_card
from wattloom.operators.rollups import annual_mix, build_monthly_mix
from wattloom.sources.archive import LIVE_EXPORTS_GLOB, restore_files, restored_pattern
from wattloom.sources.exports import Exports, list_files, read_exports
from wattloom.sources.files import matching, make_unique_path
from wattloom.sources.parsed import ParsedExports
from wattloom.sources.tables import (
    read_table,
    save_table,
    create_small_dataframe,
    table_path,
)
from wattloom.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    create_scratch_folder,
)


def _restore_archive(
    spark: SparkSession, data_dir: str, archive_table: str = "export_lines"
) -> str:
    restore_folder = f"{create_scratch_folder(spark, 'exports')}/files"
    restore_files(read_table(spark, data_dir, archive_table), restore_folder)
    return restore_folder


def _read_final_exports(spark: SparkSession, data_dir: str) -> Exports:
    return read_exports(spark, restored_pattern(_restore_archive(spark, data_dir)))


def _write_data_card(exports: Exports, data_dir: str, path: str) -> DataFrame:
    dictionary = read_table(exports.spark, data_dir, "column_dictionary")
    entries = checkpointed(build_export_entries(exports, dictionary))
    save_card(entries, CardMetadata(), path)
    return entries


def load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rows that have a consumption value from all final exports, regardless of schema.

    The ``readings`` table is saved with the union of all files' columns, each typed as numeric if
    all of its values are. The returned DataFrame uses the stored readings' fixed schema instead.
    """
    parsed = ParsedExports(_read_final_exports(spark, data_dir))
    combined = parsed.table(parsed.columns, parsed.numeric_columns())
    save_table(
        combined, f"{resolve_output_folder(spark, output_dir, 'load_exports')}/readings"
    )
    return parsed.table(HEADERS, NUMERIC_COLUMNS)


def preview_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows as loaded, and the first ten that have a consumption value."""
    return build_previews(_read_final_exports(spark, data_dir))


def annual_production_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build stacked chart data of TWh per year and source. Report rows with invalid dates."""
    output_folder = resolve_output_folder(spark, output_dir, "production_mix")
    return annual_mix(
        compute_daily_totals(_read_final_exports(spark, data_dir), output_folder)
    )


def monthly_production_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build stacked chart data of mean MW per month and source. Report rows with invalid dates."""
    output_folder = resolve_output_folder(spark, output_dir, "production_mix")
    return build_monthly_mix(
        compute_daily_totals(_read_final_exports(spark, data_dir), output_folder)
    )


def export_data_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe every column of the exports, and save the description as ``data_card.yaml``."""
    output_folder = resolve_output_folder(spark, output_dir, "export_data_card")
    entries = _write_data_card(
        _read_final_exports(spark, data_dir),
        data_dir,
        f"{output_folder}/data_card.yaml",
    )
    return entries.withColumn("sample_values", array_join("sample", "|")).drop("sample")


def check_against_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each live export's columns, types and ranges against the final exports' data card."""
    restore_folder = _restore_archive(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "card_check")
    card_path = f"{output_folder}/data_card.yaml"
    live_pattern = restored_pattern(restore_folder, LIVE_EXPORTS_GLOB)
    _write_data_card(
        read_exports(spark, restored_pattern(restore_folder)), data_dir, card_path
    )
    if not matching(spark, live_pattern):
        return save_table(
            create_small_dataframe(spark, [], REPORT_SCHEMA), f"{output_folder}/report"
        )
    return validate_files(spark, live_pattern, card_path, output_folder)


def import_site_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each site's final exports into one series, keeping the latest file's row per slot."""
    return import_series(
        spark,
        restored_pattern(_restore_archive(spark, data_dir, "series_lines")),
        read_table(spark, data_dir, "file_sites"),
        read_table(spark, data_dir, "grid_sites"),
        resolve_output_folder(spark, output_dir, "site_series"),
    )


def exploration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploration job, and return a count and a control total for each output."""
    return explore(
        spark,
        restored_pattern(_restore_archive(spark, data_dir)),
        resolve_output_folder(spark, output_dir, "exploration"),
        dictionary=read_table(spark, data_dir, "column_dictionary"),
    )


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Learner] = CANDIDATE_LEARNERS,
    file_sites: DataFrame | None = None,
) -> DataFrame:
    """Run exploration, transformation and training in order, and report on each stage.

    A rerun with the same ``output_dir`` resumes from the first incomplete stage. The restored
    files are also kept there, as every run would otherwise treat them as new input. ``candidates``
    may be tuned models, and ``file_sites`` maps files to the site whose series they belong to.
    """
    output_folder = resolve_output_folder(spark, output_dir, "study")

    def restore_exports(stage_folder: str) -> dict:
        path = make_unique_path(stage_folder, "files")
        restore_files(read_table(spark, data_dir, "export_lines"), path)
        return {"pattern": restored_pattern(path)}

    archive_fingerprint = fingerprint(
        list_files(spark, table_path(data_dir, "export_lines"))
    )
    return run_study(
        spark,
        run_stage(
            spark, output_folder, "exports", archive_fingerprint, restore_exports
        ).outcome["pattern"],
        output_folder,
        dictionary=read_table(spark, data_dir, "column_dictionary"),
        candidates=candidates,
        file_sites=file_sites,
    )
