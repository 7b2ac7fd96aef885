"""Command-line interface to process export files, apply a saved model or run a named query."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from wattloom.catalog import all_queries, get_query_description, writes_output
from wattloom.functions.lines import ExportFormat
from wattloom.jobs.checking import validate_files
from wattloom.jobs.exploration import explore
from wattloom.jobs.importing import import_exports
from wattloom.jobs.scoring import score_readings, with_coordinates
from wattloom.jobs.study import run_study
from wattloom.operators.cards import CardMetadata
from wattloom.session import build_session
from wattloom.sources.tables import save_table
from wattloom.streaming.ingest import ExportIngest, read_export_stream


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    run_parser = subparsers.add_parser(
        "run", help="run a named query on the stored tables"
    )
    run_parser.add_argument("query", choices=sorted(all_queries()), metavar="query")
    run_parser.add_argument("--data", required=True, help="folder of the stored tables")
    run_parser.add_argument(
        "--output", help="folder for the result and for all that the query saves"
    )
    run_parser.set_defaults(action=_run_query_command)

    for name, handler, help_text in (
        (
            "explore",
            _run_explore_command,
            "load export files and write previews, charts and a data card",
        ),
        (
            "study",
            _run_study_command,
            "explore, transform and train, resuming an unfinished study",
        ),
    ):
        subparser = subparsers.add_parser(name, help=help_text)
        _add_file_options(subparser)
        _add_format_options(subparser)
        subparser.add_argument(
            "--dictionary", help="Parquet table of header_text and description"
        )
        for field in fields(CardMetadata):
            subparser.add_argument(
                f"--{field.name}",
                default=field.default,
                help=f"{field.name} on the data card",
            )
        subparser.set_defaults(action=handler)

    check_parser = subparsers.add_parser(
        "check", help="check new export files against a saved data card"
    )
    _add_file_options(check_parser)
    _add_format_options(check_parser)
    check_parser.add_argument(
        "--card", required=True, help="a data_card.yaml that explore has written"
    )
    check_parser.set_defaults(action=_run_check_command)

    import_parser = subparsers.add_parser(
        "import", help="turn export files into stored tables"
    )
    _add_file_options(import_parser)
    _add_format_options(import_parser)
    import_parser.set_defaults(action=_run_import_command)
    for subparser in (subparsers.choices["study"], import_parser):
        subparser.add_argument(
            "--file-sites", help="Parquet table of file_name and site_id"
        )

    watch_parser = subparsers.add_parser(
        "watch", help="load export files as they arrive"
    )
    _add_file_options(watch_parser)
    _add_format_options(watch_parser)
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    watch_parser.set_defaults(action=_run_watch_command)

    score_parser = subparsers.add_parser(
        "score", help="apply a saved model to a table of readings"
    )
    score_parser.add_argument(
        "--model", required=True, help="a model folder that training has written"
    )
    score_parser.add_argument(
        "--readings", required=True, help="Parquet table with the model's features"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder for the predictions and scores"
    )
    score_parser.add_argument(
        "--sites", help="Parquet table of coordinates, if the readings have none"
    )
    score_parser.set_defaults(action=_run_score_command)
    return parser


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="pattern such as 'in/grid_final_*.xls'"
    )
    parser.add_argument("--output", required=True, help="folder for the results")


def _add_format_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--separator", help="the character between cells; a tab by default"
    )
    parser.add_argument(
        "--quote", help="the character that may enclose a cell; none by default"
    )
    parser.add_argument("--encoding", help="ISO-8859-1 by default")
    parser.add_argument(
        "--required", help="the header under which a row needs a cell to count"
    )
    parser.add_argument("--measures", nargs="+", help="the headers to chart")
    parser.add_argument(
        "--interval-minutes", type=float, help="the time that one row stands for"
    )
    parser.set_defaults(**asdict(ExportFormat()))


def _settings(settings_cls: type, options: argparse.Namespace):
    """Instantiate a dataclass from the CLI options that match its field names."""
    return settings_cls(
        *(getattr(options, field.name) for field in fields(settings_cls))
    )


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.query]
    output_kwargs = {"output_dir": options.output} if writes_output(query) else {}
    result_df = query(spark, options.data, **output_kwargs)
    return (
        save_table(result_df, f"{options.output}/result")
        if options.output
        else result_df
    )


def _build_exploration_args(spark: SparkSession, options: argparse.Namespace) -> tuple:
    metadata = _settings(CardMetadata, options)
    export_format = _settings(ExportFormat, options)
    return (
        options.files,
        options.output,
        metadata,
        _read_optional_table(spark, options.dictionary),
        export_format,
    )


def _run_explore_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return explore(spark, *_build_exploration_args(spark, options))


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    file_sites_df = _read_optional_table(spark, options.file_sites)
    return run_study(
        spark, *_build_exploration_args(spark, options), file_sites=file_sites_df
    )


def _run_check_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    export_format = _settings(ExportFormat, options)
    return validate_files(
        spark, options.files, options.card, options.output, export_format
    ).where("NOT passed")


def _run_import_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    file_sites_df = _read_optional_table(spark, options.file_sites)
    export_format = _settings(ExportFormat, options)
    return import_exports(
        spark, options.files, options.output, file_sites_df, export_format
    )


def _run_watch_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = ExportIngest(spark, options.output, _settings(ExportFormat, options))
    lines_df = read_export_stream(spark, options.files, job.form)
    if options.every:
        job.start(lines_df, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(lines_df)
    return job.result().groupBy("file_name").count()


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    readings_df = spark.read.parquet(options.readings)
    if options.sites:
        readings_df = with_coordinates(readings_df, spark.read.parquet(options.sites))
    score_readings(options.model, readings_df, options.output)
    return spark.read.parquet(f"{options.output}/scores")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:24} {get_query_description(query)}"
                for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    options.action(build_session(options.master), options).show(truncate=40)
