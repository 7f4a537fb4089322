"""Command-line interface, with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.exports import export_tables
from cupel.catalog import register_views, superseded_folders
from cupel.named import named_queries
from cupel.plans.daily import run_daily_build
from cupel.plans.gated import (
    ModelOutcome,
    run_gated_staff_build,
    run_gated_ticket_build,
)
from cupel.plans.inputs import ModelInputs
from cupel.plans.reports import refresh_reports
from cupel.quality.rules import ERROR
from cupel.session import build_session
from cupel.sources.csv_export import export_csv
from cupel.sources.tables import Warehouse
from cupel.streaming.jobs import JOB_NAMES, StreamingJobs

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("cupel").setLevel(logging.INFO)
    spark = spark or build_session(settings=dict(options.conf))
    return options.run(spark, options) or 0


def _daily_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land new pages, then build and test silver and gold; repeat it to resume."""
    run_daily_build(spark, options.input, options.warehouse, options.run_time).show(
        truncate=False
    )


def _staff_build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build staff and its cross-reference, stopping at the first model that fails a test."""
    raw_users = ModelInputs(spark, options.input).raw("raw_users")
    warehouse = Warehouse(spark, options.warehouse)
    return _report_gate_results(
        run_gated_staff_build(warehouse, raw_users, options.run_time)
    )


def _ticket_build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build silver and gold tickets, leaving gold as it is if silver fails a test."""
    raw_tickets = ModelInputs(spark, options.input).raw("raw_tickets")
    warehouse = Warehouse(spark, options.warehouse)
    return _report_gate_results(
        run_gated_ticket_build(warehouse, raw_tickets, options.run_time)
    )


def _report_gate_results(outcomes: Sequence[ModelOutcome]) -> int:
    for outcome in outcomes:
        print(f"{outcome.model}: {outcome.status}, {outcome.row_count} rows")
    return int(any(outcome.status == ERROR for outcome in outcomes))


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the standing reports from a built warehouse."""
    print(
        "Refreshed",
        *refresh_reports(Warehouse(spark, options.warehouse), options.run_time),
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export input or bronze tables as CSV, with a dictionary of their columns."""
    result = export_tables(
        spark, ModelInputs(spark, options.input).find(options.prefix), options.output
    )
    print("Exported", *sorted(result.tables))
    return int(bool(result.failures))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current as files arrive."""
    warehouse = Warehouse(spark, options.warehouse)
    jobs = StreamingJobs(
        warehouse, options.input, options.every, options.files_per_batch
    )
    getattr(jobs, options.job)().awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over the input tables."""
    query = named_queries()[options.name]
    optional_args = {"warehouse_dir": options.warehouse, "as_of": options.as_of}
    query_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} has no use for {', '.join(sorted(unsupported))}"
        )
    _export_or_show(query(spark, options.input, **query_kwargs), options.csv)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    register_views(Warehouse(spark, options.warehouse))
    _export_or_show(spark.sql(options.statement), options.csv)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no table needs any more."""
    for folder in superseded_folders(Warehouse(spark, options.warehouse)):
        print(folder)


def _export_or_show(df: DataFrame, csv_dir: str | None) -> None:
    if csv_dir:
        export_csv(df, csv_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, key=value",
        )
        for folder in folder_options:
            subparser.add_argument(
                f"--{folder}", required=True, help=f"the {folder} folder"
            )
        return subparser

    for name, handler in (
        ("daily", _daily_build),
        ("staff", _staff_build),
        ("ticket", _ticket_build),
    ):
        build_parser = add_command(f"{name}-build", handler, "input", "warehouse")
        build_parser.add_argument(
            "--run-time", required=True, type=_parse_utc_time, help="an ISO 8601 time"
        )

    reports_parser = add_command("reports", _reports, "warehouse")
    reports_parser.add_argument(
        "--run-time", required=True, type=_parse_utc_time, help="an ISO 8601 time"
    )

    export_parser = add_command("export", _export, "input", "output")
    export_parser.add_argument(
        "--prefix", default="", help="of the tables' names; by default, all"
    )

    stream_parser = add_command("stream", _stream, "input", "warehouse")
    stream_parser.add_argument("job", choices=JOB_NAMES)
    stream_parser.add_argument(
        "--every", help='such as "1 minute"; without it, stop once caught up'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _query, "input")
    query_parser.add_argument(
        "name", choices=list(named_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--warehouse", help="where to keep the tables that the query writes"
    )
    query_parser.add_argument("--as-of", type=_parse_utc_time, help="an ISO 8601 time")
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument("statement")
    for command_parser in (query_parser, sql_parser):
        command_parser.add_argument(
            "--csv", help="export all rows to this folder instead of showing some"
        )

    add_command("superseded", _superseded, "warehouse")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
