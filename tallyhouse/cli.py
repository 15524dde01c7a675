"""Run the library's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.rules import SchemaDriftError
from tallyhouse.plans.corrections import team_table
from tallyhouse.plans.corrections.merge import get_batting_table, merge_feed
from tallyhouse.plans.costs.exports import (
    BillingExport,
    summarize_exports,
    merge_exports,
)
from tallyhouse.plans.costs.report import cost_report
from tallyhouse.plans.datasets import BATTING, DATASETS, SALARIES
from tallyhouse.plans.deliveries.evolution import load_with_schema_evolution
from tallyhouse.plans.efficiency.jobs import (
    efficiency_from_catalog,
    efficiency_from_landing,
)
from tallyhouse.plans.efficiency.report import payroll_totals
from tallyhouse.plans.ingestion.catalog import Zone, publish_lake, register, table_name
from tallyhouse.plans.ingestion.daily import IngestionError, ingest_with_retries
from tallyhouse.reports import all_reports
from tallyhouse.session import build_session
from tallyhouse.sources import folders
from tallyhouse.sources.curated import replace_table
from tallyhouse.sources.landing import read_deliveries
from tallyhouse.sources.partitions import TARGET_FILE_BYTES, compact_small_files
from tallyhouse.streaming.jobs import JOBS, keyed_tables, start_job

log = logging.getLogger(__name__)

DEFAULT_SHOW_ROWS = 100


def ingest(args: argparse.Namespace) -> None:
    """Validate the five landing CSV tables and overwrite their curated Parquet tables."""
    spark = build_session()
    retry_options = {"retries": args.retries, "wait_seconds": args.wait_seconds}
    _write_or_show(
        ingest_with_retries(
            spark, args.landing, args.curated, multiline=args.multiline, **retry_options
        )
    )
    if args.schema:
        for dataset in DATASETS:
            register(spark, dataset, args.curated, args.schema)


def publish(args: argparse.Namespace) -> None:
    """Write landing tables to the raw and curated zones, and register both and the efficiency view in the catalog."""
    zones = Zone(args.raw, args.raw_schema), Zone(args.curated, args.curated_schema)
    _write_or_show(publish_lake(build_session(), args.landing, *zones, args.multiline))


def load(args: argparse.Namespace) -> None:
    """Load a directory of CSV files, named after their datasets, without a declared schema."""
    _write_or_show(
        load_with_schema_evolution(
            read_deliveries(build_session(), args.inbox), args.output
        )
    )


def compact(args: argparse.Namespace) -> None:
    """Compact the small files of a partitioned Parquet table."""
    _write_or_show(
        compact_small_files(
            build_session(), args.table, args.partition_by, args.target_bytes
        )
    )


def efficiency(args: argparse.Namespace) -> None:
    """Report batting rates and home runs per million of payroll, latest season first."""
    spark = build_session()
    if args.landing:
        teams = efficiency_from_landing(spark, args.landing, multiline=args.multiline)
    elif args.schema:
        teams = efficiency_from_catalog(
            spark, *[table_name(table, args.schema) for table in (BATTING, SALARIES)]
        )
    else:
        teams = efficiency_from_catalog(
            spark,
            *[register(spark, table, args.curated) for table in (BATTING, SALARIES)],
        )
    _write_or_show(teams, args.output, args.rows)


def costs(args: argparse.Namespace) -> None:
    """Analyze a billing CSV: breakdowns, monthly trend, tag audit and savings."""
    metrics = cost_report(
        build_session(), args.ledger, args.output, args.multiline, args.date_format
    )
    if args.output:
        replace_table(metrics, f"{args.output}/figures")
    else:
        _write_or_show(metrics)


def exports(args: argparse.Namespace) -> None:
    """Merge billing exports with different date formats and sub-cent amounts into one ledger table."""
    merged = merge_exports(
        build_session(),
        [BillingExport(*export) for export in args.export],
        args.ledger,
        args.multiline,
    )
    _write_or_show(summarize_exports(merged))


def merge(args: argparse.Namespace) -> None:
    """Merge a Parquet change feed into the curated batting table."""
    spark = build_session()
    batting = get_batting_table(spark, args.curated)
    _write_or_show(
        merge_feed(batting, spark.read.parquet(args.feed)).groupBy("outcome").count()
    )
    if args.compact:
        batting.compact()
    if args.schema:
        register(spark, BATTING, args.curated, args.schema)


def refresh(args: argparse.Namespace) -> None:
    """Refresh the team table from changes merged into curated batting, or build it if it does not exist."""
    spark = build_session()
    teams = team_table.get_team_table(spark, args.teams)
    batting = get_batting_table(spark, args.curated)
    payroll = payroll_totals(SALARIES.read_curated(spark, args.curated))
    if args.rebuild or not folders.glob_paths(spark, teams.path, "*=*"):
        team_table.rebuild(teams, BATTING.read_curated(spark, args.curated), payroll)
    _write_or_show(
        team_table.refresh(teams, batting, payroll).groupBy("changed").count()
    )
    if args.compact:
        teams.compact()


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    spark = build_session()
    start_job(
        spark, args.job, args.inbox, args.lake, args.curated, args.until_drained
    ).awaitTermination()
    if args.compact:
        for table in keyed_tables(spark, args.job, args.lake):
            table.compact()


def report(args: argparse.Namespace) -> None:
    """Run one report over a directory of raw Parquet tables."""
    report_func = all_reports()[args.name]
    defaults = _get_parameter_defaults(report_func)
    options = {}
    for name, _, value in (option.partition("=") for option in args.set):
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has no option {name!r}; it has {list(defaults)}"
            )
        options[name] = (
            date.fromisoformat(value)
            if isinstance(defaults[name], date)
            else int(value)
        )
    _write_or_show(report_func(build_session(), args.data, **options), args.output)


def list_reports(_: argparse.Namespace) -> None:
    """List all reports with their options and descriptions."""
    for name, report_func in all_reports().items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_parameter_defaults(report_func).items()
        )
        print(f"{name}{options}: {inspect.getdoc(report_func)}")


def _get_parameter_defaults(func: Callable) -> dict[str, object]:
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _write_or_show(
    rows: DataFrame, output: str | None = None, num_rows: int = DEFAULT_SHOW_ROWS
) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable,
        reads_csv: bool = False,
        writes_output: bool = False,
        upserts: bool = False,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if reads_csv:
            command.add_argument(
                "--multiline",
                action="store_true",
                help="allow line breaks inside quoted fields",
            )
        if writes_output:
            command.add_argument(
                "--output", help="a new folder to write the whole result to, as Parquet"
            )
        if upserts:
            command.add_argument(
                "--compact",
                action="store_true",
                help="end by folding changes into plain Parquet",
            )
        return command

    command = add_command("ingest", ingest, reads_csv=True)
    command.add_argument(
        "--landing",
        required=True,
        help="folder with Batting.csv, Salaries.csv and the others",
    )
    command.add_argument(
        "--curated", required=True, help="folder for the curated tables"
    )
    command.add_argument(
        "--schema", help="catalog schema to register the tables in, such as curated"
    )
    command.add_argument(
        "--retries", type=int, default=2, help="times to start over after a failure"
    )
    command.add_argument(
        "--wait-seconds", type=float, default=300, help="pause before each retry"
    )

    command = add_command("publish", publish, reads_csv=True)
    command.add_argument(
        "--landing",
        required=True,
        help="folder with Batting.csv, Salaries.csv and the others",
    )
    for zone in ("raw", "curated"):
        command.add_argument(
            f"--{zone}", required=True, help=f"folder for the {zone} tables"
        )
        command.add_argument(
            f"--{zone}-schema",
            default=zone,
            help=f"catalog schema for the {zone} tables",
        )

    command = add_command("load", load)
    command.add_argument(
        "--inbox", required=True, help="folder with the CSV files, at any depth"
    )
    command.add_argument(
        "--output", required=True, help="folder for the tables, which a rerun replaces"
    )

    command = add_command("compact", compact)
    command.add_argument("--table", required=True, help="folder of the table")
    command.add_argument(
        "--partition-by", default="yearid", help="its partition column"
    )
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim at",
    )

    command = add_command("efficiency", efficiency, reads_csv=True, writes_output=True)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landing", help="read unvalidated CSV, and leave out teams without a payroll"
    )
    source.add_argument(
        "--curated", help="read curated tables, and keep teams without a payroll"
    )
    source.add_argument(
        "--schema", help="read the curated tables registered in this catalog schema"
    )
    command.add_argument("--rows", type=int, default=15, help="rows to show")

    command = add_command("costs", costs, reads_csv=True)
    command.add_argument("--ledger", required=True, help="billing CSV file or folder")
    command.add_argument(
        "--date-format", help="how dates are written if not as ISO, such as MM/dd/yyyy"
    )
    command.add_argument(
        "--output",
        help="folder for the report's Parquet tables, which a rerun replaces",
    )

    command = add_command("exports", exports, reads_csv=True)
    command.add_argument(
        "--export",
        required=True,
        action="append",
        nargs=3,
        metavar=("NAME", "CSV", "DATE_FORMAT"),
    )
    command.add_argument(
        "--ledger",
        required=True,
        help="folder for the merged ledger, which a rerun replaces",
    )

    command = add_command("merge", merge, upserts=True)
    command.add_argument(
        "--feed", required=True, help="Parquet file or folder of messages"
    )
    command.add_argument(
        "--curated", required=True, help="folder of the curated tables"
    )
    command.add_argument(
        "--schema", help="catalog schema whose batting table is to show the changes"
    )

    command = add_command("refresh", refresh, upserts=True)
    command.add_argument(
        "--curated", required=True, help="folder of the curated tables"
    )
    command.add_argument("--teams", required=True, help="folder of the team table")
    command.add_argument(
        "--rebuild",
        action="store_true",
        help="write it whole, as is needed after an ingestion",
    )

    command = add_command("stream", stream, upserts=True)
    command.add_argument("job", choices=JOBS)
    command.add_argument(
        "--inbox",
        required=True,
        help="folder that receives Parquet files, or CSV for salary-files",
    )
    command.add_argument(
        "--lake", required=True, help="folder for the job's table and checkpoint"
    )
    command.add_argument(
        "--curated",
        help="folder of the curated tables, whose salaries team-efficiency needs",
    )
    command.add_argument(
        "--until-drained", action="store_true", help="end once the job has caught up"
    )

    command = add_command("report", report, writes_output=True)
    command.add_argument(
        "name", choices=all_reports(), metavar="name", help="a name that 'list' prints"
    )
    command.add_argument(
        "--data",
        required=True,
        help="folder with batting.parquet, billing.parquet and the others",
    )
    command.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as as_of=2025-07-01",
    )

    add_command("list", list_reports)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on schema drift or ingestion failure, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except (IngestionError, SchemaDriftError) as exc:
        log.error("%s", exc)
        return 1
    return 0
