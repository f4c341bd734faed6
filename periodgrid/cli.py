"""Run the scheduled refresh, or any other job, from a shell or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from periodgrid.errors import MissingSettingError, PublishError
from periodgrid.functions.dates import DateFormat
from periodgrid.jobs import JOB_GROUPS, JOBS, Job
from periodgrid.plans.extracts import COLUMN_NAMES, SourceDatabases
from periodgrid.plans.refresh import catalog_target, database_target, refresh
from periodgrid.plans.snapshot import SNAPSHOT_NAME
from periodgrid.report_pack import write_report_pack
from periodgrid.session import build_session
from periodgrid.sources.database import Database
from periodgrid.streaming.runner import Pace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("periodgrid").setLevel(logging.INFO)
    spark = build_session(f"periodgrid {options.command}")
    try:
        options.run(spark, options)
    except (MissingSettingError, PublishError) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="periodgrid", description=__doc__)
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="{list,refresh,pack,JOB}"
    )
    subparsers.add_parser("list", help="name and describe every job")

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="rebuild the reporting table",
        description=_get_job_summary(refresh),
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of Parquet source tables")
    source_group.add_argument(
        "--queries",
        type=Path,
        help="folder of SQL files for the planning and clinical databases",
    )
    refresh_parser.add_argument(
        "--target",
        required=True,
        help="folder for the table, its quarantine and the run log",
    )
    refresh_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="reporting date, as yyyy-mm-dd",
    )
    refresh_parser.add_argument(
        "--table", default=SNAPSHOT_NAME, help="name of the reporting table"
    )
    refresh_parser.add_argument(
        "--databases",
        type=Path,
        help="TOML file of planning, clinical and reporting connections",
    )
    refresh_parser.add_argument(
        "--require-unique-keys",
        action="store_true",
        help="fail if an input repeats a key",
    )
    refresh_parser.add_argument(
        "--date-format",
        nargs="+",
        action="append",
        default=[],
        metavar=("EXTRACT", "PATTERN"),
        help="how an extract writes its dates, such as: fetch_budget dd/MM/yyyy",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    pack_parser = subparsers.add_parser(
        "pack",
        help="write the weekly reports",
        description=_get_job_summary(write_report_pack),
    )
    pack_parser.add_argument(
        "--source", required=True, help="folder of Parquet source tables"
    )
    pack_parser.add_argument("--target", required=True, help="folder for the reports")
    pack_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="reporting date, as yyyy-mm-dd",
    )
    pack_parser.set_defaults(run=_run_pack)

    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each job parameter of a supported type."""
    parser.add_argument(
        "--source", required=True, help="folder of Parquet source tables"
    )
    parser.add_argument(
        "--output",
        help="new folder to write the result to; without it the first rows are shown",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name == "target":
            parser.add_argument(
                flag,
                help="folder of the job's stored tables; without it they are not kept",
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="most source files in one batch"
            )
            parser.add_argument(
                "--every-seconds",
                type=int,
                help="keep polling instead of ending once caught up",
            )
        else:
            _add_typed_option(parser, flag, parameter.default)
    parser.set_defaults(run=_run_job)


def _add_typed_option(
    parser: argparse.ArgumentParser, flag: str, default: object
) -> None:
    example, nargs = (
        (default[0], "+") if isinstance(default, tuple) else (default, None)
    )
    if isinstance(example, date):
        # Require dates, or a scheduled run that omits one would keep producing the default date's report.
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            nargs=nargs,
            required=True,
            help=f"such as {example}",
        )
    elif isinstance(example, int | float | Decimal | str):
        parser.add_argument(
            flag,
            type=type(example),
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(options.files_per_batch, options.every_seconds)
    result = job(spark, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    db_configs = (
        tomllib.loads(options.databases.read_text(encoding="utf-8"))
        if options.databases
        else {}
    )
    databases = {
        role: Database(spark, config.pop("url", None), config)
        for role, config in db_configs.items()
    }
    source = options.source
    if options.queries:
        source = SourceDatabases(
            databases.get("planning"), databases.get("clinical"), options.queries
        )
    if "reporting" in databases:
        table = database_target(databases["reporting"], options.table)
    else:
        table = catalog_target(spark, options.target, options.table)
    date_formats = {
        name: DateFormat(tuple(patterns), trim=True)
        for name, *patterns in options.date_format
    }
    if not all(
        name in COLUMN_NAMES and date_format.patterns
        for name, date_format in date_formats.items()
    ):
        raise MissingSettingError(
            f"--date-format takes one of {', '.join(COLUMN_NAMES)}, and then its patterns"
        )
    refresh(
        spark,
        source,
        options.target,
        options.as_of,
        table,
        options.require_unique_keys,
        date_formats,
    )


def _run_pack(spark: SparkSession, options: argparse.Namespace) -> None:
    write_report_pack(spark, options.source, options.target, options.as_of)


def _list_jobs() -> None:
    for title, jobs in JOB_GROUPS.items():
        print(title)
        for job in jobs:
            print(f"  {job.__name__:31}{_get_job_summary(job)}")


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
