"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from airledger import audits, estimates, jobs, models, previews, reports, streaming
from airledger.session import build_session
from airledger.settings import DEFAULT_SETTINGS, RunSettings
from airledger.sources import Connection, Database, Source, Warehouse
from airledger.streaming.feed import DEFAULT_STREAM, StreamSettings

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (jobs, previews, audits, reports, estimates, models, streaming)
    for name in package.__all__
    # load_deliveries takes DataFrames, so it can only be called from Python.
    if name != "load_deliveries"
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its result as a line of JSON, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = _run(build_session(), args)
    except Exception as error:
        log.exception("%s failed", args.command)
        result = {"status": "failure", "error": str(error).partition("\n")[0]}
    print(json.dumps({"job": args.command, **result}))
    return 1 if result["status"] == "failure" else 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airledger",
        description="Load, audit and report on flight logbooks.",
        epilog="A database login comes from the environment: AIRLEDGER_SOURCE_USER and "
        "AIRLEDGER_SOURCE_PASSWORD, AIRLEDGER_STORE_USER and AIRLEDGER_STORE_PASSWORD.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "--output",
        help="a new folder for the result as Parquet; by default some rows are shown",
    )
    if "stream" in parameters:
        add("--source", required=True, help="the Parquet folder in which files arrive")
        add("--store", help="the warehouse folder to keep current, and to resume from")
        add(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
        add("--files-per-batch", type=int, default=DEFAULT_STREAM.files_per_batch)
    else:
        add("--source", required=True, help="a Parquet folder or a JDBC URL")
        add("--store", help="the stored tables: a warehouse folder or a JDBC URL")
        add(
            "--table",
            action="append",
            default=[],
            help="a name in a database, as OURS=THEIRS",
        )
    if "settings" in parameters:
        add(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="by default today",
        )
        add("--lag-days", type=int, default=DEFAULT_SETTINGS.lag_days)
        add("--creator-id", type=int, default=DEFAULT_SETTINGS.creator_id)
    for parameter in _get_keyword_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if value_type is bool:
            add(flag, action="store_true")
        else:
            nargs = "+" if get_origin(parameter.annotation) is Sequence else None
            converter = date.fromisoformat if value_type is date else value_type
            add(flag, type=converter, nargs=nargs, default=parameter.default)


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    job = COMMANDS[args.command]
    parameters = inspect.signature(job).parameters
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_parameters(job)
    }
    if "settings" in parameters:
        kwargs["settings"] = RunSettings(args.run_date, args.lag_days, args.creator_id)
    if "stream" in parameters:
        stream_settings = StreamSettings(
            args.store, args.interval, args.files_per_batch
        )
        result = job(spark, args.source, stream=stream_settings, **kwargs)
    else:
        result = job(spark, _tables(spark, args), **kwargs)

    if not isinstance(result, DataFrame):
        return {"status": result.status, "counts": result.counts}
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return {"status": "success"}


def _tables(spark: SparkSession, args: argparse.Namespace) -> Source:
    table_names = dict(pair.split("=", 1) for pair in args.table)
    source = args.source
    if source.startswith("jdbc:"):
        source = Database(spark, _build_connection("SOURCE", source), table_names)
    if args.store is None:
        return source
    if args.store.startswith("jdbc:"):
        return Database(
            spark, _build_connection("STORE", args.store), table_names, source
        )
    return Warehouse(spark, args.store, source)


def _build_connection(role: str, url: str) -> Connection:
    user, password = (
        os.environ.get(f"AIRLEDGER_{role}_{suffix}") for suffix in ("USER", "PASSWORD")
    )
    return Connection(url, user, password)
