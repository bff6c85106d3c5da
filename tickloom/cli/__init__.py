"""Run a job. TABLE is a folder or a catalog name; TOPIC is a folder or kafka://servers/name."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.cli.commands import COMMANDS
from tickloom.cli.options import OPTIONS, STORAGE_OPTIONS, TABLE_OPTIONS, UsageError
from tickloom.console import print_rows
from tickloom.session import build_session
from tickloom.sources.lakehouse import Lakehouse, ObjectStore
from tickloom.sources.tables import open_table
from tickloom.sources.tick_tables import TickTableSchemaError
from tickloom.workspace import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = command.job.__doc__
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for option in dict.fromkeys(
            [*command.required, *command.optional, *STORAGE_OPTIONS]
        ):
            is_required = option in command.required
            subparser.add_argument(
                f"--{option}", required=is_required, **OPTIONS[option]
            )
        subparser.set_defaults(**command.defaults)
    return parser


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments and resolve table names and paths to table objects."""
    parser = build_parser()
    args = parser.parse_args(argv)
    for option in TABLE_OPTIONS:
        if target := getattr(args, option, None):
            try:
                setattr(args, option, open_table(target, args.format))
            except ValueError as exc:
                parser.error(f"--{option}: {exc}")
    return args


def build_session_config(args: argparse.Namespace) -> dict[str, str]:
    """Build the Spark config for the object store and catalog specified on the command line."""
    store = (
        ObjectStore(args.endpoint, region=args.region)
        if args.endpoint or args.region
        else None
    )
    if args.warehouse:
        catalog_options = {
            "table_format": args.format,
            "session_catalog_type": args.session_catalog,
        }
        return Lakehouse(args.warehouse, store=store, **catalog_options).settings()
    return store.settings() if store else {}


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion, then clean up its intermediate results."""
    with scratch_scope(spark):
        result = COMMANDS[args.command].job(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame) and args.output:
            args.output.replace(result)
        elif isinstance(result, DataFrame):
            print_rows(result.limit(args.max_rows) if args.max_rows else result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = parse(argv)
    logging.basicConfig()
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        execute(
            build_session(f"tickloom {args.command}", build_session_config(args)), args
        )
    except (UsageError, TickTableSchemaError, AnalysisException) as exc:
        raise SystemExit(f"tickloom {args.command}: {exc}") from None
