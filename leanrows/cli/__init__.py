"""Command-line interface: ``python -m leanrows <command>``."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import leanrows
from leanrows.cli import csv_files, queries, readings, tables, updates
from leanrows.cli.command import Command

_ALL_COMMANDS = [
    *readings.COMMANDS,
    *tables.COMMANDS,
    *csv_files.COMMANDS,
    *updates.COMMANDS,
    *queries.COMMANDS,
]


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Command] = _ALL_COMMANDS
) -> int:
    """Run one of the ``commands`` and return its exit code."""
    args = _build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(leanrows.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_spark_session(args.command)
    try:
        args.action(spark, args)
    except (OSError, ValueError, ArithmeticError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _create_spark_session(command_name: str) -> SparkSession:
    # In local mode all tasks share the driver heap, and the 1 GB default is too small for one Parquet writer per core.
    # Memory set through spark-submit or spark-defaults.conf takes precedence over this.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{os.cpu_count() or 1}g")
    return (
        SparkSession.builder.appName(f"leanrows {command_name}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _build_parser(commands: Sequence[Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leanrows", description=leanrows.__doc__)
    parser.add_argument("-c", "--config", help="a TOML, JSON or YAML file of settings")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in commands:
        command.add_to(subparsers)
    return parser
