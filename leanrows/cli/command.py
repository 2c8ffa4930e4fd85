"""Helpers for declaring a CLI subcommand alongside its handler."""

import argparse
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leanrows.sources.files import require_input

PARQUET_INPUT_OPTIONS = {
    "--input": {"required": True, "help": "a Parquet file or folder"}
}


def build_output_option(description: str, required: bool = True) -> dict[str, dict]:
    """Build the ``--output`` option for a command."""
    return {"--output": {"required": required, "help": f"the folder for {description}"}}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, raising a readable error if it does not exist."""
    require_input(spark, path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that takes its name and help text from the name and docstring of ``action``.

    ``options`` maps each argument name to its ``add_argument`` keyword arguments.
    """

    action: Callable[[SparkSession, argparse.Namespace], None]
    options: Mapping[str, Mapping]
    epilog: str | None = None

    def add_to(self, subparsers: argparse.Action) -> None:
        """Register this command as a subparser."""
        parser = subparsers.add_parser(
            self.action.__name__,
            help=self.action.__doc__,
            description=self.action.__doc__,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(action=self.action)
        for name, kwargs in self.options.items():
            parser.add_argument(name, **kwargs)
