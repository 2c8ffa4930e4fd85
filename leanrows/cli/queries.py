"""Command for running predefined queries."""

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import SparkSession

from leanrows.cli.command import Command
from leanrows.queries.catalog import Query, all_queries
from leanrows.sources.files import require_input
from leanrows.sources.parquet import write_parquet


def build_query_command(queries: Mapping[str, Query]) -> Command:
    """Build the command that runs one of ``queries`` by name."""

    def query(spark: SparkSession, args: Namespace) -> None:
        """Run a predefined query against a directory of the standard tables."""
        require_input(spark, args.input)
        result_df = queries[args.name](spark, args.input)
        (write_parquet(result_df, args.output) if args.output else result_df).show()

    options = {
        "name": {
            "choices": queries,
            "metavar": "NAME",
            "help": "one of the queries below",
        },
        "--input": {"required": True, "help": "the folder that holds <table>.parquet"},
        "--output": {
            "help": "store the whole result here as Parquet; only its first rows are shown"
        },
    }
    query_summaries = "\n".join(
        f"{name:30} {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    return Command(query, options, epilog=query_summaries)


COMMANDS = [build_query_command(all_queries())]
