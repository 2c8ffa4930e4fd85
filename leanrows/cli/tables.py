"""Commands for profiling, narrowing, encoding and partitioning arbitrary tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from leanrows.cli.command import (
    PARQUET_INPUT_OPTIONS,
    Command,
    build_output_option,
    read_parquet,
)
from leanrows.cli.csv_files import CSV_FORMAT_OPTIONS, csv_format_from_args
from leanrows.operators.narrowing import plan_narrowing, plan_savings
from leanrows.operators.profiling import build_size_report
from leanrows.plans.conversion import compare_formats, write_range_partitioned
from leanrows.plans.encoding import write_encoded
from leanrows.plans.optimize import FORMATS, optimize_csv, optimize_table
from leanrows.readings import CATEGORY_VALUES, ROW_ID
from leanrows.settings import load_settings
from leanrows.sources.files import sibling_path


def profile(spark: SparkSession, args: Namespace) -> None:
    """Show a table's largest columns and the estimated savings from type narrowing."""
    df = read_parquet(spark, args.input)
    build_size_report(df).show(truncate=False)
    plan_savings(
        plan_narrowing(df, load_settings(args.config).narrowing, dry_run=True)
    ).show()


def optimize(spark: SparkSession, args: Namespace) -> None:
    """Write a table with its columns downcast to the narrowest types."""
    settings = load_settings(args.config)
    output_format = args.format or (
        "parquet" if _is_parquet_path(args.output or args.input) else "csv"
    )
    if _is_parquet_path(args.input):
        output_path = args.output or sibling_path(
            args.input, "optimized", f".{output_format}"
        )
        result = optimize_table(
            read_parquet(spark, args.input), output_path, settings, output_format
        )
    else:
        result = optimize_csv(
            spark,
            args.input,
            args.output,
            settings,
            output_format,
            csv_format_from_args(args),
        )
        print(f"{result.rejected.count():,} malformed lines set aside")
    result.columns.show(len(result.table.columns), truncate=False)
    savings_template = "{current_mb:,.2f} MB before, {estimated_mb:,.2f} MB after, {savings_percent:.1f}% saved"
    print(savings_template.format(**result.savings))
    print(f"stored in {result.path}")


def encode(spark: SparkSession, args: Namespace) -> None:
    """Dictionary-encode categorical columns and write the encoded table and its dictionaries."""
    encoded_df = write_encoded(
        read_parquet(spark, args.input), args.columns, args.output
    )
    print(f"{encoded_df.count():,} rows stored in {args.output}")


def split(spark: SparkSession, args: Namespace) -> None:
    """Write a table as equal-sized range partitions."""
    n_partitions = load_settings(args.config, n_partitions=args.parts).n_partitions
    output_df = write_range_partitioned(
        read_parquet(spark, args.input), args.order_by, args.output, n_partitions
    )
    print(f"{output_df.count():,} rows stored in {args.output}")


def formats(spark: SparkSession, args: Namespace) -> None:
    """Compare a table's size and speed as CSV and as Parquet."""
    compare_formats(read_parquet(spark, args.input), args.output).show(vertical=True)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


_CSV_OR_PARQUET_OPTIONS = {
    "--input": {
        "required": True,
        "help": "CSV, or Parquet if the name ends in .parquet",
    },
    "--output": {"help": "by default the input's name plus _optimized"},
    "--format": {
        "choices": FORMATS,
        "help": "by default taken from the output's or input's name",
    },
}
_LABEL_COLUMN_OPTIONS = {
    "--columns": {
        "nargs": "+",
        "default": list(CATEGORY_VALUES),
        "help": "by default the labels of a reading",
    }
}
_RANGE_PARTITION_OPTIONS = {
    "--parts": {
        "type": int,
        "help": "how many ranges; by default the setting n_partitions",
    },
    "--order-by": {"nargs": "+", "default": [ROW_ID], "metavar": "COLUMN"},
}

COMMANDS = [
    Command(profile, PARQUET_INPUT_OPTIONS),
    Command(optimize, _CSV_OR_PARQUET_OPTIONS | CSV_FORMAT_OPTIONS),
    Command(
        encode,
        PARQUET_INPUT_OPTIONS
        | _LABEL_COLUMN_OPTIONS
        | build_output_option("the codes and dictionaries"),
    ),
    Command(
        split,
        PARQUET_INPUT_OPTIONS
        | _RANGE_PARTITION_OPTIONS
        | build_output_option("the ranges"),
    ),
    Command(formats, PARQUET_INPUT_OPTIONS | build_output_option("the two copies")),
]
