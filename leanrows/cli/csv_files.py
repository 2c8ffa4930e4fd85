"""Commands for CSV ingestion and export."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import SparkSession

from leanrows.cli.command import (
    PARQUET_INPUT_OPTIONS,
    Command,
    build_output_option,
    read_parquet,
)
from leanrows.plans.conversion import consolidate_uploads, convert_csv
from leanrows.plans.csv_run import score_csv
from leanrows.settings import load_settings
from leanrows.sources.csv_reader import CsvFormat
from leanrows.sources.csv_writer import write_csv

CSV_FORMAT_OPTIONS = {
    "--single-line": {
        "action": "store_true",
        "help": "every CSV line is a record, even if it leaves a quote open",
    },
    "--null-words": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "the CSV fields, beside the empty one, that mean null",
    },
}


def csv_format_from_args(args: Namespace) -> CsvFormat:
    """Build a ``CsvFormat`` from the parsed ``CSV_FORMAT_OPTIONS`` arguments."""
    null_tokens = None if args.null_words is None else ("", *args.null_words)
    return CsvFormat(null_tokens, record_end="\n" if args.single_line else None)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV to Parquet, preserving row order."""
    valid_df, rejected_df = convert_csv(
        spark, args.input, args.output, dict(args.type), csv_format_from_args(args)
    )
    print(
        f"{valid_df.count():,} rows stored in {args.output}, {rejected_df.count():,} lines set aside"
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Compute z-scores for raw CSV readings in file order, then write and summarize the selected rows."""
    window = load_settings(args.config).window
    score_csv(spark, args.input, args.output, csv_format_from_args(args), window).show()


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Combine a table of uploaded CSV files into one table, matching columns by name."""
    valid_df, rejected_df = consolidate_uploads(
        read_parquet(spark, args.input), args.output
    )
    print(
        f"{valid_df.count():,} records stored in {args.output}, {rejected_df.count():,} files set aside"
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export Parquet to CSV files of bounded size, optionally sorted."""
    write_csv(
        read_parquet(spark, args.input),
        args.output,
        load_settings(args.config).chunksize,
        args.order_by,
    )
    print(f"stored in {args.output}")


def _parse_column_type(text: str) -> tuple[str, str]:
    name, _, dtype = text.rpartition("=")
    if not name:
        raise ArgumentTypeError(f"expected COLUMN=TYPE, not {text!r}")
    return name, dtype


_CSV_INPUT_OPTIONS = {
    "--input": {"required": True, "help": "a CSV file, a folder of them or a glob"}
} | CSV_FORMAT_OPTIONS
_COLUMN_TYPE_OPTIONS = {
    "--type": {
        "type": _parse_column_type,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=TYPE",
    }
}
_ORDER_BY_OPTIONS = {
    "--order-by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "ascending, with nulls last",
    }
}

COMMANDS = [
    Command(
        convert,
        _CSV_INPUT_OPTIONS
        | _COLUMN_TYPE_OPTIONS
        | build_output_option("the Parquet table"),
    ),
    Command(
        score,
        _CSV_INPUT_OPTIONS
        | build_output_option("the selected records and the malformed lines"),
    ),
    Command(
        consolidate,
        PARQUET_INPUT_OPTIONS
        | build_output_option("the records and the rejected files"),
    ),
    Command(
        export,
        PARQUET_INPUT_OPTIONS
        | _ORDER_BY_OPTIONS
        | build_output_option("the files and their schema"),
    ),
]
