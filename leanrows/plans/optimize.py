"""Narrow the column types of a table or CSV file and write the result with a size savings report."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from leanrows.operators.narrowing import (
    apply_narrowing_plan,
    plan_narrowing,
    plan_savings,
)
from leanrows.settings import Settings
from leanrows.sources.csv_reader import CsvFormat, read_csv
from leanrows.sources.csv_writer import read_written_csv, write_csv
from leanrows.sources.files import (
    REPORT_FILE,
    require_inputs_outside_output,
    sibling_path,
    write_json,
)
from leanrows.sources.parquet import write_parquet

FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class OptimizationResult:
    """Outputs of a type narrowing job.

    :param table: the narrowed table, read back from storage.
    :param columns: each column's type and size before and after narrowing.
    :param savings: ``current_mb``, ``estimated_mb``, ``savings_mb`` and ``savings_percent`` for the whole table.
    :param rejected: malformed lines, if the input was CSV.
    """

    path: str
    table: DataFrame
    columns: DataFrame
    savings: dict[str, float]
    rejected: DataFrame | None = None


def optimize_table(
    df: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    output_format: str = "parquet",
    narrowable: DataFrame | None = None,
) -> OptimizationResult:
    """Narrow the column types of ``df`` and write it, preserving all rows and columns.

    Parquet stores the types and category dictionaries in its metadata; CSV uses a sidecar schema file.

    :param narrowable: a projection of ``df`` to the columns to narrow. Others are written as is and not reported.
    """
    if output_format not in FORMATS:
        raise ValueError(
            f"unknown format {output_format!r}; choose from {', '.join(FORMATS)}"
        )
    plan = plan_narrowing(df if narrowable is None else narrowable, settings.narrowing)
    narrowed_df = apply_narrowing_plan(df, plan)
    if output_format == "csv":
        write_csv(narrowed_df, output_path, settings.chunksize)
        output_df = read_written_csv(df.sparkSession, output_path)
    else:
        output_df = write_parquet(narrowed_df, output_path)

    column_report_df = plan.select(
        "column_name", "old_type", "new_type", "bytes_before", "bytes_after"
    )
    savings = plan_savings(plan).first().asDict()
    report = {
        **savings,
        "columns": [row.asDict() for row in column_report_df.collect()],
    }
    write_json(df.sparkSession, f"{output_path}/{REPORT_FILE}", report)
    return OptimizationResult(output_path, output_df, column_report_df, savings)


def optimize_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    settings: Settings = Settings(),
    output_format: str = "parquet",
    csv_format: CsvFormat = CsvFormat(),
) -> OptimizationResult:
    """Read CSV, narrow its column types and write the result, by default to ``<input>_optimized``.

    The output has an extra column that numbers the records in file order. Malformed lines are written
    to ``<output>_rejected``. Types come from an export's schema file if present, and are inferred otherwise.
    """
    output_path = output_path or sibling_path(
        input_path, "optimized", f".{output_format}"
    )
    rejected_path = sibling_path(output_path, "rejected")
    for path in (output_path, rejected_path):
        require_inputs_outside_output(spark, [input_path], path)
    source = read_csv(spark, input_path, csv_format=csv_format)
    rejected_df = write_parquet(source.rejected, rejected_path)
    result = optimize_table(
        source.records,
        output_path,
        settings,
        output_format,
        narrowable=source.unnumbered,
    )
    return replace(result, rejected=rejected_df)
