"""Convert tables between file formats and between the wide and compact schemas."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from leanrows.functions.columns import col
from leanrows.functions.missing import measure, nan_to_null
from leanrows.functions.parsing import try_parse
from leanrows.functions.scalar import flag_text, divide_or_null, format_timestamp
from leanrows.functions.sizes import bytes_to_mb
from leanrows.operators.ordered import split_evenly
from leanrows.operators.schema import columns_of_type, conform
from leanrows.plans.stopwatch import timed
from leanrows.readings import (
    COMPACT_TYPES,
    INTEGER_BOUNDS,
    MEASURES,
    ROW_ID,
    UPLOAD_COLUMNS,
    WIDE_TO_COMPACT_TYPES,
    WIDE_TYPES,
)
from leanrows.sources.csv_reader import CsvFormat, read_csv
from leanrows.sources.csv_writer import read_written_csv, write_csv
from leanrows.sources.files import (
    list_data_files,
    require_inputs_outside_output,
    sibling_path,
)
from leanrows.sources.literals import literal_table
from leanrows.sources.parquet import write_parquet
from leanrows.sources.uploads import rejected_uploads, upload_records


class ConversionResult(NamedTuple):
    """Converted and rejected records. Every input record ends up in exactly one of the two."""

    rows: DataFrame
    rejected: DataFrame


def convert_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    types: Mapping[str, str] | None = None,
    csv_format: CsvFormat = CsvFormat(),
    rename: Mapping[str, str] | None = None,
    locate: bool = False,
) -> ConversionResult:
    """Convert CSV to Parquet, numbering records in file order and writing malformed lines to ``<output>_rejected``.

    ``types`` maps some or all column names to types; the rest are inferred. If ``locate`` is set, each record
    also includes its starting line in the source file and the number of lines it spans.
    """
    rejected_path = sibling_path(output_path, "rejected")
    for path in (output_path, rejected_path):
        require_inputs_outside_output(spark, [input_path], path)
    source = read_csv(spark, input_path, types, csv_format, locate=locate)
    rejected_df = write_parquet(source.rejected, rejected_path)
    return ConversionResult(
        write_parquet(
            source.records.withColumnsRenamed(dict(rename or {})), output_path
        ),
        rejected_df,
    )


def consolidate_uploads(
    uploads: DataFrame, output_dir: str, columns: Sequence[str] = UPLOAD_COLUMNS
) -> ConversionResult:
    """Write records from well-formed uploads to ``records``, and malformed files in full to ``rejected``."""
    rejected_df = write_parquet(rejected_uploads(uploads), f"{output_dir}/rejected")
    return ConversionResult(
        write_parquet(upload_records(uploads, columns), f"{output_dir}/records"),
        rejected_df,
    )


def to_compact(wide_df: DataFrame) -> ConversionResult:
    """Cast wide readings to the compact schema. Rows that fail to cast are rejected unchanged, with a ``reason``."""
    wide_df = conform(wide_df, {ROW_ID: "bigint", **WIDE_TYPES})
    flag = F.col("is_flagged")
    checked_casts = {
        **{name: F.col(name).try_cast(COMPACT_TYPES[name]) for name in INTEGER_BOUNDS},
        "is_flagged": when(flag.isin("True", "False"), flag == "True"),
        "date_str": try_parse("date_str", "timestamp_ntz"),
    }
    reason = coalesce(
        *[
            when(
                F.col(name).isNotNull() & value.isNull(),
                f"{name} is not a {WIDE_TO_COMPACT_TYPES[name]}",
            )
            for name, value in checked_casts.items()
        ]
    )
    float_casts = {name: nan_to_null(F.col(name).cast("float")) for name in MEASURES}
    return ConversionResult(
        wide_df.filter(reason.isNull())
        .withColumns({**float_casts, **checked_casts})
        .withColumnRenamed("date_str", "date_ts"),
        wide_df.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def write_compact(wide_df: DataFrame, output_dir: str) -> ConversionResult:
    """Write the outputs of :func:`to_compact` to ``readings`` and ``rejected``."""
    compact_df, rejected_df = to_compact(wide_df)
    return ConversionResult(
        write_parquet(compact_df, f"{output_dir}/readings"),
        write_parquet(rejected_df, f"{output_dir}/rejected"),
    )


def to_wide(compact_df: DataFrame) -> DataFrame:
    """Cast compact readings to the wide schema. Lossless except for fractional seconds."""
    wide_columns = {
        **{name: measure(name) for name in MEASURES},
        **{name: F.col(name).cast("bigint") for name in INTEGER_BOUNDS},
        "is_flagged": flag_text("is_flagged"),
        "date_ts": format_timestamp("date_ts"),
    }
    compact_df = conform(compact_df, {ROW_ID: "bigint", **COMPACT_TYPES})
    return compact_df.withColumns(wide_columns).withColumnRenamed("date_ts", "date_str")


def write_range_partitioned(
    df: DataFrame, order_by: Sequence[str], output_dir: str, parts: int
) -> DataFrame:
    """Store ``parts`` contiguous ranges of equal size as ``partition_no=<n>`` folders.

    Many tasks write each range. Its files are sorted inside and follow one another by name.
    """
    partitioned_df = split_evenly(df, order_by, parts)
    sorted_df = partitioned_df.sortWithinPartitions(
        "partition_no", *[col(name).asc_nulls_last() for name in order_by]
    )
    return write_parquet(sorted_df, output_dir, partition_by=["partition_no"])


def compare_formats(df: DataFrame, output_dir: str) -> DataFrame:
    """Round-trip ``df`` through CSV and Parquet, and report row counts, text bytes, timings and file sizes."""
    spark, timing = df.sparkSession, {}
    csv_path = f"{output_dir}/csv"
    parquet_path = f"{output_dir}/parquet"
    aggregates = _full_scan_aggregates(df)
    with timed(timing, "csv_write"):
        write_csv(df, csv_path)
    with timed(timing, "csv_read"):
        csv_stats = read_written_csv(spark, csv_path).agg(*aggregates).first()
    with timed(timing, "parquet_write"):
        parquet_df = write_parquet(df, parquet_path)
    with timed(timing, "parquet_read"):
        parquet_stats = parquet_df.agg(*aggregates).first()

    counts = {
        "csv_rows": csv_stats.rows,
        "parquet_rows": parquet_stats.rows,
        "csv_text_bytes": csv_stats.text_bytes,
        "parquet_text_bytes": parquet_stats.text_bytes,
    }
    metrics = {
        **timing,
        "csv_size_mb": _size_mb(spark, csv_path),
        "parquet_size_mb": _size_mb(spark, parquet_path),
    }
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in counts),
            *(f"{name} double" for name in metrics),
        ]
    )
    report_df = literal_table(spark, [(*counts.values(), *metrics.values())], schema)
    return report_df.withColumn(
        "compression_ratio", divide_or_null("csv_size_mb", "parquet_size_mb")
    )


def _full_scan_aggregates(df: DataFrame) -> list[Column]:
    """Return row count and text byte aggregates, plus a checksum used only to prevent column pruning."""
    column_bytes = [
        zeroifnull(F.sum(octet_length(col(name))))
        for name in columns_of_type(df, "string")
    ]
    text_bytes = sum(column_bytes, lit(0))
    checksum = bit_xor(xxhash64(*map(col, df.columns)))
    return [
        count("*").alias("rows"),
        text_bytes.alias("text_bytes"),
        checksum.alias("checksum"),
    ]


def _size_mb(spark: SparkSession, path: str) -> float:
    return list_data_files(spark, path).agg(bytes_to_mb(F.sum("length"))).first()[0]
