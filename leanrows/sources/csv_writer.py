"""Write tables as chunked CSV files that round-trip, and restore CSV files from archived lines."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, concat, concat_ws, count, expr, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from leanrows.functions.columns import col, quoted
from leanrows.functions.exported import (
    TIME_FORMATS,
    decode_csv_value,
    needs_csv_encoding,
    encode_csv_value,
)
from leanrows.operators.ranges import (
    POSITION_COL,
    RowOrder,
    index_in_partition,
    choose_range_count,
)
from leanrows.operators.schema import columns_of_type, replace_nan_with_null
from leanrows.sources.csv_reader import SPANS_LINES, CsvFormat
from leanrows.sources.files import (
    SCHEMA_FILE,
    read_json,
    require_replaceable,
    write_json,
)

ROWS_PER_FILE = 100_000
# Spark pads each task's file counter to three digits, so only this many files sort correctly by name.
_FILES_PER_TASK = 1_000

# RFC 4180 quoting, no whitespace trimming and microsecond precision. Spark's defaults differ on all three.
_LOSSLESS_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **TIME_FORMATS,
}


def write_csv(
    df: DataFrame,
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    order_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as CSV, overwriting previous output. Each file has a header and at most ``rows_per_file`` rows.

    Nested values are encoded as JSON and binary values as base64. Null, NaN and empty values become empty fields. CSV
    is untyped, so a sidecar file stores the schema and whether any record spans multiple lines.

    :param order_by: columns to sort by, ascending with nulls last. The order holds across files read in name order.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file cannot be limited to {rows_per_file} rows")
    require_replaceable(df, output_dir)
    output_df = (
        _sort_for_write(
            replace_nan_with_null(df), order_by, rows_per_file * _FILES_PER_TASK
        )
        if order_by
        else replace_nan_with_null(df)
    )
    encoded_columns = {
        field.name: encode_csv_value(col(field.name), field.dataType)
        for field in _get_encoded_fields(df.schema)
    }
    # Quote empty values in single-column output; otherwise the row would be written as a blank line.
    empty_value = '""' if len(df.columns) == 1 else ""
    observation = Observation()
    text = concat_ws("", *map(col, columns_of_type(df, "string")))
    observed_df = output_df.observe(
        observation, bool_or(text.contains("\n")).alias(SPANS_LINES)
    )
    writer = observed_df.withColumns(encoded_columns).write.options(
        **_LOSSLESS_WRITE_OPTIONS, nullValue=empty_value, emptyValue=empty_value
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(output_dir, mode="overwrite")
    metadata = {
        **df.schema.jsonValue(),
        SPANS_LINES: bool(observation.get[SPANS_LINES]),
    }
    write_json(df.sparkSession, f"{output_dir}/{SCHEMA_FILE}", metadata)


def _sort_for_write(
    df: DataFrame, order_by: Sequence[str], max_rows_per_task: int
) -> DataFrame:
    order = RowOrder.of(df, order_by)
    ranges = order.ranges()
    sorted_df = ranges.sorted()
    if (
        min(order.row_count, order.row_count / ranges.count + order.sizes.max())
        > max_rows_per_task
    ):
        partition_id = expr(f"int({POSITION_COL} div {max_rows_per_task})")
        partition_count = math.ceil(order.row_count / max_rows_per_task)
        sorted_df = sorted_df.repartitionById(
            partition_count, partition_id
        ).sortWithinPartitions(POSITION_COL)
    return sorted_df.select(*map(quoted, df.columns))


def _get_encoded_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if needs_csv_encoding(field.dataType)]


def read_written_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read :func:`write_csv` output with its original schema, unordered. Tokens such as ``NA`` remain strings."""
    schema = StructType.fromJson(read_json(spark, f"{input_dir}/{SCHEMA_FILE}"))
    decoded_columns = {
        field.name: decode_csv_value(col(field.name), field.dataType)
        for field in _get_encoded_fields(schema)
    }
    csv_fields = [
        (
            StructField(field.name, StringType())
            if field.name in decoded_columns
            else field
        )
        for field in schema
    ]
    # If unset, charToEscapeQuoteEscaping defaults to NUL, which would strip NUL characters from quoted text.
    reader = spark.read.options(
        **_LOSSLESS_WRITE_OPTIONS,
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return (
        reader.schema(StructType(csv_fields))
        .csv(input_dir)
        .withColumns(decoded_columns)
    )


def write_lines(lines: DataFrame, header: Sequence[str], output_dir: str) -> CsvFormat:
    """Restore an export archived as ``(line_no, line_text)`` to files in line order, each with the header.

    Return the format that reads each line as one record. The terminator is LF unless any line contains a line break.
    """
    require_replaceable(lines, output_dir)
    text = F.col("line_text")
    line_count, has_line_breaks = lines.agg(
        count("*"), bool_or(text.contains("\n") | text.contains("\r"))
    ).first()
    line_sep = f"\N{RECORD SEPARATOR}{uuid.uuid4().hex}\n" if has_line_breaks else "\n"

    header_line = ",".join(header)
    if line_count:
        partitioned_df = lines.repartitionByRange(
            choose_range_count(lines.sparkSession, line_count), "line_no"
        )
        text_with_header = when(
            index_in_partition() == 0, concat(lit(header_line + line_sep), text)
        ).otherwise(text)
        output_df = partitioned_df.sortWithinPartitions("line_no").select(
            text_with_header
        )
    else:
        output_df = lines.sparkSession.range(1).select(lit(header_line))
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        output_dir, lineSep=line_sep
    )
    return CsvFormat(record_end=line_sep)
