"""Read CSV files of any size in parallel, preserving file order and never silently dropping a line.

The path may be a file, a directory or a glob. All files must have the same header and are ordered by a natural sort
of their names. Lines are parsed once, staged in the shared directory and numbered without a shuffle.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from leanrows.functions.csv_text import NULL_TOKENS, is_valid_record, strip_trailing_cr
from leanrows.operators.inference import inferred_casts
from leanrows.sources.csv_lines import IS_LOADED, CheckedLines
from leanrows.sources.csv_multiline import join_lines
from leanrows.sources.file_order import (
    FILE,
    LINE_ID,
    SPLIT_START,
    FileOrder,
    scan_lines,
)
from leanrows.sources.files import SCHEMA_FILE, exists, read_json, require_input

# Key in an export's schema file that records whether any value contains a line feed.
SPANS_LINES = "spansLines"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. Defaults to RFC 4180: lines end in LF or CRLF, and quoted fields may span lines.

    :param null_words: tokens to read as null. Defaults to ``NULL_TOKENS``, or to just the empty string for an
        export with a sidecar schema file.
    :param record_end: a record terminator that applies even inside quotes, so an unmatched quote never merges lines.
    """

    null_words: tuple[str, ...] | None = None
    record_end: str | None = None


@dataclass(frozen=True)
class CsvTable:
    """The parsed and rejected records of a CSV file.

    :param records: the ``position`` column, a zero-based row number in file order, followed by the typed columns.
    :param unnumbered: the typed columns without row numbers, which are cheaper to read.
    :param rejected: ``file``, ``line_no``, ``line_count``, ``line_text``, ``reason`` and ``column_name`` of each
        rejected record.
    :param position: the row number column name: ``row_id``, prefixed with underscores if it collides with the header.
    """

    records: DataFrame
    unnumbered: DataFrame
    rejected: DataFrame
    position: str


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    csv_format: CsvFormat = CsvFormat(),
    infer: bool = True,
    locate: bool = False,
) -> CsvTable:
    """Read CSV files, skipping empty lines and a byte-order mark. The first line of a malformed record is rejected.

    Columns listed in ``types`` are cast to that type, and records that fail the cast are rejected. Other columns take
    their type from the export's schema file if there is one, or from schema inference otherwise. If ``infer`` is
    false, they remain strings.

    :param locate: add ``first_line`` and ``line_count`` columns to the records.
    """
    require_input(spark, path)
    lines = scan_lines(spark, path, csv_format.record_end or "\n")
    header_text = _peek_header(_strip_carriage_returns(lines, csv_format))

    def parse(raw_records: DataFrame) -> CsvTable:
        raw_records = _strip_carriage_returns(raw_records, csv_format)
        return _parse(
            raw_records,
            header_text or _read_first_record(raw_records, path),
            path,
            types or {},
            csv_format,
            infer,
            locate,
        )

    if csv_format.record_end:
        return parse(lines)
    if header_text is None or not _is_single_line_export(spark, path):
        return parse(join_lines(lines))
    # The files may have been edited after export. Any new multiline record will have its first line rejected.
    single_line_table = parse(lines)
    merged_lines = join_lines(lines, suspects=single_line_table.rejected)
    return single_line_table if merged_lines is lines else parse(merged_lines)


def _parse(
    raw_records: DataFrame,
    header_text: str,
    path: str,
    types: Mapping[str, str],
    csv_format: CsvFormat,
    infer: bool,
    locate: bool,
) -> CsvTable:
    """Validate, parse and number ``raw_records``, treating each row as one record."""
    header = _parse_column_names(header_text)
    exported_types = _read_exported_types(raw_records.sparkSession, path, header)
    default_null_tokens = ("",) if exported_types else NULL_TOKENS
    null_tokens = (
        default_null_tokens if csv_format.null_words is None else csv_format.null_words
    )
    checked = CheckedLines.of(
        raw_records, header, types, null_tokens, exported_types if infer else {}
    )
    file_order = FileOrder(checked.rows, col(IS_LOADED), header_text)

    position = _make_unique_name("row_id", header)
    metadata_columns = [col("record_no").alias(position)]
    if locate:
        location_aliases = {"line_no": "first_line", "line_count": "line_count"}
        metadata_columns += [
            col(column).alias(_make_unique_name(name, header))
            for column, name in location_aliases.items()
        ]
    records = replace(checked, rows=file_order.lines(col(IS_LOADED))).records(
        *metadata_columns
    )
    unnumbered = replace(checked, rows=file_order.unnumbered_records()).records()
    invalid_lines = replace(
        checked,
        rows=file_order.lines(
            col("reason").isNotNull() & lit(file_order.has_other_lines)
        ),
    )
    rejected = invalid_lines.rejected(col(FILE).alias("file"), "line_no", "line_count")

    casts = inferred_casts(
        unnumbered,
        [name for name in header if infer and not exported_types and name not in types],
    )
    return CsvTable(
        records.withColumns(casts), unnumbered.withColumns(casts), rejected, position
    )


def _strip_carriage_returns(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    is_lf_delimited = csv_format.record_end in (None, "\n")
    return (
        lines.withColumn("line_text", strip_trailing_cr("line_text"))
        if is_lf_delimited
        else lines
    )


def _peek_header(lines: DataFrame) -> str | None:
    """Return the first non-empty line of an arbitrary file if it is a complete record, avoiding a full scan."""
    is_non_empty = col("line_text") != ""
    first_row = (
        lines.filter(is_non_empty & (col(SPLIT_START) == 0))
        .select("line_text", is_valid_record("line_text"))
        .first()
    )
    return first_row.line_text if first_row and first_row[1] else None


def _read_first_record(raw_records: DataFrame, path: str) -> str:
    first_row = (
        raw_records.filter(col("line_text") != "")
        .orderBy(FILE, SPLIT_START, LINE_ID)
        .first()
    )
    if first_row is None:
        raise ValueError(f"{path} does not start with a header")
    return first_row.line_text


def _parse_column_names(header_text: str) -> list[str]:
    try:
        names = next(csv.reader([header_text], strict=True))
    except csv.Error as error:
        raise ValueError(f"the header is malformed: {error}") from error
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"the header repeats a column name: {header_text}")
    return names


def _read_exported_types(
    spark: SparkSession, path: str, header: Sequence[str]
) -> dict[str, DataType]:
    """Read column types from a schema file in or next to ``path``, if its columns exactly match ``header``."""
    for directory in (path, path.rstrip("/").rpartition("/")[0] or "."):
        if exists(spark, f"{directory}/{SCHEMA_FILE}"):
            schema = StructType.fromJson(read_json(spark, f"{directory}/{SCHEMA_FILE}"))
            return (
                {field.name: field.dataType for field in schema}
                if schema.names == list(header)
                else {}
            )
    return {}


def _is_single_line_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an export directory that was written with no multiline records."""
    schema_file = f"{path}/{SCHEMA_FILE}"
    return exists(spark, schema_file) and not read_json(spark, schema_file).get(
        SPANS_LINES, True
    )


def _make_unique_name(name: str, header: Sequence[str]) -> str:
    while name in map(str.lower, header):
        name = f"_{name}"
    return name
