"""Number the lines and records of CSV files in file order without shuffling them.

Spark divides files into splits and assigns them to tasks in arbitrary order. Each split is read sequentially, so one
offset per split converts task-local IDs to line and record numbers. The lines are staged once with those IDs, and the
offsets are computed from a cumulative sum over one row per split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from leanrows.operators.lookup import Lookup
from leanrows.sources.workspace import stage

FILE = "_file"
SPLIT_START = "_split_start"
LINE_ID = "_line_id"

_SPLIT = "_split"
_RECORD_ID = "_record_id"
_MATCHES_HEADER = "_like_header"
_IS_BLANK = "_is_blank"


def scan_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each line as ``line_text`` with its ``FILE``, ``SPLIT_START`` and a ``LINE_ID`` sequential per split."""
    return spark.read.text(path, lineSep=line_sep).select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias(SPLIT_START),
        monotonically_increasing_id().alias(LINE_ID),
        lit(1).cast("bigint").alias("line_count"),
        col("value").alias("line_text"),
    )


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``value`` over ``window``, excluding the current row."""
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


class FileOrder:
    """Stages and numbers ``lines``, which must have the columns and row order produced by :func:`scan_lines`.

    ``has_other_lines`` indicates whether any line is neither a record nor its file's header.

    :param is_record: predicate for the lines to number as records. Their raw text is discarded.
    :param header: the expected text of the first non-empty line in every file.
    """

    def __init__(self, lines: DataFrame, is_record: Column, header: str):
        text = col("line_text")
        metadata_columns = {
            _SPLIT: xxhash64(FILE, SPLIT_START),
            # The ID increments only when evaluated, so non-record lines leave no gaps.
            _RECORD_ID: when(is_record, monotonically_increasing_id()),
            _MATCHES_HEADER: text == header,
            _IS_BLANK: text == "",
            "line_text": when(~is_record, text),
        }
        self._lines = stage(lines.withColumns(metadata_columns))
        self._splits = Lookup.compute(_compute_split_offsets(self._lines))
        mismatched_file, self._repeats_header, self.has_other_lines = (
            self._splits.rows.agg(
                F.min("_foreign"),
                bool_or("_repeats_header"),
                bool_or("_has_other_lines"),
            ).first()
        )
        if mismatched_file:
            raise ValueError(
                f"the header differs between the files, one of which is {mismatched_file}"
            )

    def lines(self, condition: Column) -> DataFrame:
        """Return the non-header lines matching ``condition``, each with its starting ``line_no`` within its file.

        Records also get a zero-based ``record_no`` that is consecutive across all files.
        """
        joined_df = self._splits.attach_to(self._lines.filter(condition), _SPLIT)
        position_columns = {
            "line_no": expr(f"{LINE_ID} + _line_shift"),
            "record_no": expr(f"{_RECORD_ID} + _record_shift"),
        }
        return joined_df.filter(
            ~col(LINE_ID).eqNullSafe(col("_header_id"))
        ).withColumns(position_columns)

    def unnumbered_records(self) -> DataFrame:
        """Return the records using a plain scan. Only lines identical to the header need a position lookup."""
        is_record = col(_RECORD_ID).isNotNull()
        matches_header = col(_MATCHES_HEADER)
        records = self._lines.filter(is_record & ~matches_header)
        return (
            records.union(
                self.lines(is_record & matches_header).select(records.columns)
            )
            if self._repeats_header
            else records
        )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    matches_header = col(_MATCHES_HEADER)
    splits_df = lines.groupBy(_SPLIT, FILE, SPLIT_START).agg(
        F.min(LINE_ID).alias("first_line"),
        F.sum("line_count").alias("lines"),
        F.min(_RECORD_ID).alias("first_record"),
        count(_RECORD_ID).alias("records"),
        count_if(col(_RECORD_ID).isNull()).alias("non_records"),
        F.min(when(~col(_IS_BLANK), col(LINE_ID))).alias("first_filled"),
        F.min(when(matches_header, col(LINE_ID))).alias("first_like_header"),
        count(when(matches_header, col(_RECORD_ID))).alias("records_like_header"),
    )
    file_window = Window.partitionBy(FILE).orderBy(SPLIT_START)
    header_id = when(count("first_filled").over(file_window) == 1, col("first_filled"))
    has_header = col("_header_id").isNotNull()
    has_header_mismatch = has_header & ~col("_header_id").eqNullSafe(
        col("first_like_header")
    )
    # A header that parses as a valid record was included in the record count.
    header_adjustment = (has_header & (col("records_like_header") > 0)).cast("int")
    records_before = sum_preceding(
        col("records") - header_adjustment,
        Window.orderBy(_natural_sort_key(FILE), FILE, SPLIT_START),
    )
    return splits_df.withColumn("_header_id", header_id).select(
        _SPLIT,
        "_header_id",
        (sum_preceding("lines", file_window) + 1 - col("first_line")).alias(
            "_line_shift"
        ),
        (records_before - header_adjustment - col("first_record")).alias(
            "_record_shift"
        ),
        (col("records_like_header") > header_adjustment).alias("_repeats_header"),
        (col("non_records") + header_adjustment > has_header.cast("int")).alias(
            "_has_other_lines"
        ),
        when(has_header_mismatch, col(FILE)).alias("_foreign"),
    )


def _natural_sort_key(path: str) -> Column:
    """Build a sort key that orders ``part-9`` before ``part-10`` by zero-padding every number to 20 digits."""
    return regexp_replace(
        regexp_replace(path, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
