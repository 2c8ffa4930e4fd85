"""RFC 4180 CSV validation and parsing with regular expressions that run in the JVM.

Spark's CSV reader silently repairs broken quoting and supports only one null token, so it cannot
report which lines are malformed. The patterns below never backtrack: matching takes linear time and
constant stack space regardless of input length. Most lines contain no quotes and skip the regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.parsing import is_full_match

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_END_PATTERN = r"\r?\n"
_RAW_RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*+")++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def is_valid_record(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one well-formed record, with no line terminator."""
    text = col(text)
    is_single_line = ~text.contains("\n") & ~text.contains("\r")
    return when(text.contains('"'), is_full_match(text, _RECORD_PATTERN)).otherwise(
        is_single_line
    )


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a valid record prefix that ends inside a quoted field."""
    return is_full_match(text, rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}')


def is_valid_document(text: ColumnOrName, max_fields: Column | None = None) -> Column:
    """Check whether ``text`` is a sequence of well-formed records, each with at most ``max_fields`` fields if given."""
    if max_fields is None:
        return is_full_match(
            text, rf"{_RECORD_PATTERN}(?:{_LINE_END_PATTERN}{_RECORD_PATTERN})*+"
        )
    prefix = rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"
    suffix = rf"}}+(?:{_LINE_END_PATTERN}|\z))*+\z"
    return regexp_like(
        col(text), concat(lit(prefix), (max_fields - 1).cast("string"), lit(suffix))
    )


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove one leading byte-order mark (BOM) from ``text``, if present."""
    text = col(text)
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(document: ColumnOrName) -> Column:
    """Split a well-formed document into records. Empty lines are skipped; quoted fields may span lines."""
    return regexp_extract_all(col(document), lit(_RAW_RECORD_PATTERN), 0)


def strip_trailing_cr(text: ColumnOrName) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    text = col(text)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def first_record(document: ColumnOrName) -> Column:
    """Return the first record that :func:`split_records` would produce, or null if there is none."""
    return regexp_substr(col(document), lit(_RAW_RECORD_PATTERN))


def split_fields(record: ColumnOrName) -> Column:
    """Split a well-formed record or header into unquoted, unescaped fields."""
    record = col(record)
    field_pattern = rf'\G("?+)((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)\1,'
    escaped = regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 2)
    unescaped = transform(escaped, lambda field: replace(field, lit('""'), lit('"')))
    return when(record.contains('"'), unescaped).otherwise(split(record, ","))


def replace_null_tokens(
    fields: ColumnOrName, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Replace null tokens with null in an array of fields.

    Uses a single array transform, as an expression per column would generate a method too large for the JVM to compile.
    """
    fields, tokens = col(fields), list(null_tokens)
    cleaned = transform(fields, lambda field: when(~field.isin(tokens), field))
    return when(
        arrays_overlap(fields, lit(tokens).cast("array<string>")), cleaned
    ).otherwise(fields)
