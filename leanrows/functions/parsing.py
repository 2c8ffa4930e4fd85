"""Strict parsing of strings into numbers, booleans, dates and timestamps.

Spark's casts are lenient: they trim whitespace and accept ``1d``, ``yes`` or a date without a time.
These functions require an exact format match before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, when

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.sizes import INTEGER_WIDTHS

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BOOLEAN_PATTERN = r"[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERN_BY_TYPE = {
    **dict.fromkeys(INTEGER_WIDTHS, INTEGER_PATTERN),
    **dict.fromkeys(("float", "double", "decimal"), NUMBER_PATTERN),
    "boolean": BOOLEAN_PATTERN,
    # Reject year 0000, which Spark would cast even though it is not a valid calendar year.
    "date": "(?!0000)" + DATE_PATTERN,
    "timestamp_ntz": "(?!0000)" + TIMESTAMP_PATTERN,
}

# Spark type for each inferred field kind, most specific first.
SPARK_TYPE_BY_KIND = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "text": "string",
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches ``pattern``."""
    return col(text).rlike(rf"\A(?:{pattern})\z")


def try_parse(text: ColumnOrName, dtype: str) -> Column:
    """Strictly parse ``text`` as ``dtype``, returning null if it is invalid.

    Integers must fit their type. Floats round to the nearest value and overflow to infinity.
    """
    text = col(text)
    if dtype == "string":
        return text
    pattern = _PATTERN_BY_TYPE.get(dtype.partition("(")[0])
    if pattern is None:
        raise ValueError(
            f"cannot read text as {dtype}; choose string or one of {', '.join(_PATTERN_BY_TYPE)}"
        )
    return when(is_full_match(text, pattern), text.try_cast(dtype))


def infer_kind(text: ColumnOrName) -> Column:
    """Return the first kind in :data:`SPARK_TYPE_BY_KIND` that ``text`` matches. Null input returns null.

    Cheap checks short-circuit the patterns, so most fields need only one regex match.
    """
    text = col(text)
    length = octet_length(text)
    is_integer = ~text.contains(".") & try_parse(text, "bigint").isNotNull()
    return (
        when(
            is_full_match(text, NUMBER_PATTERN),
            when(is_integer, "integer").otherwise("number"),
        )
        .when(
            length.isin(len("true"), len("false"))
            & is_full_match(text, BOOLEAN_PATTERN),
            "boolean",
        )
        .when(
            (length == len("yyyy-MM-dd HH:mm:ss"))
            & try_parse(text, "timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .when(text.isNotNull(), "text")
    )
