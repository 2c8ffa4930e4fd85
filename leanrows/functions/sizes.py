"""Logical column sizes: the bytes that values occupy as uncompressed arrays, independent of file format.

========================  =====================================================================
Fixed-width types         the type's width for every row, including nulls
String and binary         4 bytes per row plus the byte length of the values
Arrays, maps and structs  sized as their JSON strings
Categorical               one code per row plus a dictionary of distinct values, sized as strings
========================  =====================================================================
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, to_json, when, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from leanrows.functions.columns import ColumnOrName, col

BYTES_PER_MB = 1_000_000
LENGTH_BYTES = 4

# Bytes per value. Integer types are ordered from narrowest to widest.
INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
FIXED_WIDTHS = {
    **INTEGER_WIDTHS,
    "void": 0,
    "boolean": 1,
    "float": 4,
    "date": 4,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "interval": 8,
    "decimal": 16,
}


def get_fixed_width(dtype: DataType) -> int | None:
    """Return the byte width of a fixed-width type, or ``None`` for other types."""
    base_type = dtype.simpleString().replace("(", " ").split()[0]
    return FIXED_WIDTHS.get(base_type)


def value_size_bytes(x: ColumnOrName, dtype: DataType) -> Column:
    """Return the logical size of one value in bytes."""
    width = get_fixed_width(dtype)
    if width is not None:
        return lit(width)
    x = col(x)
    if isinstance(dtype, (ArrayType, MapType, StructType, VariantType)):
        x = to_json(x, {"ignoreNullFields": "true"})
    elif not isinstance(dtype, (StringType, BinaryType)):
        x = x.cast("string")
    return zeroifnull(octet_length(x)) + LENGTH_BYTES


def category_code_width(cardinality: Column) -> Column:
    """Return the bytes per dictionary code for a categorical column with the given cardinality."""
    return when(cardinality < 127, 1).when(cardinality < 32_767, 2).otherwise(4)


def integer_range(dtype: str) -> tuple[int, int]:
    """Return the minimum and maximum values of an integer type."""
    half_range = 1 << (8 * INTEGER_WIDTHS[dtype] - 1)
    return -half_range, half_range - 1


def narrowest_integer_type(min_value: ColumnOrName, max_value: ColumnOrName) -> Column:
    """Return the name of the narrowest integer type that fits both bounds, or ``bigint`` if they are null."""
    min_value = col(min_value)
    max_value = col(max_value)
    candidates = []
    for dtype in INTEGER_WIDTHS:
        low, high = integer_range(dtype)
        candidates.append(when((min_value >= low) & (max_value <= high), dtype))
    return coalesce(*candidates, lit("bigint"))


def integer_width(type_name: Column) -> Column:
    """Return the byte width of the integer type named by ``type_name``, or null for other types."""
    return coalesce(
        *[when(type_name == dtype, width) for dtype, width in INTEGER_WIDTHS.items()]
    )


def bytes_to_mb(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to decimal megabytes."""
    return col(size_bytes) / BYTES_PER_MB
