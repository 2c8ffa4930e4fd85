"""Value serialization for CSV export: nested types as JSON, binary as base64, the rest in Spark's string format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    from_json,
    lit,
    replace,
    to_json,
    try_to_binary,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}

_NESTED_TYPES = (ArrayType, MapType, StructType)


def needs_csv_encoding(dtype: DataType) -> bool:
    """Check whether ``dtype`` has no native CSV representation."""
    return isinstance(dtype, (*_NESTED_TYPES, BinaryType))


def encode_csv_value(value: Column, dtype: DataType) -> Column:
    """Encode ``value`` as a CSV-compatible type."""
    if isinstance(dtype, _NESTED_TYPES):
        return to_json(value, {**TIME_FORMATS, "ignoreNullFields": "true"})
    if isinstance(dtype, BinaryType):
        return replace(base64(value), lit("\r\n"))
    return value


def decode_csv_value(text: Column, dtype: DataType) -> Column:
    """Decode exported ``text`` to ``dtype``, preserving fractional seconds and infinities. Invalid text gives null."""
    if isinstance(dtype, MapType):
        return from_json(
            text, MapType(StringType(), dtype.valueType), TIME_FORMATS
        ).cast(dtype.simpleString())
    if isinstance(dtype, _NESTED_TYPES):
        return from_json(text, dtype, TIME_FORMATS)
    if isinstance(dtype, BinaryType):
        return try_to_binary(text, lit("base64"))
    return text.try_cast(dtype)
