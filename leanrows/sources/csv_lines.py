"""Validate and parse CSV lines stored in a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import DataType

from leanrows.functions.columns import ColumnOrName
from leanrows.functions.csv_text import (
    NULL_TOKENS,
    is_valid_record,
    split_fields,
    replace_null_tokens,
)
from leanrows.functions.exported import decode_csv_value
from leanrows.functions.parsing import try_parse

# Rejection reasons for a line or file, in the order they are checked.
BROKEN_QUOTING = "quoting"
SURPLUS_FIELDS = "surplus_fields"
BAD_VALUE = "bad_value"

IS_LOADED = "_is_loaded"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that Spark does not inline the expression into every downstream filter that references it."""
    return explode(array(value))


@dataclass(frozen=True)
class CheckedLines:
    """Validated CSV lines with their parsed fields, plus ``reason`` and ``column_name`` for rejected lines.

    Fields are stored by position, so header names cannot collide with internal columns.
    """

    rows: DataFrame
    header: tuple[str, ...]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        header: Sequence[str],
        types: Mapping[str, str] | None = None,
        null_tokens: Sequence[str] = NULL_TOKENS,
        exported_types: Mapping[str, DataType] | None = None,
    ) -> "CheckedLines":
        """Validate and parse ``line_text``. Short lines are padded with nulls, and untyped columns remain strings.

        :param exported_types: column types from the export schema, used for columns not listed in ``types``.
        """
        types = types or {}
        exported_types = exported_types or {}
        unknown_columns = sorted(set(types) - set(header))
        if unknown_columns:
            raise ValueError(
                f"types are given for columns that the header lacks: {', '.join(unknown_columns)}"
            )

        line = col("line_text")
        fields = col("_fields")
        raw_fields = when(is_valid_record(line), split_fields(line))
        parsed_columns, parse_failures = {}, []
        for index, name in enumerate(header):
            text = get("_texts", index)
            dtype = types.get(name, "string")
            if name in exported_types:
                target_type = (
                    DataType.fromDDL(dtype) if name in types else exported_types[name]
                )
                parsed_columns[f"_value_{index}"], dtype = (
                    decode_csv_value(text, target_type),
                    target_type.simpleString(),
                )
            else:
                parsed_columns[f"_value_{index}"] = try_parse(text, dtype)
            if dtype != "string":
                parse_failures.append(
                    when(text.isNotNull() & isnull(f"_value_{index}"), name)
                )
        split_df = lines.select("*", evaluate_once(raw_fields).alias("_fields"))
        parsed_df = split_df.withColumn(
            "_texts", replace_null_tokens(fields, null_tokens)
        ).withColumns(parsed_columns)

        has_extra_fields = size(fields) > len(header)
        first_invalid_column = when(
            ~has_extra_fields, coalesce(*parse_failures, lit(None).cast("string"))
        )
        reason = (
            when(fields.isNull(), BROKEN_QUOTING)
            .when(has_extra_fields, SURPLUS_FIELDS)
            .when(col("column_name").isNotNull(), BAD_VALUE)
        )
        validated_df = parsed_df.select(
            "*", evaluate_once(first_invalid_column).alias("column_name")
        ).withColumn("reason", reason)
        is_loaded = (col("reason").isNull() & (line != "")).alias(IS_LOADED)
        return cls(
            validated_df.select(
                *lines.columns, "reason", "column_name", is_loaded, *parsed_columns
            ),
            tuple(header),
        )

    def fields(self) -> list[Column]:
        """Return the parsed fields aliased to their header names."""
        return [
            col(f"_value_{index}").alias(name) for index, name in enumerate(self.header)
        ]

    def records(self, *extra_columns: ColumnOrName) -> DataFrame:
        """Return ``extra_columns`` and the parsed fields for each valid, non-empty line."""
        return self.rows.filter(IS_LOADED).select(*extra_columns, *self.fields())

    def rejected(self, *extra_columns: ColumnOrName) -> DataFrame:
        """Return ``extra_columns``, the raw text, the reason and the first invalid column for each rejected line."""
        return self.rows.filter(col("reason").isNotNull()).select(
            *extra_columns, "line_text", "reason", "column_name"
        )
