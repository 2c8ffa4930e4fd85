"""Selecting, validating and combining columns by name and type."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, lit
from pyspark.sql.types import StructField

from leanrows.functions.columns import col, quoted
from leanrows.functions.missing import nan_to_null
from leanrows.functions.scalar import flag_text
from leanrows.functions.sizes import INTEGER_WIDTHS


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def columns_of_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the top-level columns of the given types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def select_by_type(df: DataFrame, *dtypes: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by all other columns of the given types."""
    return df.select(
        *map(quoted, dict.fromkeys([*keep, *columns_of_type(df, *dtypes)]))
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every float and double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name in columns_of_type(df, "float", "double")}
    )


def conform(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``expected_types``, or raise a :class:`SchemaError` listing every mismatch.

    The only cast applied is integer widening, which is lossless.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for name, dtype in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} ({dtype}) is absent")
        elif actual_types[name] != dtype and not _is_integer_widening(
            actual_types[name], dtype
        ):
            errors.append(f"{name} is {actual_types[name]}, expected {dtype}")
    if errors:
        raise SchemaError("the input does not fit the job: " + "; ".join(errors))
    columns = [
        quoted(name) if actual_types[name] == dtype else col(name).cast(dtype)
        for name, dtype in expected_types.items()
    ]
    return df.select(*columns)


def _is_integer_widening(source_type: str, target_type: str) -> bool:
    return source_type in INTEGER_WIDTHS and INTEGER_WIDTHS[
        source_type
    ] < INTEGER_WIDTHS.get(target_type, 0)


def stack_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Numeric columns widen to a common type. Booleans unioned with a string column become ``True`` or ``False``.
    """
    string_cols = {name for df in dfs for name in columns_of_type(df, "string")}
    aligned_dfs = [
        df.withColumns(
            {
                name: flag_text(name)
                for name in columns_of_type(df, "boolean")
                if name in string_cols
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    *group_cols: Column,
    **aggregates: Callable[[StructField], Column],
) -> DataFrame:
    """Return one row per column with ``column_name``, ``dtype`` and each named aggregate, in a single scan.

    If ``group_cols`` are given, return one row per column and group.
    """
    fields = [df.schema[name] for name in columns]
    if not fields:
        # The aggregates still need an input column to resolve their result types.
        placeholder_df = df.limit(0).select(lit(None).cast("string").alias("none"))
        return aggregate_per_column(
            placeholder_df, placeholder_df.columns, **aggregates
        ).limit(0)
    array_cols = [
        lit(list(columns)).alias("column_name"),
        lit([field.dataType.simpleString() for field in fields]).alias("dtype"),
        *[
            array(*map(aggregate, fields)).alias(name)
            for name, aggregate in aggregates.items()
        ],
    ]
    grouped = df.groupBy(
        *[group_col.alias(f"_group_{i}") for i, group_col in enumerate(group_cols)]
    )
    return grouped.agg(*array_cols).select(
        inline(arrays_zip("column_name", "dtype", *aggregates))
    )


def get_distinct_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of string columns as ``(column_name, label)`` rows, in a single scan."""
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "label"
    )
    return unpivoted_df.filter(F.col("label").isNotNull()).distinct()
