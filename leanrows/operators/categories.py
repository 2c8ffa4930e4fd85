"""Dictionary encoding of string columns.

Spark has no categorical type, so two representations are used. A *category column* remains a string
column and stores its small, sorted dictionary in the field metadata: comparisons keep working, and
Parquet dictionary-encodes it anyway. A *dictionary table* of ``(column_name, label, code)`` maps labels
to integer codes and supports any cardinality. Labels are sorted by Unicode code point.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructField

from leanrows.functions.columns import ColumnOrName, col
from leanrows.operators.lookup import Lookup
from leanrows.operators.ordered import with_row_numbers
from leanrows.operators.schema import get_distinct_labels
from leanrows.sources.workspace import materialize

MISSING_CODE = -1

_METADATA_KEY = "dictionary"


def as_category(column: ColumnOrName, name: str, labels: Iterable[str]) -> Column:
    """Alias a string column as ``name`` and store the sorted ``labels`` in its metadata."""
    return col(column).alias(name, metadata={_METADATA_KEY: sorted(labels)})


def get_dictionary(field: StructField) -> list[str] | None:
    """Return the sorted labels of a category column, or ``None`` for any other column."""
    return field.metadata.get(_METADATA_KEY)


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the dictionary table for ``columns``. Codes start at 0 for each column."""
    return _assign_codes(get_distinct_labels(df, columns), first_codes={})


def build_new_dictionary_entries(
    dictionaries: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build entries for labels in ``df`` that are not in ``dictionaries``, continuing from the existing codes."""
    new_labels = get_distinct_labels(df, columns).join(
        dictionaries, ["column_name", "label"], "anti"
    )
    return _assign_codes(new_labels, first_codes=_count_labels_per_column(dictionaries))


def encode(df: DataFrame, dictionaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with ``<column>_code`` from a stored dictionary table. Null and unknown labels map to -1."""
    lookup = Lookup.measure(dictionaries)
    encoded_df = df
    for name in columns:
        code_col = f"{name}_code"
        column_lookup = _get_column_lookup(
            lookup, name, "label", F.col("code").alias(code_col)
        )
        joined_df = column_lookup.attach_to(encoded_df, name, keys_like=df)
        encoded_df = joined_df.withColumn(
            code_col, coalesce(col(code_col), lit(MISSING_CODE))
        ).drop(name)
    return encoded_df


def decode(df: DataFrame, dictionaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each ``<column>_code`` with its label, reversing :func:`encode`."""
    lookup = Lookup.measure(dictionaries)
    decoded_df = df
    for name in columns:
        code_col = f"{name}_code"
        column_lookup = _get_column_lookup(
            lookup, name, "code", F.col("label").alias(name)
        )
        decoded_df = column_lookup.attach_to(decoded_df, code_col, keys_like=df).drop(
            code_col
        )
    return decoded_df


def _get_column_lookup(
    dictionaries: Lookup, column: str, key: str, value: Column
) -> Lookup:
    return dictionaries.part(
        lambda df: df.filter(F.col("column_name") == column).select(key, value)
    )


def _count_labels_per_column(labels_df: DataFrame) -> dict[str, int]:
    return dict(labels_df.groupBy("column_name").count().collect())


def _assign_codes(labels_df: DataFrame, first_codes: Mapping[str, int]) -> DataFrame:
    """Assign global row numbers to the labels, then offset them so each column starts at its own first code."""
    labels_df = materialize(labels_df)
    offset, cumulative_count = lit(0), 0
    for column, count in sorted(_count_labels_per_column(labels_df).items()):
        offset = when(
            F.col("column_name") == column,
            first_codes.get(column, 0) - cumulative_count,
        ).otherwise(offset)
        cumulative_count += count
    numbered_df = with_row_numbers(labels_df, ["column_name", "label"], "position")
    return numbered_df.select(
        "column_name", "label", (F.col("position") + offset).cast("int").alias("code")
    )
