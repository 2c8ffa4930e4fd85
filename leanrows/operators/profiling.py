"""Profiling of column sizes, bounds and cardinalities. The number of scans does not grow with the column count.

Sizes follow the model in :mod:`leanrows.functions.sizes`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from leanrows.functions.columns import col
from leanrows.functions.draws import DeterministicRandom
from leanrows.functions.missing import finite
from leanrows.functions.scalar import divide_or_null, round_half_even
from leanrows.functions.sizes import (
    INTEGER_WIDTHS,
    LENGTH_BYTES,
    category_code_width,
    get_fixed_width,
    bytes_to_mb,
    value_size_bytes,
)
from leanrows.functions.statistics import distinct_sketch, sketch_merge_bucket
from leanrows.operators.categories import get_dictionary
from leanrows.operators.ordered import get_top_k_rows
from leanrows.operators.schema import (
    get_distinct_labels,
    columns_of_type,
    aggregate_per_column,
)
from leanrows.sources.literals import literal_table

# An approximate distinct count at this multiple of a limit is more than 100 standard errors above it.
_APPROX_DISTINCT_MARGIN = 2
_APPROX_PROFILE_SCHEMA = (
    "column_name string, dtype string, row_count bigint, size_bytes bigint, "
    "min_value bigint, max_value bigint, approx_distinct bigint"
)


class _ApproxColumnProfile(NamedTuple):
    column_name: str
    dtype: str
    row_count: int = 0
    size_bytes: int = 0
    min_value: int | None = None
    max_value: int | None = None
    approx_distinct: int = 0


def _dictionary_bytes(field: StructField) -> int:
    return sum(
        LENGTH_BYTES + len(label.encode()) for label in get_dictionary(field) or ()
    )


def _column_bytes(field: StructField, use_dictionary: bool = True) -> Column:
    labels = get_dictionary(field) if use_dictionary else None
    if labels is not None:
        return count("*") * category_code_width(lit(len(labels))) + _dictionary_bytes(
            field
        )
    width = get_fixed_width(field.dataType)
    if width is not None:
        return expr(f"count(*) * {width}")
    return zeroifnull(F.sum(value_size_bytes(field.name, field.dataType)))


def table_bytes(schema: StructType, use_dictionaries: bool = True) -> Column:
    """Return an aggregate expression for the total size in bytes of the columns in ``schema``."""
    sizes = array(*[_column_bytes(field, use_dictionaries) for field in schema])
    return aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)


def compute_table_size(df: DataFrame, use_dictionaries: bool = True) -> DataFrame:
    """Return one row with ``row_count``, ``column_count``, ``size_bytes`` and ``size_mb``.

    Category columns are sized as dictionary-encoded unless ``use_dictionaries`` is false.
    """
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        table_bytes(df.schema, use_dictionaries).alias("size_bytes"),
    ).withColumn("size_mb", bytes_to_mb("size_bytes"))


def build_size_report(df: DataFrame, top_k: int = 20) -> DataFrame:
    """Report the ``top_k`` largest columns with their type, size and percentage of the total table size."""
    sizes_df = aggregate_per_column(df, df.columns, size_bytes=_column_bytes)
    size_rows = sizes_df.collect()
    total_bytes = lit(sum(row.size_bytes for row in size_rows))
    largest_df = get_top_k_rows(
        literal_table(df.sparkSession, size_rows, sizes_df.schema),
        [desc("size_bytes"), asc("column_name")],
        top_k,
    )
    return largest_df.select(
        "place",
        "column_name",
        bytes_to_mb("size_bytes").alias("size_mb"),
        "dtype",
        round_half_even(divide_or_null(100 * F.col("size_bytes"), total_bytes)).alias(
            "percent_of_total"
        ),
    )


def _aggregate_for_type(
    base_type: type, agg_fn: Callable[[Column], Column]
) -> Callable[[StructField], Column]:
    """Return a function that builds a bigint aggregate for ``base_type`` fields and null for all other fields."""
    null_value = lit(None).cast("bigint")
    return lambda field: (
        agg_fn(col(field.name)).cast("bigint")
        if isinstance(field.dataType, base_type)
        else null_value
    )


def compute_integer_bounds(df: DataFrame) -> DataFrame:
    """Compute ``min_value`` and ``max_value`` for every integer column."""
    return aggregate_per_column(
        df,
        columns_of_type(df, *INTEGER_WIDTHS),
        min_value=_aggregate_for_type(IntegralType, F.min),
        max_value=_aggregate_for_type(IntegralType, F.max),
    )


def count_distinct_labels(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the exact ``distinct_values`` count of each string column, plus any ``extra_aggs`` over ``label``."""
    labels_df = literal_table(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, label string",
    )
    if columns:
        labels_df = get_distinct_labels(df, columns).unionByName(labels_df)
    return labels_df.groupBy("column_name").agg(
        count("label").alias("distinct_values"), *extra_aggs
    )


def _compute_approx_profiles(df: DataFrame) -> list[_ApproxColumnProfile]:
    def build_sketch(field: StructField) -> Column:
        return (
            distinct_sketch(field.name)
            if isinstance(field.dataType, StringType)
            else lit(None).cast("binary")
        )

    partial_stats_df = aggregate_per_column(
        df,
        df.columns,
        sketch_merge_bucket(),
        rows=lambda _: expr("count(*)"),
        size=lambda field: _column_bytes(field) - _dictionary_bytes(field),
        least=_aggregate_for_type(IntegralType, F.min),
        greatest=_aggregate_for_type(IntegralType, F.max),
        sketch=build_sketch,
    )
    approx_distinct = hll_sketch_estimate(hll_union_agg("sketch"))
    merged_df = partial_stats_df.groupBy("column_name").agg(
        F.sum("rows"), F.sum("size"), F.min("least"), F.max("greatest"), approx_distinct
    )
    stats_by_column = {name: stats for name, *stats in merged_df.collect()}
    profiles = []
    for field in df.schema:
        column_profile = _ApproxColumnProfile(
            field.name,
            field.dataType.simpleString(),
            *stats_by_column.get(field.name, ()),
        )
        profiles.append(
            column_profile._replace(
                size_bytes=column_profile.size_bytes + _dictionary_bytes(field)
            )
        )
    return profiles


def profile(
    df: DataFrame, distinct_limit: int, with_dictionaries: bool = False
) -> DataFrame:
    """Compute the statistics needed for type narrowing, one row per column, in at most two scans.

    The first scan computes ``row_count``, ``size_bytes``, integer bounds and, for strings, ``approx_distinct``.
    Only string columns that may have fewer than ``distinct_limit`` distinct values are scanned again, for exact
    ``distinct_values``, ``dictionary_bytes`` and, if requested, ``dictionary``. High-cardinality strings are
    therefore never shuffled, and decisions near the limit never rely on an estimate.
    """
    profiles = _compute_approx_profiles(df)
    candidates = [
        column_profile.column_name
        for column_profile in profiles
        if column_profile.dtype == "string"
        and column_profile.approx_distinct < _APPROX_DISTINCT_MARGIN * distinct_limit
    ]
    dictionary = (
        sort_array(collect_list("label"))
        if with_dictionaries
        else lit(None).cast("array<string>")
    )
    counts_df = count_distinct_labels(
        df,
        candidates,
        zeroifnull(F.sum(octet_length("label") + LENGTH_BYTES)).alias(
            "dictionary_bytes"
        ),
        dictionary.alias("dictionary"),
    )
    exact_stats = {
        name: stats for name, *stats in (counts_df.collect() if candidates else [])
    }
    schema = StructType(
        [*StructType.fromDDL(_APPROX_PROFILE_SCHEMA), *counts_df.schema[1:]]
    ).toNullable()
    rows = [
        (
            *column_profile,
            *exact_stats.get(column_profile.column_name, (None, None, None)),
        )
        for column_profile in profiles
    ]
    return literal_table(df.sparkSession, rows, schema)


def is_category(distinct_values: Column, threshold: Column | int) -> Column:
    """Return whether the distinct count is low enough for a category. False if :func:`profile` left it null."""
    return coalesce(distinct_values < threshold, lit(False))


def estimate_text_sizes(
    df: DataFrame, unique_key: Sequence[Column], fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the size of every string column from a random sample of rows.

    ``unique_key`` must be unique per row, even for duplicate rows. It makes the sample deterministic
    regardless of partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"cannot sample a fraction of {fraction}")
    sample_df = df.filter(
        DeterministicRandom(seed, *unique_key).coin("sample", fraction)
    )
    return aggregate_per_column(
        sample_df,
        columns_of_type(df, "string"),
        sampled_rows=lambda _: count("*"),
        estimated_bytes=lambda field: _column_bytes(field, use_dictionary=False)
        / fraction,
    ).drop("dtype")


def profile_float_precision_loss(df: DataFrame) -> DataFrame:
    """Report the precision lost by casting each double column's finite values to 32-bit floats."""

    def build_loss_metrics(field: StructField) -> Column:
        original = finite(field.name)
        narrowed = original.cast("float").cast("double")
        is_changed = narrowed != original
        error = F.abs(finite(narrowed) - original)
        return struct(
            count(original).alias("value_count"),
            count_if(is_changed).alias("changed_count"),
            count_if(is_changed & error.isNull()).alias("overflow_count"),
            count_if(is_changed & (narrowed == 0)).alias("underflow_count"),
            F.max(error).alias("max_abs_error"),
            F.max(
                when(original == 0, 0.0).otherwise(
                    divide_or_null(error, F.abs(original))
                )
            ).alias("max_rel_error"),
        )

    return aggregate_per_column(
        df, columns_of_type(df, "double"), losses=build_loss_metrics
    ).select("column_name", "losses.*")


def count_values_by_validity(
    df: DataFrame, validators: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count missing, valid and invalid values per column, using each column's predicate in ``validators``."""

    def build_counts(field: StructField) -> Column:
        value = col(field.name)
        is_missing = (
            value.isNull() | isnan(value)
            if isinstance(field.dataType, (FloatType, DoubleType))
            else value.isNull()
        )
        missing_count = count_if(is_missing)
        valid_count = count_if(~is_missing & validators[field.name](value))
        return struct(
            missing_count.alias("missing_count"),
            valid_count.alias("valid_count"),
            (count("*") - missing_count - valid_count).alias("invalid_count"),
        )

    return aggregate_per_column(df, list(validators), counts=build_counts).select(
        "column_name", "counts.*"
    )
