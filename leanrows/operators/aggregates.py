"""Grouped aggregations.

Keys are compared exactly, rows with a null key are dropped, and null and NaN values are skipped.
Every aggregate uses partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from leanrows.functions.columns import col, quoted
from leanrows.functions.missing import measure
from leanrows.functions.scalar import divide_or_null, round_half_even
from leanrows.functions.statistics import summary_stats, summary_stats_columns
from leanrows.operators.ordered import with_row_numbers
from leanrows.sources.workspace import materialize, stage


def group_by_non_null_key(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key``, dropping rows where it is null."""
    return df.filter(col(key).isNotNull()).groupBy(quoted(key))


def compute_measure_stats(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute ``mean``, ``std``, ``min`` and ``max`` of one measure per key."""
    return group_by_non_null_key(df, key).agg(*summary_stats(column).named())


def summarize(
    df: DataFrame, key: str, measures: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Compute mean, std, min and max of each measure per key, preceded by a row count named ``count_as`` if given."""
    count_exprs = [count("*").alias(count_as)] if count_as else []
    return group_by_non_null_key(df, key).agg(
        *count_exprs, *summary_stats_columns(measures)
    )


def compute_stats_for_each_key(
    df: DataFrame, measure_by_key: Mapping[str, str]
) -> DataFrame:
    """Compute mean, std, min and max of several measures in a single scan, each grouped by its own key."""
    keys = list(measure_by_key)
    measures = list(measure_by_key.values())
    exploded = df.select(
        posexplode(array(*[col(key).cast("string") for key in keys])).alias(
            "pair", "key_value"
        ),
        array(*[col(name).cast("double") for name in measures]).alias("values"),
    )
    stats = summary_stats(get("values", "pair"))
    return (
        exploded.filter(F.col("key_value").isNotNull())
        .groupBy("pair", "key_value")
        .agg(*stats.named())
        .select(
            get(lit(keys), "pair").alias("key_column"),
            "key_value",
            get(lit(measures), "pair").alias("measure"),
            *stats._fields,
        )
    )


def count_by(df: DataFrame, key: str, measures: Sequence[str] = ()) -> DataFrame:
    """Count rows per key as ``count``, and non-missing values of each measure as ``<measure>_count``."""
    value_counts = [count(measure(name)).alias(f"{name}_count") for name in measures]
    return group_by_non_null_key(df, key).agg(count("*").alias("count"), *value_counts)


def rank_by_count(
    counts: DataFrame, key: str, name: str = "frequency_rank"
) -> DataFrame:
    """Rank the output of :func:`count_by` by descending count, starting at 1 and breaking ties by key."""
    ranked = with_row_numbers(
        materialize(counts.withColumn("_rarity", -F.col("count"))),
        ["_rarity", key],
        name,
    )
    return ranked.select(*map(quoted, counts.columns), (col(name) + 1).alias(name))


def compute_percent_of_total(
    df: DataFrame, key: str, column: str, name: str
) -> DataFrame:
    """Sum ``column`` per key as ``name`` and compute each key's percentage of the grand total.

    ``exact_percent`` is unrounded; ``percent_of_total`` is rounded half-even to two decimals. Both are null
    if the total is 0. Integers are summed as decimals to avoid overflow and precision loss.
    """
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    sum_expr = zeroifnull(
        F.sum(col(column).cast("decimal(20,0)") if is_integer else measure(column))
    ).cast("double")
    grand_total = df.filter(col(key).isNotNull()).agg(sum_expr).scalar()
    return (
        group_by_non_null_key(df, key)
        .agg(measure(sum_expr).alias(name))
        .withColumn("exact_percent", divide_or_null(100 * col(name), grand_total))
        .withColumn("percent_of_total", round_half_even("exact_percent"))
    )


def exact_median(
    df: DataFrame, key: str, column: str, name: str = "median"
) -> DataFrame:
    """Compute the exact median for each key with values. Unlike Spark's ``median``, no group is held in memory."""
    values = df.select(col(key).alias("key"), measure(column).alias("value")).dropna()
    ranked = stage(with_row_numbers(values, ["key", "value"], "rank"))
    endpoint_sums = ranked.groupBy("key").agg(
        (F.min("rank") + F.max("rank")).alias("ends")
    )
    median_ranks = endpoint_sums.select(
        explode(expr("sequence(ends div 2, (ends + 1) div 2)")).alias("rank")
    )
    return (
        ranked.join(median_ranks, "rank")
        .groupBy(F.col("key").alias(key))
        .agg(summary_stats("value").mean.alias(name))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key."""
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*map(quoted, version)))
    grouped = df.groupBy(*map(quoted, keys)).agg(latest.alias("_latest"))
    return grouped.select(
        *[
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        ]
    )
