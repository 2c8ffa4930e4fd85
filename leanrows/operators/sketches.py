"""Approximate frequent values and quantiles from fixed-size sketches, for high-cardinality columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    split,
    try_divide,
    when,
)

from leanrows.functions.columns import col
from leanrows.functions.missing import finite
from leanrows.functions.statistics import sketch_merge_bucket


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of their column's non-null values, in a single scan.

    Values are returned as strings. ``approx_count`` never underestimates, and overestimates by at most ``error`` times
    the non-null count, so no frequent value is missed and none rarer than ``min_support - error`` is returned.
    """
    if not 0 < error < min_support <= 1:
        raise ValueError(f"need 0 < error < share <= 1, not {error} and {min_support}")
    top_k = math.ceil(1 / (min_support - error))
    sketch_size = max(top_k, math.ceil(4 / error))

    strings_df = df.select(*[col(name).cast("string").alias(name) for name in columns])
    values_df = strings_df.unpivot([], None, "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    grouped = values_df.withColumn("lane", sketch_merge_bucket()).groupBy(
        "column_name", "lane"
    )
    partial_df = grouped.agg(
        count("*").alias("total"),
        expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    return (
        merged_df.select(
            "column_name",
            "total",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .filter(F.col("count") / F.col("total") >= min_support)
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("approx_count"),
        )
    )


def group_quantiles(
    df: DataFrame,
    key: str,
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return, per key, the exact ``value_count`` of finite values and an observed value for each named quantile.

    Each merge bucket of tasks is summarized as points evenly spaced by rank, and quantiles are estimated from the
    weighted points of all buckets. The sketch and the point spacing each account for half of ``rank_error``.
    """
    num_points = math.ceil(2 / rank_error)
    probabilities = split(
        lit(",".join(str(step / num_points) for step in range(1, num_points + 1))), ","
    ).cast("array<double>")
    values_df = df.select(
        col(key).alias("key"),
        finite(column).alias("x"),
        sketch_merge_bucket().alias("lane"),
    )
    grouped = values_df.filter("key IS NOT NULL").groupBy("key", "lane")
    partial_df = grouped.agg(
        count("x").alias("n"),
        percentile_approx("x", probabilities, num_points).alias("points"),
    )

    # A bucket with fewer values than points emits each value once; one with no values emits a zero-weight null.
    sized_df = partial_df.withColumn(
        "used", expr(f"greatest(1, least(n, {num_points}))")
    )
    weighted_df = sized_df.withColumn(
        "step", expr("explode(sequence(1, used))")
    ).selectExpr(
        "key",
        "n / used AS weight",
        "if(step = 1, n, 0) AS n",
        f"get(points, int(step * {num_points} div used) - 1) AS x",
    )
    key_window = Window.partitionBy("key")
    cdf = try_divide(
        F.sum("weight").over(key_window.orderBy("x")), F.sum("weight").over(key_window)
    )
    estimates = [
        F.min(when(F.col("reached") >= q, F.col("x"))).alias(name)
        for name, q in quantiles.items()
    ]
    ranked_df = weighted_df.withColumn("reached", cdf)
    return ranked_df.groupBy(F.col("key").alias(key)).agg(
        F.sum("n").alias("value_count"), *estimates
    )
