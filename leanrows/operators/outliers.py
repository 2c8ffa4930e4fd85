"""Per-group outlier handling: rolling z-score detection and iterative sigma clipping."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, least, lit, when

from leanrows.functions.columns import col
from leanrows.functions.missing import finite
from leanrows.functions.scalar import z_score
from leanrows.functions.statistics import summary_stats
from leanrows.operators.lookup import Lookup
from leanrows.operators.rolling import (
    DEFAULT_WINDOW,
    RollingFeature,
    with_rolling_features,
)
from leanrows.sources.workspace import materialize, stage

# Rounding error in the standard deviation depends on row order. It must not decide whether a boundary value is clipped.
_BOUNDARY_TOLERANCE = 1e-12


def find_rolling_outliers(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    column: str,
    window: int = DEFAULT_WINDOW,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return the rows more than ``z_threshold`` standard deviations from their group's rolling mean.

    The result includes ``rolling_mean``, ``rolling_std`` and ``z_score``.
    """
    feature = RollingFeature(column, window, mean="rolling_mean", std="rolling_std")
    rolling_df = with_rolling_features(
        df.filter(col(key).isNotNull()), order_by, [feature], partition_by=[key]
    )
    scored_df = rolling_df.withColumn(
        "z_score", z_score(column, feature.mean, feature.std)
    )
    return scored_df.filter(F.abs("z_score") > z_threshold)


def compute_sigma_clipped_stats(
    df: DataFrame, key: str, column: str, z_threshold: float = 3.0
) -> DataFrame:
    """Compute per-group statistics after iteratively removing outliers until none remain.

    An outlier is a value more than ``z_threshold`` standard deviations from its group's mean. ``rounds``
    counts the iterations that removed values; ``mean`` and ``std`` describe the retained values.
    The retained values always form an interval, so the only state per group is a pair of bounds. Each
    iteration is one scan that aggregates the in-bounds values of the groups that have not yet converged.
    """
    values_df = stage(
        df.select(col(key).alias("key"), finite(column).alias("value")).dropna()
    )
    inlier_value = when(
        F.col("value").between(F.col("low"), F.col("high")), F.col("value")
    )
    agg_exprs = [
        count(inlier_value).alias("kept_count"),
        count_if(inlier_value.isNull()).alias("removed_count"),
    ]
    agg_exprs += summary_stats(inlier_value).named()

    max_deviation = z_threshold * (1 + _BOUNDARY_TOLERANCE) * finite("std")
    low = greatest("min", finite("mean") - max_deviation)
    high = least("max", finite("mean") + max_deviation)
    has_outliers = (low > F.col("min")) | (high < F.col("max"))

    bounded_df = values_df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    results = []
    while True:
        stats_df = materialize(bounded_df.groupBy("key").agg(*agg_exprs)).withColumn(
            "rounds", lit(len(results))
        )
        converged_df = stats_df.filter(~has_outliers.eqNullSafe(True))
        results.append(
            converged_df.select(
                F.col("key").alias(key),
                "rounds",
                "kept_count",
                "removed_count",
                "mean",
                "std",
            )
        )
        bounds = Lookup.measure(
            stats_df.filter(has_outliers).select(
                "key", low.alias("low"), high.alias("high")
            )
        )
        if bounds.is_empty:
            return reduce(DataFrame.unionByName, results)
        bounded_df = bounds.attach_to(values_df, "key").filter(F.col("low").isNotNull())
