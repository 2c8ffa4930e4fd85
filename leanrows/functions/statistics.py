"""Aggregate expressions that ignore missing values and return null where a statistic is undefined."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    hll_sketch_agg,
    spark_partition_id,
    stddev_samp,
    when,
    xxhash64,
)

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.missing import measure, nan_to_null

_SKETCH_MERGE_BUCKETS = 256


class Statistics(NamedTuple):
    """Summary statistics for one measure. ``std`` is the sample standard deviation."""

    mean: Column
    std: Column
    min: Column
    max: Column

    @classmethod
    def settled(
        cls, mean: Column, std: Column, min_value: Column, max_value: Column
    ) -> "Statistics":
        """Build statistics, correcting floating-point error so constant input has an exact mean and zero ``std``."""
        is_constant = min_value == max_value
        return cls(
            nan_to_null(when(is_constant, min_value).otherwise(mean)),
            nan_to_null(when(is_constant, std * 0.0).otherwise(std)),
            min_value,
            max_value,
        )

    def named(self, prefix: str = "") -> list[Column]:
        """Alias the aggregates as ``<prefix>mean``, ``<prefix>std``, ``<prefix>min`` and ``<prefix>max``."""
        return [stat.alias(prefix + name) for name, stat in self._asdict().items()]


def summary_stats(x: ColumnOrName) -> Statistics:
    """Return the mean, standard deviation, min and max of ``x`` as doubles. Spark computes only those that are used."""
    x = measure(x)
    return Statistics.settled(avg(x), stddev_samp(x), F.min(x), F.max(x))


def summary_stats_columns(measures: Iterable[str]) -> list[Column]:
    """Return the four summary statistics for each measure, aliased as ``<measure>_<statistic>``."""
    return [stat for name in measures for stat in summary_stats(name).named(f"{name}_")]


def sketch_merge_bucket() -> Column:
    """Return a bucket key for two-stage sketch merging, so no single task merges a sketch from every input split."""
    return spark_partition_id() % _SKETCH_MERGE_BUCKETS


def distinct_sketch(x: ColumnOrName, precision_bits: int = 15) -> Column:
    """Build a HyperLogLog sketch of distinct non-null values: 0.6% standard error, near exact at low cardinality.

    Values are hashed first because the sketch would ignore empty strings.
    """
    x = col(x)
    return hll_sketch_agg(when(x.isNotNull(), xxhash64(x)), precision_bits)
