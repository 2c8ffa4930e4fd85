"""Generate reproducible synthetic readings at any scale. A seed produces the same values in all three schemas."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leanrows.functions.draws import DeterministicRandom, timestamp_from_offset
from leanrows.functions.scalar import flag_text, format_timestamp
from leanrows.limits import ROWS_PER_RANGE
from leanrows.operators.categories import as_category
from leanrows.operators.ranges import IS_OWNED_COL
from leanrows.readings import (
    COMPACT_TYPES,
    INTEGER_BOUNDS,
    CATEGORY_VALUES,
    PARTITIONED_TYPES,
    ROW_ID,
    WIDE_TYPES,
)

DEFAULT_SEED = 42
DEFAULT_PARTITIONS = 8


def build_random_columns(seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Build a full-precision expression over ``row_id`` for each reading column. Columns are independent."""
    rng = DeterministicRandom(seed, ROW_ID)
    return {
        "value_a": rng.normal("value_a"),
        "value_b": rng.uniform("value_b", 0, 100),
        "value_c": rng.exponential("value_c", 5),
        "value_d": rng.normal("value_d", 50, 15),
        "value_e": rng.uniform("value_e", 1_000, 10_000),
        **{name: rng.choice(name, labels) for name, labels in CATEGORY_VALUES.items()},
        **{name: rng.integer(name, *bounds) for name, bounds in INTEGER_BOUNDS.items()},
        "is_flagged": rng.coin("is_flagged"),
        "date_ts": timestamp_from_offset(ROW_ID),
    }


@dataclass(frozen=True)
class GeneratedReadings:
    """Synthetic readings with ids 0 to ``n_rows - 1`` and the schema given by ``types``.

    Rows are generated in ``n_partitions`` contiguous partitions, by default one per core. A partition too large
    for one task is split across several.
    """

    spark: SparkSession
    types: Mapping[str, str]
    n_rows: int
    seed: int = DEFAULT_SEED
    n_partitions: int | None = None

    def __post_init__(self):
        if self.n_rows < 0:
            raise ValueError(f"cannot make {self.n_rows} rows")
        if self.n_partitions is not None and self.n_partitions < 1:
            raise ValueError(f"cannot make {self.n_partitions} partitions")

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per reading."""
        return (
            self.spark.range(0, self.n_rows, 1, self._task_count)
            .toDF(ROW_ID)
            .select("*", *self._columns)
        )

    def in_ranges(self, lookback: int) -> DataFrame:
        """Return the readings in sorted, overlapping partitions for ``with_rolling_features_presorted``.

        A reading depends only on its id, so each task regenerates the ``lookback`` rows preceding its range,
        which avoids a shuffle and a sort.
        """
        n_tasks = self._task_count
        task_rows = lookback + max(1, math.ceil(self.n_rows / n_tasks))
        row_ids = self.spark.range(0, n_tasks * task_rows, 1, n_tasks).selectExpr(
            f"id - (id div {task_rows} + 1) * {lookback} AS {ROW_ID}",
            f"id % {task_rows} >= {lookback} AS {IS_OWNED_COL}",
        )
        return row_ids.filter(col(ROW_ID).between(0, self.n_rows - 1)).select(
            "*", *self._columns
        )

    @property
    def _task_count(self) -> int:
        n_partitions = self.n_partitions or self.spark.sparkContext.defaultParallelism
        return n_partitions * max(
            1, math.ceil(self.n_rows / (n_partitions * ROWS_PER_RANGE.of(self.spark)))
        )

    @cached_property
    def _columns(self) -> list[Column]:
        exprs = build_random_columns(self.seed)
        if self.types == WIDE_TYPES:
            exprs.update(
                is_flagged=flag_text(exprs["is_flagged"]),
                date_str=format_timestamp(exprs["date_ts"]),
            )
            return [exprs[name].alias(name) for name in self.types]
        return [
            (
                as_category(exprs[name], name, CATEGORY_VALUES[name])
                if name in CATEGORY_VALUES
                else exprs[name].cast(dtype).alias(name)
            )
            for name, dtype in self.types.items()
        ]


def generate_wide_readings(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate readings as doubles, bigints and strings, with the flag and timestamp formatted as strings."""
    return GeneratedReadings(spark, WIDE_TYPES, n_rows, seed).table()


def generate_compact_readings(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate readings as floats, narrow integers and categories, with native boolean and timestamp columns."""
    return GeneratedReadings(spark, COMPACT_TYPES, n_rows, seed).table()


def generate_partitioned_readings(
    spark: SparkSession,
    n_rows: int,
    seed: int = DEFAULT_SEED,
    n_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Generate compact readings without a timestamp, in equal, contiguous partitions numbered by ``partition_no``."""
    readings = GeneratedReadings(
        spark, PARTITIONED_TYPES, n_rows, seed, n_partitions
    ).table()
    # Spark starts partition p of a range at floor(p * n_rows / n_partitions); this is the inverse.
    partition_no = expr(f"(({ROW_ID} + 1) * {n_partitions} - 1) div {max(n_rows, 1)}")
    return readings.withColumn("partition_no", partition_no.cast("int"))
