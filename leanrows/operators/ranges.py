"""Range partitioning of an ordered table with known partition sizes, used by all global windows.

A window without a partition key sends all rows to one task, and one with a skewed key nearly does.
Here a bounded sample of the sort keys splits the key space into *buckets*, and a scan of the keys
counts each bucket exactly. Consecutive buckets are grouped into balanced *ranges*, one per task. The
counts give each range its global row offset and determine which preceding buckets must be replicated
into it as *overlap* for a window's lookback. The full rows are shuffled only once.

The boundaries are literals in the query plan, so a retried task sees the same rows. The input is
scanned more than once and must be deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_element_at,
    when,
)

from leanrows.functions.columns import col
from leanrows.limits import ROWS_PER_RANGE
from leanrows.sources.literals import literal_array
from leanrows.sources.workspace import stage

RANGE_COL = "_range"
POSITION_COL = "_position"
IS_OWNED_COL = "_is_own"
BUCKET_COL = "_cell"

_SORT_KEY_COL = "_sort_key"
_OFFSET_COL = "_range_offset"
_TIE_BREAKER_COL = "_tie_breaker"
_ROUTE_TYPE = pa.struct(
    [(RANGE_COL, pa.int32()), (_OFFSET_COL, pa.int64()), (IS_OWNED_COL, pa.bool_())]
)

_BUCKETS_PER_RANGE = 30
_MAX_BUCKETS = 500_000
_MAX_RANGES = _MAX_BUCKETS // 8
_MIN_ROWS_PER_RANGE = 4_000
# With distinct keys, a bucket reaches this multiple of its expected size with probability exp(-30).
_TIED_BUCKET_FACTOR = 30


def index_in_partition() -> Column:
    """Return the zero-based row index within each partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def sort_key(keys: Sequence[str]) -> Column:
    """Build a single sort key that orders rows by ``keys``, ascending. A null key is treated as sorting last."""
    if len(keys) == 1:
        return col(keys[0])
    parts = [part for key in map(col, keys) for part in (key.isNull(), key)]
    return struct(*[part.alias(f"part_{i}") for i, part in enumerate(parts)])


@dataclass(frozen=True)
class RangePartitions:
    """Rows tagged with their range id in ``RANGE_COL``. ``IS_OWNED_COL`` is false for replicated overlap rows."""

    tagged: DataFrame
    count: int
    keys: tuple[str, ...]

    def shuffled(self) -> DataFrame:
        """Repartition the rows into one partition per range."""
        return self.tagged.repartitionById(self.count, RANGE_COL)

    def sorted(self) -> DataFrame:
        """Shuffle and sort the rows, adding each row's global position as ``POSITION_COL``."""
        sorted_df = self.shuffled().sortWithinPartitions(
            *[col(key).asc_nulls_last() for key in self.keys]
        )
        return sorted_df.withColumn(
            POSITION_COL, F.col(_OFFSET_COL) + index_in_partition()
        )

    def window(self, partition_by: Sequence[str] = ()) -> WindowSpec:
        """Return an ordered window spec over :meth:`shuffled` rows that needs no additional shuffle."""
        sort_cols = [
            col(key).asc_nulls_last() for key in self.keys if key not in partition_by
        ]
        return Window.partitionBy(RANGE_COL, *map(col, partition_by)).orderBy(
            *sort_cols
        )


class Boundaries:
    """The sort key values at which a new bucket starts, in ascending order."""

    def __init__(
        self, spark: SparkSession, keys: Sequence[str], values: pa.Array | Sequence = ()
    ):
        self.keys = tuple(keys)
        self.values = values
        self._search_steps = (
            _binary_search(literal_array(spark, values), len(values))
            if len(values)
            else [lit(0)]
        )

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], fraction: float
    ) -> "Boundaries":
        """Build boundaries from the sort keys of a random ``fraction`` of the rows."""
        sample_df = df.select(sort_key(keys).alias(_SORT_KEY_COL)).sample(
            fraction, seed=0
        )
        values = (
            sample_df.agg(sort_array(collect_set(_SORT_KEY_COL))).toArrow()[0][0].values
        )
        return cls(df.sparkSession, keys, values)

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add each row's sort key and its zero-based bucket index, ``BUCKET_COL``."""
        bucketed_df = df.withColumn(_SORT_KEY_COL, sort_key(self.keys))
        for step in self._search_steps:
            bucketed_df = bucketed_df.withColumn(BUCKET_COL, step)
        return bucketed_df

    def count_cells(self, df: DataFrame) -> np.ndarray:
        """Count the rows of ``df`` in each bucket."""
        counts = (
            self.with_cell(df.select(*map(col, self.keys)))
            .groupBy(BUCKET_COL)
            .count()
            .toArrow()
        )
        sizes = np.zeros(len(self.values) + 1, dtype=np.int64)
        sizes[counts[BUCKET_COL].to_numpy()] = counts["count"].to_numpy()
        return sizes

    def covering(self, first_bucket: int, last_bucket: int) -> Column:
        """Build a pushdown predicate covering these buckets, so a scan on an integer key can skip the rest."""
        key, condition = col(self.keys[0]), lit(True)
        lower_bound = self._first_key(first_bucket - 1)
        upper_bound = self._first_key(last_bucket)
        if isinstance(lower_bound, int):
            condition &= (key >= lower_bound) | key.isNull()
        if isinstance(upper_bound, int):
            condition &= key <= upper_bound
        return condition

    def _first_key(self, index: int) -> object:
        if not 0 <= index < len(self.values):
            return None
        boundary = self.values[index].as_py()
        return boundary if len(self.keys) == 1 else boundary["part_1"]


def _binary_search(boundaries: Column, num_boundaries: int) -> list[Column]:
    """Build the binary search steps that find a row's bucket, unrolled so the search stays in Spark codegen."""
    key = F.col(_SORT_KEY_COL)
    bucket = F.col(BUCKET_COL)
    steps = [when(key.isNull(), num_boundaries).otherwise(0)]
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = bucket + (1 << bit)
        steps.append(
            when(key >= try_element_at(boundaries, candidate), candidate).otherwise(
                bucket
            )
        )
    return steps


@dataclass(frozen=True)
class RowOrder:
    """A DataFrame together with the exact row count of each of its sort key buckets."""

    rows: DataFrame
    boundaries: Boundaries
    sizes: np.ndarray
    wanted_cells: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        min_ranges: int = 1,
        expected_rows: int = 0,
    ) -> "RowOrder":
        """Compute bucket boundaries and sizes for ``keys``, ascending with nulls last. Only the key columns are read.

        :param expected_rows: estimated row count, if known. It saves a scan and affects only the sample
            size; bucket counts are still exact.
        """
        if not keys:
            raise ValueError("an order needs at least one column")
        expects_multiple_ranges = (
            choose_range_count(df.sparkSession, expected_rows, min_ranges) > 1
        )
        row_count = expected_rows if expects_multiple_ranges else df.count()
        planned_ranges = choose_range_count(df.sparkSession, row_count, min_ranges)
        if planned_ranges == 1:
            return cls(
                df,
                Boundaries(df.sparkSession, keys),
                np.array([row_count]),
                np.arange(1),
            )

        fraction = min(
            1.0, min(_MAX_BUCKETS, _BUCKETS_PER_RANGE * planned_ranges) / row_count
        )
        boundaries = Boundaries.sample(df, keys, fraction)
        sizes = boundaries.count_cells(df)
        if sizes.max() * fraction > _TIED_BUCKET_FACTOR:
            # One key is heavily skewed. Persist a tie-breaker id so its rows can be split across buckets.
            df = stage(df.withColumn(_TIE_BREAKER_COL, monotonically_increasing_id()))
            boundaries = Boundaries.sample(df, [*keys, _TIE_BREAKER_COL], fraction)
            sizes = boundaries.count_cells(df)
        return cls(df, boundaries, sizes, np.arange(len(sizes)))

    @property
    def row_count(self) -> int:
        """Total number of rows in the table."""
        return int(self.sizes.sum())

    def between(self, start: int, end: int) -> "RowOrder":
        """Keep only the buckets containing row positions in ``[start, end)``."""
        starts, _ = _cumulative_bounds(self.sizes)
        first, last = (
            np.searchsorted(starts, [start, max(start, end - 1)], side="right") - 1
        )
        return self._only(np.arange(first, last + 1))

    def around(self, condition: Column, max_distance: int) -> "RowOrder":
        """Keep only the buckets within ``max_distance`` rows before or after a row matching ``condition``.

        The resulting ranges can span pruned buckets, so ``POSITION_COL`` is no longer valid.
        """
        starts, ends = _cumulative_bounds(self.sizes)
        matched_buckets = np.flatnonzero(
            self.boundaries.count_cells(self.rows.filter(condition))
        )
        intervals_started = np.searchsorted(
            starts[matched_buckets] - max_distance, ends, side="left"
        )
        intervals_ended = np.searchsorted(
            ends[matched_buckets] + max_distance, starts, side="right"
        )
        return self._only(np.flatnonzero(intervals_started > intervals_ended))

    def _only(self, buckets: np.ndarray) -> "RowOrder":
        predicate = (
            self.boundaries.covering(buckets[0], buckets[-1])
            if len(buckets)
            else lit(False)
        )
        return replace(self, rows=self.rows.filter(predicate), wanted_cells=buckets)

    def ranges(self, lookback: int = 0, min_ranges: int = 1) -> RangePartitions:
        """Assign rows to ranges that also include the ``lookback`` rows preceding each row they own."""
        spark = self.rows.sparkSession
        selected_row_count = int(self.sizes[self.wanted_cells].sum())
        routes, num_ranges = _assign_buckets_to_ranges(
            self.sizes,
            self.wanted_cells,
            choose_range_count(spark, selected_row_count, min_ranges, lookback),
            lookback,
        )
        route = get(
            literal_array(spark, pa.array(routes, pa.list_(_ROUTE_TYPE))), BUCKET_COL
        )
        tagged_df = (
            self.boundaries.with_cell(self.rows)
            .select("*", inline(route))
            .drop(_SORT_KEY_COL, BUCKET_COL)
        )
        return RangePartitions(tagged_df, num_ranges, self.boundaries.keys)


def _cumulative_bounds(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = sizes.cumsum()
    return ends - sizes, ends


def choose_range_count(
    spark: SparkSession, row_count: int, min_ranges: int = 1, lookback: int = 0
) -> int:
    """Choose a range count that respects the per-range row limit and is a multiple of the parallelism.

    The count is reduced if ranges would be tiny or consist mostly of overlap rows.
    """
    max_rows = ROWS_PER_RANGE.of(spark)
    parallelism = max(min_ranges, spark.sparkContext.defaultParallelism)
    target_ranges = parallelism * math.ceil(row_count / (max_rows * parallelism))
    min_rows = max(min(_MIN_ROWS_PER_RANGE, max_rows), lookback // 4)
    return max(1, min(target_ranges, row_count // min_rows, _MAX_RANGES))


def _assign_buckets_to_ranges(
    sizes: np.ndarray, buckets: np.ndarray, num_ranges: int, lookback: int
) -> tuple[list[list[tuple]], int]:
    """Return the destination ranges of each bucket and the number of ranges used."""
    global_starts, _ = _cumulative_bounds(sizes)
    starts, ends = _cumulative_bounds(sizes[buckets])
    target_starts = np.arange(num_ranges) * sizes[buckets].sum() / num_ranges
    first_indices = np.unique(np.searchsorted((starts + ends) / 2, target_starts))
    first_indices = first_indices[first_indices < len(buckets)]

    routes = [[] for _ in sizes]
    for range_id, (first, stop) in enumerate(
        zip(first_indices, [*first_indices[1:], len(buckets)])
    ):
        overlap_start = min(
            first, np.searchsorted(ends, starts[first] - lookback, side="right")
        )
        offset = int(global_starts[buckets[overlap_start]])
        for index in range(overlap_start, stop):
            routes[buckets[index]].append((range_id, offset, bool(index >= first)))
    return routes, max(1, len(first_indices))
