"""Rolling mean and standard deviation over an entire ordered table, or over groups of any size.

Spark range-partitions and sorts the table (see :mod:`leanrows.operators.ranges`). Its built-in sliding
frame would re-aggregate all ``window`` values for every row. Instead, only the input columns are
streamed through NumPy, which builds each frame from half-length frames in ``log2(window)`` steps.
Values are never subtracted from a running total, so an outlier leaves no rounding error after it
exits the frame, and constant values have a standard deviation of exactly 0. Each result depends only
on the values in its frame and is bitwise identical regardless of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from leanrows.functions.columns import col, quoted
from leanrows.operators.ranges import IS_OWNED_COL, POSITION_COL, RowOrder

DEFAULT_WINDOW = 1_000

_RESULTS_COL = "_rolling"


class _Moments(NamedTuple):
    """The count, mean and sum of squared deviations of each row's window frame."""

    size: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    def extend(self, other: "_Moments", lag: int, group_offsets: np.ndarray) -> None:
        """Merge into each frame the frame of ``other`` that ends ``lag`` rows earlier, if it is in the same group.

        Uses the update of Chan, Golub and LeVeque (1983), applied in place because this is the inner loop.
        """
        size, mean, squares = (moment[lag:] for moment in self)
        in_same_group = group_offsets[lag:] >= lag
        lagged = _Moments(
            *(np.where(in_same_group, moment[:-lag], 0.0) for moment in other)
        )
        delta = lagged.mean - mean
        mean_update = delta * (lagged.size / np.maximum(size + lagged.size, 1.0))
        squares += lagged.squares
        squares += mean_update * size * delta
        mean += mean_update
        size += lagged.size


@dataclass(frozen=True)
class RollingFeature:
    """Rolling statistics of ``column`` over the current row and the ``window - 1`` preceding rows.

    Null, NaN and infinite values occupy a row in the frame but are excluded from the statistics. ``count``,
    ``mean`` and ``std`` name the output columns. The mean and sample standard deviation are null for frames with
    fewer than ``min_periods`` values. As in Spark, the standard deviation overflows if values differ by more
    than about 1e154, and the mean overflows if they differ by more than the maximum double.
    """

    column: str
    window: int = DEFAULT_WINDOW
    _: KW_ONLY
    min_periods: int = 1
    count: str | None = None
    mean: str | None = None
    std: str | None = None

    def __post_init__(self):
        if not 1 <= self.min_periods <= self.window:
            raise ValueError(
                f"need 1 <= min_periods <= window, not {self.min_periods} and {self.window}"
            )

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding rows in a frame."""
        return self.window - 1

    def fields(self) -> list[StructField]:
        """Return the schema fields of the output columns."""
        outputs = [
            (self.count, LongType()),
            (self.mean, DoubleType()),
            (self.std, DoubleType()),
        ]
        return [StructField(name, dtype) for name, dtype in outputs if name]

    def compute(
        self, values: np.ndarray, group_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return one array per field, with NaN for null. ``group_offsets`` holds each row's index within its group."""
        is_finite = np.isfinite(values)
        row_moments = _Moments(
            is_finite.astype(float),
            np.where(is_finite, values, 0.0),
            np.zeros(len(values)),
        )
        frame = _Moments(*map(np.copy, row_moments))
        length = 1
        for bit in f"{self.window:b}"[1:]:
            frame.extend(frame, length, group_offsets)
            length *= 2
            if bit == "1":
                frame.extend(row_moments, length, group_offsets)
                length += 1
        mean = np.where(frame.size >= self.min_periods, frame.mean, np.nan)
        std = np.where(
            frame.size >= max(2, self.min_periods),
            np.sqrt(frame.squares / (frame.size - 1)),
            np.nan,
        )
        outputs = [
            (self.count, frame.size.astype(np.int64)),
            (self.mean, mean),
            (self.std, std),
        ]
        return [result for name, result in outputs if name]


@dataclass(frozen=True)
class LagFeature:
    """A numeric ``column`` lagged by ``reach`` rows, output as a double column called ``name``.

    Computed in the same pass as rolling statistics at no extra cost. For lags alone, see ``ordered.with_lags``.
    """

    column: str
    reach: int
    name: str

    def __post_init__(self):
        if self.reach < 0:
            raise ValueError(f"cannot look {self.reach} rows back")

    def fields(self) -> list[StructField]:
        """Return the schema field of the output column."""
        return [StructField(self.name, DoubleType())]

    def compute(
        self, values: np.ndarray, group_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the lagged values, following the conventions of :meth:`RollingFeature.compute`."""
        return [
            np.where(group_offsets >= self.reach, np.roll(values, self.reach), np.nan)
        ]


Feature = RollingFeature | LagFeature


def max_lookback(features: Sequence[Feature]) -> int:
    """Return the largest lookback among ``features``, in rows."""
    return max(feature.reach for feature in features)


def with_rolling_features(
    df: DataFrame,
    order_by: Sequence[str],
    features: Sequence[Feature],
    *,
    partition_by: Sequence[str] = (),
    position: str | None = None,
    only_after: Column | None = None,
    min_ranges: int = 1,
    expected_rows: int = 0,
) -> DataFrame:
    """Add all ``features`` in one shuffle and one sort.

    :param order_by: columns that uniquely order the rows, ascending with nulls last.
    :param partition_by: grouping columns. Frames never cross groups, and a large group spans multiple tasks.
    :param position: if set, add a zero-based global row number column with this name.
    :param only_after: compute and return only the rows whose lookback window includes a row matching this condition.
    :param min_ranges: minimum number of tasks, provided there are enough rows to fill them.
    :param expected_rows: estimated row count of ``df``, if known. It saves a scan and does not affect the results.
    """
    if position and only_after is not None:
        raise ValueError("rows cannot be numbered when only some of them are computed")
    lookback = max_lookback(features)
    output_cols = [quoted(name) for name in df.columns]
    output_cols += [F.col(POSITION_COL).alias(position)] if position else []
    output_cols += [
        quoted(field.name) for feature in features for field in feature.fields()
    ]

    order = RowOrder.of(df, [*partition_by, *order_by], min_ranges, expected_rows)
    if only_after is None:
        return with_rolling_features_presorted(
            order.ranges(lookback, min_ranges).sorted(), features, partition_by
        ).select(*output_cols)

    pruned_df = order.around(only_after, lookback).ranges(lookback, min_ranges).sorted()
    match_feature = RollingFeature("_mark", lookback + 1, count="_marks_in_reach")
    features_df = with_rolling_features_presorted(
        pruned_df.withColumn(match_feature.column, when(only_after, 1)),
        [*features, match_feature],
        partition_by,
    )
    return features_df.filter(F.col(match_feature.count) > 0).select(*output_cols)


def with_rolling_features_presorted(
    sorted_df: DataFrame, features: Sequence[Feature], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``features`` to an already range-partitioned DataFrame without a shuffle.

    Each partition must be sorted and start with copies of the :func:`max_lookback` rows that precede it.
    These overlap rows have ``IS_OWNED_COL`` set to false and are dropped from the output.
    """
    results = _compute_partition_features(features, partition_by)
    passthrough_cols = [
        quoted(name) for name in sorted_df.columns if name != IS_OWNED_COL
    ]
    return (
        sorted_df.withColumn(_RESULTS_COL, results)
        .filter(IS_OWNED_COL)
        .select(*passthrough_cols, f"{_RESULTS_COL}.*")
    )


def _compute_partition_features(
    features: Sequence[Feature], partition_by: Sequence[str]
) -> Column:
    """Build a struct column of all features. Rows must be sorted within each partition."""
    schema = StructType([field for feature in features for field in feature.fields()])
    lookback = max_lookback(features)
    input_cols = list(dict.fromkeys(feature.column for feature in features))

    @arrow_udf(schema)
    def rolling_features(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch, overlap in _iter_batches_with_overlap(
            map(_to_struct_array, batches), lookback
        ):
            columns = batch.flatten()
            values = {
                name: column.to_numpy(zero_copy_only=False)
                for name, column in zip(input_cols, columns)
            }
            group_offsets = _index_in_group(columns[len(input_cols) :], len(batch))
            with np.errstate(all="ignore"):
                results = [
                    result
                    for feature in features
                    for result in feature.compute(values[feature.column], group_offsets)
                ]
            arrays = [
                pa.array(result[overlap:], mask=np.isnan(result[overlap:]))
                for result in results
            ]
            yield pa.StructArray.from_arrays(arrays, schema.names)

    udf_args = [col(name).cast("double") for name in input_cols] + [
        col(key).cast("string") for key in partition_by
    ]
    # Each result depends on the preceding rows. Marking the UDF nondeterministic stops Spark from
    # pushing filters below it or eliminating the upstream sort.
    return rolling_features.asNondeterministic()(*udf_args)


def _to_struct_array(batch: pa.Array | tuple[pa.Array, ...]) -> pa.StructArray:
    """Pack UDF arguments into a struct array. Spark passes several as a tuple but a single one as a plain array."""
    columns = batch if isinstance(batch, tuple) else (batch,)
    return pa.StructArray.from_arrays(
        columns, [f"part_{i}" for i in range(len(columns))]
    )


def _iter_batches_with_overlap(
    batches: Iterator[pa.Array], lookback: int
) -> Iterator[tuple[pa.Array, int]]:
    """Yield combined batches, each with the number of leading rows repeated from the end of the previous one."""
    buffer, overlap = [], 0
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) - overlap > 4 * lookback:
            rows = pa.concat_arrays(buffer)
            yield rows, overlap
            buffer = [rows[len(rows) - lookback :]]
            overlap = lookback
    if sum(map(len, buffer)) > overlap:
        yield pa.concat_arrays(buffer), overlap


def _index_in_group(keys: Sequence[pa.Array], row_count: int) -> np.ndarray:
    """Return each row's zero-based index within its group of consecutive equal keys."""
    index = np.arange(row_count)
    is_group_start = np.zeros(row_count, dtype=bool)
    for key in keys:
        codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return index - np.maximum.accumulate(np.where(is_group_start, index, 0))
