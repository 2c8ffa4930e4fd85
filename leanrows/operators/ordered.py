"""Row numbering, slicing, lags and forward fill over a globally ordered table.

Ordering is always ascending with nulls last. Each task processes at most one range partition.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lag,
    last,
    max_by,
    row_number,
    when,
)

from leanrows.functions.columns import col, quoted
from leanrows.operators.ranges import (
    IS_OWNED_COL,
    POSITION_COL,
    RANGE_COL,
    RowOrder,
    sort_key,
)
from leanrows.sources.literals import literal_array


def _with_row_position(df: DataFrame, order: RowOrder, output_col: str) -> DataFrame:
    return (
        order.ranges()
        .sorted()
        .select(F.col(POSITION_COL).alias(output_col), *map(quoted, df.columns))
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_pos"
) -> DataFrame:
    """Prepend a column of consecutive, zero-based row numbers. Ties are ordered arbitrarily."""
    return _with_row_position(df, RowOrder.of(df, order_by), output_col)


def slice_rows(
    df: DataFrame,
    order_by: Sequence[str],
    start: int | None,
    end: int | None,
    output_col: str = "row_pos",
) -> DataFrame:
    """Return the equivalent of ``rows[start:end]``, with row numbers. Only rows near the slice are shuffled."""
    order = RowOrder.of(df, order_by)
    start, end, _ = slice(start, end).indices(order.row_count)
    return _with_row_position(df, order.between(start, end), output_col).filter(
        col(output_col).between(start, end - 1)
    )


def split_evenly(
    df: DataFrame,
    order_by: Sequence[str],
    num_buckets: int,
    output_col: str = "partition_no",
) -> DataFrame:
    """Assign rows to contiguous, evenly sized buckets. The first ``n mod num_buckets`` buckets get one extra row."""
    if num_buckets < 1:
        raise ValueError(f"cannot split a table into {num_buckets} parts")
    order = RowOrder.of(df, order_by)
    size, remainder = divmod(order.row_count, num_buckets)
    bucket_id = when(
        F.col(POSITION_COL) < remainder * (size + 1),
        expr(f"{POSITION_COL} div {size + 1}"),
    ).otherwise(expr(f"({POSITION_COL} - {remainder}) div {max(size, 1)}"))
    return (
        order.ranges()
        .sorted()
        .select(*map(quoted, df.columns), bucket_id.cast("int").alias(output_col))
    )


def with_lags(
    df: DataFrame,
    order_by: Sequence[str],
    lags: Mapping[str, tuple[str, int]],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a lag column for each ``name: (column, offset)`` entry in ``lags``. Columns may be of any type.

    ``order_by`` must have no ties. Lags do not cross ``partition_by`` group boundaries, and a
    large group is split across multiple tasks.
    """
    offsets = [offset for _, offset in lags.values()]
    if min(offsets) < 0:
        raise ValueError(f"cannot look {min(offsets)} rows back")
    ranges = RowOrder.of(df, [*partition_by, *order_by]).ranges(max(offsets))
    window = ranges.window(partition_by)
    lag_columns = {
        name: lag(col(column), offset).over(window)
        for name, (column, offset) in lags.items()
    }
    return (
        ranges.shuffled()
        .withColumns(lag_columns)
        .filter(IS_OWNED_COL)
        .select(*map(quoted, [*df.columns, *lags]))
    )


def with_previous_non_null(
    df: DataFrame, order_by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the last non-null value of ``column`` strictly before each row, with unbounded lookback."""
    ranges = RowOrder.of(df, order_by).ranges()
    value = col(column)

    non_null_df = ranges.tagged.filter(value.isNotNull())
    last_per_range = (
        non_null_df.groupBy(RANGE_COL)
        .agg(max_by(value, sort_key(ranges.keys)).alias("value"))
        .toArrow()
    )
    previous_ranges = pa.array(range(-1, ranges.count - 1), pa.int32())
    carryover_indices = pc.fill_null_forward(
        pc.index_in(previous_ranges, value_set=last_per_range[RANGE_COL])
    )
    carryover_values = literal_array(
        df.sparkSession,
        last_per_range["value"].combine_chunks().take(carryover_indices),
    )

    preceding_window = ranges.window().rowsBetween(Window.unboundedPreceding, -1)
    last_non_null = coalesce(
        last(value, ignorenulls=True).over(preceding_window),
        get(carryover_values, RANGE_COL),
    )
    return ranges.shuffled().select(
        *map(quoted, df.columns), last_non_null.alias(output_col)
    )


def get_top_k_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int = 20,
    output_col: str = "place",
    unique_id: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``k``.

    :param unique_id: a unique, non-null column. If given, the top rows are selected using only the sort
        columns and then fetched by ID, which avoids decoding a stored table in full.
    """
    if unique_id:
        top_id_rows = df.orderBy(*order_by).select(quoted(unique_id)).take(k)
        df = df.filter(col(unique_id).isin([row[0] for row in top_id_rows]))
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )
