"""Applying user-defined Python functions to values, batches and groups using Arrow.

Functions receive pandas DataFrames with nullable integer dtypes, so bigint columns containing nulls
keep full 64-bit precision. Any NaN a function returns is stored as null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, first, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from leanrows.functions.columns import ColumnOrName, col
from leanrows.limits import ROWS_PER_GROUP
from leanrows.operators.aggregates import group_by_non_null_key, exact_median
from leanrows.operators.lookup import Lookup
from leanrows.operators.ordered import with_row_numbers
from leanrows.operators.ranges import choose_range_count
from leanrows.sources.workspace import materialize

GroupRule = Callable[[pd.DataFrame], Mapping[str, object]]
BatchedGroupRule = Callable[[Iterator[pd.DataFrame]], Mapping[str, object]]

# With more large groups than this, some share a task and are processed sequentially.
_MAX_DEDICATED_TASKS = 50_000


def _to_pandas(rows: pa.Table | pa.RecordBatch) -> pd.DataFrame:
    def to_nullable_dtype(dtype: pa.DataType):
        return (
            pd.api.types.pandas_dtype(f"Int{dtype.bit_width}")
            if pa.types.is_integer(dtype)
            else None
        )

    return rows.to_pandas(types_mapper=to_nullable_dtype)


def _to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array with no nulls to a list. Numbers and strings convert much faster through NumPy."""
    use_numpy = (
        pa.types.is_integer(values.type)
        or pa.types.is_floating(values.type)
        or pa.types.is_string(values.type)
    )
    return (
        values.to_numpy(zero_copy_only=False).tolist()
        if use_numpy
        else values.to_pylist()
    )


def apply_to_values(
    column: ColumnOrName, func: Callable[[object], object], result_type: str
) -> Column:
    """Apply ``func`` to each value of a column. Null and NaN inputs return null without calling it."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_values(values: pa.Array) -> pa.Array:
        is_missing = values.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
        results = [func(value) for value in _to_python_list(values.filter(~is_missing))]
        result_indices = pa.array(np.cumsum(~is_missing) - 1, mask=is_missing)
        return pa.array(results, arrow_type, from_pandas=True).take(result_indices)

    return process_values(col(column))


def apply_to_batches(
    df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch of rows. ``result_ddl`` is the output schema as a DDL string."""
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pandas(
                func(_to_pandas(batch)), arrow_schema, preserve_index=False
            )

    return df.mapInArrow(process_batches, schema)


class GroupContext:
    """Aggregates available to an :func:`aggregate_groups` function in addition to Spark's built-ins."""

    def __init__(self):
        self.medians: dict[str, str] = {}

    def median(self, column: str) -> Column:
        """Return the exact median of a numeric column. Unlike Spark's median, no task holds all of a group's values."""
        return first(
            self.medians.setdefault(column, f"_median_{len(self.medians)}"),
            ignorenulls=True,
        )


def aggregate_groups(
    df: DataFrame,
    key: str,
    func: Callable[[GroupContext], Mapping[str, Column]],
    result_ddl: str,
) -> DataFrame:
    """Evaluate the aggregate expressions returned by ``func`` per non-null ``key``, cast to the ``result_ddl`` schema.

    Prefer this for skewed keys: every group is distributed across all tasks, regardless of its size.
    """
    context, enriched_df = GroupContext(), df
    agg_exprs = func(context)
    for column, name in context.medians.items():
        enriched_df = Lookup.compute(exact_median(df, key, column, name)).attach_to(
            enriched_df, key, keys_like=df
        )
    schema = StructType.fromDDL(result_ddl)
    return group_by_non_null_key(enriched_df, key).agg(
        *[
            agg_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def apply_to_groups(
    df: DataFrame, key: str, func: GroupRule, result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each non-null ``key`` group as a pandas DataFrame, returning one ``result_ddl`` row per key.

    Arbitrary Python code cannot be split across tasks, so each group must fit in worker memory and the largest
    dominates the runtime. Large groups get dedicated tasks. Small groups are sent to Python in batches, since a
    transfer per group would cost more than ``func`` itself.
    See :func:`apply_to_group_batches` and :func:`aggregate_groups` for groups that are too large for this.
    """
    schema = StructType.fromDDL(result_ddl)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        groups = _to_pandas(bucket.drop_columns(["_task", "_bucket"])).groupby(
            key, sort=False, dropna=False
        )
        first_indices, results = zip(
            *[(group.index[0], func(group)) for _, group in groups]
        )
        return pa.table(
            {
                key: bucket[key].take(list(first_indices)),
                **_to_arrow_columns(results, schema),
            }
        )

    grouped = _repartition_into_buckets(df.where(col(key).isNotNull()), key).groupBy(
        "_task", "_bucket"
    )
    return grouped.applyInArrow(process_bucket, StructType([df.schema[key], *schema]))


def apply_to_group_batches(
    df: DataFrame, key: str, func: BatchedGroupRule, result_ddl: str
) -> DataFrame:
    """Like :func:`apply_to_groups`, but stream each group to ``func`` in batches so it need not fit in memory."""
    schema = StructType.fromDDL(result_ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        result = func(map(_to_pandas, chain([first_batch], batches)))
        yield pa.record_batch(
            {key: first_batch[key][:1], **_to_arrow_columns([result], schema)}
        )

    return group_by_non_null_key(df, key).applyInArrow(
        process_group, StructType([df.schema[key], *schema])
    )


def _to_arrow_columns(
    records: Sequence[Mapping[str, object]], schema: StructType
) -> dict[str, pa.Array]:
    return {
        field.name: pa.array(
            [record[field.name] for record in records], field.type, from_pandas=True
        )
        for field in to_arrow_schema(schema)
    }


def _repartition_into_buckets(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``_task``, with each ``_bucket`` holding one large group or many small ones."""
    spark = df.sparkSession
    row_count = df.count()
    rows_per_bucket = ROWS_PER_GROUP.of(spark)
    group_sizes_df = df.groupBy(col(key).alias("key")).count()
    large_groups_df = materialize(
        group_sizes_df.where(F.col("count") > rows_per_bucket)
    )
    large_group_lookup = Lookup.compute(
        with_row_numbers(large_groups_df, ["count"], "_large_no").select(
            "key", "_large_no"
        )
    )

    num_shared_tasks = choose_range_count(spark, row_count)
    large_group_id = F.col("_large_no")
    hash_bucket = pmod(
        xxhash64(col(key)), lit(max(num_shared_tasks, row_count // rows_per_bucket))
    )
    task_id = coalesce(
        num_shared_tasks + large_group_id % _MAX_DEDICATED_TASKS,
        hash_bucket % num_shared_tasks,
    )
    partition_cols = {
        "_task": task_id.cast("int"),
        "_bucket": coalesce(large_group_id, hash_bucket),
    }
    bucketed_df = (
        large_group_lookup.attach_to(df, key)
        .withColumns(partition_cols)
        .drop("_large_no")
    )
    return bucketed_df.repartitionById(
        num_shared_tasks + min(large_groups_df.count(), _MAX_DEDICATED_TASKS), "_task"
    )
