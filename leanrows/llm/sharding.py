"""Uniform random shuffle into evenly sized shards (Gustedt, 2003).

Rows start in source partitions of known size, and each shard is a contiguous range of fixed-size target partitions.
The number of rows each source sends to each target is sampled from the hypergeometric distribution implied by a
uniform permutation. Each source permutes its rows and splits them by these counts, the rows are shuffled to their
targets, and each target permutes again.

The full transfer count matrix is never materialized: each task derives its own row from the seed. No task has to
hold an entire shard, however few shards there are.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from leanrows.llm.tables import pack_row, unpack_row
from leanrows.sources.parquet import write_parquet
from leanrows.sources.workspace import stage

# A source partition larger than this multiple of rows_per_task is skewed by a heavily duplicated id.
_SKEW_FACTOR = 2


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 42, rows_per_task: int = 100_000
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive index within its shard. Shard sizes differ by at most one row.

    Source partitions are assigned by hashing ``doc_id``, so the same ids and settings give the same order regardless
    of input partitioning or task retries. Every row gets a unique slot, regardless of its text. Rows with duplicate
    or null ids are distributed like any others, but their relative order is nondeterministic. If they would overload
    one task, the table is first staged with surrogate ids, and the order then depends on the input layout. Empty
    input returns no rows.
    """
    if shards < 1 or rows_per_task < 1 or seed < 0:
        raise ValueError(
            "shards and rows_per_task must be positive, and the seed must not be negative"
        )
    total_rows = docs.count()
    partitions_per_shard = max(1, math.ceil(total_rows / (shards * rows_per_task)))
    num_partitions = shards * partitions_per_shard
    target_sizes = np.stack(
        [
            _even_partition_sizes(size, partitions_per_shard)
            for size in _even_partition_sizes(total_rows, shards)
        ]
    )

    source = pmod(xxhash64(lit(seed), "id"), lit(num_partitions)).cast("int")
    packed = pack_row(docs, id=col("doc_id"))
    source_sizes = _count_rows_per_source(packed, source, num_partitions)
    if source_sizes.max() > _SKEW_FACTOR * rows_per_task:
        packed = stage(pack_row(docs, id=monotonically_increasing_id()))
        source_sizes = _count_rows_per_source(packed, source, num_partitions)

    partitioned = packed.withColumn("source", source).repartitionById(
        num_partitions, "source"
    )
    numbered = partitioned.withColumn(
        "position", row_number().over(Window.partitionBy("source").orderBy("id")) - 1
    )
    routed = numbered.withColumn(
        "route", _assign_target_partition(source_sizes, target_sizes, seed)
    ).select(*numbered.columns, "route.*")

    source_cols = ["source", "position"]
    target_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), *source_cols), *source_cols
    )
    slot = col("first_slot") + row_number().over(target_window) - 1
    shard = expr(f"target div {partitions_per_shard}").cast("int")
    return unpack_row(
        routed.repartitionById(num_partitions, "target"), {"shard": shard, "slot": slot}
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` partitioned by shard, with file names sorting in slot order."""
    return write_parquet(
        sharded.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by=["shard"],
    )


def _count_rows_per_source(
    df: DataFrame, source: Column, num_partitions: int
) -> np.ndarray:
    counts = df.groupBy(source.alias("source")).count().toArrow()
    source_sizes = np.zeros(num_partitions, np.int64)
    source_sizes[counts["source"].to_numpy()] = counts["count"].to_numpy()
    return source_sizes


def _even_partition_sizes(total_rows: int, num_partitions: int) -> np.ndarray:
    return total_rows // num_partitions + (
        np.arange(num_partitions) < total_rows % num_partitions
    )


def _assign_target_partition(
    source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> Column:
    """Map each row's ``source`` and ``position`` to its ``target`` partition and that partition's ``first_slot``."""
    first_slots = (target_sizes.cumsum(axis=1) - target_sizes).ravel()

    @arrow_udf("target int, first_slot bigint")
    def route(source_column: pa.Array, position_column: pa.Array) -> pa.Array:
        sources = source_column.to_numpy()
        positions = position_column.to_numpy()
        targets = np.empty(len(sources), np.int32)
        for source in np.unique(sources).tolist():
            target_ids = np.repeat(
                np.arange(target_sizes.size),
                sample_transfer_counts(
                    source_sizes, target_sizes.ravel(), source, seed
                ),
            )
            source_mask = sources == source
            targets[source_mask] = np.random.default_rng([seed, 0, source]).permutation(
                target_ids
            )[positions[source_mask]]
        return pa.StructArray.from_arrays(
            [pa.array(targets), pa.array(first_slots[targets])],
            ["target", "first_slot"],
        )

    return route("source", "position")


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``source`` sends to each target partition.

    The result is one row of a matrix with marginals ``source_sizes`` and ``target_sizes``. The source range is
    bisected until one source remains, and each step samples the lower half's share of the remaining capacity. Each
    draw is seeded by the range it splits, so all sources agree on it without coordination.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        lower_counts = sample_hypergeometric(
            np.random.default_rng([seed, 1, low, high]),
            capacity,
            int(source_sizes[low:middle].sum()),
        )
        low, high, capacity = (
            (low, middle, lower_counts)
            if source < middle
            else (middle, high, capacity - lower_counts)
        )
    return capacity


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, num_draws: int
) -> np.ndarray:
    """Return the count per category among ``num_draws`` items sampled without replacement.

    NumPy's sampler is limited to a billion items. This one selects each item independently, which gives a uniform
    sample of roughly the right size, then adds or removes items the same way until the size is exact.
    """
    sample_counts = np.zeros_like(category_sizes)
    while delta := num_draws - int(sample_counts.sum()):
        pool = category_sizes - sample_counts if delta > 0 else sample_counts
        sample_counts = sample_counts + np.sign(delta) * rng.binomial(
            pool, abs(delta) / pool.sum()
        )
    return sample_counts
