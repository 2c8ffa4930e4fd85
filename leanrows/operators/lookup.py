"""Many-to-one lookup joins onto a large table, for any key cardinality or skew."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from leanrows.functions.columns import col, quoted
from leanrows.functions.sizes import value_size_bytes
from leanrows.limits import BROADCAST_BYTES
from leanrows.sources.workspace import materialize

# Per-row overhead of a broadcast hash table.
_ROW_OVERHEAD_BYTES = 48
# Hot key entries are always broadcast. These two limits cap that broadcast at 40 MB.
_MAX_HOT_KEYS = 10_000
_HOT_ENTRY_BYTES = 4_000
_HOT_KEY_SAMPLE_ROWS = 1_000_000
# A hot key with an oversized entry is salted instead. A key present in every row would get this many buckets.
_NUM_SALT_BUCKETS = 1_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose first column is a unique key, with an upper bound on its in-memory size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def compute(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and create a lookup from the result."""
        return cls.measure(materialize(df))

    @classmethod
    def measure(cls, materialized_df: DataFrame) -> "Lookup":
        """Create a lookup from an already materialized DataFrame, estimating its size."""
        return cls(
            materialized_df,
            materialized_df.agg(F.sum(_estimate_row_bytes(materialized_df))).first()[0]
            or 0,
        )

    @property
    def is_empty(self) -> bool:
        """Whether the lookup has no rows."""
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within ``spark.leanrows.broadcastBytes``."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def part(self, select_subset: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a subset of rows and columns. Its size is re-estimated only if the full lookup cannot be broadcast."""
        subset_df = select_subset(self.rows)
        return (
            replace(self, rows=subset_df)
            if self.fits_broadcast
            else Lookup.measure(subset_df)
        )

    def attach_to(
        self, df: DataFrame, join_key: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Left join the lookup's value columns onto ``df``. They are null where ``join_key`` is null or unmatched.

        :param keys_like: a DataFrame to sample for hot keys instead of ``df``. Needed when ``df`` is a stream,
            and avoids recomputing an expensive ``df``.
        """
        if self.fits_broadcast:
            joined_df = df.join(
                broadcast(_to_lookup_entries(self.rows)),
                col(join_key) == F.col("_key"),
                "left",
            )
        else:
            hot_entries = self._hot_entries(
                (df if keys_like is None else keys_like).select(
                    col(join_key).alias("_key")
                )
            )
            joined_df = _skew_join(
                df, col(join_key), _to_lookup_entries(self.rows), hot_entries
            )
        return joined_df.select(*map(quoted, df.columns), "_entry.*")

    def _hot_entries(self, keys_df: DataFrame) -> DataFrame:
        """Return the lookup entries for the most frequent keys in ``keys_df``, one row per ``_hash``.

        Small entries have ``_hot_key`` and ``_hot_entry`` set; oversized ones have ``_salts`` instead.
        The choice of hot keys affects only performance, never the join result.
        """
        row_count = max(1, keys_df.count())
        sample_df = keys_df.sample(min(1.0, _HOT_KEY_SAMPLE_ROWS / row_count), seed=0)
        hash_counts = (
            sample_df.groupBy(xxhash64("_key").alias("_hash"))
            .count()
            .filter("count > 1")
        )
        hot_hashes = broadcast(hash_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS))
        entries = _to_lookup_entries(
            self.rows,
            (_estimate_row_bytes(self.rows) <= _HOT_ENTRY_BYTES).alias("is_short"),
        )
        is_small = F.col("is_short")
        num_salts = ceil(
            F.col("count") * _NUM_SALT_BUCKETS / min(row_count, _HOT_KEY_SAMPLE_ROWS)
        )
        hot_entries = entries.join(
            hot_hashes, xxhash64("_key") == F.col("_hash")
        ).select(
            "_hash",
            when(is_small, F.col("_key")).alias("_hot_key"),
            when(is_small, F.col("_entry")).alias("_hot_entry"),
            when(~is_small, num_salts).alias("_salts"),
        )
        return materialize(hot_entries.dropDuplicates(["_hash"]))


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (value_size_bytes(field.name, field.dataType) for field in df.schema),
        _ROW_OVERHEAD_BYTES,
    )


def _to_lookup_entries(df: DataFrame, *extra_columns: Column) -> DataFrame:
    key, *value_columns = map(quoted, df.columns)
    return df.select(
        F.col(key).alias("_key"), struct(*value_columns).alias("_entry"), *extra_columns
    )


def _skew_join(
    df: DataFrame, join_key: Column, entries: DataFrame, hot_entries: DataFrame
) -> DataFrame:
    """Use a broadcast join for hot keys and a sort-merge join for the rest.

    Rows that matched the broadcast or have a null key are shuffled by input partition ID, so they stay as
    evenly distributed as the input. Rows with a salted key are distributed across replicas of its entry.
    """
    num_salts = coalesce("_salts", lit(1))
    hot_joined_df = df.join(
        broadcast(hot_entries), xxhash64(join_key) == F.col("_hash"), "left"
    )
    is_broadcast_match = coalesce(join_key == F.col("_hot_key"), lit(False))
    shuffle_key = when(
        join_key.isNotNull() & ~is_broadcast_match,
        xxhash64(join_key, spark_partition_id() % num_salts),
    )
    salted_df = hot_joined_df.withColumn(
        "_slot", shuffle_key.otherwise(spark_partition_id())
    )

    salt_counts = broadcast(hot_entries.select("_hash", "_salts"))
    entries_with_salt_counts = entries.join(
        salt_counts, xxhash64("_key") == F.col("_hash"), "left"
    )
    replicated_entries = entries_with_salt_counts.select(
        "_key", "_entry", explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    join_condition = (F.col("_slot") == xxhash64("_key", "_salt")) & (
        join_key == F.col("_key")
    )
    entry = when(is_broadcast_match, F.col("_hot_entry")).otherwise(F.col("_entry"))
    return salted_df.join(
        replicated_entries.hint("merge"), join_condition, "left"
    ).withColumn("_entry", entry)
