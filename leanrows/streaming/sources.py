"""Read stored tables as streaming sources."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from leanrows.functions.columns import col
from leanrows.operators.ranges import choose_range_count
from leanrows.sources.files import list_child_names, move

MAX_BYTES_PER_BATCH = 64 * 1024**3
ROWS_PER_CHUNK = 1_000_000_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Keep state on disk rather than on the heap, with a partition count that is independent of the available cores.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    _STATE_PARTITIONS_KEY: "32",
}


def stream_parquet(
    spark: SparkSession,
    path: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream, picking up files added to a directory later.

    The stream uses a separate session that inherits the config of ``spark``, with state store defaults for unset keys.

    :param state_partitions: the number of state store partitions. It is fixed when the job first starts, so size it
        for the expected state growth. Defaults to the session's shuffle partitions if set, otherwise 32.
    """
    session = spark.newSession()
    overrides = (
        {_STATE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
    )
    for name, value in (
        _STATE_DEFAULTS | spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = session.readStream.schema(spark.read.parquet(path).schema)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def replay_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    staging_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    rows_per_chunk: int = ROWS_PER_CHUNK,
    min_chunks: int = 1,
) -> None:
    """Backfill a job that requires ordered input by replaying ``df`` in consecutive chunks.

    The job is restarted for each chunk and resumes from its checkpoint, as it would on a schedule.
    """
    spark, row_count = df.sparkSession, df.count()
    n_chunks = max(min_chunks, math.ceil(row_count / rows_per_chunk))
    files_per_chunk = choose_range_count(spark, row_count // n_chunks)
    partitioned = df.repartitionByRange(
        n_chunks * files_per_chunk, *[col(name).asc_nulls_last() for name in order_by]
    )
    chunked = partitioned.withColumn(
        "chunk", floor(spark_partition_id() / files_per_chunk)
    )
    chunked.write.parquet(f"{staging_dir}/waiting", partitionBy="chunk")

    pending_chunks = set(list_child_names(spark, f"{staging_dir}/waiting"))
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for chunk_id in range(n_chunks):
        if f"chunk={chunk_id}" in pending_chunks:
            move(
                spark,
                f"{staging_dir}/waiting/chunk={chunk_id}",
                f"{staging_dir}/delivered/{chunk_id}",
            )
            start_job(reader.parquet(f"{staging_dir}/delivered")).awaitTermination()
