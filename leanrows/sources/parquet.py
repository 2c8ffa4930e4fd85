"""Read and write Parquet tables. A round trip preserves types, nested values and category dictionaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leanrows.sources.files import require_replaceable

# Always overwrite all partitions and write a _SUCCESS marker, regardless of the session config.
# Spark upper-cases the mode using the JVM locale, so a lowercase value would not be recognized in a Turkish locale.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "STATIC",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = True
) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. If output exists, overwrite it when ``replace`` is set, else raise."""
    if replace:
        require_replaceable(df, path, partition_by)
    writer = df.write.options(**_STATIC_OVERWRITE_OPTIONS).mode(
        "overwrite" if replace else "error"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
