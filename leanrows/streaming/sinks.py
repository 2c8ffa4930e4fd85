"""An idempotent sink for streaming micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leanrows.sources.files import list_child_names, is_complete
from leanrows.sources.literals import literal_table
from leanrows.sources.parquet import write_parquet


class BatchTable:
    """An append-only Parquet table with one ``batch=<id>`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Write a batch unless an earlier attempt already committed it, and return the stored rows."""
        if not is_complete(self.spark, self._folder(batch_id)):
            write_parquet(batch_df, self._folder(batch_id))
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it has not been committed."""
        batch_dir = self._folder(batch_id)
        if not is_complete(self.spark, batch_dir):
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(batch_dir)

    def read(self) -> DataFrame:
        """Read all committed batches. Only the latest batch can still be in progress."""
        partitions = [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("batch=")
        ]
        if not partitions:
            return self._no_rows()
        latest_id = max(int(name.removeprefix("batch=")) for name in partitions)
        last_committed_id = (
            latest_id
            if is_complete(self.spark, self._folder(latest_id))
            else latest_id - 1
        )
        stored = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.path
        )
        return stored.filter(col("batch") <= last_committed_id).drop("batch")

    def _no_rows(self) -> DataFrame:
        return literal_table(self.spark, [], self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
