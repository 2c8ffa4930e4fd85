"""Ingest uploaded CSV files into a single table as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from leanrows.functions.columns import quoted
from leanrows.readings import UPLOAD_COLUMNS
from leanrows.sources.uploads import rejected_uploads, upload_records
from leanrows.streaming.job import StreamJob
from leanrows.streaming.sinks import BatchTable


class UploadIngest(StreamJob):
    """Appends each upload exactly once to ``records``, or in full to ``rejected``. Its output is a load audit log.

    The audit log (the ``ledger`` table) is written last and counts the records that were actually stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = UPLOAD_COLUMNS
    ):
        super().__init__(spark, folder)
        self._columns = columns
        upload_ddl = "upload_id bigint, file_name string"
        fields_ddl = ", ".join(f"{quoted(name)} string" for name in columns)
        self.records = BatchTable(
            spark,
            f"{folder}/records",
            f"upload_id bigint, record_no bigint, {fields_ddl}",
        )
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", f"{upload_ddl}, csv_text string, reason string"
        )
        self._ledger = BatchTable(
            spark,
            f"{folder}/ledger",
            f"{upload_ddl}, accepted boolean, records_loaded bigint",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, uploads: DataFrame, batch_id: int) -> None:
        records = self.records.write(batch_id, upload_records(uploads, self._columns))
        rejected = self.rejected.write(batch_id, rejected_uploads(uploads))
        load_results = uploads.join(
            records.groupBy("upload_id").count(), "upload_id", "left"
        ).join(rejected.select("upload_id", "reason"), "upload_id", "left")
        accepted = col("reason").isNull().alias("accepted")
        n_loaded = zeroifnull("count").alias("records_loaded")
        self._ledger.write(
            batch_id, load_results.select("upload_id", "file_name", accepted, n_loaded)
        )

    def read(self) -> DataFrame:
        return self._ledger.read()
