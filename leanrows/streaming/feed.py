"""Streaming jobs over the feed of new and corrected readings.

Delivery is at-least-once, messages can be arbitrarily late, and none may be dropped. There is therefore no
watermark: jobs that count messages keep every counted id in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from leanrows.functions.statistics import summary_stats
from leanrows.operators.filters import mean_literal
from leanrows.operators.group_means import group_means
from leanrows.plans.features import is_selected, row_features
from leanrows.plans.incremental import IncrementalReadings
from leanrows.readings import CATEGORY, ROW_ID, SIGNAL, WIDE_TYPES
from leanrows.sources.keyed_table import KeyedTable
from leanrows.streaming.copies import deduplicate_stream
from leanrows.streaming.job import StreamJob


class SelectedReadings(StreamJob):
    """Appends messages that match the selection rule, using the means of ``stored`` to filter and enrich them."""

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        super().__init__(spark, folder)
        self._stored = stored
        self._path = f"{folder}/selected"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        features = row_features()
        selected = stream.filter(
            is_selected(stream, mean_literal(self._stored, SIGNAL))
        ).withColumns(features)
        deduped = deduplicate_stream(
            selected.select("delivery_id", ROW_ID, CATEGORY, *features), ["delivery_id"]
        )
        enriched = group_means(self._stored, CATEGORY, [SIGNAL]).attach_to(
            deduped, CATEGORY, keys_like=self._stored
        )
        return enriched.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path)


class DailySummary(StreamJob):
    """Maintains message counts and signal statistics per day and category. Each batch upserts only changed groups."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._summary = KeyedTable(spark, f"{folder}/summary", ["sent_day", CATEGORY])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sent_day = col("sent_at").cast("date").alias("sent_day")
        messages = stream.filter(col(CATEGORY).isNotNull()).select(
            "delivery_id", sent_day, CATEGORY, SIGNAL
        )
        summary = (
            deduplicate_stream(messages, ["delivery_id"])
            .groupBy(self._summary.keys)
            .agg(count("*").alias("message_count"), *summary_stats(SIGNAL).named())
        )
        return summary.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: self._summary.upsert(updates)
        )

    def read(self) -> DataFrame:
        return self._summary.read()


class LatestReadings(StreamJob):
    """Maintains the latest version of each reading. The output table is the only state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = IncrementalReadings(spark, f"{folder}/readings")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda messages, _: self._readings.update(messages)
        )

    def read(self) -> DataFrame:
        return self._readings.read().select(
            ROW_ID, "delivery_id", "sent_at", *WIDE_TYPES
        )
