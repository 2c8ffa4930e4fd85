"""Rolling features over a stream whose micro-batches arrive in row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from leanrows.operators.rolling import DEFAULT_WINDOW
from leanrows.plans.features import with_signal_window_features
from leanrows.readings import ROW_ID, SIGNAL
from leanrows.streaming.job import StreamJob
from leanrows.streaming.sinks import BatchTable

_FEATURES_SCHEMA = f"{ROW_ID} bigint, rolling_mean double, rolling_std double, z_score double, lag_1 double, diff_1 double"


class RollingFeatures(StreamJob):
    """Appends the signal's rolling and lag features, matching a batch computation over the full table.

    A global window has no partition key, so keyed state would route the stream through a single task. Instead,
    each micro-batch is distributed across the cluster, and only its trailing rows carry over to the next.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW):
        super().__init__(spark, folder)
        self._window = window
        self._features = BatchTable(spark, f"{folder}/features", _FEATURES_SCHEMA)
        self._tails = BatchTable(
            spark, f"{folder}/tails", f"{ROW_ID} bigint, {SIGNAL} double"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            ROW_ID, col(SIGNAL).cast("double")
        ).writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        row_id, is_new = col(ROW_ID), col("is_new")
        lookback_df = self._tails.read_batch(batch_id - 1)
        unioned = lookback_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        max_stored_id = F.max(when(~is_new, row_id))
        is_out_of_order, last_id = unioned.agg(
            F.min(when(is_new, row_id)) <= max_stored_id, max_stored_id
        ).first()
        if is_out_of_order:
            raise ValueError(
                f"batch {batch_id} is out of order: rows up to {ROW_ID} {last_id} are already stored"
            )

        features = with_signal_window_features(unioned, window=self._window)
        self._features.write(batch_id, features.filter(is_new).drop(SIGNAL, "is_new"))
        self._tails.write(
            batch_id, unioned.drop("is_new").orderBy(row_id.desc()).limit(self._window)
        )

    def read(self) -> DataFrame:
        return self._features.read()
