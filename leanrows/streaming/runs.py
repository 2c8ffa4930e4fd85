"""Compare run times from a stream of run reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leanrows.operators.run_history import (
    BASELINE,
    latest_runs,
    total_time,
    with_speedup,
)
from leanrows.sources.keyed_table import KeyedTable
from leanrows.streaming.job import StreamJob


class RunComparison(StreamJob):
    """Maintains the latest run per variant and input size, with its speedup over the baseline for that size."""

    def __init__(self, spark: SparkSession, folder: str, baseline: str = BASELINE):
        super().__init__(spark, folder)
        self._baseline = baseline
        self._comparison = KeyedTable(
            spark, f"{folder}/comparison", ["run_name", "n_rows"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        runs = stream.select(
            "run_name", "n_rows", "run_id", "finished_at", total_time()
        )
        return runs.writeStream.foreachBatch(self._merge)

    def _merge(self, runs: DataFrame, _batch_id: int) -> None:
        if self._comparison.exists():
            runs = runs.unionByName(self.read().select(runs.columns))
        self._comparison.replace(
            with_speedup(
                latest_runs(runs, ["n_rows"]), ["n_rows"], baseline=self._baseline
            )
        )

    def read(self) -> DataFrame:
        return self._comparison.read()
