"""Detect type drift: incoming values that no longer fit the narrowed types of a stored table."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from leanrows.functions.columns import col
from leanrows.functions.sizes import integer_range, narrowest_integer_type
from leanrows.operators.narrowing import (
    CATEGORY_THRESHOLD,
    CATEGORY_TYPE,
    NarrowingConfig,
    plan_narrowing,
)
from leanrows.operators.schema import select_by_type
from leanrows.sources.keyed_table import KeyedTable
from leanrows.streaming.copies import deduplicate_stream
from leanrows.streaming.job import StreamJob

_OBSERVATION_TYPE = (
    "struct<column_name:string,label:string,number:bigint,is_misfit:boolean>"
)


class TypeDriftMonitor(StreamJob):
    """Reports ``stored_type``, ``needed_type`` and ``misfit_messages`` for each bigint and string column of ``stored``.

    Values that fit cannot affect the report and are filtered out first, so state grows only with type violations.
    The ``misfits`` table next to the report records the offending labels and numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame,
        threshold: int = CATEGORY_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._stored = select_by_type(stored, "bigint", "string")
        self._threshold = threshold
        self._misfits = KeyedTable(spark, f"{folder}/misfits", ["column_name", "label"])
        self._report = KeyedTable(spark, f"{folder}/report", ["column_name"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        plan = plan_narrowing(
            self._stored, NarrowingConfig(category_threshold=self._threshold)
        )
        checks = array(
            *[
                _build_observation(column_plan).cast(_OBSERVATION_TYPE)
                for column_plan in plan.collect()
            ]
        )
        observations = stream.select("delivery_id", inline(checks)).filter(
            F.col("column_name").isNotNull()
        )
        bounds = [F.min("number").alias("least"), F.max("number").alias("greatest")]
        violations = (
            deduplicate_stream(observations, ["delivery_id", "column_name"])
            .groupBy(self._misfits.keys)
            .agg(count_if("is_misfit").alias("messages"), *bounds)
        )

        def write_batch(updates: DataFrame, _batch_id: int) -> None:
            self._misfits.upsert(updates)
            self._report.replace(self._compare(plan, self._misfits.read()))

        return violations.writeStream.outputMode("update").foreachBatch(write_batch)

    def _compare(self, plan: DataFrame, violations: DataFrame) -> DataFrame:
        violation_stats = violations.groupBy("column_name").agg(
            count("*").alias("new_labels"),
            F.sum("messages").alias("messages"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        integer_type = narrowest_integer_type(
            least("min_value", "least"), greatest("max_value", "greatest")
        )
        needed_type = (
            when(F.col("old_type") == "bigint", integer_type)
            .when(
                array_size("dictionary") + F.col("new_labels") >= self._threshold,
                "string",
            )
            .otherwise(F.col("new_type"))
        )
        return plan.join(violation_stats, "column_name", "left").select(
            "column_name",
            F.col("new_type").alias("stored_type"),
            needed_type.alias("needed_type"),
            zeroifnull("messages").alias("misfit_messages"),
        )

    def read(self) -> DataFrame:
        return self._report.read()


def _build_observation(column_plan: Row) -> Column:
    """Build the drift observation struct for one planned column; null if the value cannot affect the report."""
    name = lit(column_plan.column_name)
    value = col(column_plan.column_name)
    if column_plan.old_type == "bigint":
        is_out_of_range = ~value.between(*integer_range(column_plan.new_type))
        # A column with no stored values stayed bigint, so every non-null value affects its required type.
        is_relevant = (
            value.isNotNull() if column_plan.min_value is None else is_out_of_range
        )
        return when(is_relevant, struct(name, lit(""), value, is_out_of_range))
    if column_plan.new_type == CATEGORY_TYPE:
        is_unknown = value.isNotNull() & ~value.isin(column_plan.dictionary)
        return when(is_unknown, struct(name, value, lit(None), lit(True)))
    return lit(None)
