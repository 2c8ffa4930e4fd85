"""Pass small, bounded driver-side values to Spark, such as range boundaries or one row per column."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Return ``rows`` as a local relation embedded in the plan, so reading it needs no task or Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(spark: SparkSession, values: pa.Array) -> Column:
    """Return ``values`` as a constant array column.

    Uses a scalar subquery because the optimizer would hash and print a large ``lit`` at every step.
    """
    table = pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    ).scalar()
