"""Reproducible synthetic tables and columns with the same row count as the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from leanrows.functions.draws import timestamp_from_offset
from leanrows.functions.scalar import flag_text
from leanrows.operators.ordered import with_row_numbers
from leanrows.readings import INTEGER_BOUNDS, CATEGORY_VALUES, ROW_ID
from leanrows.sources.parquet import read_table
from leanrows.sources.synthetic import (
    generate_compact_readings,
    build_random_columns,
    generate_partitioned_readings,
    generate_wide_readings,
)


def _read_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings_wide").select(ROW_ID)


def generate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded readings in the wide schema, matching the stored table's row count."""
    return generate_wide_readings(spark, _read_row_ids(spark, data_dir).count())


def generate_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the same readings as ``generate_wide`` directly in the compact schema."""
    return generate_compact_readings(spark, _read_row_ids(spark, data_dir).count())


def generate_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the same seeded readings without timestamps, in eight contiguous partitions."""
    return generate_partitioned_readings(spark, _read_row_ids(spark, data_dir).count())


def _regenerate_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    random_columns = build_random_columns()
    return _read_row_ids(spark, data_dir).withColumns(
        {name: random_columns[name] for name in names}
    )


def normal_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate normal ``value_a`` (mean 0, std 1) and ``value_d`` (mean 50, std 15) for each stored reading."""
    return _regenerate_columns(spark, data_dir, "value_a", "value_d")


def uniform_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform ``value_b`` (0 to 100) and ``value_e`` (1,000 to 10,000) for each stored reading."""
    return _regenerate_columns(spark, data_dir, "value_b", "value_e")


def exponential_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an exponentially distributed ``value_c`` with mean 5 for each stored reading."""
    return _regenerate_columns(spark, data_dir, "value_c")


def label_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the four categorical columns uniformly from their labels for each stored reading."""
    return _regenerate_columns(spark, data_dir, *CATEGORY_VALUES)


def integer_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the three integer columns uniformly within their bounds for each stored reading."""
    return _regenerate_columns(spark, data_dir, *INTEGER_BOUNDS)


def flag_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a Bernoulli(0.5) flag for each stored reading, as both a boolean and a string."""
    return _regenerate_columns(spark, data_dir, "is_flagged").withColumn(
        "flag_text", flag_text("is_flagged")
    )


def second_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the stored readings timestamps one second apart in load order, starting at 2020-01-01."""
    return with_row_numbers(_read_row_ids(spark, data_dir), [ROW_ID]).select(
        ROW_ID, timestamp_from_offset("row_pos").alias("date_ts")
    )


SECOND_TICKS_SQL = """
SELECT row_id, TIMESTAMP '2020-01-01' + to_seconds(row_number() OVER (ORDER BY row_id) - 1) AS date_ts
FROM readings_wide"""
