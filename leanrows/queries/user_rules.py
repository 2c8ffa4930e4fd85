"""Queries that apply user-defined Python functions to values, batches and groups."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession

from leanrows.functions.scalar import difference
from leanrows.functions.statistics import summary_stats
from leanrows.operators.user_code import (
    GroupContext,
    aggregate_groups,
    apply_to_batches,
    apply_to_values,
)
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY, ROW_ID, SIGNAL
from leanrows.sources.parquet import read_table


def apply_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three user-defined scalar functions to every reading."""
    return read_table(spark, data_dir, "readings_wide").select(
        ROW_ID,
        apply_to_values(SIGNAL, lambda x: x * x + 2 * x + 1, "double").alias(
            "computed_a"
        ),
        apply_to_values("value_c", lambda x: min(x, 20.0), "double").alias(
            "computed_c"
        ),
        apply_to_values(CATEGORY, str.upper, "string").alias("category_upper"),
    )


VALUE_RULES_SQL = f"SELECT row_id, {sql.COMPUTED_A}, {sql.COMPUTED_C}, {sql.CATEGORY_UPPER} FROM readings_wide"


def _scale_levels(batch: pd.DataFrame) -> pd.DataFrame:
    level = batch["value_b"].astype("float64")
    return batch.assign(computed_b=level * np.where(level > 50, 1.5, 0.5))


def apply_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined pandas function to the compact readings in batches."""
    levels = read_table(spark, data_dir, "readings_compact").select(ROW_ID, "value_b")
    return apply_to_batches(
        levels, _scale_levels, f"{ROW_ID} bigint, computed_b double"
    )


BATCH_RULE_SQL = f"SELECT row_id, {sql.COMPUTED_B} FROM readings_compact"


def _describe_load(device: GroupContext) -> dict[str, Column]:
    stats = summary_stats("load_ratio")
    load_range = difference(stats.max, stats.min)
    return {
        "mean": stats.mean,
        "std": stats.std,
        "range": load_range,
        "median": device.median("load_ratio"),
    }


def apply_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, range and median load per device with a user-defined aggregation."""
    loads = read_table(spark, data_dir, "device_extract").select(
        "device_id", "load_ratio"
    )
    output_schema = "mean double, std double, range double, median double"
    return aggregate_groups(loads, "device_id", _describe_load, output_schema)


GROUP_RULE_SQL = f"""
SELECT device_id, {sql.mean("x")} AS mean, {sql.std("x")} AS std, {sql.number("max(x) - min(x)")} AS range,
       {sql.number("(quantile_disc(x, 0.5) - quantile_disc(-x, 0.5)) / 2")} AS median
FROM (SELECT device_id, {sql.number("load_ratio")} AS x FROM device_extract WHERE device_id IS NOT NULL)
GROUP BY device_id"""
