"""Queries that aggregate by key and join the aggregates back to the source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, desc_nulls_last

from leanrows.functions.statistics import summary_stats
from leanrows.operators import aggregates
from leanrows.operators.group_means import impute_with_group_mean, with_group_means
from leanrows.operators.ordered import get_top_k_rows
from leanrows.operators.schema import replace_nan_with_null
from leanrows.plans.features import COMPACT, WIDE, select_readings
from leanrows.queries import sql_parts as sql
from leanrows.readings import (
    CATEGORY,
    MISSING_READING_SENTINEL,
    ROW_ID,
    SIGNAL,
    SUMMARY_MEASURES,
)
from leanrows.sources.parquet import read_table

_MEASURE_BY_KEY = {
    "category_a": "value_a",
    "category_b": "value_b",
    "category_c": "value_c",
}


def selected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the flagged, high-tier, above-average readings by category."""
    selected = select_readings(read_table(spark, data_dir, "readings_compact"))
    return aggregates.summarize(
        selected, CATEGORY, SUMMARY_MEASURES, count_as="row_count"
    )


SELECTED_SUMMARY_SQL = f"""
SELECT category_a, count(*) AS row_count, {sql.SUMMARY_STATISTICS} FROM readings_compact
WHERE category_a IS NOT NULL AND {sql.is_selected("readings_compact", "is_flagged")} GROUP BY category_a"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's mean, standard deviation, minimum and maximum per category, sorted by category."""
    return aggregates.compute_measure_stats(
        read_table(spark, data_dir, "readings_wide"), CATEGORY, SIGNAL
    ).orderBy(CATEGORY)


GROUP_STATS_SQL = f"""
SELECT category_a, {sql.statistics("value_a")} FROM readings_wide WHERE category_a IS NOT NULL GROUP BY category_a"""


def group_stats_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three measures, each by its own grouping key, in a single scan."""
    return aggregates.compute_stats_for_each_key(
        read_table(spark, data_dir, "readings_wide"), _MEASURE_BY_KEY
    )


GROUP_STATS_PER_KEY_SQL = sql.union_all(
    f"""SELECT '{key}' AS key_column, {key} AS key_value, '{measure}' AS measure, {sql.statistics(measure)}
    FROM readings_wide WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, measure in _MEASURE_BY_KEY.items()
)


def group_stats_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compact preset's summary: four statistics for each of three measures per category."""
    return COMPACT.summarize(read_table(spark, data_dir, "readings_compact"))


GROUP_STATS_MULTI_SQL = f"""
SELECT category_a, {sql.SUMMARY_STATISTICS} FROM readings_compact WHERE category_a IS NOT NULL GROUP BY category_a"""


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide preset's summary: the signal's mean, standard deviation and range per category."""
    return WIDE.summarize(read_table(spark, data_dir, "readings_wide"))


GROUP_SPREAD_SQL = f"""
SELECT category_a, {sql.mean("value_a")} AS mean, {sql.std("value_a")} AS std,
       {sql.number("max(value_a) - min(value_a)")} AS range
FROM {sql.table_with_nan_as_null("readings_wide")} WHERE category_a IS NOT NULL GROUP BY category_a"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean of the signal, which the selection rule uses as its threshold."""
    return read_table(spark, data_dir, "readings_wide").agg(
        summary_stats(SIGNAL).mean.alias("value_a_mean")
    )


GLOBAL_MEAN_SQL = f"SELECT {sql.mean('value_a')} AS value_a_mean FROM readings_wide"


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-missing signal values per status, ranked by descending frequency."""
    counts = aggregates.count_by(
        read_table(spark, data_dir, "readings_wide"), "status", [SIGNAL]
    )
    return aggregates.rank_by_count(counts, "status")


STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS count, count({sql.number("value_a")}) AS value_a_count,
       row_number() OVER (ORDER BY count(*) DESC, status) AS frequency_rank
FROM readings_wide WHERE status IS NOT NULL GROUP BY status"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-missing signal values per status, sorted by status."""
    counts = aggregates.count_by(
        read_table(spark, data_dir, "readings_wide"), "status", [SIGNAL]
    )
    return counts.drop("count").orderBy("status")


GROUP_COUNT_SQL = f"SELECT status, value_a_count FROM ({STATUS_COUNTS_SQL})"


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compact readings per status, most frequent first."""
    counts = aggregates.count_by(
        read_table(spark, data_dir, "readings_compact"), "status"
    )
    return counts.orderBy(desc("count"), "status")


VALUE_COUNTS_SQL = "SELECT status, count(*) AS count FROM readings_compact WHERE status IS NOT NULL GROUP BY status"


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's percentage of total bytes sent."""
    devices = read_table(spark, data_dir, "device_extract")
    return aggregates.compute_percent_of_total(
        devices, "device_id", "bytes_sent", "device_bytes"
    )


PERCENT_OF_TOTAL_SQL = """
SELECT device_id, bytes::DOUBLE AS device_bytes, 100 * bytes::DOUBLE / total AS exact_percent,
       round_even(10000 * bytes::DOUBLE / total, 0) / 100 AS percent_of_total
FROM (SELECT device_id, coalesce(sum(bytes_sent), 0) AS bytes, nullif(sum(sum(bytes_sent)) OVER (), 0)::DOUBLE AS total
      FROM device_extract WHERE device_id IS NOT NULL GROUP BY device_id)"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 readings by score, breaking ties by lowest row ID."""
    readings = read_table(spark, data_dir, "readings_wide")
    return replace_nan_with_null(
        get_top_k_rows(
            readings, [desc_nulls_last("score"), asc(ROW_ID)], unique_id=ROW_ID
        )
    )


TOP_SCORES_SQL = f"""
SELECT (row_number() OVER (ORDER BY score DESC NULLS LAST, row_id))::INT AS place, * FROM {sql.table_with_nan_as_null("readings_wide")}
QUALIFY place <= 20"""


def group_mean_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-device mean load and gain to each record. ``device_id`` has high cardinality and one hot key."""
    records = read_table(spark, data_dir, "device_extract").select(
        "record_id", "device_id", "load_ratio", "gain"
    )
    return with_group_means(
        replace_nan_with_null(records), "device_id", ["load_ratio", "gain"]
    )


DEVICE_MEANS_SQL = f"""
SELECT record_id, device_id, {sql.number("load_ratio")} AS load_ratio, {sql.number("gain")} AS gain,
       load_ratio_group_mean, gain_group_mean
FROM device_extract LEFT JOIN (
    SELECT device_id, {sql.mean("load_ratio")} AS load_ratio_group_mean, {sql.mean("gain")} AS gain_group_mean
    FROM device_extract GROUP BY device_id) USING (device_id)"""


def fill_with_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``value_d`` with the category mean, falling back to the global mean, and record the source."""
    imputed = impute_with_group_mean(
        read_table(spark, data_dir, "readings_wide"),
        CATEGORY,
        "value_d",
        MISSING_READING_SENTINEL,
    )
    return imputed.select(ROW_ID, CATEGORY, "value_d_filled", "filled_from")


FILLED_VALUES_SQL = f"""
SELECT row_id, category_a, coalesce(own, of_group, of_table) AS value_d_filled,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN of_group IS NOT NULL THEN 'group'
            WHEN of_table IS NOT NULL THEN 'table' END AS filled_from
FROM (SELECT *, CASE WHEN category_a IS NOT NULL THEN avg(own) OVER (PARTITION BY category_a) END AS of_group,
             avg(own) OVER () AS of_table
      FROM (SELECT *, nullif({sql.finite("value_d")}, -999) AS own FROM readings_wide))"""
