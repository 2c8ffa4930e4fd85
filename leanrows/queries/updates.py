"""Queries that initialize a table from the wide readings and update it incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from leanrows.plans.incremental import (
    IncrementalDictionaries,
    IncrementalFeatures,
    IncrementalReadings,
    IncrementalTable,
    IncrementalSummary,
)
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY_VALUES
from leanrows.sources.parquet import read_table
from leanrows.sources.workspace import new_temp_path


def _initialize_and_apply_feed(
    result: IncrementalTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    result.store(read_table(spark, data_dir, "readings_wide"))
    result.update(read_table(spark, data_dir, "reading_feed"))
    return result.read()


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the readings and return rows marked ``kept``, ``updated`` or ``inserted``."""
    return _initialize_and_apply_feed(
        IncrementalReadings(spark, new_temp_path(spark, "readings")), spark, data_dir
    ).drop("sent_at")


MERGED_READINGS_SQL = f"""
SELECT row_id, {sql.READING_COLUMNS}, delivery_id,
       CASE WHEN row_id IN (SELECT row_id FROM readings_wide) THEN 'updated' ELSE 'inserted' END AS outcome
FROM {sql.LATEST_VERSIONS}
UNION ALL
SELECT *, NULL, 'kept' FROM {sql.table_with_nan_as_null("readings_wide")} WHERE row_id NOT IN (SELECT row_id FROM reading_feed)"""


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored rolling and lag features affected by appended, late or corrected readings."""
    return _initialize_and_apply_feed(
        IncrementalFeatures(spark, new_temp_path(spark, "features")), spark, data_dir
    )


MERGED_FEATURES_SQL = sql.signal_window_features(
    f"({MERGED_READINGS_SQL})", keep="row_id, value_a"
)


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored category summary for readings that were inserted, corrected or recategorized."""
    return _initialize_and_apply_feed(
        IncrementalSummary(spark, new_temp_path(spark, "summary")), spark, data_dir
    )


MERGED_SUMMARY_SQL = f"""
SELECT category_a, count(*) AS row_count, {sql.SUMMARY_STATISTICS} FROM ({MERGED_READINGS_SQL})
WHERE category_a IS NOT NULL GROUP BY category_a"""


def extend_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new labels to the stored category dictionaries, preserving existing codes."""
    return _initialize_and_apply_feed(
        IncrementalDictionaries(spark, new_temp_path(spark, "dictionaries")),
        spark,
        data_dir,
    )


EXTENDED_DICTIONARIES_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, label, (row_number() OVER (ORDER BY is_new, label) - 1)::INT AS code, is_new
    FROM (SELECT label, bool_and(in_feed) AS is_new
          FROM (SELECT {name} AS label, false AS in_feed FROM readings_wide
                UNION ALL SELECT {name}, true FROM reading_feed)
          WHERE label IS NOT NULL GROUP BY label)"""
    for name in CATEGORY_VALUES
)
