"""Queries for profiling table sizes, downcasting column types and measuring precision loss."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from leanrows.operators import narrowing, profiling
from leanrows.operators.narrowing import CATEGORY_THRESHOLD, CATEGORY_TYPE
from leanrows.operators.schema import columns_of_type, select_by_type
from leanrows.plans.encoding import read_decoded, write_encoded
from leanrows.plans.optimize import optimize_table
from leanrows.plans.quality import measure_float_impact, measure_rolling_drift, validate
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY_VALUES, ROW_ID
from leanrows.sources.parquet import read_table, write_parquet
from leanrows.sources.workspace import new_temp_path

_SIZED_TABLES = (
    "readings_wide",
    "readings_compact",
    "device_extract",
    "lineitem",
    "documents",
)
_DEVICE_DOUBLES = ("gain", "load_ratio", "energy_j", "run_cost")


def _profile_sql(table: str) -> str:
    """Build a subquery profiling each column of ``table``: Spark type name, size, bounds and cardinality."""
    return f"""(
WITH cells AS (
    SELECT column_name, cell.* FROM (UNPIVOT (
        SELECT {{'text': COLUMNS(*)::VARCHAR, 'json': to_json(COLUMNS(*))::VARCHAR}} AS '\\0' FROM {table}
    ) ON COLUMNS(*) INTO NAME column_name VALUE cell)),
types AS (
    SELECT column_name, (SELECT count(*) FROM {table}) AS n,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BLOB' THEN 'binary'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER[]' THEN 'array<int>'
                WHEN 'STRUCT(rack INTEGER, shelf INTEGER)' THEN 'struct<rack:int,shelf:int>'
                ELSE lower(column_type) END AS dtype,
           CASE WHEN dtype IN ('boolean', 'tinyint') THEN 1 WHEN dtype = 'smallint' THEN 2
                WHEN dtype IN ('bigint', 'double', 'timestamp_ntz') THEN 8
                WHEN dtype LIKE 'decimal%' THEN 16 ELSE 4 END AS width
    FROM (DESCRIBE {table})),
sized AS (
    SELECT *, CASE WHEN dtype = 'string' THEN strlen(text) WHEN dtype = 'binary' THEN octet_length(text::BLOB)
                   WHEN dtype LIKE 'array%' THEN strlen(json)
                   WHEN dtype LIKE 'struct%' THEN strlen(json_merge_patch('{{}}', json)::VARCHAR) END AS bytes
    FROM types LEFT JOIN cells USING (column_name))
SELECT column_name, dtype, n, (n * width + coalesce(sum(bytes), 0))::BIGINT AS size_bytes,
       min(CASE WHEN dtype LIKE '%int' THEN text::BIGINT END) AS min_value,
       max(CASE WHEN dtype LIKE '%int' THEN text::BIGINT END) AS max_value,
       count(DISTINCT text) AS distinct_values,
       4 * distinct_values + coalesce(strlen(string_agg(DISTINCT text, '')), 0) AS dictionary_bytes
FROM sized GROUP BY column_name, dtype, n, width)"""


def _downcast_sql(
    floats: str = "true",
    integers: str = "true",
    text: str = "true",
    threshold: str = "100",
) -> str:
    """Build the ``new_type`` and ``bytes_after`` expressions over the output of :func:`_profile_sql`."""
    return f"""
    CASE WHEN dtype = 'double' AND {floats} THEN 'float'
         WHEN dtype = 'bigint' AND {integers} THEN {sql.smallest_integer_type("min_value", "max_value")}
         WHEN dtype = 'string' AND {text} AND distinct_values < {threshold} THEN 'category' ELSE dtype END AS new_type,
    CASE WHEN new_type = dtype THEN size_bytes WHEN new_type = 'tinyint' THEN n WHEN new_type = 'smallint' THEN 2 * n
         WHEN new_type <> 'category' THEN 4 * n
         WHEN distinct_values < 127 THEN dictionary_bytes + n
         WHEN distinct_values < 32767 THEN dictionary_bytes + 2 * n
         ELSE dictionary_bytes + 4 * n END AS bytes_after"""


def _read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_extract")


def table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and logical size of five tables, independent of file compression."""

    def measure_table(name: str) -> DataFrame:
        size = profiling.compute_table_size(
            read_table(spark, data_dir, name), use_dictionaries=False
        )
        return size.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(measure_table, _SIZED_TABLES))


TABLE_FOOTPRINT_SQL = sql.union_all(
    f"""SELECT '{name}' AS table_name, max(n) AS row_count, count(*)::INT AS column_count,
    sum(size_bytes)::BIGINT AS size_bytes, sum(size_bytes) / 1e6 AS size_mb FROM {_profile_sql(name)}"""
    for name in _SIZED_TABLES
)


def memory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest columns in the device table, to identify candidates for downcasting."""
    return profiling.build_size_report(_read_devices(spark, data_dir))


LARGEST_COLUMNS_SQL = f"""
SELECT (row_number() OVER (ORDER BY size_bytes DESC, column_name))::INT AS place,
       column_name, size_bytes / 1e6 AS size_mb, dtype,
       round_even(10000 * size_bytes / nullif(sum(size_bytes) OVER (), 0), 0) / 100 AS percent_of_total
FROM {_profile_sql("device_extract")} QUALIFY place <= 20"""


def estimate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the space saved by downcasting the wide readings, as a dry run."""
    return narrowing.plan_savings(
        narrowing.plan_narrowing(
            read_table(spark, data_dir, "readings_wide"), dry_run=True
        )
    )


ESTIMATED_SAVINGS_SQL = f"""
SELECT sum(size_bytes) / 1e6 AS current_mb, sum(bytes_after) / 1e6 AS estimated_mb,
       current_mb - estimated_mb AS savings_mb, coalesce(100 * savings_mb / nullif(current_mb, 0), 0) AS savings_percent
FROM (SELECT size_bytes, {_downcast_sql()} FROM {_profile_sql("readings_wide")})"""


def savings_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the space saved on the device table by each config in ``narrowing_configs``."""
    savings = narrowing.compare_settings(
        _read_devices(spark, data_dir), read_table(spark, data_dir, "narrowing_configs")
    )
    return savings.select("config_id", "current_mb", "estimated_mb", "savings_percent")


_DOWNCAST_FLAGS = [
    f"coalesce({name}, true)"
    for name in ("downcast_floats", "downcast_ints", "convert_objects")
]
SAVINGS_BY_CONFIG_SQL = f"""
SELECT config_id, sum(size_bytes) / 1e6 AS current_mb, sum(bytes_after) / 1e6 AS estimated_mb,
       coalesce(100 * (1 - estimated_mb / nullif(current_mb, 0)), 0) AS savings_percent
FROM (SELECT config_id, size_bytes, {_downcast_sql(*_DOWNCAST_FLAGS, "coalesce(category_threshold, 100)")}
      FROM (SELECT *, unnest((SELECT list(p) FROM {_profile_sql("device_extract")} p), recursive := true)
            FROM narrowing_configs))
GROUP BY config_id"""


def optimize_table_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device table with downcast types and return each column's type and size before and after."""
    return optimize_table(
        _read_devices(spark, data_dir), new_temp_path(spark, "optimized")
    ).columns


DOWNCAST_PLAN_SQL = f"""
SELECT column_name, dtype AS old_type, new_type, size_bytes AS bytes_before, bytes_after
FROM (SELECT *, {_downcast_sql()} FROM {_profile_sql("device_extract")})"""


def optimize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast each column of the wide readings to the smallest type that fits its values."""
    return narrowing.narrow_types(read_table(spark, data_dir, "readings_wide"))


def downcast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``record_id`` and all double columns from the device table, casting the doubles to float."""
    return narrowing.narrow_floats(
        select_by_type(_read_devices(spark, data_dir), "double", keep=["record_id"])
    )


DEVICE_FLOATS_SQL = f"""
SELECT record_id, {", ".join(f"{sql.as_float(sql.number(name))} AS {name}" for name in _DEVICE_DOUBLES)}
FROM device_extract"""


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each integer column in the device table."""
    return profiling.compute_integer_bounds(_read_devices(spark, data_dir))


INTEGER_BOUNDS_SQL = f"""
SELECT column_name, dtype, min_value, max_value FROM {_profile_sql("device_extract")} WHERE dtype LIKE '%int'"""


def downcast_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device table with downcast integers and return their old and new types and stored bounds."""
    devices = _read_devices(spark, data_dir)
    written_df = write_parquet(
        narrowing.narrow_integers(devices), new_temp_path(spark, "narrow-integers")
    )
    old_types = map_from_arrays(
        lit(devices.columns), lit([dtype for _, dtype in devices.dtypes])
    )
    return profiling.compute_integer_bounds(written_df).select(
        "column_name",
        old_types[col("column_name")].alias("old_type"),
        col("dtype").alias("new_type"),
        "min_value",
        "max_value",
    )


DOWNCAST_INTEGERS_SQL = f"""
SELECT column_name, dtype AS old_type, new_type, min_value, max_value
FROM (SELECT *, {_downcast_sql()} FROM {_profile_sql("device_extract")}) WHERE dtype LIKE '%int'"""


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each string column in the device table and whether it is categorical."""
    devices = _read_devices(spark, data_dir)
    distinct_counts = profiling.count_distinct_labels(
        devices, columns_of_type(devices, "string")
    )
    return distinct_counts.withColumn(
        "is_category", profiling.is_category(col("distinct_values"), CATEGORY_THRESHOLD)
    )


COLUMN_CARDINALITY_SQL = f"""
SELECT column_name, distinct_values, distinct_values < 100 AS is_category
FROM {_profile_sql("device_extract")} WHERE dtype = 'string'"""


def detect_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categorical device columns, skipping exact distinct counts for high-cardinality columns."""
    plan = narrowing.plan_narrowing(
        select_by_type(_read_devices(spark, data_dir), "string")
    )
    categories = plan.filter(col("new_type") == CATEGORY_TYPE)
    return categories.select(
        "column_name", F.size("dictionary").cast("bigint").alias("distinct_values")
    )


CATEGORY_COLUMNS_SQL = f"SELECT column_name, distinct_values FROM ({COLUMN_CARDINALITY_SQL}) WHERE is_category"


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings_wide").select(ROW_ID, *CATEGORY_VALUES)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the four categorical columns, write the codes and dictionaries, and return the codes."""
    return write_encoded(
        _read_labels(spark, data_dir),
        list(CATEGORY_VALUES),
        new_temp_path(spark, "encoded"),
    )


LABEL_CODES_SQL = "SELECT row_id, {} FROM readings_wide".format(
    ", ".join(
        f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
        for name in CATEGORY_VALUES
    )
)


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the labels through stored codes and dictionaries to show that the encoding is lossless."""
    encoded_path = new_temp_path(spark, "encoded")
    write_encoded(_read_labels(spark, data_dir), list(CATEGORY_VALUES), encoded_path)
    return read_decoded(spark, encoded_path)


READING_LABELS_SQL = f"SELECT row_id, {', '.join(CATEGORY_VALUES)} FROM readings_wide"


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and invalid values in each column of the wide readings, as a pre-run check."""
    return validate(read_table(spark, data_dir, "readings_wide"))


_DOMAINS = {
    "value_a": "isfinite(value_a)",
    "value_b": "value_b >= 0 AND value_b < 100",
    "value_c": "isfinite(value_c) AND value_c >= 0",
    "value_d": "isfinite(value_d)",
    "value_e": "value_e >= 1000 AND value_e < 10000",
    "category_a": "regexp_full_match(category_a, '[A-Z]+')",
    "category_b": "category_b IN ('low', 'medium', 'high')",
    "category_c": "regexp_full_match(category_c, 'region_[1-5]')",
    "status": "status IN ('active', 'inactive', 'pending')",
    "quantity": "quantity BETWEEN 1 AND 99",
    "score": "score BETWEEN 0 AND 999",
    "priority": "priority BETWEEN 1 AND 9",
    "is_flagged": "is_flagged IN ('True', 'False')",
    "date_str": f"{sql.as_timestamp('date_str')} IS NOT NULL",
}
DOMAIN_COUNTS_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_count,
    count(*) FILTER ({domain}) AS valid_count, count({name}) - valid_count AS invalid_count
    FROM {sql.table_with_nan_as_null("readings_wide")}"""
    for name, domain in _DOMAINS.items()
)


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by casting each double column in the device table to float."""
    return profiling.profile_float_precision_loss(_read_devices(spark, data_dir))


FLOAT_LOSSES_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS value_count, count(*) FILTER (f <> x) AS changed_count,
    count(*) FILTER (isinf(f)) AS overflow_count, count(*) FILTER (f = 0 AND x <> 0) AS underflow_count,
    max(abs(f - x)) FILTER (isfinite(f)) AS max_abs_error,
    max(CASE WHEN x = 0 THEN 0 ELSE abs(f - x) / abs(x) END) FILTER (isfinite(f)) AS max_rel_error
    FROM (SELECT {name} AS x, {sql.as_float(name)}::DOUBLE AS f FROM device_extract WHERE isfinite({name}))"""
    for name in _DEVICE_DOUBLES
)


def narrowing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per category how downcasting the wide readings to float affects the pipeline results."""
    return measure_float_impact(read_table(spark, data_dir, "readings_wide"))


FLOAT_IMPACT_SQL = f"""
WITH versions AS (
    SELECT *, {sql.as_float("value_a")}::DOUBLE AS a, {sql.as_float("value_b")}::DOUBLE AS b FROM readings_wide),
judged AS (
    SELECT category_a, {sql.is_selected("versions")} IS TRUE AS before,
           {sql.is_selected("versions", signal="a", level="b")} IS TRUE AS after,
           {sql.number("abs(b * if(b > 50, 1.5, 0.5) - value_b * if(value_b > 50, 1.5, 0.5))")} AS change
    FROM versions)
SELECT category_a, count(*) AS row_count, count(*) FILTER (before) AS kept_before,
       count(*) FILTER (after) AS kept_after, count(*) FILTER (before <> after) AS selection_changes,
       max(change) AS computed_b_max_change
FROM judged WHERE category_a IS NOT NULL GROUP BY category_a"""


def narrowing_rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the wide readings' rolling features change when the signal is downcast to float."""
    return measure_rolling_drift(read_table(spark, data_dir, "readings_wide"))


ROLLING_DRIFT_SQL = f"""
WITH floats AS (SELECT row_id, {sql.as_float("value_a")} AS value_a FROM readings_wide),
pairs AS (
    SELECT unnest(['rolling_mean', 'rolling_std', 'z_score']) AS feature,
           unnest([b.rolling_mean, b.rolling_std, b.z_score]) AS before,
           unnest([a.rolling_mean, a.rolling_std, a.z_score]) AS after
    FROM ({sql.signal_window_features("readings_wide")}) b JOIN ({sql.signal_window_features("floats")}) a USING (row_id))
SELECT feature, count(*) FILTER (before IS NOT NULL AND after IS NOT NULL) AS compared_rows,
       count(*) FILTER ((before IS NULL) <> (after IS NULL)) AS unmatched_rows,
       max({sql.number("abs(after - before)")}) AS max_change
FROM pairs GROUP BY feature"""
