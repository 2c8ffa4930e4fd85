"""Queries for CSV and Parquet I/O, unions and schema conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, struct

from leanrows.functions.exported import needs_csv_encoding
from leanrows.functions.scalar import relative_change
from leanrows.operators.lookup import Lookup
from leanrows.operators.narrowing import narrow_types
from leanrows.operators.ordered import with_row_numbers, with_lags
from leanrows.operators.schema import stack_by_name, replace_nan_with_null
from leanrows.plans.conversion import (
    compare_formats,
    write_compact,
    to_wide,
    write_range_partitioned,
)
from leanrows.plans.optimize import optimize_csv
from leanrows.queries import sql_parts as sql
from leanrows.readings import MEASURES, ROW_ID, SIGNAL
from leanrows.sources.csv_reader import CsvFormat, read_csv
from leanrows.sources.csv_writer import read_written_csv, write_csv
from leanrows.sources.parquet import read_table, write_parquet
from leanrows.sources.synthetic import DEFAULT_PARTITIONS
from leanrows.sources.workspace import new_temp_path

EXPORTED_DEVICE_COLUMNS = (
    "record_id device_id bytes_sent load_ratio energy_j temperature unit_price is_test batch_day loaded_at "
    "unit_name serial_no remark"
).split()


def _csv_round_trip(df: DataFrame) -> DataFrame:
    output_dir = new_temp_path(df.sparkSession, "csv-export")
    write_csv(df, output_dir)
    return read_written_csv(df.sparkSession, output_dir)


def csv_chunked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write device records, including free-text columns, as chunked CSV and read them back."""
    return _csv_round_trip(
        read_table(spark, data_dir, "device_extract").select(EXPORTED_DEVICE_COLUMNS)
    )


EXPORTED_DEVICES_SQL = f"""
SELECT record_id, device_id, bytes_sent, {sql.number("load_ratio")} AS load_ratio,
       {sql.number("energy_j")} AS energy_j, {sql.number("temperature")}::FLOAT AS temperature,
       unit_price, is_test, batch_day, loaded_at,
       nullif(unit_name, '') AS unit_name, nullif(serial_no, '') AS serial_no, nullif(remark, '') AS remark
FROM device_extract"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact readings as chunked CSV and read them back with their original types."""
    return _csv_round_trip(read_table(spark, data_dir, "readings_compact"))


EXPORTED_READINGS_SQL = f"""
SELECT * REPLACE (nullif(category_a, '') AS category_a, nullif(category_b, '') AS category_b,
                  nullif(category_c, '') AS category_c, nullif(status, '') AS status)
FROM {sql.table_with_nan_as_null("readings_compact")}"""


def csv_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all device columns as CSV sorted by device and time; return rows with their sort key's first position."""
    devices = read_table(spark, data_dir, "device_extract")
    output_dir = new_temp_path(spark, "csv-export")
    sort_columns = ["device_id", "loaded_at", "record_id"]
    write_csv(devices, output_dir, order_by=sort_columns)
    type_overrides = {
        field.name: "string"
        for field in devices.schema
        if needs_csv_encoding(field.dataType)
    }
    export = read_csv(spark, output_dir, type_overrides)
    records = export.records.withColumn("tie", struct(*sort_columns))
    first_positions = Lookup.compute(
        records.groupBy("tie").agg(F.min(export.position).alias("first_pos"))
    )
    return first_positions.attach_to(records, "tie").select(
        "first_pos", *devices.columns
    )


_DEVICE_TEXTS = (
    "unit_name",
    "site_code",
    "model_code",
    "firmware",
    "serial_no",
    "remark",
    "spare_text",
)
ORDERED_EXPORT_SQL = f"""
SELECT rank() OVER (ORDER BY device_id NULLS LAST, loaded_at NULLS LAST, record_id) - 1 AS first_pos, * REPLACE (
    {", ".join(f"{sql.number(name)} AS {name}" for name in ("gain", "load_ratio", "energy_j", "run_cost"))},
    {sql.number("temperature")}::FLOAT AS temperature,
    {", ".join(f"nullif({name}, '') AS {name}" for name in _DEVICE_TEXTS)},
    nullif(base64(raw_frame), '') AS raw_frame,
    '[' || array_to_string([coalesce(code::VARCHAR, 'null') FOR code IN fault_codes], ',') || ']' AS fault_codes,
    if(placement IS NULL, NULL,
       '{{' || concat_ws(',', '"rack":' || placement.rack, '"shelf":' || placement.shelf) || '}}') AS placement)
FROM device_extract"""


def optimize_exported_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the compact readings with ``pct_change`` as CSV, downcast the export, and return the Parquet output."""
    readings = read_table(spark, data_dir, "readings_compact")
    csv_path = f"{new_temp_path(spark, 'exported-run')}/run.csv"
    lagged = with_lags(readings, [ROW_ID], {"previous": (SIGNAL, 1)})
    write_csv(
        lagged.select(
            *readings.columns, relative_change(SIGNAL, "previous").alias("pct_change")
        ),
        csv_path,
    )
    downcast_df = optimize_csv(
        spark, csv_path, csv_format=CsvFormat(null_words=("",))
    ).table
    return downcast_df.select(*readings.columns, "pct_change").withColumn(
        ROW_ID, col(ROW_ID).cast("bigint")
    )


DOWNCAST_EXPORT_SQL = f"""
SELECT * EXCLUDE (previous), {sql.as_float(sql.divide("value_a::DOUBLE", "previous") + " - 1")} AS pct_change
FROM (SELECT *, lag(value_a::DOUBLE) OVER (ORDER BY row_id) AS previous FROM ({EXPORTED_READINGS_SQL}))"""


def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device table, including nested columns, as Parquet and read it back using the file schema."""
    output_dir = new_temp_path(spark, "parquet")
    write_parquet(read_table(spark, data_dir, "device_extract"), output_dir)
    return spark.read.parquet(output_dir)


DEVICES_SQL = "SELECT * FROM device_extract"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact readings exactly as stored."""
    return read_table(spark, data_dir, "readings_compact")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact readings as Parquet, preserving their types, and return the copy."""
    return write_parquet(
        read_table(spark, data_dir, "readings_compact"), new_temp_path(spark, "parquet")
    )


COMPACT_READINGS_SQL = "SELECT * FROM readings_compact"


def format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and speed of CSV and Parquet on the wide readings to help choose a storage format."""
    return compare_formats(
        read_table(spark, data_dir, "readings_wide"), new_temp_path(spark, "formats")
    )


def narrowed_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and speed of both formats before and after downcasting to measure on-disk savings."""
    readings = read_table(spark, data_dir, "readings_wide")
    before, after = (
        compare_formats(df, new_temp_path(spark, "formats")).select(
            lit(label).alias("types"), "*"
        )
        for label, df in {
            "stored": readings,
            "narrowed": narrow_types(readings),
        }.items()
    )
    return before.union(after)


def range_partition_table(
    spark: SparkSession, data_dir: str, parts: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write the compact readings in equal-sized range partitions and return each one's row count and ID range."""
    readings = read_table(spark, data_dir, "readings_compact")
    partitioned_df = write_range_partitioned(
        readings, [ROW_ID], new_temp_path(spark, "ranges"), parts
    )
    return partitioned_df.groupBy("partition_no").agg(
        count("*").alias("row_count"),
        F.min(ROW_ID).alias("first_row_id"),
        F.max(ROW_ID).alias("last_row_id"),
    )


EVEN_RANGES_SQL = """
SELECT partition_no, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT row_id, (ntile(8) OVER (ORDER BY row_id) - 1)::INT AS partition_no FROM readings_compact)
GROUP BY partition_no"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored readings with all feed messages, keeping every version and any duplicates."""
    return replace_nan_with_null(
        stack_by_name(
            [
                read_table(spark, data_dir, name)
                for name in ("readings_wide", "reading_feed")
            ]
        )
    )


ALL_VERSIONS_SQL = f"""
SELECT * FROM {sql.table_with_nan_as_null("readings_wide")} UNION ALL BY NAME SELECT * FROM {sql.table_with_nan_as_null("reading_feed")}"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the wide and compact readings by name using common types, and number the rows with wide readings first."""
    names = ["readings_wide", "readings_compact"]
    tables = [
        read_table(spark, data_dir, name).withColumn("table_no", lit(i))
        for i, name in enumerate(names)
    ]
    unioned = stack_by_name(tables)
    numbered = with_row_numbers(replace_nan_with_null(unioned), ["table_no", ROW_ID])
    source_table = get(lit(names), "table_no").alias("source_table")
    return numbered.select("row_pos", source_table, *unioned.columns).drop("table_no")


_FLAG_TEXT = "CASE WHEN is_flagged THEN 'True' WHEN NOT is_flagged THEN 'False' END AS is_flagged"

UNIONED_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_table DESC, row_id) - 1 AS row_pos, * FROM (
    SELECT 'readings_wide' AS source_table, * FROM {sql.table_with_nan_as_null("readings_wide")}
    UNION ALL BY NAME
    SELECT 'readings_compact' AS source_table, * REPLACE ({_FLAG_TEXT}) FROM {sql.table_with_nan_as_null("readings_compact")})"""


def wide_to_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide readings in the compact schema, quarantine rows that do not fit, and return the valid rows."""
    return write_compact(
        read_table(spark, data_dir, "readings_wide"), new_temp_path(spark, "compact")
    ).rows


COMPACTED_READINGS_SQL = f"""
SELECT row_id, {", ".join(f"{sql.as_float(name)} AS {name}" for name in MEASURES)},
       category_a, category_b, category_c, status,
       quantity::TINYINT AS quantity, score::SMALLINT AS score, priority::TINYINT AS priority,
       is_flagged = 'True' AS is_flagged, {sql.as_timestamp("date_str")} AS date_ts
FROM {sql.table_with_nan_as_null("readings_wide")}
WHERE (quantity BETWEEN -128 AND 127 AND score BETWEEN -32768 AND 32767 AND priority BETWEEN -128 AND 127
       AND is_flagged IN ('True', 'False')) IS NOT FALSE AND (date_str IS NULL OR date_ts IS NOT NULL)"""


def compact_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the compact readings to the wide schema, for consumers that expect flags and timestamps as strings."""
    return to_wide(read_table(spark, data_dir, "readings_compact"))


WIDENED_READINGS_SQL = f"""
SELECT row_id, {", ".join(f"{sql.number(name)} AS {name}" for name in MEASURES)},
       category_a, category_b, category_c, status,
       quantity::BIGINT AS quantity, score::BIGINT AS score, priority::BIGINT AS priority, {_FLAG_TEXT},
       strftime(date_ts, '%Y-%m-%d %H:%M:%S') AS date_str
FROM readings_compact"""
