"""Streaming queries that run until all available data in a source table is processed."""

from pyspark.sql import DataFrame, SparkSession

from leanrows.queries import sql_parts as sql
from leanrows.queries.csv_files import WITH_UPLOADS
from leanrows.readings import ROW_ID, SIGNAL, WIDE_TYPES
from leanrows.sources.parquet import read_table, table_path
from leanrows.sources.workspace import new_temp_path
from leanrows.streaming.feed import DailySummary, LatestReadings, SelectedReadings
from leanrows.streaming.rolling import RollingFeatures
from leanrows.streaming.runs import RunComparison
from leanrows.streaming.sources import ROWS_PER_CHUNK, replay_in_order, stream_parquet
from leanrows.streaming.type_watch import TypeDriftMonitor
from leanrows.streaming.uploads import UploadIngest


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload exactly once and return the audit log of records loaded per upload."""
    job = UploadIngest(spark, new_temp_path(spark, "ingest"))
    return job.catch_up(_read_stream(spark, data_dir, "csv_uploads"))


UPLOAD_LEDGER_SQL = f"""{WITH_UPLOADS}
SELECT upload_id, file_name, header IS NOT NULL AS accepted, coalesce(len(data), 0) AS records_loaded
FROM csv_uploads LEFT JOIN accepted USING (upload_id)"""


def stream_select_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter incoming readings by the selection rule and add features, using the stored table as the baseline."""
    job = SelectedReadings(
        spark,
        new_temp_path(spark, "selected"),
        read_table(spark, data_dir, "readings_wide"),
    )
    return job.catch_up(_read_stream(spark, data_dir, "reading_feed"))


SELECTED_MESSAGES_SQL = f"""
SELECT DISTINCT delivery_id, row_id, category_a, {sql.COMPUTED_A}, {sql.COMPUTED_B}, {sql.COMPUTED_C},
       {sql.STATUS_FLAG}::TINYINT AS status_flag, value_a_group_mean
FROM reading_feed LEFT JOIN (
    SELECT category_a, {sql.mean("value_a")} AS value_a_group_mean FROM readings_wide GROUP BY category_a
) USING (category_a)
WHERE {sql.is_selected("readings_wide")}"""


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics per day and category over deduplicated messages, including all late arrivals."""
    return DailySummary(spark, new_temp_path(spark, "daily")).catch_up(
        _read_stream(spark, data_dir, "reading_feed")
    )


DAILY_SUMMARY_SQL = f"""
SELECT sent_at::DATE AS sent_day, category_a, count(*) AS message_count, {sql.statistics("value_a")}
FROM (SELECT DISTINCT * FROM reading_feed) WHERE category_a IS NOT NULL GROUP BY sent_day, category_a"""


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading from a stream of updates that may arrive out of order."""
    return LatestReadings(spark, new_temp_path(spark, "latest")).catch_up(
        _read_stream(spark, data_dir, "reading_feed")
    )


LATEST_READINGS_SQL = f"SELECT row_id, delivery_id, sent_at, {sql.READING_COLUMNS} FROM {sql.LATEST_VERSIONS}"


def stream_rolling_zscore(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Compute rolling and lag features of the compact readings in chunks, with windows spanning chunk boundaries."""
    job = RollingFeatures(spark, new_temp_path(spark, "rolling"))
    signal_df = read_table(spark, data_dir, "readings_compact").select(ROW_ID, SIGNAL)
    replay_in_order(
        signal_df,
        [ROW_ID],
        new_temp_path(spark, "chunks"),
        job.start,
        rows_per_chunk,
        min_chunks=3,
    )
    return job.read()


SIGNAL_WINDOW_FEATURES_SQL = sql.signal_window_features("readings_compact")


def stream_type_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type drift: columns whose incoming values no longer fit the downcast types of the stored readings."""
    job = TypeDriftMonitor(
        spark,
        new_temp_path(spark, "type-watch"),
        read_table(spark, data_dir, "readings_wide").drop(ROW_ID),
    )
    return job.catch_up(_read_stream(spark, data_dir, "reading_feed"))


def _required_type_sql(name: str, dtype: str) -> str:
    if dtype == "bigint":
        smallest_type = sql.smallest_integer_type("min(x)", "max(x)")
        limit = "CASE stored_type WHEN 'tinyint' THEN 128 WHEN 'smallint' THEN 32768 WHEN 'int' THEN 2147483648 END"
        violates_type = f"{name} < -{limit} OR {name} >= {limit}"
    else:
        smallest_type = (
            "CASE WHEN count(DISTINCT x) < 100 THEN 'category' ELSE 'string' END"
        )
        is_known_label = f"EXISTS (FROM readings_wide w WHERE w.{name} = f.{name})"
        violates_type = (
            f"stored_type = 'category' AND {name} IS NOT NULL AND NOT {is_known_label}"
        )
    all_values = f"(SELECT {name} AS x FROM readings_wide UNION ALL SELECT {name} FROM reading_feed)"
    return f"""
SELECT *, (SELECT count(DISTINCT delivery_id) FROM reading_feed f WHERE {violates_type}) AS misfit_messages FROM (
    SELECT '{name}' AS column_name, (SELECT {smallest_type} FROM (SELECT {name} AS x FROM readings_wide)) AS stored_type,
           (SELECT {smallest_type} FROM {all_values}) AS needed_type)"""


REQUIRED_TYPES_SQL = sql.union_all(
    _required_type_sql(name, dtype)
    for name, dtype in WIDE_TYPES.items()
    if dtype != "double"
)


def stream_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest run and its speedup for each variant and row count as run reports arrive."""
    return RunComparison(spark, new_temp_path(spark, "run-comparison")).catch_up(
        _read_stream(spark, data_dir, "run_log")
    )


SPEEDUPS_BY_SIZE_SQL = f"""
SELECT run_name, n_rows, run_id, finished_at, total_time_s, speedup_vs_baseline
FROM {sql.latest_runs_with_speedup(within="n_rows")}"""
