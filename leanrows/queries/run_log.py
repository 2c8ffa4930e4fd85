"""Queries that analyze each variant's performance from the benchmark run log."""

from pyspark.sql import DataFrame, SparkSession

from leanrows.operators import run_history
from leanrows.plans.comparison import compare_runs, save_comparison
from leanrows.queries import sql_parts as sql
from leanrows.settings import Settings
from leanrows.sources.parquet import read_table
from leanrows.sources.workspace import new_temp_path

_ROWS_PER_SECOND = (
    f"n_rows / nullif(coalesce({sql.REPORTED_TOTAL}, 1), 0) AS rows_per_second"
)
_MEMORY_DELTA = f"{sql.number('memory_after_mb - memory_before_mb')} AS memory_delta_mb"
_TIMED_RUNS = f"(SELECT DISTINCT ON (run_id) *, {sql.REPORTED_TOTAL} AS t FROM run_log WHERE isfinite(t) AND t > 0)"


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total time, throughput and memory delta per run, deduplicating repeated log entries."""
    metrics = run_history.with_metrics(_read_run_log(spark, data_dir))
    metric_columns = ["total_time_s", "rows_per_second", "memory_delta_mb"]
    return metrics.select("run_id", "run_name", "n_rows", *metric_columns).distinct()


RUN_METRICS_SQL = f"""
SELECT DISTINCT run_id, run_name, n_rows, coalesce({sql.REPORTED_TOTAL}, 0) AS total_time_s,
       {_ROWS_PER_SECOND}, {_MEMORY_DELTA}
FROM run_log"""


def stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage durations of each run, in seconds."""
    return run_history.stage_times(_read_run_log(spark, data_dir))


STAGE_TIMES_SQL = f"""
SELECT DISTINCT run_id, run_name, entry.key AS stage, {sql.number("entry.value")} AS seconds
FROM (SELECT run_id, run_name, unnest(map_entries(timing)) AS entry FROM run_log) WHERE entry.key <> 'total'"""


def run_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's latest run with the baseline's and write the report as JSON and Markdown."""
    return save_comparison(
        _read_run_log(spark, data_dir),
        Settings(output_dir=new_temp_path(spark, "comparison")),
    )


RUN_COMPARISON_SQL = f"""
SELECT run_name, run_id, n_rows, total_time_s, {sql.number("memory_mb")} AS memory_mb,
       {_MEMORY_DELTA}, {_ROWS_PER_SECOND}, speedup_vs_baseline
FROM {sql.latest_runs_with_speedup(within="true")}"""


def speedup_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speedup of each variant's latest run over the baseline."""
    return compare_runs(_read_run_log(spark, data_dir)).select(
        "run_name", "total_time_s", "speedup_vs_baseline"
    )


LATEST_SPEEDUPS_SQL = (
    f"SELECT run_name, total_time_s, speedup_vs_baseline FROM ({RUN_COMPARISON_SQL})"
)


def suite_speedups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's speedup over the baseline in its own suite, which ran under the same conditions."""
    runs = _read_run_log(spark, data_dir).select(
        "suite_id", "run_name", "run_id", "finished_at", run_history.total_time()
    )
    return run_history.with_speedup(
        run_history.latest_runs(runs, ["suite_id"]), ["suite_id"]
    ).drop("finished_at")


SUITE_SPEEDUPS_SQL = f"""
SELECT suite_id, run_name, run_id, total_time_s, speedup_vs_baseline
FROM {sql.latest_runs_with_speedup(within="suite_id")}"""


def run_summary_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runtime, throughput, result size and speedup by variant and input size over the full history."""
    return run_history.summarize_by_size(_read_run_log(spark, data_dir))


SUMMARY_BY_SIZE_SQL = f"""
SELECT *, max(time_mean) FILTER (run_name = 'slow') OVER (PARTITION BY n_rows) / time_mean AS speedup_vs_baseline
FROM (SELECT run_name, n_rows, count(*) AS run_count, {sql.statistics("t", "time_")},
             n_rows / avg(t) AS rows_per_second, avg({sql.finite("memory_mb")}) AS memory_mb_mean
      FROM {_TIMED_RUNS} GROUP BY run_name, n_rows)"""


def stage_speedups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's mean duration with the baseline's to show which stages a variant speeds up."""
    return run_history.summarize_stages(_read_run_log(spark, data_dir))


STAGE_SPEEDUPS_SQL = f"""
SELECT *, max(seconds_mean) FILTER (run_name = 'slow') OVER (PARTITION BY n_rows, stage) / seconds_mean
          AS speedup_vs_baseline
FROM (SELECT run_name, n_rows, stage, count(*) AS run_count, avg(seconds) AS seconds_mean
      FROM ({STAGE_TIMES_SQL}) JOIN (SELECT DISTINCT run_id, n_rows FROM run_log) USING (run_id)
      WHERE isfinite(seconds) AND seconds > 0 GROUP BY run_name, n_rows, stage)"""


def run_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took over 1.5 times as long as the previous run of the same variant and input size."""
    return run_history.detect_slowdowns(_read_run_log(spark, data_dir))


SLOWDOWNS_SQL = f"""
SELECT run_id, run_name, n_rows, lag(run_id) OVER history AS previous_run_id, t AS total_time_s,
       lag(t) OVER history AS previous_time_s, t / previous_time_s - 1 AS pct_change
FROM {_TIMED_RUNS} WINDOW history AS (PARTITION BY run_name, n_rows ORDER BY finished_at, run_id)
QUALIFY t > 1.5 * previous_time_s"""


def learn_runtime_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress runtime on input size for each variant and predict runtimes at the three benchmark sizes."""
    defaults = Settings()
    sizes = (defaults.n_rows_small, defaults.n_rows_medium, defaults.n_rows_large)
    prediction_sizes = {
        f"predicted_{n_rows // 1_000_000}m_s": n_rows for n_rows in sizes
    }
    return run_history.fit_scaling(_read_run_log(spark, data_dir), prediction_sizes)


RUNTIME_SCALING_SQL = f"""
SELECT run_name, count(*) AS run_count,
       CASE WHEN count(DISTINCT n_rows) > 1 THEN regr_intercept(t, n_rows / 1e6) END AS fixed_s,
       CASE WHEN count(DISTINCT n_rows) > 1 THEN regr_slope(t, n_rows / 1e6) END AS seconds_per_million,
       fixed_s + 10 * seconds_per_million AS predicted_10m_s, fixed_s + 25 * seconds_per_million AS predicted_25m_s,
       fixed_s + 50 * seconds_per_million AS predicted_50m_s
FROM {_TIMED_RUNS} GROUP BY run_name"""
