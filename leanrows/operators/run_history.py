"""Analytics over a log of benchmark runs.

The log has one row per report: ``run_id``, ``suite_id``, ``run_name``, ``n_rows``, ``finished_at``, three
memory metrics and ``timing``, a map from stage to seconds with the overall duration under ``total``.
Reports may be duplicated or arrive late.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    try_element_at,
    when,
    zeroifnull,
)

from leanrows.functions.missing import finite, nan_to_null
from leanrows.functions.scalar import difference, divide_or_null, relative_change
from leanrows.functions.statistics import summary_stats
from leanrows.operators.aggregates import get_latest_per_key
from leanrows.operators.ordered import with_lags
from leanrows.sources.workspace import materialize, stage

BASELINE = "slow"
TOTAL = "total"

RUN_LOG_SCHEMA = (
    "run_id bigint, suite_id bigint, run_name string, n_rows bigint, timing map<string,double>, "
    "memory_mb double, memory_before_mb double, memory_after_mb double, finished_at timestamp_ntz"
)

# Sort columns that order runs chronologically, oldest first.
RECENCY_COLUMNS = ("finished_at", "run_id")


def _reported_total() -> Column:
    return nan_to_null(try_element_at("timing", lit(TOTAL)))


def total_time() -> Column:
    """Return a run's total duration as ``total_time_s``, or 0 if it is missing."""
    return zeroifnull(_reported_total()).alias("total_time_s")


def with_metrics(runs: DataFrame) -> DataFrame:
    """Add ``total_time_s``, ``rows_per_second`` (assuming 1 second if the total is missing) and ``memory_delta_mb``."""
    return runs.select(
        "*",
        total_time(),
        divide_or_null("n_rows", coalesce(_reported_total(), lit(1.0))).alias(
            "rows_per_second"
        ),
        difference("memory_after_mb", "memory_before_mb").alias("memory_delta_mb"),
    )


def stage_times(runs: DataFrame, *columns: str) -> DataFrame:
    """Explode timings into one row per run and stage, excluding the total. Keeps the run id, name and ``columns``."""
    deduplicated_df = runs.select(
        "run_id", "run_name", *columns, "timing"
    ).dropDuplicates(["run_id"])
    stages_df = deduplicated_df.select(
        "run_id", "run_name", *columns, explode("timing").alias("stage", "seconds")
    )
    return stages_df.filter(col("stage") != TOTAL).withColumn(
        "seconds", nan_to_null("seconds")
    )


def latest_runs(runs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest run of each variant within each ``group_cols`` group."""
    return get_latest_per_key(runs, [*group_cols, "run_name"], RECENCY_COLUMNS)


def with_speedup(
    variants: DataFrame,
    group_cols: Sequence[str] = (),
    time_col: str = "total_time_s",
    baseline: str = BASELINE,
) -> DataFrame:
    """Add ``speedup_vs_baseline`` to a DataFrame with one row per variant and ``group_cols`` group.

    Speedup is the baseline time divided by the row's time. It is null if there is no baseline or the row's time is 0.
    """
    baseline_df = variants.filter(col("run_name") == baseline).select(
        *group_cols, col(time_col).alias("_baseline_time")
    )
    if group_cols:
        joined_df = variants.join(baseline_df, list(group_cols), "left")
    else:
        joined_df = variants.withColumn("_baseline_time", baseline_df.scalar())
    return joined_df.select(
        *variants.columns,
        divide_or_null("_baseline_time", time_col).alias("speedup_vs_baseline"),
    )


def get_timed_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return the id, name, size, ``total_time_s`` and ``columns`` of distinct runs with a finite, positive total."""
    timed_df = runs.select(
        "run_id",
        "run_name",
        "n_rows",
        finite(_reported_total()).alias("total_time_s"),
        *columns,
    )
    return timed_df.filter(col("total_time_s") > 0).distinct()


def summarize_by_size(runs: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Summarize the duration, throughput, result size and speedup of all timed runs by variant and input size."""
    time_stats = summary_stats("total_time_s")
    summary_df = (
        get_timed_runs(runs, "memory_mb")
        .groupBy("run_name", "n_rows")
        .agg(
            count("*").alias("run_count"),
            *time_stats.named("time_"),
            divide_or_null("n_rows", time_stats.mean).alias("rows_per_second"),
            avg(finite("memory_mb")).alias("memory_mb_mean"),
        )
    )
    return with_speedup(materialize(summary_df), ["n_rows"], "time_mean", baseline)


def summarize_stages(runs: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Compute mean duration and speedup by variant, input size and stage, using only finite, positive stage times."""
    summary_df = (
        stage_times(runs, "n_rows")
        .filter(finite("seconds") > 0)
        .groupBy("run_name", "n_rows", "stage")
        .agg(
            count("*").alias("run_count"),
            summary_stats("seconds").mean.alias("seconds_mean"),
        )
    )
    return with_speedup(
        materialize(summary_df), ["n_rows", "stage"], "seconds_mean", baseline
    )


def detect_slowdowns(runs: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return runs that took more than ``factor`` times as long as the previous run of the same variant and size."""
    lags = {"previous_run_id": ("run_id", 1), "previous_time_s": ("total_time_s", 1)}
    # Stage the runs: ordering scans them several times and would otherwise repeat the deduplication.
    timed_df = stage(get_timed_runs(runs, "finished_at"))
    lagged_df = with_lags(
        timed_df, RECENCY_COLUMNS, lags, partition_by=["run_name", "n_rows"]
    )
    return lagged_df.filter(
        col("total_time_s") > factor * col("previous_time_s")
    ).select(
        "run_id",
        "run_name",
        "n_rows",
        "previous_run_id",
        "total_time_s",
        "previous_time_s",
        relative_change("total_time_s", "previous_time_s").alias("pct_change"),
    )


def fit_scaling(runs: DataFrame, predict_at: Mapping[str, int]) -> DataFrame:
    """Fit a linear regression of duration on input size per variant, and predict at each named row count.

    The model is ``fixed_s + seconds_per_million * millions of rows``. Results are null if only one size was run.
    """
    rows_in_millions = col("n_rows") / 1_000_000
    has_multiple_sizes = F.min("n_rows") < F.max("n_rows")
    coefficients_df = (
        get_timed_runs(runs)
        .groupBy("run_name")
        .agg(
            count("*").alias("run_count"),
            when(
                has_multiple_sizes, regr_intercept("total_time_s", rows_in_millions)
            ).alias("fixed_s"),
            when(
                has_multiple_sizes, regr_slope("total_time_s", rows_in_millions)
            ).alias("seconds_per_million"),
        )
    )
    intercept = col("fixed_s")
    slope = col("seconds_per_million")
    return coefficients_df.withColumns(
        {
            name: intercept + slope * (row_count / 1_000_000)
            for name, row_count in predict_at.items()
        }
    )
