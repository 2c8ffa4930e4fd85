"""Compare job variants using a run log or by benchmarking the three presets."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    format_number,
    format_string,
    lit,
    map_entries,
    map_filter,
    posexplode,
    transform,
    transform_values,
    translate,
)

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.missing import nan_to_null
from leanrows.operators.run_history import (
    BASELINE,
    RUN_LOG_SCHEMA,
    TOTAL,
    latest_runs,
    with_metrics,
    with_speedup,
)
from leanrows.operators.schema import replace_nan_with_null
from leanrows.plans.feature_run import run_features
from leanrows.plans.features import PRESETS, WIDE
from leanrows.settings import Settings
from leanrows.sources.files import require_replaceable
from leanrows.sources.literals import literal_table
from leanrows.sources.workspace import materialize, new_temp_path

_WARM_UP_ROWS = 1_000

# Metric columns mapped to their report headings.
_REPORT_METRICS = {
    "total_time_s": "Seconds",
    "memory_mb": "Result MB",
    "memory_delta_mb": "Memory growth MB",
    "rows_per_second": "Rows per second",
    "speedup_vs_baseline": "Speedup",
}


def compare_runs(runs: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Return the latest run of each variant, with its metrics and speedup over ``baseline``."""
    latest_df = replace_nan_with_null(materialize(latest_runs(runs)))
    cleaned_df = latest_df.withColumn(
        "timing", transform_values("timing", lambda _, seconds: nan_to_null(seconds))
    )
    return with_speedup(with_metrics(cleaned_df), baseline=baseline)


def save_comparison(
    runs: DataFrame, settings: Settings, baseline: str = BASELINE
) -> DataFrame:
    """Return the :func:`compare_runs` metrics, optionally writing JSON to ``results`` and Markdown to ``report``."""
    comparison_df = compare_runs(runs, baseline)
    if settings.save_results:
        output_path = f"{settings.output_dir}/results"
        require_replaceable(runs, output_path)
        writer = comparison_df.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(output_path, mode="overwrite", ignoreNullFields=False)
    if settings.save_report:
        output_path = f"{settings.output_dir}/report"
        require_replaceable(runs, output_path)
        _build_markdown_report(comparison_df, baseline).write.mode("overwrite").text(
            output_path
        )
    return comparison_df.select("run_name", "run_id", "n_rows", *_REPORT_METRICS)


def _format_two_decimals(x: ColumnOrName) -> Column:
    return coalesce(format_number(col(x), 2), lit("n/a"))


def _build_markdown_report(comparison_df: DataFrame, baseline: str) -> DataFrame:
    """Build the report as ordered text rows: a table of all variants, then the stage timings of each."""
    headings = ["Variant", "Rows", *_REPORT_METRICS.values()]
    header = f"# Latest runs compared with `{baseline}`\n\n| {' | '.join(headings)} |\n|{' --- |' * len(headings)}"
    name = format_string("`%s`", translate("run_name", "|`\r\n", "/'  "))
    cells = [
        name,
        format_number("n_rows", 0),
        *map(_format_two_decimals, _REPORT_METRICS),
    ]
    table_row = format_string("| %s |", concat_ws(" | ", *cells))
    stages = map_entries(map_filter("timing", lambda stage, _: stage != TOTAL))
    stage_lines = transform(
        stages,
        lambda entry: format_string(
            "- %s: %s", entry.key, _format_two_decimals(entry.value)
        ),
    )
    section = concat_ws(
        "\n", format_string("\n## Seconds per stage of %s\n", name), stage_lines
    )

    body_df = comparison_df.select(
        posexplode(array(table_row, section)).alias("part", "text"), "run_name"
    )
    header_df = literal_table(
        comparison_df.sparkSession,
        [(-1, header, "")],
        "part int, text string, run_name string",
    )
    return header_df.unionByName(body_df).orderBy("part", "run_name").select("text")


def benchmark(spark: SparkSession, settings: Settings, n_rows: int) -> DataFrame:
    """Run every preset on ``n_rows`` synthetic readings, using the wide preset as the baseline.

    Each preset writes to a directory named after it, and the three run records are appended to ``run_log``.
    Both process memory metrics are null because they are not meaningful for a distributed job.
    """
    # Warm up so the baseline, which runs first, does not absorb the cost of starting workers and loading code.
    warm_up_settings = Settings(
        WIDE.name, n_rows=_WARM_UP_ROWS, output_dir=new_temp_path(spark, "warm-up")
    )
    run_features(spark, warm_up_settings)

    output_dir = settings.benchmark_dir or settings.output_dir
    suite_id = int(datetime.now(UTC).timestamp() * 1_000_000)
    records = []
    for index, name in enumerate(PRESETS):
        run_settings = replace(
            settings,
            preset=name,
            input_path=None,
            n_rows=n_rows,
            output_dir=f"{output_dir}/{name}",
        )
        result = run_features(spark, run_settings)
        finished_at = datetime.now(UTC).replace(tzinfo=None)
        run_id = suite_id + index
        records.append(
            (
                run_id,
                suite_id,
                name,
                n_rows,
                result.timing,
                result.size_mb,
                None,
                None,
                finished_at,
            )
        )

    runs = literal_table(spark, records, RUN_LOG_SCHEMA)
    runs.write.parquet(f"{output_dir}/run_log", mode="append")
    return save_comparison(
        runs, replace(settings, output_dir=output_dir), baseline=WIDE.name
    ).drop("memory_delta_mb")
