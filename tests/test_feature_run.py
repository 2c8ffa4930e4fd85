import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from leanrows.operators.schema import SchemaError
from leanrows.plans import feature_run
from leanrows.plans.feature_run import RunStopped, run_features
from leanrows.plans.features import COMPACT, PARTITIONED, WIDE
from leanrows.queries import rows, runs, sql_parts, summaries
from leanrows.readings import WIDE_TYPES
from leanrows.settings import Settings
from leanrows.sources.parquet import read_table, table_path
from leanrows.sources.synthetic import GeneratedReadings
from tests.comparing import assert_matches_sql, assert_same_rows, physical_plan


def part_files(directory: Path) -> set[str]:
    return {path.name for path in directory.glob("part-*")}


def test_run_writes_summary_filtered_rows_and_report(spark, awkward_dir, tmp_path):
    settings = Settings(
        preset="wide",
        input_path=table_path(awkward_dir, "readings_wide"),
        output_dir=str(tmp_path),
    )
    result = run_features(spark, settings)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "summary")),
        summaries.GROUP_SPREAD_SQL,
        awkward_dir,
    )
    filtered_df = spark.read.parquet(str(tmp_path / "filtered"))
    assert filtered_df.columns == result.enriched.columns
    assert_matches_sql(
        filtered_df.select("row_id", *WIDE_TYPES),
        rows.SELECTED_READINGS_SQL,
        awkward_dir,
    )

    report = json.loads((tmp_path / "report.json").read_text())
    assert report["n_rows"] == result.enriched.count() and report["size_mb"] > 0
    assert {"load", "transform", "aggregate", "filter", "total"} <= set(
        report["timing"]
    )


def test_schema_mismatch_raises_before_writing_output(spark, awkward_dir, tmp_path):
    settings = Settings(
        input_path=table_path(awkward_dir, "readings_wide"), output_dir=str(tmp_path)
    )
    with pytest.raises(
        SchemaError,
        match=r"value_a is double, expected float.*date_ts \(timestamp_ntz\) is absent",
    ):
        run_features(spark, settings)
    assert not list(tmp_path.iterdir())


def test_resume_after_write_failure_skips_completed_outputs(
    spark, tmp_path, monkeypatch
):
    settings = Settings(n_rows=2_000, output_dir=str(tmp_path / "stopped"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        fail_on_last_row = assert_true(col("row_id") < 1_999, "executor lost").isNull()
        patch.setattr(feature_run, "is_selected", lambda *_: fail_on_last_row)
        run_features(spark, settings)
    progress = json.loads((tmp_path / "stopped" / "progress.json").read_text())
    assert set(progress["complete"]) == {"enriched", "summary"}

    files_before_resume = part_files(tmp_path / "stopped" / "enriched")
    resumed = run_features(spark, settings, resume=True)
    assert part_files(tmp_path / "stopped" / "enriched") == files_before_resume
    baseline = run_features(
        spark, replace(settings, output_dir=str(tmp_path / "unbroken"))
    )
    assert (resumed.row_count, resumed.size_mb) == (
        baseline.row_count,
        baseline.size_mb,
    )
    for output in ("enriched", "summary", "filtered"):
        assert_same_rows(getattr(resumed, output), getattr(baseline, output))


def test_resume_overwrites_outputs_when_settings_change(spark, tmp_path):
    settings = Settings(n_rows=500, output_dir=str(tmp_path))
    with pytest.raises(RunStopped):
        run_features(spark, settings, stop_after="enriched")
    assert (
        run_features(spark, replace(settings, n_rows=40), resume=True).enriched.count()
        == 40
    )


def test_enrich_shuffles_once_and_avoids_single_partition(spark, sample_dir):
    plan = physical_plan(
        COMPACT.enrich(read_table(spark, sample_dir, "readings_compact"))
    )
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("preset", "n_rows", "window"),
    [(WIDE, 1_003, 300), (PARTITIONED, 101, 7), (COMPACT, 5, 1), (COMPACT, 0, 3)],
    ids=[
        "frames span several tasks",
        "borrowed scale",
        "lags reach beyond the frame",
        "no rows",
    ],
)
def test_enrich_generated_matches_enrich_without_shuffle(spark, preset, n_rows, window):
    generated = GeneratedReadings(spark, preset.types, n_rows, n_partitions=8)
    enriched_df = preset.enrich_generated(generated, window)
    expected_df = preset.enrich(generated.table(), window)
    assert enriched_df.dtypes == expected_df.dtypes
    assert_same_rows(enriched_df, expected_df)
    plan = physical_plan(enriched_df)
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") and "Sort" not in plan
    )


@pytest.mark.parametrize(
    "preset", [WIDE, COMPACT, PARTITIONED], ids=lambda preset: preset.name
)
def test_generated_run_matches_reference_sql(spark, awkward_dir, tmp_path, preset):
    name = "readings_wide" if preset is WIDE else "readings_compact"
    n_rows = read_table(spark, awkward_dir, "readings_wide").count()
    GeneratedReadings(spark, preset.types, n_rows).table().write.parquet(
        table_path(tmp_path, name)
    )
    summary_sql = (
        summaries.GROUP_SPREAD_SQL
        if preset is WIDE
        else summaries.GROUP_STATS_MULTI_SQL
    )
    expected_sql = f"""
        SELECT * FROM (
            SELECT category_a, count(*) AS row_count, count(*) FILTER ({sql_parts.is_selected(name)}) AS kept_rows
            FROM {name} GROUP BY category_a
        ) JOIN ({summary_sql}) USING (category_a)"""
    assert_matches_sql(
        runs.generated_run(spark, awkward_dir, preset.name), expected_sql, tmp_path
    )


def test_generated_run_matches_expected_distributions(spark, sample_dir):
    n_rows = read_table(spark, sample_dir, "readings_wide").count()
    category_stats = runs.generated_run(spark, sample_dir).collect()
    assert sorted(row.category_a for row in category_stats) == list("ABCDE")
    assert sum(row.row_count for row in category_stats) == n_rows
    for row in category_stats:
        expected_kept_rows = row.row_count * 7 / 120
        assert abs(row.kept_rows - expected_kept_rows) < 6 * math.sqrt(
            expected_kept_rows
        )
        for name, mean, std in [
            ("value_a", 0, 1),
            ("value_b", 50, 100 / math.sqrt(12)),
            ("value_c", 5, 5),
        ]:
            assert abs(row[f"{name}_mean"] - mean) < 6 * std / math.sqrt(row.row_count)
            assert abs(row[f"{name}_std"] - std) < 6 * std * math.sqrt(
                2 / row.row_count
            )


def test_benchmark_compares_presets_to_wide_baseline(spark, awkward_dir):
    results = {
        row.run_name: row
        for row in runs.benchmark_presets(spark, awkward_dir).collect()
    }
    assert (
        results["wide"].memory_mb
        > results["compact"].memory_mb
        > results["partitioned"].memory_mb
    )
    for row in results.values():
        assert (
            row.speedup_vs_baseline == results["wide"].total_time_s / row.total_time_s
        )
