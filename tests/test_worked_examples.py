"""Check queries against hand-computed results that are independent of the implementation and its reference SQL."""

from datetime import datetime

import pytest

from leanrows.operators.differences import compare_columns
from leanrows.queries import narrowing, run_log
from leanrows.sources.parquet import table_path
from tests.comparing import assert_same_rows

RUN_SCHEMA = (
    "run_id bigint, suite_id bigint, run_name string, n_rows bigint, finished_at timestamp_ntz, "
    "timing map<string,double>"
)


@pytest.fixture
def store(table, tmp_path):
    def write_table(name: str, schema: str, rows: list) -> str:
        table(schema, rows).write.parquet(table_path(tmp_path, name))
        return str(tmp_path)

    return write_table


def run(
    run_id: int,
    run_name: str,
    hour: int,
    total_time: float | None,
    suite: int = 1,
    n_rows: int = 10,
) -> tuple:
    return (
        run_id,
        suite,
        run_name,
        n_rows,
        datetime(2020, 1, 1, hour),
        [] if total_time is None else [("total", total_time)],
    )


def test_slowdown_is_relative_to_previous_timed_run_of_same_size(spark, store):
    runs = [
        run(9, "fast", 1, 2.0),
        run(2, "fast", 2, 3.0),
        run(3, "fast", 3, None),
        run(4, "fast", 3, 0.0),
        *[run(5, "fast", 4, 6.0)] * 2,
        run(6, "fast", 4, 10.5),
        run(7, "fast", 5, 99.0, n_rows=20),
        run(8, "Fast", 6, 99.0),
    ]
    expected = [(5, "fast", 10, 2, 6.0, 3.0, 1.0), (6, "fast", 10, 5, 10.5, 6.0, 0.75)]
    assert_same_rows(
        run_log.run_slowdowns(spark, store("run_log", RUN_SCHEMA, runs)), expected
    )


def test_each_suite_compares_its_latest_runs_with_its_own_baseline(spark, store):
    runs = [
        run(1, "slow", 1, 50.0),
        run(2, "slow", 1, 12.0),
        run(3, "fast", 5, 4.0),
        run(4, "fast", 2, 1.0),
        run(5, "parallel", 1, 2.0),
        run(6, "parallel", 2, None),
        run(7, "fast", 1, 4.0, suite=2),
    ]
    expected = [
        (1, "slow", 2, 12.0, 1.0),
        (1, "fast", 3, 4.0, 3.0),
        (1, "parallel", 6, 0.0, None),
        (2, "fast", 7, 4.0, None),
    ]
    assert_same_rows(
        run_log.suite_speedups(spark, store("run_log", RUN_SCHEMA, runs)), expected
    )


def test_memory_savings_reflect_config_options(spark, store):
    """Downcasting and dictionary encoding shrink the three columns from 32, 32 and 24 bytes to 8, 16 and 4 + 12."""
    rows = [(1, 0.5, "ab"), (128, 0.5, "ab"), (None, None, "é"), (-3, 1.0, "ab")]
    store("device_extract", "n bigint, x double, label string", rows)
    options_schema = "downcast_floats boolean, downcast_ints boolean, convert_objects boolean, category_threshold int"
    configs = [
        (1, None, None, None, None),
        (2, False, True, True, 2),
        (3, True, False, False, 3),
    ]
    data_dir = store(
        "narrowing_configs", f"config_id bigint, {options_schema}", configs
    )
    expected = [
        (config_id, 88e-6, size * 1e-6, 100 - 100 * size / 88)
        for config_id, size in [(1, 40), (2, 64), (3, 72)]
    ]
    assert_same_rows(narrowing.savings_by_config(spark, data_dir), expected)


def test_compare_columns_uses_tolerance_relative_to_baseline(table):
    nan, inf = float("nan"), float("inf")
    pairs = [
        (None, nan),
        (inf, inf),
        (1e9, 1e9 + 900),
        (0.0, 9e-7),
        (0.0, 2e-6),
        (inf, 1.0),
        (inf, -inf),
        (1.0, None),
    ]
    baseline_df = table(
        "id int, x double, label string",
        [(n, pair[0], "a") for n, pair in enumerate(pairs)],
    )
    variant_df = table(
        "id int, x double", [(n, pair[1]) for n, pair in enumerate(pairs)]
    )
    expected = [("x", True, 4, 4, 1, 4), ("label", False, None, None, None, None)]
    assert_same_rows(
        compare_columns(baseline_df, variant_df, "id", ["x", "label"]), expected
    )
