"""Test grouped aggregations, lookup joins and user-defined functions."""

import math
import random
import statistics
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, length, when

from leanrows.limits import BROADCAST_BYTES, ROWS_PER_RANGE
from leanrows.operators import aggregates
from leanrows.operators.filters import above_mean
from leanrows.operators.group_means import impute_with_group_mean, with_group_means
from leanrows.operators.lookup import Lookup
from leanrows.operators.outliers import compute_sigma_clipped_stats
from leanrows.operators.user_code import (
    aggregate_groups,
    apply_to_batches,
    apply_to_group_batches,
    apply_to_groups,
    apply_to_values,
)
from tests.comparing import (
    assert_same_rows,
    partition_sizes,
    physical_plan,
    collect_values,
)


@pytest.fixture
def grouped(table):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", None),
        ("b", 5.0),
        ("c", math.nan),
        (None, 7.0),
    ]
    return table("k string, x double", rows)


def test_aggregates_skip_missing_values_and_null_keys(grouped):
    expected = [
        ("a", 2.0, math.sqrt(2), 1.0, 3.0),
        ("b", 5.0, None, 5.0, 5.0),
        ("c", None, None, None, None),
    ]
    assert_same_rows(aggregates.compute_measure_stats(grouped, "k", "x"), expected)
    assert_same_rows(
        aggregates.count_by(grouped, "k", ["x"]),
        [("a", 3, 2), ("b", 1, 1), ("c", 1, 0)],
    )
    assert_same_rows(
        aggregates.exact_median(grouped, "k", "x"), [("a", 2.0), ("b", 5.0)]
    )


def test_global_mean_includes_rows_with_null_keys(grouped):
    assert_same_rows(above_mean(grouped, "x"), [("b", 5.0), (None, 7.0)])


def test_above_mean_is_empty_for_constant_column(table):
    assert above_mean(table("x double", [0.1] * 1_000), "x").isEmpty()


def test_imputation_falls_back_from_group_mean_to_global_mean(grouped):
    imputed_df = impute_with_group_mean(grouped, "k", "x", placeholder=7.0).drop("x")
    unchanged_rows = [("a", 1.0, "own"), ("a", 3.0, "own"), ("b", 5.0, "own")]
    assert_same_rows(
        imputed_df,
        [
            *unchanged_rows,
            ("a", 2.0, "group"),
            ("c", 3.0, "table"),
            (None, 3.0, "table"),
        ],
    )


def test_percent_of_total_rounds_half_even_and_is_null_for_zero_total(table):
    amounts_df = table(
        "k int, n bigint", [(1, 1), (2, 3), (3, 796), (4, None), (None, 50)]
    )
    expected = [
        (1, 1.0, 0.125, 0.12),
        (2, 3.0, 0.375, 0.38),
        (3, 796.0, 99.5, 99.5),
        (4, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        aggregates.compute_percent_of_total(amounts_df, "k", "n", "sum"), expected
    )
    zero_sum_df = table("k int, n bigint", [(1, 2**62), (1, 2**62), (2, -(2**63))])
    assert collect_values(
        aggregates.compute_percent_of_total(zero_sum_df, "k", "n", "sum"),
        "exact_percent",
    ) == [None, None]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split equally between one hot key, null keys and unique keys."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 30_000, 1, 40).select(
        key.alias("k"), col("id").cast("double").alias("x")
    )


def test_small_group_means_table_is_broadcast(skewed):
    assert "Exchange hashpartitioning" not in physical_plan(
        with_group_means(skewed, "k", ["x"])
    )


def test_large_group_means_table_is_joined_without_partition_skew(skewed, configure):
    configure(BROADCAST_BYTES, 1_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = with_group_means(skewed, "k", ["x"])
    expected = [
        [(-1, x, 14_998.5), (int(x), x, x), (None, x, None)][int(x) % 3]
        for x in map(float, range(30_000))
    ]
    assert_same_rows(joined_df, expected)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max(partition_sizes(joined_df)) < 7_500


def test_hot_key_is_salted_when_lookup_row_exceeds_broadcast_limit(
    skewed, table, configure
):
    configure(BROADCAST_BYTES, 1_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup = Lookup.compute(
        table("k bigint, note string", [(-1, "n" * 5_000), (1, "short")])
    )
    joined_df = lookup.attach_to(skewed, "k").select(length("note").alias("length"))
    assert_same_rows(
        joined_df.groupBy("length").count(), [(5_000, 10_000), (5, 1), (None, 19_999)]
    )
    assert max(partition_sizes(joined_df)) < 7_500


def test_scalar_udf_never_receives_or_returns_nan(grouped):
    result_col = apply_to_values(
        "x", lambda x: math.nan if x == 5 else float(int(x) + 1), "double"
    )
    assert collect_values(grouped, result_col) == [2.0, 4.0, None, None, None, 8.0]


def test_scalar_udf_receives_native_python_values(table):
    row = (2**63 - 1, "text", datetime(2020, 3, 8, 2, 30), Decimal("0.10"), [1, None])
    df = table(
        "n bigint, s string, t timestamp_ntz, d decimal(4,2), items array<int>",
        [(None,) * len(row), row],
    )
    result_df = df.coalesce(1).select(
        [apply_to_values(name, repr, "string") for name in df.columns]
    )
    assert_same_rows(result_df, [(None,) * len(row), tuple(map(repr, row))])


def test_batch_udf_preserves_bigint_precision_with_nulls(table):
    df = table("id bigint", [2**63 - 1, None, 2**53 + 1]).coalesce(1)
    result_df = apply_to_batches(
        df, lambda batch: batch.assign(id=batch["id"] - 1), "id bigint"
    )
    assert collect_values(result_df, "id") == [2**63 - 2, None, 2**53]


def test_grouped_udf_receives_entire_group(grouped):
    result_df = apply_to_groups(
        grouped,
        "k",
        lambda group: {"label": group["k"].iloc[0] * len(group)},
        "label string",
    )
    assert_same_rows(result_df, [("a", "aaa"), ("b", "b"), ("c", "c")])


def test_grouped_udf_handles_any_group_size_and_isolates_large_group(spark):
    df = spark.range(300_100).selectExpr("greatest(0, id - 299999) AS k")

    def count_rows(group):
        return {"n": len(group), "task": TaskContext.get().partitionId()}

    (_, size, hot_key_task), *others = sorted(
        apply_to_groups(df, "k", count_rows, "n int, task int").collect()
    )
    assert (
        size == 300_000
        and len(others) == 100
        and all(n == 1 and task != hot_key_task for _, n, task in others)
    )

    def summarize_batch_sizes(batches):
        sizes = [len(batch) for batch in batches]
        return {"n": sum(sizes), "largest": max(sizes)}

    batch_stats_df = apply_to_group_batches(
        df, "k", summarize_batch_sizes, "n int, largest int"
    )
    assert_same_rows(
        batch_stats_df, [(0, 300_000, 10_000), *[(key, 1, 1) for key in range(1, 101)]]
    )


def test_aggregate_groups_distributes_hot_key_across_partitions(
    skewed, configure, monkeypatch
):
    configure(ROWS_PER_RANGE, 2_000)

    def build_aggregations(group):
        return {"n": count("*"), "middle": group.median("x")}

    with patch.object(aggregates, "stage", wraps=aggregates.stage) as stage_spy:
        result_df = aggregate_groups(
            skewed, "k", build_aggregations, "n int, middle double"
        )
    sorted_partition_sizes = partition_sizes(*stage_spy.call_args.args)
    assert_same_rows(result_df.filter("k < 2"), [(-1, 10_000, 14_998.5), (1, 1, 1.0)])
    assert max(sorted_partition_sizes) < 2_500 and "partial_count" in physical_plan(
        result_df
    )


def reference_trimmed_stats(values):
    retained, iterations = values, 0
    while len(set(retained)) > 1:
        mean, std = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [x for x in retained if abs(x - mean) <= 3 * std]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    std = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        iterations,
        len(retained),
        len(values) - len(retained),
        statistics.fmean(retained),
        std,
    )


def test_sigma_clipping_keeps_values_at_three_sigma_regardless_of_order(table):
    rng = random.Random(4)
    rows = [
        (group, group + x * (1 + group % 7))
        for group in range(60)
        for x in [0.0] * 17 + [-3.0, 3.0]
    ]
    stats_df = compute_sigma_clipped_stats(
        table("k int, x double", rng.sample(rows, len(rows))), "k", "x"
    )
    assert_same_rows(
        stats_df,
        [(group, 0, 19, 0, float(group), 1.0 + group % 7) for group in range(60)],
    )


def test_sigma_clipping_iterates_until_convergence(table):
    rng = random.Random(3)
    groups = {
        "layered": [rng.gauss(0, 1) for _ in range(300)] + [20.0, -400.0, 9_000.0],
        "ends flat": [0.1] * 60 + [5.0],
        "flat": [0.1] * 50,
        "single": [4.0],
    }
    rows = [(key, x) for key, values in groups.items() for x in values]
    rows += [("layered", math.inf), ("flat", None), ("void", math.nan), (None, 1.0)]
    expected = [
        (key, *reference_trimmed_stats(values)) for key, values in groups.items()
    ]
    assert expected[0][1] >= 3
    assert_same_rows(
        compute_sigma_clipped_stats(table("k string, x double", rows), "k", "x"),
        expected,
    )
