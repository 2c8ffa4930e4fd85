import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leanrows.limits import ROWS_PER_RANGE
from leanrows.operators.rolling import LagFeature, RollingFeature, with_rolling_features
from leanrows.plans.features import with_signal_window_features
from tests.comparing import (
    assert_same_rows,
    partition_sizes,
    physical_plan,
    collect_rows,
    collect_values,
)


def generate_noisy_values(count):
    rng = random.Random(7)
    edge_cases = [None, None, math.nan, math.inf, -math.inf, 1e15]
    return [
        rng.choice(edge_cases) if rng.random() < 0.2 else rng.gauss(1_000, 1)
        for _ in range(count)
    ]


def reference_rolling_stats(values, window, min_periods=1):
    for end in range(1, len(values) + 1):
        frame = [
            x
            for x in values[max(0, end - window) : end]
            if x is not None and math.isfinite(x)
        ]
        mean = statistics.fmean(frame) if len(frame) >= min_periods else None
        yield len(frame), mean, (
            statistics.stdev(frame) if len(frame) >= max(2, min_periods) else None
        )


def make_rolling_spec(window, **options):
    return RollingFeature("x", window, count="n", mean="mean", std="std", **options)


@pytest.mark.parametrize(
    ("window", "min_periods"), [(1, 1), (2, 1), (7, 4), (64, 1), (150, 1), (1_000, 100)]
)
def test_rolling_stats_match_reference_across_partitions_and_batches(
    table, configure, window, min_periods
):
    configure(ROWS_PER_RANGE, 50)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    values = generate_noisy_values(400)
    df = table("id bigint, x double", [(n**3, x) for n, x in enumerate(values)][::-1])
    result_df = with_rolling_features(
        df,
        ["id"],
        [make_rolling_spec(window, min_periods=min_periods)],
        position="position",
    )
    expected = [
        (n, *stats)
        for n, stats in enumerate(reference_rolling_stats(values, window, min_periods))
    ]
    assert_same_rows(result_df.drop("id", "x"), expected)


def test_signal_window_features_match_hand_computed_values(table):
    values = [1.0, 2.0, 4.0, None, 4.0, 4.0, 4.0, 0.0, 0.0, 5.0]
    signal_df = table("row_id bigint, value_a double", list(enumerate(values)))
    expected = [
        (0, 1.0, None, None, None, None),
        (1, 1.5, 0.707107, 0.707107, 1.0, 1.0),
        (2, 2.333333, 1.527525, 1.091089, 2.0, 2.0),
        (3, 3.0, 1.414214, None, 4.0, None),
        (4, 4.0, 0.0, 0.0, None, None),
        (5, 4.0, 0.0, 0.0, 4.0, 0.0),
        (6, 4.0, 0.0, 0.0, 4.0, 0.0),
        (7, 2.666667, 2.309401, -1.154701, 4.0, -4.0),
        (8, 1.333333, 2.309401, -0.577350, 0.0, 0.0),
        (9, 1.666667, 2.886751, 1.154701, 0.0, 5.0),
    ]
    assert_same_rows(
        with_signal_window_features(signal_df, window=3).drop("value_a"),
        expected,
        tolerance=1e-6,
    )


def test_constant_signal_has_zero_stddev_after_spike(table):
    values = [1e300, -7.0] + [0.1] * 2_500
    result_df = with_rolling_features(
        table("id bigint, x double", list(enumerate(values))),
        ["id"],
        [make_rolling_spec(1_000)],
    )
    assert set(
        collect_rows(result_df.filter("id > 1000").select("n", "mean", "std"))
    ) == {(1_000, 0.1, 0.0)}


def test_results_are_independent_of_partitioning(table, configure):
    df = table("id bigint, x double", list(enumerate(generate_noisy_values(600))))
    single_partition_rows = sorted(
        collect_rows(
            with_rolling_features(df, ["id"], [make_rolling_spec(37)]).drop("x")
        )
    )
    configure(ROWS_PER_RANGE, 40)
    assert (
        sorted(
            collect_rows(
                with_rolling_features(
                    df.repartition(5), ["id"], [make_rolling_spec(37)]
                ).drop("x")
            )
        )
        == single_partition_rows
    )


def test_skewed_group_spans_partitions_and_windows_respect_group_boundaries(
    table, configure
):
    configure(ROWS_PER_RANGE, 100)
    groups = {
        "hot": generate_noisy_values(600),
        "": generate_noisy_values(3),
        None: generate_noisy_values(40),
        "one": [5.0],
    }
    rows = [
        (group, n, x) for group, values in groups.items() for n, x in enumerate(values)
    ]
    features = [make_rolling_spec(20), LagFeature("id", 2, "before")]
    result_df = with_rolling_features(
        table("g string, id bigint, x double", rows),
        ["id"],
        features,
        partition_by=["g"],
    )
    expected = [
        (group, n, *stats, n - 2.0 if n >= 2 else None)
        for group, values in groups.items()
        for n, stats in enumerate(reference_rolling_stats(values, 20))
    ]
    assert_same_rows(result_df.drop("x"), expected)
    assert max(partition_sizes(result_df)) < 150


def test_downstream_filters_and_aggregates_do_not_change_window_frames(
    spark, configure
):
    configure(ROWS_PER_RANGE, 100)
    df = spark.range(999, -1, -1).withColumn("x", col("id").cast("double"))
    result_df = with_rolling_features(df, ["id"], [make_rolling_spec(3)])
    assert collect_values(result_df.filter("id = 500"), "mean") == [499.0]
    assert (
        result_df.filter("id >= 2")
        .agg(F.max(F.abs(col("x") - col("mean") - 1)))
        .first()[0]
        < 1e-9
    )
    assert physical_plan(result_df).count("Exchange") == 1


def test_only_after_limits_output_to_windows_containing_a_marked_row(table, configure):
    configure(ROWS_PER_RANGE, 250)
    values = generate_noisy_values(2_000)
    marked_ids = [0, 700, 705, 1_995]
    df = table("id bigint, x double", list(enumerate(values)))
    result_df = with_rolling_features(
        df, ["id"], [make_rolling_spec(30)], only_after=col("id").isin(marked_ids)
    )
    indexed_stats = enumerate(reference_rolling_stats(values, 30))
    assert_same_rows(
        result_df.drop("x"),
        [
            (n, *stats)
            for n, stats in indexed_stats
            if any(0 <= n - m < 30 for m in marked_ids)
        ],
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: RollingFeature("x", 0),
        lambda: RollingFeature("x", 3, min_periods=4),
        lambda: LagFeature("x", -1, "y"),
    ],
)
def test_rejects_invalid_window_parameters(make):
    with pytest.raises(ValueError):
        make()
