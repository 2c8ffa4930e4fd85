import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    when,
)

from leanrows.limits import ROWS_PER_RANGE
from leanrows.operators.ordered import (
    with_row_numbers,
    slice_rows,
    split_evenly,
    get_top_k_rows,
    with_lags,
    with_previous_non_null,
)
from leanrows.operators.ranges import POSITION_COL, RowOrder
from tests.comparing import (
    assert_same_rows,
    partition_sizes,
    physical_plan,
    collect_rows,
)

IDS = sorted({-(2**63), 2**63 - 1, *range(0, 300, 3), *range(10**15, 10**15 + 101)})


@pytest.fixture(autouse=True)
def tiny_ranges(configure):
    configure(ROWS_PER_RANGE, 25)


def shuffled(rows):
    return random.Random(1).sample(list(rows), len(rows))


def test_row_numbers_order_by_multiple_keys_with_nulls_last(table):
    timestamps = [datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 8, 3, 0), None]
    texts = ["", "B", "a", "\uffee", "\U0001f600", None]
    ordered = [
        (text, timestamp, n)
        for text in texts
        for timestamp in timestamps
        for n in range(9)
    ]
    numbered_df = with_row_numbers(
        table("`k.1` string, t timestamp_ntz, n int", shuffled(ordered)),
        ["k.1", "t", "n"],
    )
    assert_same_rows(
        numbered_df, [(position, *row) for position, row in enumerate(ordered)]
    )


@pytest.mark.parametrize(
    ("ids", "expected_rows"),
    [([*IDS, None], 1), ([*IDS, None], 400), ([7] * 99, 60), ([], 400)],
)
def test_inaccurate_row_count_estimate_does_not_affect_positions(
    table, ids, expected_rows
):
    order = RowOrder.of(
        table("id bigint", shuffled(ids)), ["id"], expected_rows=expected_rows
    )
    assert order.row_count == len(ids)
    assert_same_rows(order.ranges().sorted().select(POSITION_COL, "id"), enumerate(ids))


@pytest.mark.parametrize(
    "key",
    [
        "if(id < 5, double(elt(int(id) + 1, 'NaN', 'Infinity', '-Infinity', '-0.0', '1e-320')), id - 99.5D)",
        "concat(char(id), char(200 - id))",
        "timestamp_ntz '2020-03-08 01:00:00' + id * INTERVAL 1 MINUTE",
        "timestamp_seconds(1604206800 + 60 * id)",
        "cast(id / 7 AS decimal(20, 3))",
        "cast(NULL AS date)",
    ],
    ids=["double", "string", "timestamp_ntz", "timestamp", "decimal", "only nulls"],
)
def test_row_numbers_match_global_window_for_any_key_type(spark, key):
    df = spark.range(200).selectExpr(f"if(id % 50 = 49, NULL, {key}) AS key")
    expected_df = df.select(
        row_number().over(Window.orderBy(asc_nulls_last("key"))) - 1, "key"
    )
    assert_same_rows(with_row_numbers(df, ["key"]), expected_df)


def test_hot_key_is_split_across_partitions(spark, configure):
    configure(ROWS_PER_RANGE, 2_500)
    df = spark.range(20_000).select(
        when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("key")
    )
    numbered_df = with_row_numbers(df, ["key"])
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted(7 if n % 2 == 0 else n for n in range(20_000)))
    )
    assert max(partition_sizes(numbered_df)) < 3_300


@pytest.mark.parametrize(
    ("start", "end"),
    [(0, 1), (37, 150), (150, None), (-5, 999), (80, 80), (90, 20), (999, None)],
)
def test_slice_rows_selects_by_position_not_id(table, start, end):
    sliced_df = slice_rows(
        table("id bigint", shuffled([*IDS, None])), ["id"], start, end
    )
    assert_same_rows(sliced_df, list(enumerate([*IDS, None]))[start:end])


def test_slice_predicate_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(2_000).write.parquet(str(tmp_path / "ids"))
    plan = physical_plan(
        slice_rows(spark.read.parquet(str(tmp_path / "ids")), ["id"], 900, 1_000)
    )
    assert "LessThanOrEqual(id," in plan


@pytest.mark.parametrize(
    ("row_count", "sizes"), [(203, [26, 26, 26, 25, 25, 25, 25, 25]), (3, [1, 1, 1])]
)
def test_split_evenly_assigns_remainder_to_first_buckets(table, row_count, sizes):
    split_df = split_evenly(table("id bigint", shuffled(IDS[:row_count])), ["id"], 8)
    assert_same_rows(
        split_df,
        zip(IDS, [bucket for bucket, size in enumerate(sizes) for _ in range(size)]),
    )


def test_lags_span_multiple_ranges_and_stop_at_group_boundaries(table):
    groups = {"hot": IDS[:150], "small": IDS[150:152], None: IDS[152:]}
    rows = [
        (group, row_id, str(row_id)) for group, ids in groups.items() for row_id in ids
    ]
    lags = {"near": ("text", 1), "far": ("id", 70)}
    lagged_df = with_lags(
        table("g string, id bigint, text string", shuffled(rows)),
        ["id"],
        lags,
        partition_by=["g"],
    )
    expected = [
        (
            group,
            row_id,
            str(row_id),
            str(ids[n - 1]) if n >= 1 else None,
            ids[n - 70] if n >= 70 else None,
        )
        for group, ids in groups.items()
        for n, row_id in enumerate(ids)
    ]
    assert_same_rows(lagged_df, expected)
    assert physical_plan(lagged_df).count("Exchange") == 1


def test_previous_non_null_propagates_across_all_null_ranges(table):
    values_by_id = {IDS[4]: "first", IDS[170]: "second", IDS[171]: "third"}
    rows = [(row_id, values_by_id.get(row_id)) for row_id in IDS]
    filled_df = with_previous_non_null(
        table("id bigint, x string", shuffled(rows)), ["id"], "x", "before"
    )
    expected_previous = (
        [None] * 5 + ["first"] * 166 + ["second"] + ["third"] * (len(IDS) - 172)
    )
    assert_same_rows(
        filled_df, [(*row, value) for row, value in zip(rows, expected_previous)]
    )


def test_top_k_returns_exactly_k_rows_despite_ties(table):
    scores_df = table("id int, score int", [(1, None), (2, 5), (3, 5), (4, 5), (5, 9)])
    top_k_df = get_top_k_rows(scores_df, [desc_nulls_last("score"), asc("id")], k=3)
    assert_same_rows(top_k_df, [(1, 5, 9), (2, 2, 5), (3, 3, 5)])
