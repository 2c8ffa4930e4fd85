"""Test incremental updates from a change feed with out-of-order and replayed batches."""

import math
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from leanrows.limits import ROWS_PER_RANGE
from leanrows.plans.incremental import (
    IncrementalDictionaries,
    IncrementalFeatures,
    IncrementalReadings,
    IncrementalSummary,
)
from leanrows.queries import updates
from leanrows.sources.parquet import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.measuring import task_totals

MESSAGE_COLUMNS = {"sent_at": "timestamp_ntz '2020-01-01'", "delivery_id": "1L"}
MESSAGE_SCHEMA = (
    "row_id bigint, value_a double, sent_at timestamp_ntz, delivery_id bigint"
)


def as_feed(df):
    return df.withColumns(
        {name: expr(value) for name, value in MESSAGE_COLUMNS.items()}
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (IncrementalReadings, updates.MERGED_READINGS_SQL),
        (IncrementalFeatures, updates.MERGED_FEATURES_SQL),
        (IncrementalSummary, updates.MERGED_SUMMARY_SQL),
    ],
    ids=["readings", "features", "summary"],
)
def test_updates_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, configure, kind, sql
):
    configure(ROWS_PER_RANGE, 400)
    feed_df = read_table(spark, awkward_dir, "reading_feed")
    kind(spark, str(tmp_path)).store(read_table(spark, awkward_dir, "readings_wide"))
    for batch_filter in (
        "delivery_id >= 200",
        "delivery_id < 250",
        "delivery_id BETWEEN 100 AND 300",
    ):
        kind(spark, str(tmp_path)).update(feed_df.filter(batch_filter))
    assert_matches_sql(
        kind(spark, str(tmp_path)).read().drop("sent_at"), sql, awkward_dir
    )


def test_upsert_rewrites_only_files_in_affected_window_and_replay_is_noop(
    spark, table, tmp_path, configure
):
    configure(ROWS_PER_RANGE, 500)
    features = IncrementalFeatures(spark, str(tmp_path), window=10)
    features.store(
        spark.range(4_000).selectExpr("2 * id AS row_id", "double(id) AS value_a")
    )
    snapshots = [set(features.read().inputFiles())]
    for _ in range(2):
        features.update(as_feed(table("row_id bigint, value_a double", [(3_001, 0.0)])))
        snapshots.append(set(features.read().inputFiles()))
    assert (
        len(snapshots[0]) >= 8
        and len(snapshots[0] - snapshots[1]) in (1, 2)
        and snapshots[1] == snapshots[2]
    )
    changed_df = (
        features.read()
        .filter("row_id > 20 AND abs(rolling_mean - (value_a - 4.5)) > 1e-9")
        .select("row_id")
    )
    assert_same_rows(
        changed_df, [(row_id,) for row_id in [3_001, *range(3_002, 3_020, 2)]]
    )


def test_feature_update_avoids_extra_scan_for_row_count(spark, tmp_path, configure):
    configure(ROWS_PER_RANGE, 500)
    readings_df = spark.range(4_000).selectExpr("id AS row_id", "double(id) AS value_a")
    features = IncrementalFeatures(spark, str(tmp_path / "features"), window=100)
    features.store(readings_df)
    with task_totals(spark, tmp_path / "events") as metrics:
        features.update(
            as_feed(
                spark.range(0, 4_000, 100).selectExpr("id AS row_id", "0D AS value_a")
            )
        )
    assert 4_000 < metrics["rows_read"] < 10 * 4_000


def test_feature_update_handles_duplicates_missing_values_and_empty_batches(
    spark, table, tmp_path
):
    sent_at = datetime(2020, 1, 1)
    features = IncrementalFeatures(spark, str(tmp_path), window=2)
    features.store(
        table(
            "row_id bigint, value_a double", [(1, 1.0), (2, None), (4, 4.0), (5, 5.0)]
        )
    )
    messages = [(3, 3.0, sent_at, 1)] * 2 + [
        (4, math.nan, sent_at, 2),
        (None, 9.0, sent_at, 3),
        (1, 7.0, None, None),
    ]
    for batch in ([], messages, []):
        features.update(table(MESSAGE_SCHEMA, batch))
    expected = [
        (1, 1.0, None),
        (2, None, 1.0),
        (3, 3.0, None),
        (4, None, 3.0),
        (5, 5.0, None),
        (None, 9.0, 5.0),
    ]
    assert_same_rows(features.read().select("row_id", "value_a", "lag_1"), expected)


def test_version_check_skips_readings_that_were_never_updated(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    readings = IncrementalReadings(spark, str(tmp_path / "readings"), ["value_a"])
    readings.store(
        spark.range(4_000).selectExpr("id AS row_id", "double(id) AS value_a")
    )
    with task_totals(spark, tmp_path / "events") as metrics:
        readings.update(
            as_feed(
                spark.range(0, 4_000, 100).selectExpr("id AS row_id", "0D AS value_a")
            )
        )
    assert (
        4_000 < metrics["rows_shuffled"] < 2 * 4_000
        and metrics["rows_read"] < 3 * 4_000
    )


def test_upsert_outcomes_for_null_ids_duplicate_ids_and_missing_versions(
    spark, table, tmp_path
):
    early = datetime(2020, 1, 1)
    late = datetime(2020, 1, 2)
    readings = IncrementalReadings(spark, str(tmp_path), ["value_a"])
    readings.store(
        table(
            "row_id bigint, value_a double",
            [(row_id, 0.0) for row_id in (None, 1, 1, 2, 2, 3, 4, 5)],
        )
    )
    versioned = [
        (None, 1.0, early, 1),
        (1, None, late, 2),
        (1, None, late, 2),
        (3, 1.0, None, 3),
        (6, 1.0, early, 4),
    ]
    mixed = [
        (1, 2.0, early, 5),
        (4, 2.0, None, None),
        (5, 2.0, late, None),
        (6, 2.0, late, 6),
        (7, 2.0, None, None),
    ]
    for batch in ([], versioned, mixed):
        readings.update(table(MESSAGE_SCHEMA, batch))
    unchanged = [(2, 0.0, "kept"), (4, 0.0, "kept")]
    updated = [(1, None, "updated"), (3, 1.0, "updated"), (5, 2.0, "updated")]
    inserted = [(None, 1.0, "inserted"), (6, 2.0, "inserted"), (7, 2.0, "inserted")]
    assert_same_rows(
        readings.read().select("row_id", "value_a", "outcome"),
        unchanged + updated + inserted,
    )

    files_before_replay = readings.read().inputFiles()
    readings.update(table(MESSAGE_SCHEMA, versioned[1:]))
    assert readings.read().inputFiles() == files_before_replay


def test_summary_update_drops_stale_max_and_empty_category(spark, table, tmp_path):
    def make_readings(rows):
        df = table("row_id bigint, category_a string, value_a double", rows)
        return df.withColumns(dict.fromkeys(["value_b", "value_c"], lit(0.0)))

    summary = IncrementalSummary(spark, str(tmp_path), block_bits=1)
    summary.store(make_readings([(0, "A", 1.0), (2, "A", 99.0), (4, "B", 5.0)]))
    summary.update(as_feed(make_readings([(2, "A", 2.0), (4, "A", 3.0)])))
    assert_same_rows(
        summary.read().select(summary.read().columns[:6]),
        [("A", 3, 2.0, 1.0, 1.0, 3.0)],
    )


def test_dictionary_codes_are_stable_across_updates(spark, table, tmp_path):
    dictionaries = IncrementalDictionaries(spark, str(tmp_path), ["x"])
    dictionaries.store(table("x string", ["m", "z", None]))
    for labels in (["z", "b", "n"], ["a", "b"], ["a", "b"]):
        dictionaries.update(table("x string", labels))
    expected = [
        ("m", 0, False),
        ("z", 1, False),
        ("b", 2, True),
        ("n", 3, True),
        ("a", 4, True),
    ]
    assert_same_rows(dictionaries.read().drop("column_name"), expected)


def corrupt_data_pages(path: Path) -> None:
    """Zero out a Parquet file's data pages, leaving the footer intact, so that reading any row fails."""
    content = bytearray(path.read_bytes())
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    content[4:footer_start] = bytes(footer_start - 4)
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (IncrementalReadings, {"columns": ["value_a"]}),
        (IncrementalFeatures, {"window": 3}),
        (IncrementalSummary, {"block_bits": 4}),
    ],
    ids=["readings", "features", "summary"],
)
def test_updating_first_and_last_ids_skips_middle_files(
    spark, table, tmp_path, configure, kind, options
):
    def make_readings(ids_df, value_expr):
        return ids_df.selectExpr(
            "row_id",
            "'A' AS category_a",
            f"{value_expr} AS value_a",
            "0D value_b",
            "0D value_c",
        )

    configure(ROWS_PER_RANGE, 100)
    feed_df = as_feed(
        make_readings(table("row_id bigint", [0, 1, 3_198, 3_199]), "-1D")
    )
    corrupted, intact = (
        kind(spark, str(tmp_path / name), **options) for name in ("spoilt", "intact")
    )
    corrupted.store(
        make_readings(spark.range(0, 3_200, 2).toDF("row_id"), "double(row_id % 7)")
    )
    shutil.copytree(tmp_path / "spoilt", tmp_path / "intact")

    keyed_files = [
        path
        for path in (tmp_path / "spoilt").rglob("part-*")
        if "row_id" in pq.read_schema(path).names
    ]
    ids = {
        path: pq.ParquetFile(path).read()["row_id"].to_pylist() for path in keyed_files
    }
    middle_files = {
        path: path.read_bytes()
        for path in ids
        if 700 < min(ids[path]) and max(ids[path]) < 2_500
    }
    assert len(middle_files) > 4
    for path in middle_files:
        corrupt_data_pages(path)
    for target in (corrupted, intact):
        target.update(feed_df)
    for path, content in middle_files.items():
        path.write_bytes(content)
    assert_same_rows(corrupted.read(), intact.read())
