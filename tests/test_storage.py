"""Tests for sinks, the checkpoint directory and KeyedTable."""

import random
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from leanrows.functions.scalar import upper_case
from leanrows.limits import RETAINED_VERSIONS, ROWS_PER_RANGE
from leanrows.plans.conversion import write_range_partitioned
from leanrows.sources.keyed_table import KeyedTable
from leanrows.sources.parquet import write_parquet
from leanrows.sources.workspace import get_checkpoint_dir
from leanrows.streaming.sinks import BatchTable
from tests.comparing import assert_same_rows, physical_plan


def test_write_parquet_overwrites_previous_output(spark, tmp_path):
    write_parquet(spark.range(5), str(tmp_path))
    assert write_parquet(spark.range(2), str(tmp_path)).count() == 2


def test_write_parquet_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    stored_df = write_parquet(spark.range(5), str(tmp_path / "my table"))
    with pytest.raises(ValueError, match="would replace the input"):
        write_parquet(stored_df.filter("id > 1"), str(tmp_path / "my table"))
    with pytest.raises(FileExistsError, match="my table"):
        write_parquet(spark.range(1), str(tmp_path))
    assert stored_df.count() == 5


@pytest.mark.parametrize("name", [".settings", "_notes.txt", "part-1.csv", "day=1"])
def test_write_parquet_preserves_unrelated_files_named_like_spark_output(
    spark, tmp_path, name
):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_range_partitioned_write_produces_multiple_sorted_files_per_partition(
    spark, tmp_path, configure
):
    configure(ROWS_PER_RANGE, 100)
    write_range_partitioned(spark.range(999, -1, -1), ["id"], str(tmp_path), parts=2)
    for partition_no, ids in enumerate([range(500), range(500, 1_000)]):
        files = sorted((tmp_path / f"partition_no={partition_no}").glob("part-*"))
        assert len(files) > 1
        assert [
            n for path in files for n in pq.read_table(path)["id"].to_pylist()
        ] == list(ids)


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"


def test_upsert_keeps_latest_values_and_disjoint_file_key_ranges(
    spark, table, tmp_path, configure
):
    configure(ROWS_PER_RANGE, 20)
    keyed_table = KeyedTable(spark, str(tmp_path), ["name", "k"])
    expected = {}
    rng = random.Random(2)
    for version, size in enumerate([0, 150, 3, 0, 60, 2]):
        keys = {
            (rng.choice("aé\U0001f600\uffee"), rng.randrange(-50, 50))
            for _ in range(size)
        }
        keyed_table.upsert(
            table("v int, name string, k int", [(version, *key) for key in keys])
        )
        expected.update(dict.fromkeys(keys, version))
        assert_same_rows(
            keyed_table.read(), [(value, *key) for key, value in expected.items()]
        )
    rows = [
        row
        for path in keyed_table.live_files()
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [(row["name"], row["k"]) for row in rows] == sorted(expected)


def test_upsert_rewrites_only_affected_files_and_needs_no_merge_on_read(
    spark, table, tmp_path, configure
):
    configure(ROWS_PER_RANGE, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(1_000).withColumn("v", lit(0)))
    original_files = keyed_table.live_files()
    keyed_table.upsert(table("id bigint, v int", [(0, 1), (999, 1)]))
    assert [
        path for path in keyed_table.live_files() if path in original_files
    ] == original_files[1:-1]
    assert_same_rows(
        keyed_table.read(), [(key, int(key in (0, 999))) for key in range(1_000)]
    )
    assert "Exchange" not in physical_plan(
        keyed_table.read()
    ) and "Join" not in physical_plan(keyed_table.read())


def test_vacuum_removes_only_unreferenced_directories_from_same_writer(
    spark, tmp_path, configure
):
    def check_files_exist() -> list[bool]:
        return [Path(path).exists() for path in written_files]

    previous_writer, current_writer, written_files = (
        *(KeyedTable(spark, str(tmp_path), ["id"]) for _ in range(2)),
        [],
    )
    for writer in (previous_writer, current_writer, current_writer, current_writer):
        writer.upsert(spark.range(len(written_files) + 1))
        written_files += writer.live_files()
    assert check_files_exist() == [True] * 4
    current_writer.vacuum(kept_versions=2)
    assert check_files_exist() == [True, False, True, True]
    configure(RETAINED_VERSIONS, 1)
    current_writer.upsert(spark.range(5))
    assert check_files_exist() == [True, False, False, False]
    assert_same_rows(previous_writer.read(), spark.range(5))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(3))
    fail_on_last_row = assert_true(col("id") < 99, "executor lost").isNull()
    with pytest.raises(Exception, match="executor lost"):
        keyed_table.replace(spark.range(100).filter(fail_on_last_row), in_ranges=True)
    with patch(
        "leanrows.sources.files.move", side_effect=OSError("stopped")
    ), pytest.raises(OSError, match="stopped"):
        keyed_table.upsert(spark.range(50))
    assert_same_rows(keyed_table.read(), spark.range(3))
    keyed_table.upsert(spark.range(2, 5))
    assert_same_rows(keyed_table.read(), spark.range(5))


def test_table_exists_when_session_disables_success_markers(spark, tmp_path, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(3))
    assert keyed_table.exists()


def test_uncommitted_batch_is_hidden_until_rewritten(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    assert batch_table.read().isEmpty()
    batch_table.write(0, spark.range(2))
    writer_without_marker = spark.range(2, 3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(str(tmp_path / "batch=1"))
    assert_same_rows(batch_table.read(), spark.range(2))
    for batch_df in (spark.range(2, 5), spark.range(99)):
        batch_table.write(1, batch_df)
    assert_same_rows(batch_table.read(), spark.range(5))


def test_write_parquet_and_upper_case_work_in_turkish_locale(spark, table, tmp_path):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        stored_df = write_parquet(
            table("text string", ["high stra\u00dfe"]).select(upper_case("text")),
            str(tmp_path),
        )
        assert_same_rows(stored_df, [("HIGH STRASSE",)])
    finally:
        locale.setDefault(original_locale)
