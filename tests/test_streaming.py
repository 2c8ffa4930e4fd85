"""Verify that streaming jobs match batch results across multiple micro-batches and crash recovery."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leanrows.queries import streams
from leanrows.sources.parquet import read_table, table_path
from leanrows.streaming.copies import deduplicate_stream
from leanrows.streaming.feed import DailySummary, LatestReadings, SelectedReadings
from leanrows.streaming.rolling import RollingFeatures
from leanrows.streaming.runs import RunComparison
from leanrows.streaming.sources import stream_parquet
from leanrows.streaming.type_watch import TypeDriftMonitor
from leanrows.streaming.uploads import UploadIngest
from tests.comparing import assert_matches_sql, assert_same_rows


def delete_checkpoint_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the sink write and the checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    assert (commits_dir / str(batch_id)).exists()
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job one micro-batch at a time, replaying the second batch."""

    def run_job(make_job, batches):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            result_df = make_job(spark, str(job_dir)).catch_up(
                stream_parquet(spark, str(input_dir))
            )
            assert not result_df.isEmpty()
            if batch_id == 1:
                delete_checkpoint_commit(job_dir, batch_id)
        return result_df

    return run_job


def split_rows(table: pa.Table, *split_fractions: float) -> list[pa.Table]:
    offsets = [
        0,
        *(int(fraction * len(table)) for fraction in split_fractions),
        len(table),
    ]
    return [table[start:end] for start, end in zip(offsets, offsets[1:])]


@pytest.fixture
def parts(awkward_dir):
    """Split a table into three batches. Source rows are in random order, so duplicates and versions span batches."""
    return lambda name: split_rows(
        pq.read_table(table_path(awkward_dir, name)), 0.4, 0.7
    )


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "readings_wide").drop("row_id")


def test_uploads_are_ingested_exactly_once(
    deliver, parts, awkward_dir, spark, tmp_path
):
    ledger_df = deliver(UploadIngest, parts("csv_uploads"))
    assert_matches_sql(ledger_df, streams.UPLOAD_LEDGER_SQL, awkward_dir)
    job = UploadIngest(spark, str(tmp_path / "job"))
    assert job.records.read().count() == sum(
        upload.records_loaded for upload in ledger_df.collect()
    )
    assert job.rejected.read().count() == ledger_df.filter("NOT accepted").count()


def test_selected_readings_are_appended_exactly_once(
    deliver, parts, stored, awkward_dir
):
    selected_df = deliver(
        lambda *job_args: SelectedReadings(*job_args, stored), parts("reading_feed")
    )
    assert_matches_sql(selected_df, streams.SELECTED_MESSAGES_SQL, awkward_dir)


def test_daily_summary_counts_late_and_duplicate_messages_once(
    deliver, parts, awkward_dir
):
    assert_matches_sql(
        deliver(DailySummary, parts("reading_feed")),
        streams.DAILY_SUMMARY_SQL,
        awkward_dir,
    )


def test_deduplicate_stream_reduces_duplicates_before_shuffle(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "once")
    spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 1000 = 0, id, -1) AS message"
    ).write.parquet(input_dir)
    writer = deduplicate_stream(
        stream_parquet(spark, input_dir), ["message"]
    ).writeStream.trigger(availableNow=True)
    query = writer.start(
        output_dir, "parquet", checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(output_dir),
        [(message,) for message in [-1, *range(0, 30_000, 1_000)]],
    )
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_stream_state_config_is_isolated_from_parent_session(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = spark.conf.getAll
    stream_df = stream_parquet(
        spark, table_path(awkward_dir, "reading_feed"), state_partitions=3
    )
    query = DailySummary(spark, str(tmp_path)).start(stream_df)
    query.awaitTermination()
    assert {
        state.numShufflePartitions for state in query.recentProgress[0].stateOperators
    } == {3}
    assert (
        spark.conf.getAll == original_conf
        and stream_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "Asia/Tokyo"
    )


def test_older_version_never_overwrites_newer_version(deliver, parts, awkward_dir):
    assert_matches_sql(
        deliver(LatestReadings, parts("reading_feed")),
        streams.LATEST_READINGS_SQL,
        awkward_dir,
    )


def test_type_violations_accumulate_across_batches(deliver, parts, stored, awkward_dir):
    report_df = deliver(
        lambda *job_args: TypeDriftMonitor(*job_args, stored), parts("reading_feed")
    )
    assert_matches_sql(report_df, streams.REQUIRED_TYPES_SQL, awkward_dir)
    type_changes = {(row.stored_type, row.needed_type) for row in report_df.collect()}
    assert {
        ("smallint", "int"),
        ("bigint", "smallint"),
        ("category", "string"),
    } <= type_changes


def test_speedups_use_latest_baseline(deliver, parts, awkward_dir):
    assert_matches_sql(
        deliver(RunComparison, parts("run_log")),
        streams.SPEEDUPS_BY_SIZE_SQL,
        awkward_dir,
    )


@pytest.fixture
def readings_in_order(awkward_dir):
    return pq.read_table(table_path(awkward_dir, "readings_compact")).sort_by("row_id")


def test_rolling_features_span_batches_smaller_than_window(
    deliver, readings_in_order, awkward_dir
):
    features_df = deliver(
        RollingFeatures, split_rows(readings_in_order, 0.1, 0.101, 0.6)
    )
    assert_matches_sql(features_df, streams.SIGNAL_WINDOW_FEATURES_SQL, awkward_dir)


def test_out_of_order_batch_fails_stream(deliver, readings_in_order):
    with pytest.raises(StreamingQueryException, match="out of order"):
        deliver(RollingFeatures, split_rows(readings_in_order, 0.5)[::-1])
