"""Tests for exact shard sizes and uniform shuffling."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from leanrows.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_same_rows, partition_sizes, collect_rows


def test_assigns_each_row_one_slot_in_balanced_shards(documents, odd_rows):
    docs = documents([*odd_rows, *((doc_id, "same") for doc_id in range(494))])
    sharded_df = shuffle_into_shards(docs, shards=5, rows_per_task=30)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs)
    expected = [
        (shard, slot)
        for shard, size in enumerate([101, 101, 101, 100, 100])
        for slot in range(size)
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected)
    assert max(partition_sizes(sharded_df)) <= 30


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(num_partitions: int, seed: int) -> list[tuple]:
        return sorted(
            collect_rows(
                shuffle_into_shards(
                    spark.range(0, 2_000, 1, num_partitions).toDF("doc_id"), 4, seed
                )
            )
        )

    assignments = collect_assignments(1, seed=1)
    assert (
        assignments == collect_assignments(7, seed=1) != collect_assignments(1, seed=2)
    )
    assert np.abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.08


@pytest.mark.parametrize(
    "rows_per_task", [100_000, 200], ids=["in one source", "too many for one"]
)
def test_duplicate_rows_are_distributed_across_all_shards(spark, rows_per_task):
    docs = spark.range(3_000).selectExpr("if(id < 1000, 0, id) AS doc_id")
    sharded_df = shuffle_into_shards(docs, 4, rows_per_task=rows_per_task)
    assert bool(sharded_df.inputFiles()) == (rows_per_task == 200)
    duplicates_per_shard = Counter(
        shard for _, shard, _ in collect_rows(sharded_df.filter("doc_id = 0"))
    )
    assert len(duplicates_per_shard) == 4 and min(duplicates_per_shard.values()) > 200


@pytest.mark.parametrize("rows", [0, 2])
def test_handles_fewer_rows_than_shards(spark, rows):
    sharded_df = shuffle_into_shards(
        spark.range(rows).toDF("doc_id").selectExpr("*", "'old' AS shard"), 4
    )
    assert_same_rows(sharded_df.drop("doc_id"), [(shard, 0) for shard in range(rows)])


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(200).toDF("doc_id"), 2, rows_per_task=40),
        str(tmp_path),
    )
    files = sorted((tmp_path / "shard=1").glob("part-*"))
    assert len(files) == 3
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(100))


def test_per_source_transfer_counts_match_permutation_marginals_and_moments():
    source_sizes = np.array([30, 0, 50, 15, 5])
    target_sizes = np.array([40, 40, 20])
    samples = np.array(
        [
            [
                sample_transfer_counts(source_sizes, target_sizes, source, seed)
                for source in range(5)
            ]
            for seed in range(600)
        ]
    )
    assert (samples.sum(axis=2) == source_sizes).all() and (
        samples.sum(axis=1) == target_sizes
    ).all()
    mean = np.outer(source_sizes, target_sizes) / 100
    assert samples.mean(axis=0) == pytest.approx(mean, abs=0.4)
    assert samples.var(axis=0) == pytest.approx(
        mean * np.outer(100 - source_sizes, 100 - target_sizes) / (100 * 99), rel=0.25
    )


def test_hypergeometric_sample_from_trillion_rows_has_exact_size():
    counts = sample_hypergeometric(
        np.random.default_rng(0), np.array([7, 3]) * 10**11, 10**11
    )
    assert counts.sum() == 10**11 and counts[0] == pytest.approx(7 * 10**10, abs=10**6)
