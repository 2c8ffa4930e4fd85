import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from leanrows.operators.categories import get_dictionary
from leanrows.plans.conversion import to_compact
from leanrows.queries import generation
from leanrows.readings import (
    COMPACT_TYPES,
    INTEGER_BOUNDS,
    CATEGORY_VALUES,
    MEASURES,
    PARTITIONED_TYPES,
    WIDE_TYPES,
)
from leanrows.sources.synthetic import (
    generate_compact_readings,
    generate_partitioned_readings,
    generate_wide_readings,
)
from tests.comparing import assert_same_rows, collect_values

DISTRIBUTIONS = {
    "value_a": statistics.NormalDist().cdf,
    "value_b": lambda x: x / 100,
    "value_c": lambda x: 1 - math.exp(-x / 5),
    "value_d": statistics.NormalDist(50, 15).cdf,
    "value_e": lambda x: (x - 1_000) / 9_000,
}
UNIFORM_CHOICES = {
    **CATEGORY_VALUES,
    **{
        name: range(lower, upper + 1) for name, (lower, upper) in INTEGER_BOUNDS.items()
    },
    "is_flagged": (False, True),
    "flag_text": (False, True),
}


def assert_matches_distributions(values: pd.Series):
    if values.name in DISTRIBUTIONS:
        cdf_values = np.array([DISTRIBUTIONS[values.name](x) for x in sorted(values)])
    else:
        choices = list(map(str, UNIFORM_CHOICES[values.name]))
        frequencies = values.astype(str).value_counts(normalize=True)
        assert set(frequencies.index) <= set(choices)
        if len(values) >= 15 * len(choices):
            assert set(frequencies.index) == set(choices)
        cdf_values = frequencies.reindex(choices, fill_value=0).cumsum().to_numpy()
    assert np.abs(
        cdf_values - np.arange(1, len(cdf_values) + 1) / len(cdf_values)
    ).max() < 3 / math.sqrt(len(values))


def test_columns_follow_their_distributions_and_are_independent(spark, sample_dir):
    generated_df = generation.generate_wide(spark, sample_dir)
    assert dict(generated_df.dtypes) == {"row_id": "bigint", **WIDE_TYPES}
    readings_pdf = generated_df.toPandas().sort_values("row_id")
    assert list(readings_pdf["row_id"]) == list(
        range(len(readings_pdf))
    ) and readings_pdf.notna().all(axis=None)
    for name in list(WIDE_TYPES)[:-1]:
        assert_matches_distributions(readings_pdf[name])

    numeric_values = readings_pdf[[*MEASURES, *INTEGER_BOUNDS]].to_numpy()
    correlations = np.corrcoef(
        np.hstack([numeric_values[1:], numeric_values[:-1]]), rowvar=False
    )
    assert np.abs(correlations - np.eye(len(correlations))).max() < 6 / math.sqrt(
        len(readings_pdf)
    )


@pytest.mark.parametrize(
    "query",
    [
        generation.normal_draws,
        generation.uniform_draws,
        generation.exponential_draws,
        generation.label_draws,
        generation.integer_draws,
        generation.flag_draws,
    ],
)
def test_samples_for_non_contiguous_ids_follow_their_distributions(
    spark, awkward_dir, query
):
    for _, values in query(spark, awkward_dir).drop("row_id").toPandas().items():
        assert_matches_distributions(values)


def test_timestamps_ignore_daylight_saving_gap(spark):
    row_id = (datetime(2020, 3, 8, 2, 30) - datetime(2020, 1, 1)) // timedelta(
        seconds=1
    )
    last_row_df = generate_wide_readings(spark, row_id + 1).where(
        col("row_id") == row_id
    )
    assert collect_values(last_row_df, "date_str") == ["2020-03-08 02:30:00"]


def test_all_layouts_contain_same_rows(spark, awkward_dir):
    compact_df = generation.generate_compact(spark, awkward_dir)
    partitioned_df = generation.generate_partitioned(spark, awkward_dir)
    assert (
        dict(compact_df.dtypes[1:]) == COMPACT_TYPES
        and dict(partitioned_df.dtypes[1:-1]) == PARTITIONED_TYPES
    )
    assert get_dictionary(compact_df.schema["category_b"]) == ["high", "low", "medium"]
    assert_same_rows(
        compact_df,
        to_compact(generation.generate_wide(spark, awkward_dir)).rows,
        tolerance=0,
    )
    assert_same_rows(
        partitioned_df.drop("partition_no"), compact_df.drop("date_ts"), tolerance=0
    )


@pytest.mark.parametrize(("n_rows", "n_partitions"), [(103, 8), (5, 8), (100, 3)])
def test_partitions_are_contiguous_balanced_and_match_spark_partition_ids(
    spark, n_rows, n_partitions
):
    readings_df = generate_partitioned_readings(
        spark, n_rows, n_partitions=n_partitions
    )
    partition_ids = collect_values(readings_df, "partition_no")
    assert (
        partition_ids
        == sorted(partition_ids)
        == collect_values(readings_df, spark_partition_id())
    )
    assert np.ptp(np.bincount(partition_ids, minlength=n_partitions)) <= 1
    assert collect_values(readings_df, "value_a") == collect_values(
        generate_compact_readings(spark, n_rows), "value_a"
    )


def test_different_seeds_generate_different_values(spark):
    first, second = (
        set(collect_values(generate_wide_readings(spark, 100, seed), "value_a"))
        for seed in (1, 2)
    )
    assert not first & second
