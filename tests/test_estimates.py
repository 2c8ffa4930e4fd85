"""Test sketches, sampling and models against exact results computed in plain Python."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from leanrows.functions.draws import DeterministicRandom
from leanrows.operators import models
from leanrows.operators.models import FlagModel, fit_ar2
from leanrows.operators.sketches import frequent_values
from leanrows.queries import estimates
from leanrows.sources.parquet import table_path
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.test_groups import reference_trimmed_stats


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name))


def group_finite_values_by_category(data_dir, column):
    readings = load(data_dir, "readings_wide").select(["category_a", column])
    groups = {
        category: [] for category in readings["category_a"].drop_null().to_pylist()
    }
    for category, value in collect_rows(readings.drop_null()):
        if math.isfinite(value):
            groups[category].append(value)
    return groups


def test_approx_cardinality_is_within_tolerance_and_category_flag_is_exact(
    spark, data_dir
):
    cardinalities = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert len(cardinalities) == 13
    for table_name, column_name, estimate, is_category in cardinalities:
        exact = len(load(data_dir, table_name)[column_name].drop_null().unique())
        assert abs(estimate - exact) <= max(2, 0.05 * exact) and is_category == (
            exact < 100
        )


def assert_frequent(estimated_counts: dict, values: list):
    counts = Counter(str(value) for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if 100 * count >= total} <= set(
        estimated_counts
    )
    for value, estimate in estimated_counts.items():
        assert (
            counts[value] >= 0.009 * total
            and abs(estimate - counts[value]) <= 0.001 * total
        )


def test_approx_value_counts_finds_frequent_device_values(spark, data_dir):
    actual = collect_rows(estimates.approx_value_counts(spark, data_dir))
    for name in ("device_id", "firmware", "serial_no", "remark"):
        values = load(data_dir, "device_extract")[name].to_pylist()
        assert_frequent(
            {value: count for column, value, count in actual if column == name}, values
        )


def test_frequent_values_includes_value_at_threshold_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 125 = 1 THEN -2 ELSE id END"
    df = spark.range(300_000).selectExpr(f"if(id < 200000, {value_expr}, NULL) AS x")
    estimated_counts = {
        value: count for _, value, count in collect_rows(frequent_values(df, ["x"]))
    }
    assert set(estimated_counts) == {"-1"}
    assert_frequent(estimated_counts, collect_values(df, "x"))


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = group_finite_values_by_category(data_dir, "value_c")
    actual = collect_rows(estimates.approx_group_quantiles(spark, data_dir))
    expected_counts = {(category, len(values)) for category, values in groups.items()}
    assert {(category, count) for category, count, *_ in actual} == expected_counts
    for category, count, *quantiles in actual:
        values = np.array(groups[category])
        if count == 0:
            assert quantiles == [None] * 3
            continue
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_sampled_sizes_are_within_tolerance_and_independent_of_partitioning(
    spark, data_dir, configure
):
    devices = load(data_dir, "device_extract")
    actual = collect_rows(estimates.sampled_size_estimate(spark, data_dir))
    assert len(actual) == 7
    for name, sampled_rows, estimate in actual:
        sizes = np.array(
            [4 + len((text or "").encode()) for text in devices[name].to_pylist()]
        )
        assert abs(sampled_rows - len(sizes) / 10) <= 1.8 * math.sqrt(len(sizes))
        assert abs(estimate - sizes.sum()) <= 18 * np.linalg.norm(sizes)
    configure("spark.sql.files.minPartitionNum", 1)
    assert collect_rows(estimates.sampled_size_estimate(spark, data_dir)) == actual


def test_sampling_is_independent_of_compression(spark, sample_dir, tmp_path):
    pq.write_table(
        load(sample_dir, "device_extract"),
        table_path(tmp_path, "device_extract"),
        compression="gzip",
    )
    assert_same_rows(
        *[
            estimates.sampled_size_estimate(spark, data_dir)
            for data_dir in (sample_dir, str(tmp_path))
        ]
    )


def test_iterative_zscore_trim_matches_reference(spark, data_dir):
    groups = group_finite_values_by_category(data_dir, "value_a")
    expected = [
        (category, *reference_trimmed_stats(values))
        for category, values in groups.items()
        if values
    ]
    assert_same_rows(estimates.iterative_zscore_trim(spark, data_dir), expected)


def test_lag_forecast_matches_least_squares_fit(spark, data_dir):
    signal = load(data_dir, "readings_wide").sort_by("row_id")["value_a"].to_numpy()
    samples = np.column_stack(
        [signal[2:], np.ones(len(signal) - 2), signal[1:-1], signal[:-2]]
    )
    samples = samples[np.isfinite(samples).all(axis=1)]
    weights, (squared_error,), *_ = np.linalg.lstsq(samples[:, 1:], samples[:, 0])
    naive_rmse = math.sqrt(np.mean((samples[:, 0] - samples[:, 2]) ** 2))
    expected = (
        len(samples),
        *weights,
        math.sqrt(squared_error / len(samples)),
        naive_rmse,
    )
    assert_same_rows(estimates.learn_lag_forecast(spark, data_dir), [expected])


@pytest.mark.parametrize(
    ("values", "training_rows", "naive_error"),
    [
        ([0.1] * 50, 48, 0.0),
        ([0.1 * n for n in range(50)], 48, 0.1),
        ([1.0, 2.0, 0.0, 2.0], 2, 2.0),
        ([1.0, None, 2.0], 0, None),
    ],
)
def test_ar2_coefficients_are_null_without_unique_solution(
    table, values, training_rows, naive_error
):
    fit_df = fit_ar2(table("id bigint, x double", list(enumerate(values))), ["id"], "x")
    assert_same_rows(fit_df, [(training_rows, None, None, None, None, naive_error)])


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        weights += np.linalg.solve(hessian, design.T @ (labels - probabilities))
    return np.mean(np.logaddexp(0, design @ weights) - labels * (design @ weights))


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_flag_model_minimizes_log_loss(spark, data_dir):
    readings = load(data_dir, "readings_compact").sort_by("row_id").to_pandas()
    features = (
        readings[["value_a", "value_b", "value_c", "priority"]]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    is_labeled = readings["is_flagged"].notna().to_numpy()
    labels = readings["is_flagged"][is_labeled].to_numpy(float)

    scored = estimates.learn_missing_flags(spark, data_dir).toArrow().sort_by("row_id")
    probabilities = scored["probability"].to_numpy()
    imputed = scored["filled_flag"].to_numpy()
    optimal_loss = min_log_loss(
        features.fillna(features.mean()).to_numpy()[is_labeled], labels
    )
    assert log_loss(probabilities[is_labeled], labels) <= optimal_loss + 1e-4
    assert (imputed[is_labeled] == labels).all() and (
        imputed[~is_labeled] == (probabilities[~is_labeled] >= 0.5)
    ).all()


@pytest.mark.parametrize("stray", [1e4, 1e12, 1e30])
def test_flag_model_is_robust_to_extreme_outlier(spark, stray):
    rng = DeterministicRandom(1, "id")
    df = spark.range(3_000).withColumn(
        "x", when(col("id") == 0, stray).otherwise(rng.normal("x"))
    )
    df = df.withColumn("flag", 2 * col("x") > rng.normal("noise"))
    scored = df.select(
        "x", "flag", FlagModel.fit(df, ["x"], "flag").probability().alias("chance")
    ).toPandas()
    labels = scored["flag"].to_numpy(float)
    assert (
        log_loss(scored["chance"].to_numpy(), labels)
        <= min_log_loss(scored[["x"]].to_numpy(), labels) + 1e-3
    )


def test_unconverged_model_is_not_saved(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(models, "_MAX_NEWTON_STEPS", 2)
    with patch.object(FlagModel, "save") as mock_save, pytest.raises(
        ArithmeticError, match="not converged"
    ):
        estimates.learn_missing_flags(spark, sample_dir)
    mock_save.assert_not_called()


def test_saved_model_scores_holdout_rows(spark, tmp_path):
    rng = DeterministicRandom(1, "id")
    df = spark.range(4_000).withColumns(
        {"x": rng.normal("x"), "void": lit(None).cast("float"), "same": lit(3)}
    )
    df = df.withColumn("flag", 4 * col("x") > rng.normal("noise"))
    FlagModel.fit(df.where("id < 3000"), ["x", "void", "same"], "flag").save(
        spark, str(tmp_path / "model.json")
    )
    predicted = FlagModel.load(spark, str(tmp_path / "model.json")).probability() >= 0.5
    assert (
        np.mean(collect_values(df.where("id >= 3000"), predicted == col("flag"))) > 0.9
    )


@pytest.mark.parametrize(
    ("flags", "chance"),
    [([True, True, None], 1.0), ([False, None, None], 0.0), ([None] * 3, 0.5)],
)
def test_constant_or_all_null_labels_give_constant_probability(table, flags, chance):
    df = table("x int, flag boolean", list(enumerate(flags)))
    assert collect_values(
        df, FlagModel.fit(df, ["x"], "flag").probability()
    ) == pytest.approx([chance] * 3)
