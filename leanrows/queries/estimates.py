"""Estimation queries based on sketches, sampling, sigma clipping and fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from leanrows.operators.models import FlagModel, fit_ar2
from leanrows.operators.narrowing import CATEGORY_THRESHOLD
from leanrows.operators.outliers import compute_sigma_clipped_stats
from leanrows.operators.profiling import is_category, profile, estimate_text_sizes
from leanrows.operators.schema import select_by_type
from leanrows.operators.sketches import frequent_values, group_quantiles
from leanrows.readings import CATEGORY, FLAG_FEATURES, ROW_ID, SIGNAL
from leanrows.sources.parquet import read_table
from leanrows.sources.workspace import new_temp_path


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate string column cardinality for the device and wide readings tables; ``is_category`` is exact."""

    def estimate_cardinality(table: str) -> DataFrame:
        return profile(
            select_by_type(read_table(spark, data_dir, table), "string"),
            CATEGORY_THRESHOLD,
        ).select(
            lit(table).alias("table_name"),
            "column_name",
            coalesce("distinct_values", "approx_distinct").alias("approx_distinct"),
            is_category(col("distinct_values"), CATEGORY_THRESHOLD).alias(
                "is_category"
            ),
        )

    return estimate_cardinality("device_extract").union(
        estimate_cardinality("readings_wide")
    )


def approx_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in four high-cardinality device columns."""
    devices = read_table(spark, data_dir, "device_extract")
    return frequent_values(devices, ["device_id", "firmware", "serial_no", "remark"])


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of ``value_c`` per category, to help choose its cap."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return group_quantiles(
        read_table(spark, data_dir, "readings_wide"), CATEGORY, "value_c", quantiles
    )


def sampled_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each string column in the device table from a 10% sample."""
    # Duplicate rows differ only by file and row index. The sample must not depend on compression or encoding.
    sampling_key = [
        col("record_id"),
        col("_metadata.file_name"),
        col("_metadata.row_index"),
    ]
    return estimate_text_sizes(
        read_table(spark, data_dir, "device_extract"), sampling_key
    )


def iterative_zscore_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics per category after repeating 3-sigma clipping until no outliers remain."""
    return compute_sigma_clipped_stats(
        read_table(spark, data_dir, "readings_wide"), CATEGORY, SIGNAL
    )


def learn_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model to the signal and compare it with a naive last-value forecast."""
    return fit_ar2(read_table(spark, data_dir, "readings_wide"), [ROW_ID], SIGNAL)


def learn_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a flag classifier on the numeric features, save it, and impute missing flags for filtering."""
    readings = read_table(spark, data_dir, "readings_compact")
    model = FlagModel.fit(readings, FLAG_FEATURES, "is_flagged")
    model.save(spark, f"{new_temp_path(spark, 'flag-model')}/model.json")
    return model.fill(readings, "is_flagged").select(
        ROW_ID, "is_flagged", "probability", "filled_flag"
    )
