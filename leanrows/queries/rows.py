"""Standalone queries for individual filters and derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leanrows.functions import missing, scalar
from leanrows.operators.filters import above_mean, is_above, is_flag_set
from leanrows.operators.schema import select_by_type, replace_nan_with_null
from leanrows.plans.features import select_readings
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY, MISSING_READING_SENTINEL, ROW_ID, SIGNAL
from leanrows.sources.parquet import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings_wide")


def _select_derived_columns(readings: DataFrame, **columns: Column) -> DataFrame:
    return readings.select(
        ROW_ID, *[expr.alias(name) for name, expr in columns.items()]
    )


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged, high-tier readings with a level above 30 and a signal above the global mean."""
    return replace_nan_with_null(select_readings(_readings(spark, data_dir)))


SELECTED_READINGS_SQL = f"SELECT * FROM {sql.table_with_nan_as_null('readings_wide')} WHERE {sql.is_selected('readings_wide')}"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose level (``value_b``) is strictly greater than 30."""
    return replace_nan_with_null(
        _readings(spark, data_dir).filter(is_above("value_b", 30.0))
    )


HIGH_LEVEL_SQL = (
    f"SELECT * FROM {sql.table_with_nan_as_null('readings_wide')} WHERE value_b > 30"
)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose tier (``category_b``) equals ``high``."""
    return replace_nan_with_null(
        _readings(spark, data_dir).filter(col("category_b") == "high")
    )


HIGH_TIER_SQL = f"SELECT * FROM {sql.table_with_nan_as_null('readings_wide')} WHERE category_b = 'high'"


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where ``is_flagged`` is set."""
    readings = _readings(spark, data_dir)
    return replace_nan_with_null(readings.filter(is_flag_set(readings, "is_flagged")))


FLAGGED_SQL = f"SELECT * FROM {sql.table_with_nan_as_null('readings_wide')} WHERE is_flagged = 'True'"


def filter_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose signal is strictly greater than the global mean."""
    return replace_nan_with_null(above_mean(_readings(spark, data_dir), SIGNAL))


ABOVE_MEAN_SQL = f"""
SELECT * FROM {sql.table_with_nan_as_null("readings_wide")} WHERE value_a > (SELECT {sql.mean("value_a")} FROM readings_wide)"""


def text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``record_id`` and all string columns from the device table."""
    return select_by_type(
        read_table(spark, data_dir, "device_extract"), "string", keep=["record_id"]
    )


TEXT_COLUMNS_SQL = """
SELECT record_id, unit_name, site_code, model_code, firmware, serial_no, remark, spare_text FROM device_extract"""


def signal_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``x*x + 2*x + 1`` for each signal value ``x``."""
    return _select_derived_columns(
        _readings(spark, data_dir), computed_a=scalar.quadratic(SIGNAL)
    )


SIGNAL_POLYNOMIAL_SQL = f"SELECT row_id, {sql.COMPUTED_A} FROM readings_wide"


def scaled_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``value_b`` by 1.5 if it exceeds 50, and by 0.5 otherwise."""
    return _select_derived_columns(
        _readings(spark, data_dir), computed_b=scalar.piecewise_scale("value_b")
    )


SCALED_LEVEL_SQL = f"SELECT row_id, {sql.COMPUTED_B} FROM readings_wide"


def capped_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap ``value_c`` at 20."""
    return _select_derived_columns(
        _readings(spark, data_dir), computed_c=scalar.clip("value_c")
    )


CAPPED_VALUE_SQL = f"SELECT row_id, {sql.COMPUTED_C} FROM readings_wide"


def upper_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the category to uppercase using full Unicode case mapping."""
    return _select_derived_columns(
        _readings(spark, data_dir), category_upper=scalar.upper_case(CATEGORY)
    )


UPPER_CATEGORY_SQL = f"SELECT row_id, {sql.CATEGORY_UPPER} FROM readings_wide"


def active_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1 for each reading whose status equals ``active``, and 0 otherwise."""
    return _select_derived_columns(
        _readings(spark, data_dir), status_flag=scalar.indicator("status", "active")
    )


ACTIVE_INDICATOR_SQL = (
    f"SELECT row_id, {sql.STATUS_FLAG}::TINYINT AS status_flag FROM readings_wide"
)


def placeholder_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-reading sentinel in ``value_d`` with null."""
    cleaned_value = missing.replace_value(
        missing.measure("value_d"), MISSING_READING_SENTINEL, None
    )
    return _select_derived_columns(_readings(spark, data_dir), value_d=cleaned_value)


PLACEHOLDER_REMOVED_SQL = f"SELECT row_id, nullif({sql.number('value_d')}, -999) AS value_d FROM readings_wide"


def signal_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing signal values with 0, the signal's baseline value."""
    return _select_derived_columns(
        _readings(spark, data_dir), value_a=missing.fill_missing(SIGNAL, 0.0)
    )


SIGNAL_OR_ZERO_SQL = (
    f"SELECT row_id, coalesce({sql.number('value_a')}, 0) AS value_a FROM readings_wide"
)


def time_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each compact reading's timestamp as a string with second precision, independent of time zone."""
    return _select_derived_columns(
        read_table(spark, data_dir, "readings_compact"),
        date_str=scalar.format_timestamp("date_ts"),
    )


TIME_AS_TEXT_SQL = "SELECT row_id, strftime(date_ts, '%Y-%m-%d %H:%M:%S') AS date_str FROM readings_compact"


def whole_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round ``value_b`` to the nearest integer, using half-even rounding to avoid biasing sums."""
    return _select_derived_columns(
        _readings(spark, data_dir), value_b=scalar.round_half_even("value_b", 0)
    )


WHOLE_LEVEL_SQL = f"SELECT row_id, round_even({sql.number('value_b')}, 0) AS value_b FROM readings_wide"
