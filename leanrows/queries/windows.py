"""Row numbering, rolling statistics and lag queries over entire tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from leanrows.functions.missing import measure
from leanrows.functions.scalar import difference, relative_change
from leanrows.operators.ordered import (
    with_row_numbers,
    slice_rows,
    with_lags,
    with_previous_non_null,
)
from leanrows.operators.outliers import find_rolling_outliers
from leanrows.operators.rolling import RollingFeature, with_rolling_features
from leanrows.operators.schema import replace_nan_with_null
from leanrows.plans.features import borrowed_scale, with_signal_window_features
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY, ROW_ID, SIGNAL
from leanrows.sources.parquet import read_table

_WINDOWS = (10, 1_000, 100_000)


def _read_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings_wide").select(
        ROW_ID, measure(SIGNAL).alias(SIGNAL)
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to line items by ship date, order key and line number. The sort key is not unique."""
    sort_keys = ["l_shipdate", "l_orderkey", "l_linenumber"]
    return with_row_numbers(
        read_table(spark, data_dir, "lineitem").select(sort_keys), sort_keys
    )


LINE_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY l_shipdate NULLS LAST, l_orderkey NULLS LAST, l_linenumber NULLS LAST) - 1
       AS row_pos, l_shipdate, l_orderkey, l_linenumber
FROM lineitem"""


def row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second quarter of the readings in load order, sliced by row position rather than ID."""
    readings = read_table(spark, data_dir, "readings_wide")
    row_count = readings.count()
    return replace_nan_with_null(
        slice_rows(readings, [ROW_ID], row_count // 4, row_count // 2)
    )


SECOND_QUARTER_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_pos, * FROM {sql.table_with_nan_as_null("readings_wide")}
QUALIFY row_pos >= count(*) OVER () // 4 AND row_pos < count(*) OVER () // 2"""


def rolling_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling count, mean and standard deviation of ``value_e`` over 10, 1,000 and 100,000 rows.

    The mean and standard deviation are null unless the window is at least half full.
    """
    features = [
        RollingFeature(
            "value_e",
            size,
            min_periods=size // 2,
            count=f"count_{size}",
            mean=f"mean_{size}",
            std=f"std_{size}",
        )
        for size in _WINDOWS
    ]
    readings = read_table(spark, data_dir, "readings_wide").select(ROW_ID, "value_e")
    return with_rolling_features(readings, [ROW_ID], features).drop("value_e")


THREE_WINDOWS_SQL = "SELECT row_id, {} FROM readings_wide".format(
    ", ".join(
        f"""count({sql.finite("value_e")}) OVER {sql.frame(size)} AS count_{size},
        CASE WHEN count_{size} >= {size} / 2 THEN {sql.rolling_mean("value_e", sql.frame(size))} END AS mean_{size},
        CASE WHEN count_{size} >= {size} / 2 THEN {sql.rolling_std("value_e", sql.frame(size))} END AS std_{size}"""
        for size in _WINDOWS
    )
)


def rolling_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than three standard deviations from their category's 1,000-row rolling mean."""
    readings = read_table(spark, data_dir, "readings_wide").select(
        ROW_ID, CATEGORY, SIGNAL
    )
    return find_rolling_outliers(readings, CATEGORY, [ROW_ID], SIGNAL)


CATEGORY_OUTLIERS_SQL = f"""
SELECT * EXCLUDE (lag_1, diff_1)
FROM ({sql.signal_window_features("readings_wide", "row_id, category_a, value_a", "PARTITION BY category_a ORDER BY row_id")})
WHERE category_a IS NOT NULL AND abs(z_score) > 3"""


def time_ordered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and lag features in event-time order, so late-arriving rows are placed correctly."""
    readings = read_table(spark, data_dir, "readings_compact").select(
        ROW_ID, "date_ts", SIGNAL
    )
    features_df = with_signal_window_features(
        readings, ["date_ts", ROW_ID], position="row_pos"
    )
    return features_df.select(
        ROW_ID,
        "row_pos",
        "date_ts",
        "rolling_mean",
        "rolling_std",
        "z_score",
        "lag_1",
        "diff_1",
    )


_BY_TIME = "ORDER BY date_ts NULLS LAST, row_id"
TIME_ORDERED_FEATURES_SQL = sql.signal_window_features(
    "readings_compact",
    f"row_id, row_number() OVER ({_BY_TIME}) - 1 AS row_pos, date_ts",
    _BY_TIME,
)


def pct_change_over_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the signal across gaps of any length and compute its relative change."""
    lagged_df = with_previous_non_null(
        _read_signal(spark, data_dir), [ROW_ID], SIGNAL, "previous"
    )
    filled = coalesce(SIGNAL, "previous")
    return lagged_df.select(
        ROW_ID,
        filled.alias("filled_value"),
        relative_change(filled, "previous").alias("pct_change"),
    )


CHANGE_OVER_GAPS_SQL = f"""
SELECT row_id, filled_value, {sql.divide("filled_value", "lag(filled_value) OVER (ORDER BY row_id)")} - 1 AS pct_change
FROM (SELECT row_id, last_value({sql.number("value_a")} IGNORE NULLS) OVER (ORDER BY row_id) AS filled_value
      FROM readings_wide)"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's mean over the current row and the 999 preceding rows."""
    return with_rolling_features(
        _read_signal(spark, data_dir),
        [ROW_ID],
        [RollingFeature(SIGNAL, mean="rolling_mean")],
    ).drop(SIGNAL)


ROLLING_MEAN_SQL = (
    f"SELECT row_id, {sql.rolling_mean('value_a')} AS rolling_mean FROM readings_wide"
)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's sample standard deviation over the current row and the 999 preceding rows."""
    return with_rolling_features(
        _read_signal(spark, data_dir),
        [ROW_ID],
        [RollingFeature(SIGNAL, std="rolling_std")],
    ).drop(SIGNAL)


ROLLING_STD_SQL = (
    f"SELECT row_id, {sql.rolling_std('value_a')} AS rolling_std FROM readings_wide"
)


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's rolling z-score."""
    return with_signal_window_features(_read_signal(spark, data_dir)).select(
        ROW_ID, "z_score"
    )


ROLLING_ZSCORE_SQL = (
    f"SELECT row_id, z_score FROM ({sql.signal_window_features('readings_wide')})"
)


def rolling_zscore_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's rolling z-score, using the rolling standard deviation of ``value_b`` as the scale."""
    features = [
        RollingFeature(SIGNAL, mean="rolling_mean"),
        RollingFeature("value_b", std="rolling_std"),
    ]
    features_df = with_rolling_features(
        read_table(spark, data_dir, "readings_wide"), [ROW_ID], features
    )
    return features_df.withColumns(borrowed_scale()).select(ROW_ID, "z_score")


SCALED_ZSCORE_SQL = f"""
SELECT row_id, {sql.divide("centred", "deviation")} AS z_score
FROM (SELECT row_id, {sql.finite("value_a")} - {sql.rolling_mean("value_a")} AS centred,
             coalesce({sql.rolling_std("value_b")}, 1) AS deviation FROM readings_wide)"""


def signal_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal with its lag-1 and lag-2 values."""
    return with_lags(
        _read_signal(spark, data_dir),
        [ROW_ID],
        {"lag_1": (SIGNAL, 1), "lag_2": (SIGNAL, 2)},
    )


SIGNAL_LAGS_SQL = f"""
SELECT row_id, value_a, lag(value_a, 1) OVER (ORDER BY row_id) AS lag_1, lag(value_a, 2) OVER (ORDER BY row_id) AS lag_2
FROM {sql.table_with_nan_as_null("readings_wide")}"""


def signal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's difference from the previous reading."""
    return signal_lags(spark, data_dir).select(
        ROW_ID, difference(SIGNAL, "lag_1").alias("diff_1")
    )


SIGNAL_DIFFERENCE_SQL = (
    f"SELECT row_id, {sql.number('value_a - lag_1')} AS diff_1 FROM ({SIGNAL_LAGS_SQL})"
)


def signal_relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's fractional change from the previous reading, or null if either value is missing."""
    return signal_lags(spark, data_dir).select(
        ROW_ID, relative_change(SIGNAL, "lag_1").alias("pct_change")
    )


SIGNAL_RELATIVE_CHANGE_SQL = f"""
SELECT row_id, {sql.divide("value_a", "lag_1")} - 1 AS pct_change FROM ({SIGNAL_LAGS_SQL})"""
