"""End-to-end feature pipeline queries for the three presets, on stored and synthetic readings."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from leanrows.operators.aggregates import count_by
from leanrows.plans.agreement import compare_presets
from leanrows.plans.comparison import benchmark
from leanrows.plans.feature_run import RunStopped, run_features
from leanrows.plans.features import COMPACT
from leanrows.queries import sql_parts as sql
from leanrows.readings import CATEGORY, ROW_ID
from leanrows.settings import Settings
from leanrows.sources.parquet import read_table, table_path
from leanrows.sources.workspace import new_temp_path


def _settings(spark: SparkSession, preset: str, data_dir: str, table: str) -> Settings:
    output_dir = new_temp_path(spark, f"{preset}-run")
    return Settings(
        preset=preset, input_path=table_path(data_dir, table), output_dir=output_dir
    )


def _group_means_sql(*measures: str) -> str:
    def group_mean_sql(name: str) -> str:
        mean = sql.number(f"avg({name}::DOUBLE) OVER (PARTITION BY category_a)")
        return f"CASE WHEN category_a IS NOT NULL THEN {mean} END AS {name}_group_mean"

    return ", ".join(map(group_mean_sql, measures))


_LAGS_SQL = f"""
       lag(value_a::DOUBLE, 1) OVER (ORDER BY row_id) AS lag_1,
       lag(value_a::DOUBLE, 2) OVER (ORDER BY row_id) AS lag_2,
       {sql.number("value_a - lag_1")} AS diff_1, {sql.divide("value_a", "lag_1")} - 1 AS pct_change"""


def wide_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wide preset on the wide readings and return the written output with its 15 features."""
    return run_features(
        spark, _settings(spark, "wide", data_dir, "readings_wide")
    ).enriched


WIDE_FEATURES_SQL = f"""
SELECT *, {sql.COMPUTED_A}, {sql.COMPUTED_B}, {sql.COMPUTED_C}, {sql.CATEGORY_UPPER},
       {sql.STATUS_FLAG}::BIGINT AS status_flag, {sql.rolling_mean("value_a")} AS rolling_mean,
       {sql.rolling_std("value_a")} AS rolling_std, {sql.Z_SCORE} AS z_score,
       {_group_means_sql("value_a", "value_b", "value_c")}, {_LAGS_SQL}
FROM {sql.table_with_nan_as_null("readings_wide")}"""


def compact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default preset on the compact readings and return the written output with its 14 features."""
    return run_features(
        spark, _settings(spark, "compact", data_dir, "readings_compact")
    ).enriched


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the compact preset's features to the readings without summarizing or writing any output."""
    return COMPACT.enrich(read_table(spark, data_dir, "readings_compact"))


COMPACT_FEATURES_SQL = f"""
SELECT *, {sql.COMPUTED_A}, {sql.COMPUTED_B}, {sql.COMPUTED_C}, {sql.STATUS_FLAG}::TINYINT AS status_flag,
       {sql.rolling_mean("value_a")} AS rolling_mean,
       CASE WHEN {sql.rolling_std("value_a")} = 0 THEN 1 ELSE {sql.rolling_std("value_a")} END AS rolling_std,
       {sql.Z_SCORE} AS z_score, {_group_means_sql("value_a", "value_b", "value_c")}, {_LAGS_SQL}
FROM {sql.table_with_nan_as_null("readings_compact")}"""


def partitioned_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partitioned preset and return the readings with 9 features. Its z-score uses the ``value_b`` stddev."""
    return run_features(
        spark, _settings(spark, "partitioned", data_dir, "readings_compact")
    ).enriched


PARTITIONED_FEATURES_SQL = f"""
SELECT * EXCLUDE (date_ts) REPLACE (quantity::SMALLINT AS quantity),
       {sql.COMPUTED_A}, {sql.COMPUTED_B}, {sql.COMPUTED_C}, {sql.STATUS_FLAG}::TINYINT AS status_flag,
       {sql.rolling_mean("value_a")} AS rolling_mean, coalesce({sql.rolling_std("value_b")}, 1) AS rolling_std,
       {sql.divide(sql.finite("value_a") + " - rolling_mean", "rolling_std")} AS z_score,
       {_group_means_sql("value_a", "value_b")}
FROM {sql.table_with_nan_as_null("readings_compact")}"""


def wide_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wide preset on the wide readings and return the filtered rows with their features."""
    return run_features(
        spark, _settings(spark, "wide", data_dir, "readings_wide")
    ).filtered


def compact_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default preset on the compact readings and return the filtered rows with their features."""
    return run_features(
        spark, _settings(spark, "compact", data_dir, "readings_compact")
    ).filtered


def partitioned_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partitioned preset on the compact readings and return the filtered rows with their features."""
    return run_features(
        spark, _settings(spark, "partitioned", data_dir, "readings_compact")
    ).filtered


_IS_SELECTED_COMPACT = sql.is_selected("readings_compact", "is_flagged")
WIDE_SELECTION_SQL = (
    f"SELECT * FROM ({WIDE_FEATURES_SQL}) WHERE {sql.is_selected('readings_wide')}"
)
COMPACT_SELECTION_SQL = (
    f"SELECT * FROM ({COMPACT_FEATURES_SQL}) WHERE {_IS_SELECTED_COMPACT}"
)
PARTITIONED_SELECTION_SQL = (
    f"SELECT * FROM ({PARTITIONED_FEATURES_SQL}) WHERE {_IS_SELECTED_COMPACT}"
)


def compare_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the compact readings for which each faster preset matches the wide preset."""
    return compare_presets(read_table(spark, data_dir, "readings_compact"))


def _agreement_sql(variant: str, name: str, is_present: bool) -> str:
    if not is_present:
        return f"SELECT '{variant}', '{name}', false, NULL, NULL, NULL, NULL"
    expected = f"wide.{name}"
    actual = f"{variant}.{name}"
    is_match = f"{expected} IS NOT DISTINCT FROM {actual} OR coalesce("
    is_match += f"abs({sql.finite(expected)} - {sql.finite(actual)}) <= 1e-6 * greatest(1, abs({expected})), false)"
    return f"""
SELECT '{variant}' AS variant, '{name}' AS column_name, true AS present, count(*) FILTER ({is_match}) AS agreeing_rows,
       count(*) - agreeing_rows AS differing_rows,
       count(*) FILTER (({expected} IS NULL) <> ({actual} IS NULL)) AS null_mismatches,
       min(row_id) FILTER (NOT ({is_match})) AS first_differing_row_id
FROM wide JOIN {variant} USING (row_id)"""


_COMMON_FEATURES = (
    "computed_a computed_b computed_c status_flag rolling_mean rolling_std z_score "
    "value_a_group_mean value_b_group_mean"
).split()
_COMPACT_FEATURES = [
    *_COMMON_FEATURES,
    "value_c_group_mean",
    "lag_1",
    "lag_2",
    "diff_1",
    "pct_change",
]
_AGREEMENTS = sql.union_all(
    _agreement_sql(variant, name, name in features)
    for variant, features in {
        "compact": _COMPACT_FEATURES,
        "partitioned": _COMMON_FEATURES,
    }.items()
    for name in [*_COMPACT_FEATURES, "category_upper"]
)
FEATURE_AGREEMENT_SQL = f"""
WITH readings_wide AS (FROM readings_compact), wide AS MATERIALIZED ({WIDE_FEATURES_SQL}),
     compact AS MATERIALIZED ({COMPACT_FEATURES_SQL}), partitioned AS MATERIALIZED ({PARTITIONED_FEATURES_SQL})
{_AGREEMENTS}"""


def generated_run(
    spark: SparkSession, data_dir: str, preset: str = "compact"
) -> DataFrame:
    """Run a preset on synthetic readings with the same row count as the stored table.

    Return its summary with each category's ``row_count`` and ``kept_rows``.
    """
    n_rows = read_table(spark, data_dir, "readings_wide").count()
    result = run_features(
        spark,
        Settings(
            preset, n_rows=n_rows, output_dir=new_temp_path(spark, "generated-run")
        ),
    )
    row_counts = count_by(result.enriched, CATEGORY).toDF(CATEGORY, "row_count")
    filtered_counts = count_by(result.filtered, CATEGORY).toDF(CATEGORY, "kept_rows")
    return (
        row_counts.join(filtered_counts, CATEGORY, "left")
        .fillna({"kept_rows": 0})
        .join(result.summary, CATEGORY)
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the compact run after its first output, resume it, and count rows and distinct keys per output."""
    settings = _settings(spark, "compact", data_dir, "readings_compact")
    with suppress(RunStopped):
        run_features(spark, settings, stop_after="enriched")
    result = run_features(spark, settings, resume=True)

    output_counts = [
        getattr(result, name).agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
        )
        for name, key in {
            "enriched": ROW_ID,
            "summary": CATEGORY,
            "filtered": ROW_ID,
        }.items()
    ]
    return reduce(DataFrame.union, output_counts)


OUTPUT_SIZES_SQL = f"""
SELECT output_name, n AS row_count, n AS distinct_keys FROM (
    SELECT 'enriched' AS output_name, count(*) AS n FROM readings_compact
    UNION ALL SELECT 'summary', count(DISTINCT category_a) FROM readings_compact
    UNION ALL SELECT 'filtered', count(*) FROM readings_compact WHERE {_IS_SELECTED_COMPACT})"""


def benchmark_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark all three presets against the wide baseline, on synthetic data with the stored table's row count."""
    n_rows = read_table(spark, data_dir, "readings_wide").count()
    return benchmark(
        spark, Settings(output_dir=new_temp_path(spark, "benchmark")), n_rows
    ).drop("run_id")
