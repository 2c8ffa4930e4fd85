"""Checking that the faster presets produce the same results as the wide preset."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leanrows.operators.differences import compare_columns
from leanrows.operators.rolling import DEFAULT_WINDOW
from leanrows.plans.features import COMPACT, PARTITIONED, WIDE, Preset, Totals
from leanrows.readings import CATEGORY, ROW_ID, SUMMARY_MEASURES, WIDE_TYPES

# The source columns of all features. Other columns do not need to go through the sort.
_INPUT_TYPES = {
    name: WIDE_TYPES[name] for name in (*SUMMARY_MEASURES, CATEGORY, "status")
}


def compare_presets(readings: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compare each ``variant`` with the wide preset on each of its features, using the same readings cast to double."""
    input_df = readings.select(
        ROW_ID, *[col(name).cast(dtype) for name, dtype in _INPUT_TYPES.items()]
    )
    totals = Totals.of(input_df)

    def compute_features(preset: Preset) -> DataFrame:
        return (
            replace(preset, types=_INPUT_TYPES)
            .enrich(input_df, window, totals=totals)
            .drop(*_INPUT_TYPES)
        )

    baseline_df, reports = compute_features(WIDE), []
    for preset in (COMPACT, PARTITIONED):
        comparison_df = compare_columns(
            baseline_df, compute_features(preset), ROW_ID, baseline_df.columns[1:]
        )
        reports.append(comparison_df.select(lit(preset.name).alias("variant"), "*"))
    return reduce(DataFrame.union, reports)
