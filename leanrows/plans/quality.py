"""Data quality checks to run on wide readings before processing or downcasting them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
)

from leanrows.functions.missing import is_finite
from leanrows.functions.parsing import is_full_match, try_parse
from leanrows.functions.scalar import difference, piecewise_scale, z_score
from leanrows.operators.aggregates import group_by_non_null_key
from leanrows.operators.filters import mean_subquery
from leanrows.operators.profiling import count_values_by_validity
from leanrows.operators.rolling import (
    DEFAULT_WINDOW,
    RollingFeature,
    with_rolling_features,
)
from leanrows.plans.features import is_selected
from leanrows.readings import CATEGORY, INTEGER_BOUNDS, CATEGORY_VALUES, ROW_ID, SIGNAL

Domain = Callable[[Column], Column]


def _in_half_open_range(lower: float, upper: float) -> Domain:
    return lambda x: (x >= lower) & (x < upper)


def _in_closed_range(lower: int, upper: int) -> Domain:
    return lambda x: x.between(lower, upper)


def _one_of(*allowed_values: str) -> Domain:
    return lambda x: x.isin(*allowed_values)


READING_DOMAINS: dict[str, Domain] = {
    "value_a": is_finite,
    "value_b": _in_half_open_range(0, 100),
    "value_c": lambda x: is_finite(x) & (x >= 0),
    "value_d": is_finite,
    "value_e": _in_half_open_range(1_000, 10_000),
    "category_a": lambda x: is_full_match(x, "[A-Z]+"),
    **{
        name: _one_of(*labels)
        for name, labels in CATEGORY_VALUES.items()
        if name != "category_a"
    },
    **{name: _in_closed_range(*bounds) for name, bounds in INTEGER_BOUNDS.items()},
    "is_flagged": _one_of("True", "False"),
    "date_str": lambda x: try_parse(x, "timestamp_ntz").isNotNull(),
}


def validate(readings: DataFrame) -> DataFrame:
    """Count the missing, valid and invalid values in each readings column in a single scan."""
    return count_values_by_validity(readings, READING_DOMAINS)


def _with_float_copies(readings: DataFrame, *columns: str) -> DataFrame:
    return readings.withColumns(
        {f"{name}_after": col(name).cast("float").cast("double") for name in columns}
    )


def measure_float_impact(readings: DataFrame) -> DataFrame:
    """Measure per category how downcasting signal and level to float affects row selection and ``computed_b``."""
    with_floats = _with_float_copies(readings, SIGNAL, "value_b")

    def passes_filter(signal: str, level: str) -> Column:
        return coalesce(
            is_selected(with_floats, mean_subquery(with_floats, signal), signal, level),
            lit(False),
        )

    comparison = with_floats.select(
        CATEGORY,
        passes_filter(SIGNAL, "value_b").alias("before"),
        passes_filter(f"{SIGNAL}_after", "value_b_after").alias("after"),
        F.abs(
            difference(piecewise_scale("value_b_after"), piecewise_scale("value_b"))
        ).alias("change"),
    )
    return group_by_non_null_key(comparison, CATEGORY).agg(
        count("*").alias("row_count"),
        count_if("before").alias("kept_before"),
        count_if("after").alias("kept_after"),
        count_if(col("before") != col("after")).alias("selection_changes"),
        F.max("change").alias("computed_b_max_change"),
    )


def measure_rolling_drift(
    readings: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Measure how much each rolling feature changes when the signal is downcast to float.

    ``compared_rows`` counts rows where the feature is non-null both before and after the cast, and
    ``unmatched_rows`` those where exactly one version is null. Both versions are computed in the same pass.
    """
    signals = _with_float_copies(readings.select(ROW_ID, SIGNAL), SIGNAL)
    specs = [
        RollingFeature(name, window, mean=f"{name}_mean", std=f"{name}_std")
        for name in (SIGNAL, f"{SIGNAL}_after")
    ]
    before, after = (
        array(spec.mean, spec.std, z_score(spec.column, spec.mean, spec.std))
        for spec in specs
    )
    feature_names = lit(["rolling_mean", "rolling_std", "z_score"])
    pairs = with_rolling_features(signals, [ROW_ID], specs).select(
        inline(arrays_zip(feature_names, before, after)).alias(
            "feature", "before", "after"
        )
    )
    has_before = isnotnull("before")
    has_after = isnotnull("after")
    return pairs.groupBy("feature").agg(
        count_if(has_before & has_after).alias("compared_rows"),
        count_if(has_before != has_after).alias("unmatched_rows"),
        F.max(F.abs(difference("after", "before"))).alias("max_change"),
    )
