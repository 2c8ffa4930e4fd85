"""Feature definitions, the selection predicate for readings, and the three presets that combine them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from leanrows.functions.missing import fill_missing, finite, measure, replace_value
from leanrows.functions.scalar import (
    clip,
    difference,
    safe_divide,
    indicator,
    piecewise_scale,
    quadratic,
    relative_change,
    upper_case,
    z_score,
)
from leanrows.functions.statistics import Statistics, summary_stats_columns
from leanrows.operators.filters import is_above, is_flag_set, mean_subquery
from leanrows.operators.lookup import Lookup
from leanrows.operators.rolling import (
    DEFAULT_WINDOW,
    LagFeature,
    Feature,
    RollingFeature,
    max_lookback,
    with_rolling_features_presorted,
    with_rolling_features,
)
from leanrows.operators.schema import conform, replace_nan_with_null
from leanrows.readings import (
    CATEGORY,
    COMPACT_TYPES,
    PARTITIONED_TYPES,
    ROW_ID,
    SIGNAL,
    SUMMARY_MEASURES,
    WIDE_TYPES,
)
from leanrows.sources.synthetic import GeneratedReadings


def row_features(
    flag_type: str = "tinyint", upper_category: bool = False
) -> dict[str, Column]:
    """Return the row-level feature expressions, which need no window or aggregation."""
    return {
        "computed_a": quadratic("value_a"),
        "computed_b": piecewise_scale("value_b"),
        "computed_c": clip("value_c"),
        **({"category_upper": upper_case(CATEGORY)} if upper_category else {}),
        "status_flag": indicator("status", "active", flag_type),
    }


def is_selected(
    readings: DataFrame,
    signal_mean: Column,
    signal: str = SIGNAL,
    level: str = "value_b",
) -> Column:
    """Return a predicate for flagged, high-tier readings with ``level`` above 30 and ``signal`` above ``signal_mean``."""
    return (
        is_above(signal, signal_mean)
        & is_above(level, 30.0)
        & (col("category_b") == "high")
        & is_flag_set(readings, "is_flagged")
    )


def select_readings(readings: DataFrame) -> DataFrame:
    """Filter readings with :func:`is_selected`, using the global signal mean as the threshold."""
    return readings.filter(is_selected(readings, mean_subquery(readings, SIGNAL)))


def with_signal_window_features(
    readings: DataFrame,
    order_by: Sequence[str] = (ROW_ID,),
    window: int = DEFAULT_WINDOW,
    position: str | None = None,
    only_after: Column | None = None,
    expected_rows: int = 0,
) -> DataFrame:
    """Add the signal's ``rolling_mean``, ``rolling_std``, ``z_score``, ``lag_1`` and ``diff_1``."""
    features = [
        RollingFeature(SIGNAL, window, mean="rolling_mean", std="rolling_std"),
        LagFeature(SIGNAL, 1, "_previous"),
    ]
    windowed_df = with_rolling_features(
        readings,
        order_by,
        features,
        position=position,
        only_after=only_after,
        expected_rows=expected_rows,
    )
    lag_exprs = {"lag_1": col("_previous"), "diff_1": difference(SIGNAL, "_previous")}
    return windowed_df.withColumns({**own_scale(), **lag_exprs}).drop("_previous")


def own_scale() -> dict[str, Column]:
    """Return the z-score based on the signal's rolling standard deviation."""
    return {"z_score": z_score(SIGNAL, "rolling_mean", "rolling_std")}


def own_scale_never_zero() -> dict[str, Column]:
    """Like :func:`own_scale`, but also replace a ``rolling_std`` of 0 with 1 to match the z-score's divisor."""
    return {"rolling_std": replace_value("rolling_std", 0.0, 1.0), **own_scale()}


def borrowed_scale() -> dict[str, Column]:
    """Return the z-score based on another column's rolling standard deviation, which defaults to 1 if undefined."""
    std = fill_missing("rolling_std", 1.0)
    return {
        "rolling_std": std,
        "z_score": safe_divide(finite(SIGNAL) - col("rolling_mean"), std),
    }


@dataclass(frozen=True)
class Totals:
    """A run's order-independent aggregates, computed in one scan and materialized as one row per category."""

    readings: DataFrame
    categories: Lookup

    @classmethod
    def of(cls, readings: DataFrame) -> "Totals":
        """Aggregate ``readings`` by category. The null category is kept because it contributes to the global mean."""
        return cls(readings, Lookup.compute(_summarize_by_category(readings)))

    def group_means(self, measures: Sequence[str]) -> Lookup:
        """Return a lookup of ``<measure>_group_mean`` columns keyed by category."""
        means = [col(f"{name}_mean").alias(f"{name}_group_mean") for name in measures]
        return self.categories.part(lambda df: df.select(CATEGORY, *means))

    def signal_mean(self) -> Column:
        """Return the global signal mean as a literal, which allows predicate pushdown."""
        mean = try_divide(F.sum("signal_sum"), F.sum("signal_count"))
        stats = Statistics.settled(
            mean, lit(None), F.min(f"{SIGNAL}_min"), F.max(f"{SIGNAL}_max")
        )
        return lit(self.categories.rows.agg(stats.mean).first()[0]).cast("double")


def _summarize_by_category(readings: DataFrame) -> DataFrame:
    signal_aggregates = [
        F.sum(measure(SIGNAL)).alias("signal_sum"),
        count(measure(SIGNAL)).alias("signal_count"),
    ]
    return readings.groupBy(CATEGORY).agg(
        *summary_stats_columns(SUMMARY_MEASURES), *signal_aggregates
    )


def all_statistics() -> dict[str, Column]:
    """Return summary columns for the mean, standard deviation, minimum and maximum of the three measures."""
    names = [
        f"{name}_{statistic}"
        for name in SUMMARY_MEASURES
        for statistic in Statistics._fields
    ]
    return {name: col(name) for name in names}


def signal_spread() -> dict[str, Column]:
    """Return summary columns for the signal's mean, standard deviation and range."""
    mean, std, min_value, max_value = (
        col(f"{SIGNAL}_{statistic}") for statistic in Statistics._fields
    )
    return {"mean": mean, "std": std, "range": difference(max_value, min_value)}


@dataclass(frozen=True)
class Preset:
    """A feature pipeline variant, defined by its input schema, features and summary columns."""

    name: str
    types: Mapping[str, str]
    scale: Callable[[], dict[str, Column]]
    summary: Callable[[], dict[str, Column]] = all_statistics
    deviation_of: str = SIGNAL
    group_means_of: tuple[str, ...] = SUMMARY_MEASURES
    flag_type: str = "tinyint"
    upper_category: bool = False
    lags: bool = True

    def conform(self, readings: DataFrame) -> DataFrame:
        """Select the preset's columns, raising ``SchemaError`` if any is missing or has the wrong type."""
        return conform(readings, {ROW_ID: "bigint", **self.types})

    def summarize(self, readings: DataFrame | Totals) -> DataFrame:
        """Return the preset's summary statistics, with one row per non-null category."""
        category_stats_df = (
            readings.categories.rows
            if isinstance(readings, Totals)
            else _summarize_by_category(readings)
        )
        summary_columns = [expr.alias(name) for name, expr in self.summary().items()]
        return category_stats_df.filter(col(CATEGORY).isNotNull()).select(
            CATEGORY, *summary_columns
        )

    def enrich(
        self,
        readings: DataFrame,
        window: int = DEFAULT_WINDOW,
        min_ranges: int = 1,
        totals: Totals | None = None,
    ) -> DataFrame:
        """Add all of the preset's features to ``readings``. Rows are shuffled once, to order them by ``row_id``."""
        readings = replace_nan_with_null(self.conform(readings))
        windowed_df = with_rolling_features(
            readings, [ROW_ID], self._looks_back(window), min_ranges=min_ranges
        )
        return self._derive(windowed_df, totals or Totals.of(readings))

    def enrich_generated(
        self,
        readings: GeneratedReadings,
        window: int = DEFAULT_WINDOW,
        totals: Totals | None = None,
    ) -> DataFrame:
        """Add the same features as :meth:`enrich` to synthetic readings, without shuffling them."""
        features = self._looks_back(window)
        windowed_df = with_rolling_features_presorted(
            readings.in_ranges(max_lookback(features)), features
        )
        return self._derive(windowed_df, totals or Totals.of(readings.table()))

    def _looks_back(self, window: int) -> list[Feature]:
        lags = (
            [LagFeature(SIGNAL, 1, "lag_1"), LagFeature(SIGNAL, 2, "lag_2")]
            if self.lags
            else []
        )
        if self.deviation_of == SIGNAL:
            return [
                RollingFeature(SIGNAL, window, mean="rolling_mean", std="rolling_std"),
                *lags,
            ]
        std_feature = RollingFeature(self.deviation_of, window, std="rolling_std")
        return [RollingFeature(SIGNAL, window, mean="rolling_mean"), std_feature, *lags]

    def _derive(self, windowed_df: DataFrame, totals: Totals) -> DataFrame:
        """Add the remaining, order-independent features to ``windowed_df``."""
        means = totals.group_means(self.group_means_of)
        row_exprs = row_features(self.flag_type, self.upper_category)
        derived_exprs = {**row_exprs, **self.scale()}
        columns = [
            ROW_ID,
            *self.types,
            *row_exprs,
            "rolling_mean",
            "rolling_std",
            "z_score",
            *means.rows.columns[1:],
        ]
        if self.lags:
            derived_exprs.update(
                diff_1=difference(SIGNAL, "lag_1"),
                pct_change=relative_change(SIGNAL, "lag_1"),
            )
            columns += ["lag_1", "lag_2", "diff_1", "pct_change"]
        return (
            means.attach_to(windowed_df, CATEGORY, keys_like=totals.readings)
            .withColumns(derived_exprs)
            .select(columns)
        )


WIDE = Preset(
    "wide",
    WIDE_TYPES,
    own_scale,
    summary=signal_spread,
    flag_type="bigint",
    upper_category=True,
)
COMPACT = Preset("compact", COMPACT_TYPES, own_scale_never_zero)
PARTITIONED = Preset(
    "partitioned",
    PARTITIONED_TYPES,
    borrowed_scale,
    deviation_of="value_b",
    group_means_of=("value_a", "value_b"),
    lags=False,
)
PRESETS = {preset.name: preset for preset in (WIDE, COMPACT, PARTITIONED)}


def get_preset(name: str) -> Preset:
    """Return the named preset, or raise a ``ValueError`` listing the valid names."""
    if name not in PRESETS:
        raise ValueError(f"unknown preset {name!r}; choose from {', '.join(PRESETS)}")
    return PRESETS[name]
