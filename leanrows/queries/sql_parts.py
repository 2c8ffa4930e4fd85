"""DuckDB SQL fragments shared by the query definitions."""

from collections.abc import Iterable

from leanrows.readings import MEASURES, SUMMARY_MEASURES, WIDE_TYPES


def number(expr: str) -> str:
    """Cast ``expr`` to double, replacing NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN ({expr})::DOUBLE END"


def finite(expr: str) -> str:
    """Cast ``expr`` to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN ({expr})::DOUBLE END"


def divide(x: str, y: str) -> str:
    """Divide ``x`` by ``y``. Division by zero yields infinity with the sign of ``x``, or null for 0 / 0."""
    return number(
        f"CASE WHEN {y} = 0 THEN ({x}) * 'Infinity'::DOUBLE ELSE ({x}) / {y} END"
    )


def as_float(expr: str) -> str:
    """Cast a double to the nearest float, overflowing to infinity where DuckDB's built-in cast would fail."""
    return (
        f"coalesce(TRY_CAST({expr} AS FLOAT), (({expr}) * 'Infinity'::DOUBLE)::FLOAT)"
    )


def as_timestamp(expr: str) -> str:
    """Parse ``expr`` strictly as a ``yyyy-MM-dd HH:mm:ss`` timestamp. Invalid values become null."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def mean(x: str) -> str:
    """Compute the group mean, with no rounding error when all values are equal."""
    return number(
        f"CASE WHEN min({number(x)}) = max({number(x)}) THEN min({number(x)}) ELSE avg({number(x)}) END"
    )


def std(x: str) -> str:
    """Compute the group's sample standard deviation, or null if any value is infinite (DuckDB would raise)."""
    return f"CASE WHEN NOT bool_or(isinf({x})) THEN stddev_samp({finite(x)}) END"


def statistics(x: str, prefix: str = "") -> str:
    """Build aliased aggregates for the mean, standard deviation, minimum and maximum."""
    return (
        f'{mean(x)} AS "{prefix}mean", {std(x)} AS "{prefix}std", '
        f'min({number(x)}) AS "{prefix}min", max({number(x)}) AS "{prefix}max"'
    )


def frame(window_size: int = 1000, order: str = "ORDER BY row_id") -> str:
    """Build a trailing window specification that ends at the current row."""
    return f"({order} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"


def rolling_mean(x: str, window: str = frame()) -> str:
    """Compute the rolling mean of finite values, with no rounding error when all values are equal."""
    x = finite(x)
    return f"if(min({x}) OVER {window} = max({x}) OVER {window}, min({x}) OVER {window}, avg({x}) OVER {window})"


def rolling_std(x: str, window: str = frame()) -> str:
    """Compute the rolling sample standard deviation of finite values, exactly 0 when all values are equal."""
    x = finite(x)
    return f"stddev_samp({x}) OVER {window} * (min({x}) OVER {window} < max({x}) OVER {window})::INT"


def smallest_integer_type(min_value: str, max_value: str) -> str:
    """Select the name of the smallest integer type that fits both bounds."""
    return f"""CASE WHEN {min_value} >= -128 AND {max_value} <= 127 THEN 'tinyint'
        WHEN {min_value} >= -32768 AND {max_value} <= 32767 THEN 'smallint'
        WHEN {min_value} >= -2147483648 AND {max_value} <= 2147483647 THEN 'int' ELSE 'bigint' END"""


def table_with_nan_as_null(table: str) -> str:
    """Build a subquery that replaces NaN with null in the measure columns of a readings table."""
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in MEASURES
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def is_selected(
    table: str,
    flag_condition: str = "is_flagged = 'True'",
    signal: str = "value_a",
    level: str = "value_b",
) -> str:
    """Build the selection predicate, using the mean signal of ``table`` as the threshold."""
    above_mean = f"{number(signal)} > (SELECT {mean(signal)} FROM {table})"
    return f"({above_mean} AND {number(level)} > 30 AND category_b = 'high' AND {flag_condition})"


def signal_window_features(
    table: str, keep: str = "row_id", order: str = "ORDER BY row_id"
) -> str:
    """Select the ``keep`` columns of ``table`` along with the rolling and lag features of ``value_a``."""
    return f"""
SELECT {keep}, rolling_mean, rolling_std, {Z_SCORE} AS z_score, lag_1, {number("value_a - lag_1")} AS diff_1
FROM (SELECT *, {rolling_mean("value_a", frame(order=order))} AS rolling_mean,
             {rolling_std("value_a", frame(order=order))} AS rolling_std,
             lag({number("value_a")}) OVER ({order}) AS lag_1
      FROM {table})"""


def union_all(queries: Iterable[str]) -> str:
    """Combine ``queries`` with UNION ALL."""
    return "\nUNION ALL ".join(queries)


COMPUTED_A = (
    number("value_a::DOUBLE * value_a::DOUBLE + 2 * value_a::DOUBLE + 1")
    + " AS computed_a"
)
COMPUTED_B = (
    number("value_b::DOUBLE * CASE WHEN value_b > 50 THEN 1.5 ELSE 0.5 END")
    + " AS computed_b"
)
COMPUTED_C = f"CASE WHEN {number('value_c')} > 20 THEN 20 ELSE {number('value_c')} END AS computed_c"
STATUS_FLAG = "(status IS NOT DISTINCT FROM 'active')"
# DuckDB only applies one-to-one case mappings, so expand the German sharp s (U+00DF) to "SS" explicitly.
CATEGORY_UPPER = "upper(replace(category_a, 'ß', 'SS')) AS category_upper"
Z_SCORE = number(
    f"({finite('value_a')} - rolling_mean) / CASE WHEN rolling_std = 0 THEN 1 ELSE rolling_std END"
)
SUMMARY_STATISTICS = ", ".join(
    statistics(name, f"{name}_") for name in SUMMARY_MEASURES
)

READING_COLUMNS = ", ".join(WIDE_TYPES)
LATEST_VERSIONS = f"""(SELECT * FROM {table_with_nan_as_null("reading_feed")}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, delivery_id DESC) = 1)"""

REPORTED_TOTAL = number("timing['total']")


def latest_runs_with_speedup(within: str) -> str:
    """Select the latest run per variant and ``within`` value, with ``total_time_s`` and speedup over the baseline."""
    baseline_time = (
        f"max(total_time_s) FILTER (run_name = 'slow') OVER (PARTITION BY {within})"
    )
    return f"""(
SELECT *, {number(f"{baseline_time} / nullif(total_time_s, 0)")} AS speedup_vs_baseline
FROM (SELECT *, coalesce({REPORTED_TOTAL}, 0) AS total_time_s FROM run_log
      QUALIFY row_number() OVER (PARTITION BY {within}, run_name ORDER BY finished_at DESC, run_id DESC) = 1))"""
