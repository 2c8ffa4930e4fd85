"""Column-level comparison of two DataFrames that cover the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, greatest, inline, lit, struct, when
from pyspark.sql.types import NumericType

from leanrows.functions.columns import col, quoted
from leanrows.functions.missing import finite, measure


def compare_columns(
    baseline: DataFrame,
    variant: DataFrame,
    key: str,
    columns: Sequence[str],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Report whether each of the baseline's ``columns`` is ``present`` in the variant and how many rows match.

    Uses one join on the unique ``key`` and one aggregation. The comparison is null-safe and treats NaN as null.
    Finite numbers match if they differ by at most ``tolerance * max(1, abs(baseline value))``.
    """
    common_columns = [name for name in columns if name in variant.columns]
    left, right = (
        df.select(
            col(key).alias("key"), struct(*map(quoted, common_columns)).alias(side)
        )
        for side, df in {"baseline": baseline, "variant": variant}.items()
    )

    def build_report(name: str) -> Column:
        expected, actual = (
            F.col(side)[name] if name in common_columns else lit(None)
            for side in ("baseline", "variant")
        )
        is_close = lit(False)
        if isinstance(baseline.schema[name].dataType, NumericType):
            expected = measure(expected)
            actual = measure(actual)
            is_close = F.abs(finite(expected) - finite(actual)) <= tolerance * greatest(
                F.abs(expected), lit(1.0)
            )
        is_mismatch = ~expected.eqNullSafe(actual) & ~is_close.eqNullSafe(True)
        metrics = {
            "agreeing_rows": count_if(~is_mismatch),
            "differing_rows": count_if(is_mismatch),
            "null_mismatches": count_if(expected.isNull() != actual.isNull()),
            f"first_differing_{key}": F.min(when(is_mismatch, F.col("key"))),
        }
        is_present = lit(name in common_columns)
        metric_columns = [
            when(is_present, value).alias(label) for label, value in metrics.items()
        ]
        return struct(
            lit(name).alias("column_name"), is_present.alias("present"), *metric_columns
        )

    return (
        left.join(right, "key")
        .agg(array(*map(build_report, columns)).alias("reports"))
        .select(inline("reports"))
    )
