"""Group mean columns and mean imputation.

``avg().over(partitionBy(key))`` would shuffle every row and send all rows of a hot key to one task, so
the means are aggregated separately and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from leanrows.functions.columns import quoted
from leanrows.functions.missing import finite, replace_value
from leanrows.functions.statistics import summary_stats
from leanrows.operators.aggregates import group_by_non_null_key
from leanrows.operators.filters import mean_subquery
from leanrows.operators.lookup import Lookup


def group_means(df: DataFrame, key: str, measures: Sequence[str]) -> Lookup:
    """Compute the mean of each measure per key, as ``<measure>_group_mean``."""
    return Lookup.compute(
        group_by_non_null_key(df, key).agg(
            *[summary_stats(name).mean.alias(f"{name}_group_mean") for name in measures]
        )
    )


def with_group_means(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_group_mean`` to every row. It is null if the key is null or the group has no values."""
    return group_means(df, key, measures).attach_to(df, key)


def impute_with_group_mean(
    df: DataFrame, key: str, column: str, placeholder: float | None = None
) -> DataFrame:
    """Add ``<column>_filled``, imputing missing values with the group mean and falling back to the global mean.

    Null, NaN, infinities and ``placeholder`` are treated as missing and excluded from the means.
    ``filled_from`` records the source of each value: ``own``, ``group`` or ``table``.
    """
    cleaned_df = df.withColumn("_own", replace_value(finite(column), placeholder, None))
    enriched_df = with_group_means(cleaned_df, key, ["_own"]).withColumn(
        "_table_mean", mean_subquery(cleaned_df, "_own")
    )
    source_columns = {"own": "_own", "group": "_own_group_mean", "table": "_table_mean"}
    fill_source = coalesce(
        *[when(col(name).isNotNull(), label) for label, name in source_columns.items()]
    )
    return enriched_df.select(
        *map(quoted, df.columns),
        coalesce(*source_columns.values()).alias(f"{column}_filled"),
        fill_source.alias("filled_from"),
    )
