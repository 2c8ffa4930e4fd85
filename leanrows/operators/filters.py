"""Row filter predicates. All of them reject null and NaN and support predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit
from pyspark.sql.types import BooleanType

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.statistics import summary_stats


def is_above(column: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether ``column`` is strictly greater than ``threshold``."""
    column = col(column)
    return (column > threshold) & ~isnan(column)


def is_flag_set(df: DataFrame, flag_col: str) -> Column:
    """Return whether a flag is set, either as a boolean or as the exact string ``True``."""
    return (
        col(flag_col)
        if isinstance(df.schema[flag_col].dataType, BooleanType)
        else col(flag_col) == "True"
    )


def mean_subquery(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the global mean of ``column`` as a scalar subquery."""
    return df.agg(summary_stats(column).mean).scalar()


def mean_literal(df: DataFrame, column: ColumnOrName) -> Column:
    """Eagerly compute the global mean as a literal, for use with a stream or a table that is read repeatedly."""
    return lit(df.agg(summary_stats(column).mean).first()[0]).cast("double")


def above_mean(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return the rows where ``column`` is strictly greater than its global mean."""
    return df.filter(is_above(column, mean_subquery(df, column)))
