"""Library-wide missing value handling: NaN is treated as null, and missing results are always null.

Spark orders NaN above every other value, so it would pass ``x > 30`` and propagate into every mean.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from leanrows.functions.columns import ColumnOrName, col


def nan_to_null(x: ColumnOrName) -> Column:
    """Replace NaN with null in a float or double column, preserving its type."""
    return nanvl(col(x), lit(None))


def measure(x: ColumnOrName) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return nan_to_null(col(x).cast("double"))


def is_finite(x: ColumnOrName) -> Column:
    """Check whether ``x`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(col(x).cast("double")) < math.inf


def finite(x: ColumnOrName) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    x = col(x).cast("double")
    return when(F.abs(x) < math.inf, x)


def fill_missing(x: ColumnOrName, value: Column | float) -> Column:
    """Replace null and NaN with ``value`` in a numeric column."""
    return coalesce(measure(x), lit(value))


def replace_value(x: ColumnOrName, old: object, new: object) -> Column:
    """Replace ``old`` with ``new`` in ``x``. All other values, including null, are unchanged."""
    x = col(x)
    return when(x == old, lit(new)).otherwise(x)
