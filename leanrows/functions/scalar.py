"""Row-wise arithmetic and string expressions. Arithmetic uses double precision, and missing input returns null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, collate, substring_index, try_divide, when

from leanrows.functions.columns import ColumnOrName, col
from leanrows.functions.missing import finite, measure, nan_to_null, replace_value


def quadratic(x: ColumnOrName, linear: float = 2.0, constant: float = 1.0) -> Column:
    """Compute ``x*x + linear*x + constant``, evaluated in that order."""
    x = col(x).cast("double")
    return nan_to_null(x * x + linear * x + constant)


def piecewise_scale(
    x: ColumnOrName, pivot: float = 50.0, above: float = 1.5, otherwise: float = 0.5
) -> Column:
    """Multiply ``x`` by ``above`` where ``x > pivot``, and by ``otherwise`` elsewhere."""
    x = col(x).cast("double")
    return nan_to_null(x * when(x > pivot, above).otherwise(otherwise))


def clip(
    x: ColumnOrName, upper: float | None = 20.0, lower: float | None = None
) -> Column:
    """Clip ``x`` to the given bounds. Unlike ``least`` and ``greatest``, this propagates missing values."""
    clipped = x = measure(x)
    if upper is not None:
        clipped = when(x > upper, float(upper)).otherwise(clipped)
    if lower is not None:
        clipped = when(x < lower, float(lower)).otherwise(clipped)
    return clipped


def indicator(
    x: ColumnOrName, value: object = "active", dtype: str = "tinyint"
) -> Column:
    """Return 1 where ``x`` equals ``value`` and 0 otherwise, using null-safe equality."""
    return col(x).eqNullSafe(value).cast(dtype)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without raising: ``x/0`` is infinity with the sign of ``x``, and ``0/0`` is null."""
    numerator = col(numerator)
    denominator = col(denominator)
    return nan_to_null(
        when(denominator == 0, numerator * math.inf).otherwise(
            try_divide(numerator, denominator)
        )
    )


def divide_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if the denominator is 0 or the quotient is NaN. Intended for reports."""
    return nan_to_null(try_divide(col(numerator), col(denominator)))


def difference(x: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute ``x - previous``."""
    return nan_to_null(col(x).cast("double") - col(previous))


def relative_change(x: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the fractional change ``x / previous - 1`` with :func:`safe_divide`. The denominator keeps its sign."""
    return safe_divide(x, previous) - 1


def z_score(x: ColumnOrName, mean: ColumnOrName, std: ColumnOrName) -> Column:
    """Compute the z-score of a finite ``x``. A standard deviation of 0 is treated as 1."""
    return divide_or_null(finite(x) - col(mean), replace_value(std, 0.0, 1.0))


def round_half_even(x: ColumnOrName, places: int = 2) -> Column:
    """Round ``x`` to ``places`` decimals using half-even (banker's) rounding: 0.125 becomes 0.12."""
    return bround(measure(x), places)


def upper_case(x: ColumnOrName) -> Column:
    """Uppercase with full Unicode case mapping. Without a collation, ``upper`` would use each executor's locale."""
    return F.upper(collate(col(x), "UNICODE")).cast("string")


def format_timestamp(x: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    ``date_format`` converts through the session time zone and would shift a timestamp that falls in a
    daylight-saving gap.
    """
    return substring_index(col(x).cast("string"), ".", 1)


def flag_text(x: ColumnOrName) -> Column:
    """Format a boolean as the string ``True`` or ``False``."""
    x = col(x)
    return when(x, "True").when(~x, "False")
