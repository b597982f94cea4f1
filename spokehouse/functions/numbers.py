"""Exact arithmetic on monetary amounts and counts.

Monetary amounts are summed as decimals, so totals do not depend on how rows are partitioned. They
are cast to double only for presentation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

EXACT_DECIMAL = DecimalType(38, 4)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exact quotient rounded half away from zero, as a double.

    Returns null if the denominator is 0. Spark's division already rounds its result, so rounding
    it again can cause a double-rounding error. Instead, the quotient is truncated exactly one digit
    past ``places``, and that digit determines the rounding direction.
    """
    scale = 10 ** (places + 1)
    dividend = numerator.cast(EXACT_DECIMAL) * scale
    divisor = denominator.cast(EXACT_DECIMAL)
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return F.round(truncated, -1).cast("double") / scale


def rounded_mean(value: Column, places: int) -> Column:
    """Aggregate non-null values to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), count(value), places)


def rounded_percent(part: Column, total: Column, places: int) -> Column:
    return rounded_ratio(part.cast(EXACT_DECIMAL) * 100, total, places)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step before presentation."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
