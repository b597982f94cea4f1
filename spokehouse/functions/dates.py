"""Date expressions that return null for invalid dates instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    dayofmonth,
    last_day,
    lit,
    make_date,
    trunc,
    unix_date,
    when,
)

_EPOCH = date(1970, 1, 1)


def to_epoch_days(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return (day - _EPOCH).days


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts; null if it is invalid or outside the years 1 to 9999."""
    first_of_month = make_date(
        _null_if_out_of_range(year, date.max.year),
        _null_if_out_of_range(month, 12),
        lit(1),
    )
    return date_add(
        first_of_month,
        _null_if_out_of_range(day, dayofmonth(last_day(first_of_month))) - 1,
    )


def try_add_days(start_date: Column, days: Column) -> Column:
    """Add a 64-bit number of days to ``start_date``; null outside the years 1 to 9999."""
    epoch_days = unix_date(start_date) + days.cast("long")
    in_range = epoch_days.between(to_epoch_days(date.min), to_epoch_days(date.max))
    return when(in_range, date_from_unix_date(epoch_days.try_cast("int")))


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years. A 29 February birthday is 1 March in non-leap years."""
    is_before_birthday = (
        F.month(birth_date) * 100 + dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def anniversary_date(start_date: Column, months: int) -> Column:
    """Add ``months`` months, rolling over to the next 1st if the target month is too short."""
    shifted_date = add_months(start_date, months)
    return date_add(
        shifted_date, (dayofmonth(shifted_date) < dayofmonth(start_date)).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def _null_if_out_of_range(value: Column, max_value: Column | int) -> Column:
    return when(value.between(1, max_value), value)
