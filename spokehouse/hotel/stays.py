"""Shared definitions for the hotel reports. Rows are not deduplicated unless a job says so."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, datediff, greatest, lit

from spokehouse.functions.dates import date_from_parts
from spokehouse.operators.intervals import sum_intervals_by_day
from spokehouse.periods import Period

CONFIRMED = "Not_Canceled"
CANCELLED = "Canceled"
CAPACITY = 400
ARRIVAL_MONTH_COLS = ["arrival_year", "arrival_month"]


def is_confirmed() -> Column:
    return col("status") == CONFIRMED


def is_cancelled() -> Column:
    return col("status") == CANCELLED


def has_known_status() -> Column:
    """Check whether the booking is either confirmed or cancelled."""
    return col("status").isin(CONFIRMED, CANCELLED)


def total_nights() -> Column:
    return col("week_nights").cast("long") + col("weekend_nights")


def total_guests() -> Column:
    return col("n_adults").cast("long") + col("n_children")


def stay_revenue() -> Column:
    """Return the nightly price multiplied by the number of nights booked."""
    return col("avg_room_price") * total_nights()


def arrival_date() -> Column:
    """Return the arrival date, or null if the year, month and day are not a valid date."""
    return date_from_parts(
        col("arrival_year"), col("arrival_month"), col("arrival_day")
    )


def overlaps_period(period: Period) -> Column:
    """Check whether the stay has a valid arrival date and at least one night in the period."""
    days_before_start = datediff(lit(period.first), arrival_date())
    return (days_before_start > -period.n_days) & (
        total_nights() > greatest(days_before_start, lit(0))
    )


def aggregate_by_night(
    bookings: DataFrame,
    metrics: Mapping[str, Column],
    period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``metrics`` over the confirmed stays covering each day, excluding departure days."""
    confirmed = bookings.filter(is_confirmed())
    return sum_intervals_by_day(
        confirmed, arrival_date(), total_nights(), metrics, period, by
    )


def sort_by_arrival_month(df: DataFrame, *then_by: str) -> DataFrame:
    return df.orderBy(*map(asc_nulls_last, [*ARRIVAL_MONTH_COLS, *then_by]))
