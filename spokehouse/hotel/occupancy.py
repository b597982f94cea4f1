"""Daily occupancy, peak period and booking pace reports."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    unix_date,
)

from spokehouse.functions.dates import try_add_days
from spokehouse.functions.numbers import rounded_percent
from spokehouse.hotel import stays
from spokehouse.hotel.stays import CAPACITY
from spokehouse.operators.intervals import build_date_spine, sum_intervals_by_day
from spokehouse.periods import REPORTING_YEARS, Period


def daily_guests(bookings: DataFrame, period: Period) -> DataFrame:
    """Return ``total_guests`` of confirmed stays for each day of the period, filling gaps with 0."""
    guest_counts = stays.aggregate_by_night(
        bookings, {"total_guests": stays.total_guests()}, period
    )
    return (
        build_date_spine(bookings.sparkSession, period)
        .join(guest_counts, "calendar_dt", "left")
        .fillna(0)
    )


def daily_occupancy(
    bookings: DataFrame, *, period: Period = REPORTING_YEARS, capacity: int = CAPACITY
) -> DataFrame:
    """Return daily guest counts and occupancy rates, latest first. Rates are not capped at 100%."""
    occupancy_pct = rounded_percent(col("total_guests"), lit(capacity), 1)
    daily_df = daily_guests(bookings, period).withColumn("load_pct", occupancy_pct)
    return daily_df.orderBy(desc("calendar_dt"))


def peak_periods(
    bookings: DataFrame,
    *,
    period: Period = REPORTING_YEARS,
    factor: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Find runs of consecutive days with more guests than ``factor`` times the period's exact mean.

    The unpartitioned windows hold at most one row per day, regardless of the number of bookings.
    """
    guests = col("total_guests")
    date_window = Window.orderBy("calendar_dt")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_peak = (
        guests * period.n_days * factor.denominator > col("overall") * factor.numerator
    )
    # Gaps and islands: date minus row number is constant across consecutive peak days.
    run_id = unix_date("calendar_dt") - row_number().over(date_window)
    return (
        daily_guests(bookings, period)
        .withColumn("overall", F.sum(guests).over(full_window))
        .filter(is_peak)
        .withColumn("run", run_id)
        .groupBy("run")
        .agg(
            F.min("calendar_dt").alias("first_day"),
            F.max("calendar_dt").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.max(guests).alias("peak_guests"),
            F.sum(guests).alias("guest_nights"),
        )
        .drop("run")
    )


def booking_pace(
    bookings: DataFrame,
    *,
    period: Period = REPORTING_YEARS,
    horizons: Sequence[int] = (0, 7, 30, 90),
) -> DataFrame:
    """Count rooms booked at least each horizon ahead of each night, and those later cancelled."""
    days_ahead = explode(lit(list(horizons)))
    # If the lead time is below the horizon, skip the first nights: they were booked inside it.
    skipped_nights = greatest(col("days_ahead") - col("lead_time"), lit(0))
    valid_bookings = bookings.filter(stays.has_known_status() & (col("lead_time") >= 0))
    room_counts = sum_intervals_by_day(
        valid_bookings.withColumn("arrival", stays.arrival_date()).withColumn(
            "days_ahead", days_ahead
        ),
        start=try_add_days(col("arrival"), skipped_nights),
        n_days=stays.total_nights() - skipped_nights,
        weights={
            "rooms_booked": lit(1),
            "rooms_cancelled": stays.is_cancelled().cast("int"),
        },
        period=period,
        by=["days_ahead"],
    )
    spine = build_date_spine(bookings.sparkSession, period).withColumn(
        "days_ahead", days_ahead
    )
    return spine.join(room_counts, ["calendar_dt", "days_ahead"], "left").fillna(0)
