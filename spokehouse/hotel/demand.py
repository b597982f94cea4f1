"""Booking demand reports: length of stay, lead time, arrivals and cancellations.

Reports by arrival month group on the raw year and month numbers, so null and invalid values
form their own groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    lit,
    when,
)

from spokehouse.functions.numbers import coalesce_zero, rounded_mean, rounded_percent
from spokehouse.hotel import stays
from spokehouse.hotel.stays import ARRIVAL_MONTH_COLS, CAPACITY

# Inclusive lower bound of each lead time bucket, in days.
LEAD_TIME_BUCKETS = {"0-7": 0, "8-30": 8, "31-90": 31, "91+": 91}


def average_stay(bookings: DataFrame) -> DataFrame:
    """Compute mean nights per arrival month, for confirmed bookings and for all bookings."""
    confirmed_nights = when(stays.is_confirmed(), stays.total_nights())
    return stays.sort_by_arrival_month(
        bookings.groupBy(*ARRIVAL_MONTH_COLS).agg(
            rounded_mean(confirmed_nights, 1).alias("mean_booked_nights"),
            rounded_mean(stays.total_nights(), 1).alias("mean_nights_all"),
        )
    )


def average_lead_time(bookings: DataFrame) -> DataFrame:
    """Compute mean lead time in days per arrival month, for confirmed and cancelled bookings."""

    def mean_lead_time(condition: Column) -> Column:
        return rounded_mean(when(condition, col("lead_time")), 2)

    return stays.sort_by_arrival_month(
        bookings.groupBy(*ARRIVAL_MONTH_COLS).agg(
            mean_lead_time(stays.is_confirmed()).alias("mean_lead_time_days"),
            mean_lead_time(stays.is_cancelled()).alias("mean_lead_time_cancelled"),
        )
    )


def daily_arrivals(bookings: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Count non-null booking ids per arrival day, with percentage of capacity, latest first."""
    date_cols = [*ARRIVAL_MONTH_COLS, "arrival_day"]
    return (
        bookings.groupBy(*date_cols)
        .agg(count("booking_id").alias("n_arrivals"))
        .withColumn("load_pct", rounded_percent(col("n_arrivals"), lit(capacity), 1))
        .orderBy(*map(desc_nulls_last, date_cols))
    )


def top_cancellation_months(
    bookings: DataFrame, *, year: int = 2018, k: int = 3
) -> DataFrame:
    """Return the ``k`` months of ``year`` with the highest cancellation rate."""
    n_cancelled = col("n_cancelled")
    n_bookings = col("n_bookings")
    return (
        bookings.filter(
            (col("arrival_year") == year) & col("arrival_month").between(1, 12)
        )
        .groupBy("arrival_month")
        .agg(
            count("*").alias("n_bookings"),
            count_if(stays.is_cancelled()).alias("n_cancelled"),
        )
        .withColumn("cancelled_pct", rounded_percent(n_cancelled, n_bookings, 2))
        .orderBy(desc(n_cancelled / n_bookings), "arrival_month")
        .limit(k)
    )


def top_confirmed_months(
    bookings: DataFrame, *, year: int = 2018, k: int = 3
) -> DataFrame:
    """Return the top ``k`` months of ``year`` by confirmed bookings, as a share of all rows."""
    return (
        bookings.filter((col("arrival_year") == year) & stays.is_confirmed())
        .groupBy("arrival_month")
        .agg(count("booking_id").alias("n_confirmed"))
        .withColumn("n_all", bookings.agg(count("*")).scalar())
        .withColumn("pct_of_all", rounded_percent(col("n_confirmed"), col("n_all"), 2))
        .drop("n_all")
        .orderBy(desc("n_confirmed"), asc_nulls_last("arrival_month"))
        .limit(k)
    )


def cancellation_breakdown(bookings: DataFrame) -> DataFrame:
    """Compute cancellation rate and lost revenue by segment, by lead time, by both and overall."""
    aggregated = (
        bookings.filter(stays.has_known_status())
        .groupBy("market_segment", _lead_time_bucket().alias("lead_band"))
        .agg(
            count("*").alias("n_bookings"),
            count_if(stays.is_cancelled()).alias("n_cancelled"),
            F.sum(when(stays.is_cancelled(), stays.stay_revenue())).alias(
                "lost_revenue"
            ),
        )
    )
    grouped_by = lit(["both", "segment", "lead", "total"])[grouping_id().cast("int")]
    with_subtotals = aggregated.cube("market_segment", "lead_band").agg(
        F.sum("n_bookings").alias("n_bookings"),
        F.sum("n_cancelled").alias("n_cancelled"),
        (100 * F.sum("n_cancelled") / F.sum("n_bookings")).alias("cancelled_pct"),
        coalesce_zero(F.sum("lost_revenue")).alias("lost_revenue"),
        grouped_by.alias("grouped_by"),
    )
    return with_subtotals.select("grouped_by", *with_subtotals.columns[:-1])


def _lead_time_bucket() -> Column:
    bucket = lit("unknown")
    for label, min_days in LEAD_TIME_BUCKETS.items():
        bucket = when(col("lead_time") >= min_days, label).otherwise(bucket)
    return bucket
