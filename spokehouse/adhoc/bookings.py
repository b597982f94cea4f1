"""Ad hoc queries on hotel bookings."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pandas_udf

from spokehouse.functions.numbers import cast_decimals_to_double, rounded_ratio
from spokehouse.hotel import stays
from spokehouse.hotel.stays import ARRIVAL_MONTH_COLS, CANCELLED, CONFIRMED
from spokehouse.operators.comparisons import add_share_of_total
from spokehouse.operators.intervals import build_date_spine
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.sources.datasets import read_bookings


def nightly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's room type and average room price, renamed to ``nightly_rate``."""
    prices_df = read_bookings(spark, data_dir).select(
        "booking_id", "room_type", "avg_room_price"
    )
    return cast_decimals_to_double(
        prices_df.withColumnRenamed("avg_room_price", "nightly_rate")
    )


def booked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's week, weekend and total nights."""
    nights_df = read_bookings(spark, data_dir).select(
        "booking_id", "week_nights", "weekend_nights"
    )
    return nights_df.withColumn("total_nights", stays.total_nights())


def arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's arrival date, or null if its year, month and day form no valid date."""
    arrival_date = stays.arrival_date().alias("arrival_date")
    return read_bookings(spark, data_dir).select("booking_id", arrival_date)


def price_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's nightly price per guest, rounded half up to the cent."""
    guest_price = rounded_ratio(col("avg_room_price"), stays.total_guests(), 2).alias(
        "price_per_guest"
    )
    return read_bookings(spark, data_dir).select("booking_id", guest_price)


def room_bookings_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed and cancelled bookings per room type, pivoted by status."""
    by_room_type = read_bookings(spark, data_dir).groupBy("room_type")
    counts_df = by_room_type.pivot("status", [CONFIRMED, CANCELLED]).count().fillna(0)
    return counts_df.withColumnsRenamed(
        {CONFIRMED: "n_confirmed", CANCELLED: "n_cancelled"}
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market segment's revenue from confirmed stays and its percentage of the total."""
    confirmed_df = read_bookings(spark, data_dir).filter(stays.is_confirmed())
    revenue_df = confirmed_df.groupBy("market_segment").agg(
        F.sum(stays.stay_revenue()).alias("revenue")
    )
    return cast_decimals_to_double(
        add_share_of_total(revenue_df, "revenue", "revenue_pct", places=2)
    )


def daily_parking(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEARS
) -> DataFrame:
    """Return the parking spaces required by confirmed stays on each day of the period."""
    weights = {"n_spaces": col("car_parking_space")}
    demand_df = stays.aggregate_by_night(
        read_bookings(spark, data_dir), weights, period
    )
    return (
        build_date_spine(spark, period).join(demand_df, "calendar_dt", "left").fillna(0)
    )


def monthly_booking_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival month's percentage of all bookings, computed with a pandas UDF.

    Use this pattern for logic that must run in Python: aggregate first, then apply the UDF to whole
    Arrow batches.
    """
    bookings_df = read_bookings(spark, data_dir)
    total_bookings = bookings_df.count()

    @pandas_udf("double")
    def percent_of_total(counts: pd.Series) -> pd.Series:
        return 100 * counts / total_bookings

    monthly_df = bookings_df.groupBy(*ARRIVAL_MONTH_COLS).agg(
        count("*").alias("n_bookings")
    )
    return monthly_df.withColumn("bookings_pct", percent_of_total("n_bookings"))
