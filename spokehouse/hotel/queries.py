"""Run the hotel reports on an export directory with default parameters. Amounts are doubles."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.hotel import demand, occupancy, overbooking, revenue
from spokehouse.sources.datasets import read_bookings
from spokehouse.sources.folders import create_temp_folder


def average_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean nights per arrival month, for confirmed bookings and for all bookings."""
    return demand.average_stay(read_bookings(spark, data_dir))


def average_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean lead time in days per arrival month, for confirmed and cancelled bookings."""
    return demand.average_lead_time(read_bookings(spark, data_dir))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival counts and their percentage of the hotel's capacity of 400."""
    return demand.daily_arrivals(read_bookings(spark, data_dir))


def top_cancellation_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three months of 2018 with the highest cancellation rate."""
    return demand.top_cancellation_months(read_bookings(spark, data_dir))


def top_confirmed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three months of 2018 by confirmed bookings, as a share of all bookings."""
    return demand.top_confirmed_months(read_bookings(spark, data_dir))


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations and lost revenue by market segment and lead time."""
    return cast_decimals_to_double(
        demand.cancellation_breakdown(read_bookings(spark, data_dir))
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per confirmed stay, with one row per month and market segment."""
    return revenue.segment_revenue(read_bookings(spark, data_dir))


def segment_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per confirmed stay by month, with one column per market segment."""
    return revenue.segment_revenue_pivot(read_bookings(spark, data_dir))


def cancelled_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total nightly price of cancelled bookings per month and market segment."""
    return cast_decimals_to_double(
        revenue.cancelled_price_by_segment(read_bookings(spark, data_dir))
    )


def top_repeat_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repeat-guest stays by revenue, with their share of the total."""
    return cast_decimals_to_double(
        revenue.top_repeat_guests(read_bookings(spark, data_dir))
    )


def top_price_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five confirmed bookings by nightly price, with their share of the total."""
    return cast_decimals_to_double(
        revenue.top_price_bookings(read_bookings(spark, data_dir))
    )


def hotel_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nights, revenue and average daily rate per month of stay and room type."""
    return cast_decimals_to_double(revenue.monthly_kpis(read_bookings(spark, data_dir)))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest count and occupancy rate for each day of 2017 and 2018."""
    return occupancy.daily_occupancy(read_bookings(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive days with guest counts more than 25% above the mean."""
    return occupancy.peak_periods(read_bookings(spark, data_dir))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rooms booked at least 0, 7, 30 and 90 days ahead of each night."""
    return occupancy.booking_pace(read_bookings(spark, data_dir))


def overbooked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed stay's occupancy as of its booking date, against a capacity of 400."""
    output_dir = create_temp_folder(spark, "overbooking")
    return overbooking.publish_overbooked_stays(
        read_bookings(spark, data_dir), output_dir
    )
