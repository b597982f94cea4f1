"""Data quality jobs for an export directory. Any files they write go to a new temp directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.quality import audits, bookings, controls, repair
from spokehouse.quality.conform import write_validated_lines
from spokehouse.schemas import CUSTOMER, PRODUCT
from spokehouse.sources.booking_files import read_booking_fields, write_booking_files
from spokehouse.sources.datasets import (
    read_booking_csv_lines,
    read_bookings,
    read_feeds,
    read_shop,
)
from spokehouse.sources.folders import create_temp_folder


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer feed into typed rows and quarantine invalid records."""
    feed = read_feeds(spark, data_dir).customers
    return cast_decimals_to_double(
        write_validated_lines(feed, CUSTOMER, create_temp_folder(spark, "conformed"))
    )


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product feed into typed rows and quarantine invalid records."""
    feed = read_feeds(spark, data_dir).products
    return cast_decimals_to_double(
        write_validated_lines(feed, PRODUCT, create_temp_folder(spark, "conformed"))
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed field that a load would reject, with the reason."""
    return audits.feed_rejects(read_feeds(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed field per file date: missing count, distinct count and max length."""
    return audits.feed_column_profile(read_feeds(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys in the four feeds and the bookings."""
    feeds = read_feeds(spark, data_dir)
    return audits.primary_key_violations(feeds, read_bookings(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records that reference a nonexistent customer, order or product."""
    return audits.foreign_key_violations(
        read_feeds(spark, data_dir), read_shop(spark, data_dir)
    )


def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes whose customers have conflicting states, countries or valuations."""
    return audits.find_postcode_conflicts(read_shop(spark, data_dir).customers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue included in the monthly report and the excluded revenue by reason."""
    return cast_decimals_to_double(
        controls.revenue_reconciliation(read_shop(spark, data_dir))
    )


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate order lines and the surplus revenue they add."""
    return cast_decimals_to_double(
        controls.repeated_order_lines(read_shop(spark, data_dir))
    )


def unreadable_booking_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in the booking files that the load cannot parse as numbers."""
    source = f"{create_temp_folder(spark, 'hotel_audit')}/delivered"
    write_booking_files(read_booking_csv_lines(spark, data_dir), source)
    return audits.unreadable_booking_fields(read_booking_fields(spark, source))


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bookings with derived dates; invalid ones are flagged and quarantined."""
    target = create_temp_folder(spark, "clean_bookings")
    return bookings.clean_bookings(read_bookings(spark, data_dir), target).select(
        "booking_id",
        "status",
        "n_copies",
        "arrival_date",
        "departure_date",
        "booked_on",
        "problem",
    )
