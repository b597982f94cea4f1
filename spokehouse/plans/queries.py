"""Run each batch job end to end on an export folder, using a new temporary folder.

For jobs that read CSV files, the files are rebuilt from the export's archived lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.periods import AS_OF
from spokehouse.plans import (
    erasure,
    history,
    line_tables,
    reports,
    revenue_summary,
    snowflake,
)
from spokehouse.plans.audience_history import update_audiences
from spokehouse.plans.buyer_sketches import update_buyer_sketches
from spokehouse.plans.create_tables import create_tables, describe_tables
from spokehouse.plans.daily_report import REPORTED_FEEDS, publish_daily_reports
from spokehouse.plans.full_load import load_tables
from spokehouse.plans.table_files import load_table_files
from spokehouse.retail import estimates
from spokehouse.sources.booking_files import write_booking_files
from spokehouse.sources.datasets import read_booking_csv_lines, read_feeds, read_shop
from spokehouse.sources.folders import create_temp_folder
from spokehouse.sources.parquet import materialize


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deceased customers from copies of the tables and feeds, and count the changes."""
    stored = read_shop(spark, data_dir)
    target = create_temp_folder(spark, "erasure")
    erasure.initialize_tables(spark, stored, read_feeds(spark, data_dir), target)
    deceased = stored.customers.filter(col("deceased_indicator") == "Y")
    return erasure.erase_customers(spark, target, deceased)


def audience_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the membership history of the senior professional and lapsed car owner audiences."""
    return update_audiences(
        read_shop(spark, data_dir), create_temp_folder(spark, "audiences"), AS_OF
    )


def create_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables twice to simulate a redeployment, then describe their columns.

    Uses a temporary database that is dropped afterwards to keep the catalog clean.
    """
    export = read_shop(spark, data_dir)
    location = create_temp_folder(spark, "tables")
    database = f"retail_{uuid.uuid4().hex}"
    create_tables(spark, export, location, database)
    create_tables(spark, export, location, database)
    column_stats = materialize(describe_tables(spark, database), "columns")
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return column_stats


def normalize_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snowflake schema tables and return each transaction with its customer location."""
    tables = snowflake.normalize(
        spark, read_shop(spark, data_dir), create_temp_folder(spark, "snowflake")
    )
    return cast_decimals_to_double(snowflake.join_transactions_with_place(tables))


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order line with its order, customer and product, partitioned by month."""
    shop = read_shop(spark, data_dir)
    target = create_temp_folder(spark, "facts")
    return cast_decimals_to_double(line_tables.publish_order_line_facts(shop, target))


def lines_with_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order line with its customer's metrics, and reconcile the two."""
    shop = read_shop(spark, data_dir)
    target = create_temp_folder(spark, "line_stats")
    return cast_decimals_to_double(
        line_tables.publish_lines_with_customer_stats(shop, target)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's address, industry and wealth segment."""
    stored = read_shop(spark, data_dir).customers
    feed = read_feeds(spark, data_dir).customers
    return history.update_customer_history(
        stored, feed, create_temp_folder(spark, "history")
    )


def orders_with_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order in the feed to its customer's segment and state as of the order date."""
    stored = read_shop(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    return history.orders_with_segment_as_of(
        stored.customers, feeds.customers, feeds.orders
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue summary, then refresh the months affected by the feeds."""
    stored = read_shop(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    target = create_temp_folder(spark, "summary")
    revenue_summary.create_summary(spark, stored, target)
    return cast_decimals_to_double(
        revenue_summary.refresh_summary(spark, stored, feeds, target)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct buyers from persisted daily sketches."""
    sketches = update_buyer_sketches(
        read_shop(spark, data_dir), create_temp_folder(spark, "sketches")
    )
    return estimates.approx_active_customers(sketches)


def retail_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sixteen standard retail reports and return the row count of each."""
    return reports.run_retail_reports(
        spark, data_dir, create_temp_folder(spark, "retail_reports")
    )


def hotel_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hotel's CSV files into a typed table and return the bookings."""
    folder = create_temp_folder(spark, "hotel_load")
    write_booking_files(read_booking_csv_lines(spark, data_dir), f"{folder}/delivered")
    return cast_decimals_to_double(
        reports.load_bookings(spark, f"{folder}/delivered", folder)
    )


def hotel_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hotel's six reports from its CSV files, with a control total for each."""
    folder = create_temp_folder(spark, "hotel_analysis")
    write_booking_files(read_booking_csv_lines(spark, data_dir), f"{folder}/delivered")
    return reports.run_hotel_analysis(spark, f"{folder}/delivered", f"{folder}/study")
