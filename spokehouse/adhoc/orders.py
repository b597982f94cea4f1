"""Ad hoc queries on orders and order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import (
    cast_decimals_to_double,
    coalesce_zero,
    safe_divide,
)
from spokehouse.operators.intervals import build_date_spine
from spokehouse.operators.ranking import nth_per_group
from spokehouse.operators.stacking import union_with_label
from spokehouse.periods import AS_OF, REPORTING_YEARS, Period
from spokehouse.quality.conform import validate_lines
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN, CUSTOMER_IDENTITY_COLUMNS
from spokehouse.schemas import ORDERS
from spokehouse.sources.datasets import read_feeds, read_shop


def orders_in_period(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEARS
) -> DataFrame:
    """Return the orders placed in the period, including its start and end dates."""
    return read_shop(spark, data_dir).orders.filter(period.holds("order_date"))


def recent_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Return the orders placed since ``months`` calendar months before ``as_of``."""
    start_date = add_months(lit(as_of), -months)
    return read_shop(spark, data_dir).orders.filter(col("order_date") >= start_date)


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each order."""
    year = F.year("order_date").alias("year")
    month = F.month("order_date").alias("month")
    return read_shop(spark, data_dir).orders.select("order_id", year, month)


def order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sales channel, or null if it was not recorded."""
    is_online = col("online_order")
    channel = when(is_online, "online").when(~is_online, "store").alias("channel")
    return read_shop(spark, data_dir).orders.select("order_id", channel)


def orders_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders of known customers, with the customer's name."""
    shop = read_shop(spark, data_dir)
    return sales.join_customers(
        shop.orders, shop.customers.select(*CUSTOMER_IDENTITY_COLUMNS)
    )


def milestone_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each customer's ``n``-th approved order, omitting customers with fewer."""
    orders_df = sales.filter_attributed_orders(read_shop(spark, data_dir).orders)
    return nth_per_group(orders_df, ["customer_id"], ["order_date", "order_id"], n)


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored orders with the valid feed records, keeping duplicates."""
    valid_feed_df = validate_lines(
        read_feeds(spark, data_dir).orders, ORDERS
    ).valid.select(*ORDERS.columns)
    dfs_by_origin = {"stored": read_shop(spark, data_dir).orders, "feed": valid_feed_df}
    return union_with_label(dfs_by_origin, "origin")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total amount, or 0 if it has no priced lines."""
    shop = read_shop(spark, data_dir)
    amount = coalesce_zero("order_amount").cast("double").alias("order_amount")
    return sales.join_order_amounts(shop.orders, shop.lines, "left").select(
        "order_id", amount
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by amount."""
    return (
        order_totals(spark, data_dir).orderBy(desc("order_amount"), "order_id").limit(k)
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per status, and how many of them have a customer id."""
    by_status = read_shop(spark, data_dir).orders.groupBy("order_status")
    return by_status.agg(
        count("*").alias("n_orders"), count("customer_id").alias("n_named")
    )


def monthly_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per year, month and status."""
    year = F.year("order_date").alias("year")
    month = F.month("order_date").alias("month")
    by_month_and_status = read_shop(spark, data_dir).orders.groupBy(
        year, month, "order_status"
    )
    return by_month_and_status.agg(count("*").alias("n_orders"))


def monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct customers who ordered in each month."""
    by_month = read_shop(spark, data_dir).orders.groupBy(
        month_start("order_date").alias("month")
    )
    return by_month.agg(count_distinct("customer_id").alias("n_buyers"))


def daily_cancellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with a cancelled order per order date, including zero counts."""
    cancelling_customer_id = when(
        col("order_status") == "Cancelled", col("customer_id")
    )
    by_date = read_shop(spark, data_dir).orders.groupBy("order_date")
    return by_date.agg(count_distinct(cancelling_customer_id).alias("n_cancellers"))


def trading_calendar(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEARS
) -> DataFrame:
    """Count the orders on each day of the period, filling days without orders with 0."""
    by_date = read_shop(spark, data_dir).orders.groupBy(
        col("order_date").alias("calendar_dt")
    )
    counts_df = by_date.agg(count("*").alias("n_orders")).filter(
        period.holds("calendar_dt")
    )
    return (
        build_date_spine(spark, period).join(counts_df, "calendar_dt", "left").fillna(0)
    )


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their order, customer and product, selecting a column from each."""
    shop = read_shop(spark, data_dir)
    orders_df = sales.join_customers(
        shop.orders, shop.customers.select("customer_id", INDUSTRY_COLUMN)
    )
    brands_df = shop.products.select("product_id", "brand")
    revenue = sales.line_revenue().cast("double").alias("revenue")
    lines_df = sales.join_orders_and_products(shop.lines, orders_df, brands_df)
    return lines_df.select(
        "order_item_id", "order_date", INDUSTRY_COLUMN, "brand", revenue
    )


def unusual_lines(spark: SparkSession, data_dir: str, bulk_from: int = 50) -> DataFrame:
    """Return anomalous order lines: returns, zero or bulk quantities, and sales below cost."""
    quantity = col("quantity")
    is_below_cost = col("item_standard_cost_at_sale") > col("item_list_price_at_sale")
    lines_df = read_shop(spark, data_dir).lines
    return cast_decimals_to_double(
        lines_df.filter((quantity <= 0) | (quantity >= bulk_from) | is_below_cost)
    )


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's margin and margin percentage; the percentage is null if the price is 0."""
    price = col("item_list_price_at_sale")
    unit_margin = price - col("item_standard_cost_at_sale")
    return read_shop(spark, data_dir).lines.select(
        "order_item_id",
        (col("quantity") * unit_margin).cast("double").alias("margin"),
        (100 * safe_divide(unit_margin, price)).alias("margin_pct"),
    )


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the line count, units and revenue across all order lines."""
    return read_shop(spark, data_dir).lines.agg(
        count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(sales.line_revenue()).cast("double").alias("revenue"),
    )
