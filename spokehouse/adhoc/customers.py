"""Ad hoc queries on customers.

A *visit* is a day on which a customer ordered. Per-customer windows run over visits, which limits
skew: even the busiest account has at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lag,
    row_number,
)

from spokehouse.functions.dates import age_in_years, month_start
from spokehouse.functions.numbers import safe_divide
from spokehouse.periods import AS_OF
from spokehouse.retail import sales
from spokehouse.retail.sales import CUSTOMER_IDENTITY_COLUMNS
from spokehouse.sources.datasets import read_feeds, read_shop


def customers_with_title(
    spark: SparkSession, data_dir: str, start: str = "Senior"
) -> DataFrame:
    """Return customers whose job title starts with ``start`` (case-sensitive)."""
    customers_df = read_shop(spark, data_dir).customers
    return customers_df.filter(col("job_title").startswith(start)).select(
        *CUSTOMER_IDENTITY_COLUMNS, "job_title"
    )


def customer_ages(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's age in completed years."""
    age = age_in_years(col("dob"), as_of).alias("age")
    return read_shop(spark, data_dir).customers.select("customer_id", "dob", age)


def valuation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean property valuation per state."""
    mean_valuation = safe_divide(
        F.sum("property_valuation"), count("property_valuation")
    )
    return (
        read_shop(spark, data_dir)
        .customers.groupBy("state")
        .agg(mean_valuation.alias("mean_valuation"))
    )


def known_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null customer ids across the stored table and the feed."""
    stored_ids_df = read_shop(spark, data_dir).customers.select("customer_id")
    feed_ids_df = read_feeds(spark, data_dir).customers.select("customer_id")
    return stored_ids_df.unionByName(feed_ids_df).dropna().distinct()


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who never placed an order."""
    shop = read_shop(spark, data_dir)
    buyer_ids_df = shop.orders.select("customer_id").distinct()
    return shop.customers.join(buyer_ids_df, "customer_id", "left_anti").select(
        *CUSTOMER_IDENTITY_COLUMNS
    )


def lost_buyers(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Return customers with an approved order in the year before ``year`` but none in ``year``."""
    orders_df = sales.filter_attributed_orders(read_shop(spark, data_dir).orders)
    prior_year_df, current_year_df = (
        orders_df.filter(F.year("order_date") == y) for y in (year - 1, year)
    )
    return (
        prior_year_df.select("customer_id")
        .distinct()
        .subtract(current_year_df.select("customer_id").distinct())
    )


def frequent_cancellers(
    spark: SparkSession, data_dir: str, min_orders: int = 4
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders who cancelled a quarter or more."""
    return (
        read_shop(spark, data_dir)
        .orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            count_if(col("order_status") == "Cancelled").alias("n_cancelled"),
        )
        .filter(
            (col("n_orders") >= min_orders)
            & (4 * col("n_cancelled") >= col("n_orders"))
        )
    )


def order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed, using Spark SQL."""
    return spark.sql(
        """
        WITH attributed AS (SELECT customer_id FROM {orders} WHERE customer_id IS NOT NULL),
        per_customer AS (SELECT count(*) AS n_orders FROM attributed GROUP BY customer_id)
        SELECT n_orders, count(*) AS n_customers FROM per_customer GROUP BY n_orders
        """,
        orders=read_shop(spark, data_dir).orders,
    )


def customer_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's first and last order."""
    orders_df = read_shop(spark, data_dir).orders.dropna(
        subset=["customer_id", "order_date"]
    )
    lifetime_days = datediff(F.max("order_date"), F.min("order_date"))
    return orders_df.groupBy("customer_id").agg(lifetime_days.alias("lifetime_days"))


def numbered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's visits chronologically, starting at 1."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return _daily_order_counts(spark, data_dir).withColumn(
        "visit_no", row_number().over(customer_window)
    )


def previous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the date of the customer's previous visit, or null for the first."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return _daily_order_counts(spark, data_dir).withColumn(
        "previous_date", lag("order_date").over(customer_window)
    )


def visits_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the customer's total, maximum, minimum and mean orders per visit."""
    aggregations = {"total": F.sum, "highest": F.max, "lowest": F.min, "mean": avg}
    customer_window = Window.partitionBy("customer_id")
    return _daily_order_counts(spark, data_dir).withColumns(
        {
            f"{name}_orders": agg_fn("n_orders").over(customer_window)
            for name, agg_fn in aggregations.items()
        }
    )


def visits_with_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the number of distinct months in which the customer ordered."""
    active_months = collect_set(month_start("order_date")).over(
        Window.partitionBy("customer_id")
    )
    return _daily_order_counts(spark, data_dir).withColumn(
        "n_active_months", array_size(active_months).cast("long")
    )


def _daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df = (
        read_shop(spark, data_dir).orders.select("customer_id", "order_date").dropna()
    )
    return orders_df.groupBy("customer_id", "order_date").agg(
        count("*").alias("n_orders")
    )
