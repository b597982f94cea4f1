"""Run retail reports on an export directory with default parameters, returning money as doubles."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.retail import (
    audiences,
    brands,
    cross_selling,
    estimates,
    identity,
    loyalty,
    revenue,
    spending,
)
from spokehouse.sources.datasets import read_shop


def premium_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands that sold at least 1,000 units of products costing above 1,500."""
    return brands.premium_brands(read_shop(spark, data_dir))


def exclusive_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands bought by financial services customers but never by IT customers."""
    return brands.exclusive_brands(read_shop(spark, data_dir))


def brand_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved online orders from IT customers per brand, including zero counts."""
    return brands.brand_online_orders(read_shop(spark, data_dir))


def brand_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue, cost and margin by product line, brand and year."""
    return cast_decimals_to_double(
        brands.brand_margin_rollup(read_shop(spark, data_dir))
    )


def customers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each industry, largest first."""
    return audiences.customers_by_industry(read_shop(spark, data_dir))


def senior_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers aged 36 or older with a senior title in IT or a lead title in finance."""
    return audiences.senior_professionals(read_shop(spark, data_dir))


def top_online_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 affluent living customers by online purchases of the featured brands."""
    return audiences.top_online_buyers(read_shop(spark, data_dir))


def lapsed_car_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return living car owners outside the mass segment with no approved online order for a year."""
    return audiences.lapsed_car_owners(read_shop(spark, data_dir))


def top_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IT customers who bought at least two of the five most expensive Road products."""
    return audiences.top_product_buyers(read_shop(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IT and health customers with 3+ orders and over 10,000 spent in early 2017."""
    return cast_decimals_to_double(
        audiences.high_value_customers(read_shop(spark, data_dir))
    )


def monthly_industry_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved order revenue by month and customer industry."""
    return cast_decimals_to_double(
        revenue.monthly_industry_revenue(read_shop(spark, data_dir))
    )


def daily_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved online orders and distinct buyers per day from 1 to 9 April 2017."""
    return revenue.daily_online_orders(read_shop(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product line with a 7-day moving average and year-to-date total."""
    return cast_decimals_to_double(
        revenue.daily_revenue_trend(read_shop(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(
        revenue.product_abc_classes(read_shop(spark, data_dir))
    )


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue, order count and max, min and mean order amount."""
    return cast_decimals_to_double(spending.customer_stats(read_shop(spark, data_dir)))


def customer_stats_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue, order count and max, min and mean line amount."""
    return cast_decimals_to_double(
        spending.customer_stats(read_shop(spark, data_dir), grain="line")
    )


def customer_stats_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-grain customer statistics with window functions, as a cross-check."""
    return cast_decimals_to_double(
        spending.customer_stats_by_window(read_shop(spark, data_dir))
    )


def customer_stats_window_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-grain customer statistics with window functions, as a cross-check."""
    shop = read_shop(spark, data_dir)
    return cast_decimals_to_double(
        spending.customer_stats_by_window(shop, grain="line")
    )


def revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom three and top three customers by revenue."""
    return cast_decimals_to_double(
        spending.revenue_extremes(read_shop(spark, data_dir))
    )


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue in each wealth segment."""
    return cast_decimals_to_double(
        spending.top_customers_per_segment(read_shop(spark, data_dir))
    )


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every customer by revenue in both ascending and descending order."""
    return cast_decimals_to_double(
        spending.customer_revenue_rank(read_shop(spark, data_dir))
    )


def second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's second order and its amount."""
    return cast_decimals_to_double(
        loyalty.nth_purchase(read_shop(spark, data_dir), n=2)
    )


def second_purchase_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's second order line, which may be part of their first order."""
    return cast_decimals_to_double(
        loyalty.nth_purchase_line(read_shop(spark, data_dir), n=2)
    )


def max_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest gap in days between consecutive orders."""
    return loyalty.max_order_gap(read_shop(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate for each first-purchase cohort."""
    return loyalty.cohort_retention(read_shop(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        loyalty.customer_rfm_scores(read_shop(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three orders, with confidence and lift."""
    return cross_selling.products_bought_together(read_shop(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return cross_selling.product_copurchase_rank(read_shop(spark, data_dir))


def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand itemsets that appear in at least 0.5 percent of orders."""
    return cross_selling.frequent_brand_sets(read_shop(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts by matching on name plus date of birth or address."""
    return identity.duplicate_customer_groups(read_shop(spark, data_dir))


def approx_brand_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per brand and year."""
    return estimates.approx_brand_buyers(read_shop(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per segment and channel."""
    return estimates.approx_order_value_quantiles(read_shop(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on at least 1 percent of order lines, using a frequent-items sketch."""
    return estimates.approx_frequent_products(read_shop(spark, data_dir))
