"""Order and revenue trends, and ABC classification of products by revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    month,
    when,
    year,
)

from spokehouse.functions.numbers import coalesce_zero, safe_divide
from spokehouse.operators.intervals import build_date_spine
from spokehouse.operators.ranking import add_running_total
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.retail import sales
from spokehouse.retail.sales import APPROVED, INDUSTRY_COLUMN
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize

ONLINE_ORDERS_PERIOD = Period(date(2017, 4, 1), date(2017, 4, 9))
MONTH_INDUSTRY_COLUMNS = ["order_year", "order_month", INDUSTRY_COLUMN]


def orders_by_month_and_industry(shop: Shop, status: str = APPROVED) -> DataFrame:
    """Return the year, month and industry of each order with ``status`` and a known customer."""
    orders = shop.orders.filter(col("order_status") == status)
    return sales.join_customers(
        orders, shop.customers.select("customer_id", INDUSTRY_COLUMN)
    ).select(
        "order_id",
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
        INDUSTRY_COLUMN,
    )


def monthly_industry_revenue(shop: Shop, *, status: str = APPROVED) -> DataFrame:
    """Sum revenue by month and customer industry. Null dates and industries form their own groups."""
    return (
        sales.join_order_amounts(orders_by_month_and_industry(shop, status), shop.lines)
        .groupBy(*MONTH_INDUSTRY_COLUMNS)
        .agg(F.sum("order_amount").alias("total_revenue"))
        .orderBy(*map(asc_nulls_last, MONTH_INDUSTRY_COLUMNS))
    )


def daily_online_orders(
    shop: Shop, *, period: Period = ONLINE_ORDERS_PERIOD, fill_days: bool = False
) -> DataFrame:
    """Count approved online orders and their distinct buyers per day.

    Days without such orders are omitted, or zero-filled if ``fill_days`` is set.
    """
    daily_counts = (
        shop.orders.filter(sales.is_approved_online() & period.holds("order_date"))
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    if fill_days:
        date_spine = build_date_spine(daily_counts.sparkSession, period).toDF(
            "order_date"
        )
        daily_counts = date_spine.join(daily_counts, "order_date", "left").fillna(0)
    return daily_counts.orderBy("order_date")


def daily_revenue_trend(shop: Shop, *, period: Period = REPORTING_YEARS) -> DataFrame:
    """Return daily approved revenue per product line with a 7-day moving average and YTD total.

    Both metrics look back before the start of ``period``. Each window holds one row per day.
    """
    lookback_start = min(
        period.starting_earlier(6).first, period.first.replace(month=1, day=1)
    )
    extended_period = Period(lookback_start, period.last)
    products = shop.products.select("product_id", "product_line").dropna()
    orders = shop.orders.filter(
        sales.is_approved() & extended_period.holds("order_date")
    )
    line_revenues = sales.join_orders_and_products(
        shop.lines,
        orders.select("order_id", col("order_date").alias("calendar_dt")),
        products,
    ).select("product_line", "calendar_dt", sales.line_revenue().alias("revenue"))
    date_spine = (
        products.select("product_line")
        .distinct()
        .withColumn("calendar_dt", extended_period.each_day())
    )

    trailing_7d_window = (
        Window.partitionBy("product_line").orderBy("calendar_dt").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("product_line", year("calendar_dt")).orderBy(
        "calendar_dt"
    )
    return (
        line_revenues.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("product_line", "calendar_dt")
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
        .withColumn(
            "revenue_7d_avg",
            F.sum("revenue").over(trailing_7d_window).cast("double") / 7,
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .filter(period.holds("calendar_dt"))
    )


def product_abc_classes(shop: Shop, *, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Return each product's share and cumulative share of approved revenue, and its ABC class.

    A product is in class A if higher-ranked products account for less than ``a_pct`` percent of
    revenue, in B if they account for less than ``b_pct``, and otherwise in C. Products without
    positive revenue are in C with null shares.
    """
    product_revenue = (
        sales.get_approved_lines(shop)
        .groupBy("product_id")
        .agg(F.sum(sales.line_revenue()).alias("revenue"))
    )
    all_products = shop.products.select("product_id").join(
        product_revenue, "product_id", "left"
    )
    products = materialize(
        all_products.withColumn("revenue", coalesce_zero("revenue")), "revenue"
    )

    revenue = col("revenue")
    running_total = col("through")
    total = col("total")
    with_revenue = products.filter(revenue > 0)
    ranked = add_running_total(
        with_revenue, [revenue.desc(), "product_id"], "revenue", "through"
    )
    preceding_revenue = running_total.cast("decimal(34,4)") - revenue.cast(
        "decimal(34,4)"
    )
    classified = ranked.withColumn(
        "total", with_revenue.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        (100 * safe_divide(revenue, total)).alias("share_pct"),
        (100 * safe_divide(running_total, total)).alias("cumulative_pct"),
        when(100 * preceding_revenue < a_pct * total, "A")
        .when(100 * preceding_revenue < b_pct * total, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
    without_revenue = products.filter(revenue <= 0).withColumn("abc_class", lit("C"))
    return classified.unionByName(without_revenue, allowMissingColumns=True)
