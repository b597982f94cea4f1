"""Approximate aggregations that use bounded-size sketches to avoid shuffling every key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    sequence,
    when,
    year,
)

from spokehouse.operators.intervals import build_date_spine
from spokehouse.operators.skew import count_frequent_keys
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.retail import sales
from spokehouse.sources.datasets import Shop

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
HLL_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_brand_buyers(shop: Shop) -> DataFrame:
    """Count approved order lines and estimate their distinct buyers per brand and year."""
    orders = shop.orders.filter(sales.is_approved()).dropna(subset="customer_id")
    lines = sales.join_orders_and_products(
        shop.lines,
        orders.select(
            "order_id", "customer_id", year("order_date").alias("order_year")
        ),
        shop.products.select("product_id", "brand"),
    )
    return lines.groupBy("brand", "order_year").agg(
        count("*").alias("n_lines"),
        _estimate_distinct_count(_build_buyer_sketch()).alias("approx_buyers"),
    )


def build_daily_buyer_sketches(shop: Shop) -> DataFrame:
    """Build one storable row per day with the approved order count and a ``buyers`` HLL sketch."""
    return (
        sales.filter_attributed_orders(shop.orders)
        .groupBy("order_date")
        .agg(count("*").alias("n_orders"), _build_buyer_sketch().alias("buyers"))
    )


def approx_active_customers(
    sketches: DataFrame, *, period: Period = REPORTING_YEARS, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing window ending on that day.

    Uses only the output of :func:`build_daily_buyer_sketches`.
    """
    window_end_dates = sequence("order_date", date_add("order_date", trailing_days - 1))
    is_same_day = col("order_date") == col("calendar_dt")
    active_counts = (
        sketches.filter(period.starting_earlier(trailing_days - 1).holds("order_date"))
        .withColumn("calendar_dt", explode(window_end_dates))
        .groupBy("calendar_dt")
        .agg(
            F.max(when(is_same_day, col("n_orders"))).alias("n_orders"),
            F.max(when(is_same_day, _estimate_distinct_count(col("buyers")))).alias(
                "buyers_1d"
            ),
            _estimate_distinct_count(hll_union_agg("buyers")).alias(
                f"buyers_{trailing_days}d"
            ),
        )
    )
    return (
        build_date_spine(sketches.sparkSession, period)
        .join(active_counts, "calendar_dt", "left")
        .fillna(0)
    )


def approx_order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate the p50, p90 and p99 of approved order amounts per segment and channel."""
    orders = sales.join_customers(
        shop.orders.filter(sales.is_approved()),
        shop.customers.select("customer_id", "wealth_segment"),
    )
    amount = col("order_amount").cast("double")
    quantiles = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        sales.join_order_amounts(orders, shop.lines)
        .dropna(subset="order_amount")
        .groupBy("wealth_segment", "online_order")
        .agg(
            count("*").alias("n_orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_products(shop: Shop, *, min_pct: float = 1) -> DataFrame:
    """Return products on at least ``min_pct`` percent of the order lines with a non-null product.

    A frequent-items sketch selects the candidates, and only those are then counted exactly.
    """
    counts = count_frequent_keys(shop.lines, "product_id", min_pct)
    return counts.withColumnsRenamed(
        {"n_rows": "approx_lines", "n_keyed": "total_lines"}
    )


def _build_buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count deterministically, regardless of row order or partitioning.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on its registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
