"""Customer spending metrics and revenue rankings, computed over orders of every status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, lit, pmod

from spokehouse.functions.numbers import coalesce_zero, safe_divide
from spokehouse.operators.ranking import (
    add_global_row_number,
    top_and_bottom_k,
    top_k_per_group,
)
from spokehouse.retail import sales
from spokehouse.retail.sales import CUSTOMER_IDENTITY_COLUMNS, Grain
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.datasets import Shop

# Aggregate functions that roll order-level metrics up to the customer level.
_METRIC_AGGREGATORS = {
    "total": F.sum,
    "largest": F.max,
    "smallest": F.min,
    "n_amounts": F.sum,
    "n_orders": F.sum,
}


def customer_stats(shop: Shop, *, grain: Grain = "order") -> DataFrame:
    """Return the total, max, min and mean purchase amount and the order count per customer.

    Metrics with no underlying amounts default to 0. Orders without lines are counted. Rows are
    sorted by revenue, then order count, both descending.
    """
    return _sort_customer_stats(compute_unsorted_customer_stats(shop, grain))


def compute_unsorted_customer_stats(shop: Shop, grain: Grain) -> DataFrame:
    """Compute :func:`customer_stats` without the final sort, for downstream processing."""
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATORS.items()
    ]
    metrics = _compute_order_metrics(shop, grain).groupBy("customer_id").agg(*agg_exprs)
    return _join_metrics_to_customers(shop, metrics, grain)


def customer_stats_by_window(shop: Shop, *, grain: Grain = "order") -> DataFrame:
    """Compute :func:`customer_stats` with window functions, as a cross-check.

    Partitioning by customer alone would send all of a customer's orders to one task. To avoid
    that skew, the first window aggregates per salt bucket and the second merges the partial results.
    """
    salt = pmod(F.hash("order_id"), get_shuffle_partitions(shop.orders.sparkSession))
    metrics = _compute_order_metrics(shop, grain).withColumn("salt", salt)
    for partition_keys in (["customer_id", "salt"], ["customer_id"]):
        window = Window.partitionBy(*partition_keys)
        agg_exprs = {
            name: agg_fn(name).over(window)
            for name, agg_fn in _METRIC_AGGREGATORS.items()
        }
        is_first = col("order_id") == F.min("order_id").over(window)
        metrics = metrics.withColumns({**agg_exprs, "is_first": is_first}).filter(
            "is_first"
        )
    return _sort_customer_stats(_join_metrics_to_customers(shop, metrics, grain))


def compute_customer_revenue(shop: Shop) -> DataFrame:
    """Return all customers with their ``total_revenue``, defaulting to 0."""
    totals = (
        sales.join_order_amounts(shop.orders, shop.lines)
        .groupBy("customer_id")
        .agg(F.sum("order_amount").alias("total_revenue"))
    )
    customer_totals = shop.customers.join(totals, "customer_id", "left")
    return customer_totals.withColumn("total_revenue", coalesce_zero("total_revenue"))


def revenue_extremes(shop: Shop, *, k: int = 3) -> DataFrame:
    """Return the bottom ``k`` and top ``k`` customers by revenue."""
    revenue = compute_customer_revenue(shop).select(
        *CUSTOMER_IDENTITY_COLUMNS, "total_revenue"
    )
    extremes = top_and_bottom_k(revenue, "total_revenue", k, key="customer_id")
    return extremes.orderBy("total_revenue", "customer_id")


def top_customers_per_segment(shop: Shop, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by revenue per wealth segment, breaking ties by lowest id."""
    revenue = compute_customer_revenue(shop).select(
        *CUSTOMER_IDENTITY_COLUMNS, "wealth_segment", "total_revenue"
    )
    top_customers = top_k_per_group(
        revenue, ["wealth_segment"], _order_by_revenue_desc(), k, "segment_rank"
    )
    return top_customers.orderBy(asc_nulls_last("wealth_segment"), "segment_rank")


def customer_revenue_rank(shop: Shop) -> DataFrame:
    """Rank all customers by ascending and descending revenue, breaking ties by lowest id."""
    revenue = compute_customer_revenue(shop).select("customer_id", "total_revenue")
    ranked_asc = add_global_row_number(
        revenue, ["total_revenue", "customer_id"], "rank_asc"
    )
    return add_global_row_number(ranked_asc, _order_by_revenue_desc(), "rank_desc")


def _order_by_revenue_desc() -> list[Column]:
    return [desc("total_revenue"), asc("customer_id")]


def _sort_customer_stats(stats: DataFrame) -> DataFrame:
    return stats.orderBy(desc("total_revenue"), desc("order_count"), "customer_id")


def _compute_order_metrics(shop: Shop, grain: Grain) -> DataFrame:
    """Return one row per order with the metrics listed in ``_METRIC_AGGREGATORS``."""
    if sales.is_order_grain(grain):
        amount = col("order_amount")
        metrics = sales.join_order_amounts(shop.orders, shop.lines, "left").withColumns(
            {
                "total": amount,
                "largest": amount,
                "smallest": amount,
                "n_amounts": amount.isNotNull().cast("long"),
            }
        )
    else:
        line_amounts = shop.lines.withColumn("amount", sales.line_revenue())
        per_order = line_amounts.groupBy("order_id").agg(
            F.sum("amount").alias("total"),
            F.max("amount").alias("largest"),
            F.min("amount").alias("smallest"),
            count("amount").alias("n_amounts"),
        )
        metrics = shop.orders.join(per_order, "order_id", "left")
    return metrics.withColumn("n_orders", lit(1)).select(
        "customer_id", "order_id", *_METRIC_AGGREGATORS
    )


def _join_metrics_to_customers(
    shop: Shop, metrics: DataFrame, grain: Grain
) -> DataFrame:
    return shop.customers.join(metrics, "customer_id", "left").select(
        *CUSTOMER_IDENTITY_COLUMNS,
        coalesce_zero("total").alias("total_revenue"),
        coalesce_zero("largest").alias(f"max_{grain}"),
        coalesce_zero("smallest").alias(f"min_{grain}"),
        coalesce_zero("n_orders").alias("order_count"),
        coalesce_zero(safe_divide(col("total"), col("n_amounts"))).alias(
            f"avg_{grain}"
        ),
    )
