"""Denormalized tables with one row per order line."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import (
    cast_decimals_to_double,
    coalesce_zero,
    safe_divide,
)
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN
from spokehouse.retail.spending import compute_unsorted_customer_stats
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize, write_table

logger = logging.getLogger(__name__)

_CUSTOMER_ATTRIBUTES = [INDUSTRY_COLUMN, "wealth_segment", "state"]
_PRODUCT_ATTRIBUTES = ["brand", "product_line"]
_METRIC_COLUMNS = ["total_revenue", "max_line", "min_line", "avg_line", "order_count"]


def order_line_facts(shop: Shop) -> DataFrame:
    """Left-join each order line to its order, customer and product; missing parents give nulls."""
    customers = shop.customers.select("customer_id", *_CUSTOMER_ATTRIBUTES)
    orders = sales.join_customers(shop.orders, customers, "left")
    products = shop.products.select("product_id", *_PRODUCT_ATTRIBUTES)
    return sales.join_orders_and_products(shop.lines, orders, products, "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "order_date",
        month_start("order_date").alias("month_start"),
        "order_status",
        "online_order",
        "customer_id",
        *_CUSTOMER_ATTRIBUTES,
        *_PRODUCT_ATTRIBUTES,
        sales.line_revenue().alias("revenue"),
        sales.line_cost().alias("line_cost"),
    )


def publish_order_line_facts(shop: Shop, target: str) -> DataFrame:
    """Overwrite ``<target>/order_line_facts``, partitioned by month, with decimal amounts."""
    return write_table(
        order_line_facts(shop), f"{target}/order_line_facts", ["month_start"]
    )


def lines_with_customer_stats(shop: Shop, stats: DataFrame) -> DataFrame:
    """Join each order line of a known customer to that customer's line-level ``stats``.

    Uses a join because a window would move all of a customer's lines into one task. The metrics
    are for display rather than aggregation, so they are cast to doubles, at a third of the size.
    """
    metrics = cast_decimals_to_double(stats.select("customer_id", *_METRIC_COLUMNS))
    orders = sales.join_customers(
        shop.orders.select("order_id", "customer_id"), metrics
    )
    amount = sales.line_revenue().alias("line_amount")
    lines = sales.join_orders(shop.lines, orders)
    return lines.select(
        "order_item_id", "order_id", "customer_id", amount, *_METRIC_COLUMNS
    )


def publish_lines_with_customer_stats(shop: Shop, target: str) -> DataFrame:
    """Write the order lines with their customer metrics to ``lines``, reconcile and return them.

    Mismatches with the per-customer report are written to ``differences`` and logged.
    """
    stats = materialize(compute_unsorted_customer_stats(shop, "line"), "stats")
    lines = write_table(lines_with_customer_stats(shop, stats), f"{target}/lines")
    n_mismatches = write_table(
        reconcile_customer_stats(lines, stats), f"{target}/differences"
    ).count()
    if n_mismatches:
        logger.warning(
            "%d customers disagree with their lines; see %s", n_mismatches, target
        )
    return lines


def reconcile_customer_stats(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Return customers whose stored or recomputed metrics in ``lines`` differ from ``stats``."""
    amount = col("line_amount")
    agg_exprs = {
        "total_revenue": F.sum(amount),
        "max_line": F.max(amount),
        "min_line": F.min(amount),
        "avg_line": safe_divide(F.sum(amount), count(amount)),
    }
    actual = lines.groupBy("customer_id", *_METRIC_COLUMNS).agg(
        *[
            expr.cast("double").alias(f"recomputed_{name}")
            for name, expr in agg_exprs.items()
        ]
    )
    expected = cast_decimals_to_double(stats).select(
        "customer_id", struct(*_METRIC_COLUMNS).alias("reported")
    )
    stored_matches = isnull("order_count") | struct(*_METRIC_COLUMNS).eqNullSafe(
        col("reported")
    )
    recomputed_matches = lit(True)
    for name in agg_exprs:
        recomputed_matches &= coalesce_zero(f"recomputed_{name}").eqNullSafe(
            col(f"reported.{name}")
        )
    return actual.join(expected, "customer_id", "full").filter(
        ~(stored_matches & recomputed_matches)
    )
