"""Reconciliation checks on stored order lines for revenue that reports omit or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from spokehouse.functions.numbers import coalesce_zero
from spokehouse.retail import sales
from spokehouse.schemas import ORDER_ITEMS
from spokehouse.sources.datasets import Shop


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Aggregate order line counts and revenue by whether the monthly revenue report includes them.

    A line's ``outcome`` is the first match among ``no_order`` (its order is null or unknown),
    ``not_approved``, ``no_customer`` and ``reported``. The ``reported`` revenue equals the report
    total, and the other outcomes account for the difference from the table total.
    """
    known_customers = shop.customers.select("customer_id", lit(True).alias("is_known"))
    outcome = (
        when(~sales.is_approved().eqNullSafe(True), "not_approved")
        .when(isnull("is_known"), "no_customer")
        .otherwise("reported")
    )
    orders = sales.join_customers(shop.orders, known_customers, "left").withColumn(
        "outcome", outcome
    )
    return (
        shop.lines.groupBy("order_id")
        .agg(count("*").alias("n_lines"), F.sum(sales.line_revenue()).alias("revenue"))
        .join(orders, "order_id", "left")
        .fillna({"outcome": "no_order"})
        .groupBy("outcome")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def repeated_order_lines(shop: Shop) -> DataFrame:
    """Find suspected duplicates: lines of the same order that differ only in their ID.

    The reports count every duplicate. ``surplus_revenue`` is the revenue from all but the first
    occurrence, or null if the line has no amount.
    """
    surplus_revenue = (col("n_copies") - 1) * sales.line_revenue()
    return (
        shop.lines.filter(isnotnull("order_id"))
        .groupBy(*ORDER_ITEMS.columns[1:])
        .agg(
            F.min("order_item_id").alias("first_item_id"), count("*").alias("n_copies")
        )
        .filter(col("n_copies") > 1)
        .withColumn("surplus_revenue", surplus_revenue)
        .select(
            "first_item_id", "order_id", "product_id", "n_copies", "surplus_revenue"
        )
    )
