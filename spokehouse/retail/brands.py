"""Brand reports: sales volume, buyer industries and margins."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    desc,
    grouping,
    year,
)

from spokehouse.functions.numbers import safe_divide
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN
from spokehouse.sources.datasets import Shop


def premium_brands(
    shop: Shop,
    *,
    min_cost: Decimal | int = 1500,
    min_units: int = 1000,
    whole_brand: bool = False
) -> DataFrame:
    """Return brands that sold at least ``min_units`` units of products costing above ``min_cost``.

    Orders of any status are included. With ``whole_brand``, units of the brand's cheaper products
    also count, as long as it has at least one product above ``min_cost``.
    """
    units = shop.lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    is_expensive = col("standard_cost") > min_cost
    products = shop.products if whole_brand else shop.products.filter(is_expensive)
    return (
        products.join(units, "product_id", "left")
        .groupBy("brand")
        .agg(
            (bool_or(is_expensive) & (F.sum("units") >= min_units)).alias("is_premium")
        )
        .filter("is_premium")
        .select("brand")
    )


def exclusive_brands(
    shop: Shop, *, bought_by: str = "Financial Services", not_by: str = "IT"
) -> DataFrame:
    """Return brands bought by customers in the ``bought_by`` industry but never in ``not_by``.

    Orders of any status are included. Null and empty brands are ignored.
    """
    buyers = shop.customers.filter(col(INDUSTRY_COLUMN).isin(bought_by, not_by))
    orders = sales.join_customers(
        shop.orders,
        buyers.select(
            "customer_id", (col(INDUSTRY_COLUMN) == not_by).alias("rules_out")
        ),
    )
    has_excluded_buyer = bool_or("rules_out").alias("rules_out")
    lines = sales.join_orders(shop.lines, orders.select("order_id", "rules_out"))
    purchased_products = lines.groupBy("product_id").agg(has_excluded_buyer)
    return (
        purchased_products.join(shop.products.filter(col("brand") != ""), "product_id")
        .groupBy("brand")
        .agg(has_excluded_buyer)
        .filter(~col("rules_out"))
        .select("brand")
    )


def brand_online_orders(shop: Shop, *, industry: str = "IT") -> DataFrame:
    """Count distinct approved online orders from ``industry`` per brand, including zero counts."""
    buyers = shop.customers.filter(col(INDUSTRY_COLUMN) == industry).select(
        "customer_id"
    )
    orders = sales.join_customers(
        shop.orders.filter(sales.is_approved_online()), buyers, "left_semi"
    )
    # Few orders qualify, so semi-join on them first to reduce the lines before the product join.
    lines = sales.join_orders(
        shop.lines, with_measured_size(orders.select("order_id")), "left_semi"
    )
    products = shop.products.select("product_id", "brand")
    brand_lines = lookup(
        lines, products, "product_id", spread_by="order_item_id", keys_from=shop.lines
    )
    # Union in rows with a null order_id to keep brands with no orders, including the null brand.
    return (
        brand_lines.select("brand", "order_id")
        .unionByName(products.select("brand"), allowMissingColumns=True)
        .groupBy("brand")
        .agg(count_distinct("order_id").alias("online_orders_count"))
        .orderBy(desc("online_orders_count"), asc_nulls_last("brand"))
    )


def brand_margin_rollup(shop: Shop) -> DataFrame:
    """Roll up approved units, revenue, cost and margin by product line, brand and year.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a real null.
    Only lines with a quantity, price and cost count, so revenue and cost cover the same sales.
    """
    levels = ["product_line", "brand", "order_year"]
    totals = [F.sum(name).alias(name) for name in ("units", "revenue", "total_cost")]
    depth = len(levels) - sum(grouping(level).cast("int") for level in levels)
    product_totals = (
        sales.get_approved_lines(shop, year("order_date").alias("order_year"))
        .dropna(
            subset=["quantity", "item_list_price_at_sale", "item_standard_cost_at_sale"]
        )
        .withColumns(
            {
                "units": col("quantity"),
                "revenue": sales.line_revenue(),
                "total_cost": sales.line_cost(),
            }
        )
        .groupBy("product_id", "order_year")
        .agg(*totals)
    )
    # Subtracting at maximum precision would lose one digit of scale, so leave a digit of headroom.
    revenue, cost = (
        col(name).cast("decimal(37,4)") for name in ("revenue", "total_cost")
    )
    return (
        product_totals.join(shop.products, "product_id")
        .rollup(*levels)
        .agg(depth.alias("depth"), *totals)
        .select("depth", *levels, "units", "revenue", "total_cost")
        .withColumn("margin_pct", 100 * safe_divide(revenue - cost, revenue))
    )
