"""Shared filters, metrics and joins for the retail reports."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from spokehouse.operators.skew import can_broadcast, lookup, with_measured_size
from spokehouse.sources.datasets import Shop

APPROVED = "Approved"
INDUSTRY_COLUMN = "job_industry_category"
CUSTOMER_IDENTITY_COLUMNS = ["customer_id", "first_name", "last_name"]

# Whether purchase metrics are computed per order or per order line.
Grain = Literal["order", "line"]


def is_order_grain(grain: Grain) -> bool:
    if grain not in ("order", "line"):
        raise ValueError(f"grain must be 'order' or 'line', not {grain!r}")
    return grain == "order"


def is_approved() -> Column:
    return col("order_status") == APPROVED


def is_approved_online() -> Column:
    return is_approved() & col("online_order")


def is_living() -> Column:
    return col("deceased_indicator") == "N"


def line_revenue() -> Column:
    """Quantity times the price at sale, not the current catalogue price. Negative for returns."""
    return col("quantity") * col("item_list_price_at_sale")


def line_cost() -> Column:
    return col("quantity") * col("item_standard_cost_at_sale")


def filter_attributed_orders(orders: DataFrame) -> DataFrame:
    """Return approved orders with a non-null customer id and order date."""
    return orders.filter(is_approved()).dropna(subset=["customer_id", "order_date"])


def compute_order_amounts(lines: DataFrame) -> DataFrame:
    """Sum line revenue per order. The total is null if all of its line amounts are null."""
    return lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("order_amount"))


def join_order_amounts(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``order_amount``, which is null if no line has an amount.

    An inner join drops orders without lines. Lines are pre-aggregated to one row per order, so
    large orders do not skew the join.
    """
    return orders.join(compute_order_amounts(lines), "order_id", how)


def join_order_amounts_for_subset(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Like :func:`join_order_amounts`, but optimized for a small subset of orders.

    If the order ids can be broadcast, a semi join drops all other lines before the shuffle.
    """
    orders = with_measured_size(orders)
    order_ids = orders.select("order_id")
    if can_broadcast(order_ids):
        lines = lines.join(broadcast(order_ids), "order_id", "left_semi")
    return join_order_amounts(orders, lines)


def join_customers(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to customers. Like the two joins below, this handles skewed join keys."""
    return lookup(orders, customers, "customer_id", how, spread_by="order_id")


def join_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    return lookup(lines, orders, "order_id", how, spread_by="order_item_id")


def join_products(
    lines: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(lines, products, "product_id", how, spread_by="order_item_id")


def join_orders_and_products(
    lines: DataFrame, orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each order line to its order and product, returning one row per line.

    Callers should first prune ``orders`` and ``products`` to the rows and columns they need.
    """
    with_products = join_products(lines, products, how)
    return lookup(
        with_products,
        orders,
        "order_id",
        how,
        spread_by="order_item_id",
        keys_from=lines,
    )


def get_approved_lines(shop: Shop, *order_columns: Column | str) -> DataFrame:
    """Return the lines of approved orders, joined with the given order columns."""
    approved_orders = shop.orders.filter(is_approved()).select(
        "order_id", *order_columns
    )
    return join_orders(shop.lines, approved_orders)
