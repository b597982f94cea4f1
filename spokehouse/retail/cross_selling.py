"""Market basket analysis. A basket is the set of items in an approved order, ignoring quantity."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    collect_set,
    count_distinct,
)

from spokehouse.operators.baskets import (
    build_basket_members,
    find_frequent_pairs,
    count_neighbours,
)
from spokehouse.operators.centrality import basket_pagerank
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.retail import sales
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize


def products_bought_together(shop: Shop, *, min_orders: int = 3) -> DataFrame:
    """Return product pairs sharing at least ``min_orders`` baskets, with confidence and lift."""
    basket_items = _build_product_baskets(shop)
    n_baskets = basket_items.agg(count_distinct("basket")).scalar()
    n_shared = col("n_shared")
    return find_frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        n_shared.alias("n_orders"),
        (n_shared / col("n_a")).alias("confidence_ab"),
        (n_shared / col("n_b")).alias("confidence_ba"),
        (n_shared / col("n_a") * n_baskets / col("n_b")).alias("lift"),
    )


def product_copurchase_rank(
    shop: Shop, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    basket_items = _build_product_baskets(shop)
    neighbour_counts, scores = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(count_neighbours(basket_items), "neighbours"),
        lambda: basket_pagerank(basket_items, iterations, damping),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def frequent_brand_sets(
    shop: Shop, *, min_support: Fraction = Fraction(1, 200), min_orders: int = 5
) -> DataFrame:
    """Return the frequent brand itemsets that meet both ``min_support`` and ``min_orders``.

    A brand with fewer order lines than the threshold cannot be in a frequent itemset. Such brands
    are pruned before each basket is collected into an array, which bounds the array size
    regardless of order size.
    """
    approved_orders = shop.orders.filter(sales.is_approved())
    branded_products = shop.products.filter(col("brand") != "").select(
        "product_id", "brand"
    )
    lines = sales.join_products(shop.lines, branded_products).select(
        "order_id", "brand", "order_item_id"
    )
    lines = materialize(lines, "brands")
    n_baskets = (
        lines.select("order_id")
        .distinct()
        .join(approved_orders, "order_id", "left_semi")
        .count()
    )
    threshold = max(math.ceil(min_support * n_baskets), min_orders)

    frequent_brands = with_measured_size(
        lines.groupBy("brand").count().filter(col("count") >= threshold)
    )
    baskets = materialize(
        lookup(lines, frequent_brands, "brand", "left_semi", spread_by="order_item_id")
        .groupBy("order_id")
        .agg(collect_set("brand").alias("items"))
        .join(approved_orders, "order_id", "left_semi")
        .select("items"),
        "baskets",
    )
    # FPGrowth converts minSupport to a count by rounding up; subtract 0.5 to absorb float error.
    adjusted_support = min((threshold - 0.5) / max(baskets.count(), 1), 1.0)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets.select(
            array_join(array_sort("items"), " | ").alias("brands"),
            array_size("items").alias("n_brands"),
            col("freq").alias("n_orders"),
            (col("freq") / max(n_baskets, 1)).alias("support"),
        )
    )


def _build_product_baskets(shop: Shop) -> DataFrame:
    approved_orders = shop.orders.filter(sales.is_approved())
    return build_basket_members(
        shop.lines, "order_id", "product_id", among=approved_orders
    )
