"""Ad hoc queries on the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnotnull

from spokehouse.functions.numbers import cast_decimals_to_double
from spokehouse.operators.comparisons import filter_above_group_average
from spokehouse.operators.ranking import (
    add_global_row_number,
    top_and_bottom_k,
    top_k_per_group,
)
from spokehouse.retail import sales
from spokehouse.retail.audiences import FEATURED_BRANDS
from spokehouse.sources.datasets import read_shop


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-facing price list, which excludes costs."""
    price = col("list_price").cast("double").alias("price")
    return read_shop(spark, data_dir).products.select(
        "product_id", "brand", "product_line", price
    )


def price_list_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list sorted by product line, then by descending price, with nulls last."""
    sort_cols = [asc_nulls_last("product_line"), desc_nulls_last("price"), "product_id"]
    return price_list(spark, data_dir).orderBy(*sort_cols)


def featured_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list for the featured brands."""
    return price_list(spark, data_dir).filter(col("brand").isin(*FEATURED_BRANDS))


def branded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list, excluding products with a null or empty brand."""
    return price_list(spark, data_dir).filter(isnotnull("brand") & (col("brand") != ""))


def brand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product lines of each brand."""
    return (
        read_shop(spark, data_dir).products.select("brand", "product_line").distinct()
    )


def price_range_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price per product line."""
    by_line = price_list(spark, data_dir).groupBy("product_line")
    return by_line.agg(
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")
    )


def above_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the mean of their product line."""
    prices_df = read_shop(spark, data_dir).products.select(
        "product_id", "product_line", "list_price"
    )
    return cast_decimals_to_double(
        filter_above_group_average(
            prices_df, "product_line", "list_price", "product_id"
        )
    )


def dearest_per_line(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most expensive products in each product line."""
    sort_cols = [desc_nulls_last("price"), "product_id"]
    return top_k_per_group(
        price_list(spark, data_dir), ["product_line"], sort_cols, k, "price_rank"
    )


def price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by price, in both ascending and descending order."""
    prices_df = price_list(spark, data_dir).select("product_id", "price")
    ranked_df = add_global_row_number(
        prices_df, [asc_nulls_last("price"), "product_id"], "from_cheapest"
    )
    return add_global_row_number(
        ranked_df, [desc_nulls_last("price"), "product_id"], "from_dearest"
    )


def margin_extremes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` products by unit margin."""
    unit_margin = (col("list_price") - col("standard_cost")).alias("unit_margin")
    margins_df = (
        read_shop(spark, data_dir).products.select("product_id", unit_margin).dropna()
    )
    return cast_decimals_to_double(
        top_and_bottom_k(margins_df, "unit_margin", k, key="product_id")
    )


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue for each product id in the order lines."""
    by_product = read_shop(spark, data_dir).lines.groupBy("product_id")
    revenue = F.sum(sales.line_revenue()).cast("double")
    return by_product.agg(F.sum("quantity").alias("units"), revenue.alias("revenue"))


def catalogue_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price list with each product's sales, which are null for unsold products."""
    return price_list(spark, data_dir).join(
        sales_by_product(spark, data_dir), "product_id", "left"
    )


def returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that were returned at least once."""
    returns_df = read_shop(spark, data_dir).lines.filter(col("quantity") < 0)
    returned_ids_df = returns_df.select("product_id").distinct()
    return price_list(spark, data_dir).join(returned_ids_df, "product_id", "left_semi")
