"""Customer audiences selected by demographics and purchase history."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
)

from spokehouse.functions.dates import age_in_years
from spokehouse.operators.comparisons import filter_above_group_average
from spokehouse.operators.skew import with_measured_size
from spokehouse.periods import AS_OF, Period
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN, CUSTOMER_IDENTITY_COLUMNS, Grain
from spokehouse.sources.datasets import Shop

# (industry, job title prefix) pairs that identify senior roles.
SENIOR_ROLES = (("IT", "Senior"), ("Financial Services", "Lead"))
FEATURED_BRANDS = ("Giant Bicycles", "Norco Bicycles", "Trek Bicycles")
HIGH_VALUE_PERIOD = Period(date(2017, 1, 1), date(2017, 3, 1))
SENIOR_AGE = 35
LAPSE_MONTHS = 12
MASS_SEGMENT = "Mass Customer"


def has_role(roles: Sequence[tuple[str, str]] = SENIOR_ROLES) -> Column:
    """Return whether a customer matches any (industry, job title prefix) pair in ``roles``."""
    conditions = [
        (col(INDUSTRY_COLUMN) == industry) & col("job_title").startswith(title_prefix)
        for industry, title_prefix in roles
    ]
    return reduce(or_, conditions, lit(False))


def is_target_car_owner(
    exclude_segment: str = MASS_SEGMENT, living_only: bool = True
) -> Column:
    """Return whether a customer owns a car and has a non-null segment other than the excluded one."""
    is_owner = col("owns_car") & (col("wealth_segment") != exclude_segment)
    return is_owner & sales.is_living() if living_only else is_owner


def customers_by_industry(shop: Shop) -> DataFrame:
    """Count the customers in each industry, largest first."""
    return (
        shop.customers.groupBy(INDUSTRY_COLUMN)
        .agg(count("*").alias("cust_count"))
        .orderBy(desc("cust_count"), asc_nulls_last(INDUSTRY_COLUMN))
    )


def senior_professionals(
    shop: Shop,
    *,
    as_of: date = AS_OF,
    roles: Sequence[tuple[str, str]] = SENIOR_ROLES,
    older_than: int = SENIOR_AGE,
) -> DataFrame:
    """Return customers in one of ``roles`` whose age in whole years exceeds ``older_than``."""
    return (
        shop.customers.filter(has_role(roles))
        .filter(age_in_years(col("dob"), as_of) > older_than)
        .select(*CUSTOMER_IDENTITY_COLUMNS, "job_title", INDUSTRY_COLUMN)
    )


def top_online_buyers(
    shop: Shop,
    *,
    brands: Sequence[str] = FEATURED_BRANDS,
    k: int = 10,
    grain: Grain = "line",
) -> DataFrame:
    """Return the top ``k`` affluent living customers by approved online purchases of ``brands``.

    Affluent means a property valuation above the mean for the customer's state. That mean includes
    deceased customers.
    """
    brand_products = shop.products.filter(col("brand").isin(list(brands))).select(
        "product_id"
    )
    line_counts = (
        sales.join_products(shop.lines, with_measured_size(brand_products))
        .groupBy("order_id")
        .count()
    )
    n_purchases = count("*") if sales.is_order_grain(grain) else F.sum("count")
    purchase_counts = (
        line_counts.join(shop.orders.filter(sales.is_approved_online()), "order_id")
        .groupBy("customer_id")
        .agg(n_purchases.alias("order_count"))
    )
    return (
        filter_above_group_average(
            shop.customers, "state", "property_valuation", key="customer_id"
        )
        .filter(sales.is_living())
        .join(purchase_counts, "customer_id")
        .select(*CUSTOMER_IDENTITY_COLUMNS, "order_count")
        .orderBy(desc("order_count"), "customer_id")
        .limit(k)
    )


def lapsed_car_owners(
    shop: Shop,
    *,
    as_of: date = AS_OF,
    months: int = LAPSE_MONTHS,
    exclude_segment: str = MASS_SEGMENT,
    living_only: bool = True,
) -> DataFrame:
    """Return car owners with no approved online order since ``months`` months before ``as_of``.

    Customers whose segment is null or ``exclude_segment`` are excluded.
    """
    is_recent = col("order_date") >= add_months(lit(as_of), -months)
    recent_orders = shop.orders.filter(sales.is_approved_online() & is_recent)
    owners = shop.customers.filter(is_target_car_owner(exclude_segment, living_only))
    lapsed = owners.join(
        recent_orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return lapsed.select(*CUSTOMER_IDENTITY_COLUMNS)


def top_product_buyers(
    shop: Shop,
    *,
    industry: str = "IT",
    product_line: str = "Road",
    k: int = 5,
    min_products: int = 2,
    unpriced_first: bool = False,
) -> DataFrame:
    """Return customers in ``industry`` who bought the most expensive products in ``product_line``.

    Their approved orders must contain at least ``min_products`` distinct products from the top
    ``k`` by list price.
    """
    sort_desc = desc_nulls_first if unpriced_first else desc_nulls_last
    top_products = (
        shop.products.filter(col("product_line") == product_line)
        .orderBy(sort_desc("list_price"), "product_id")
        .limit(k)
        .select("product_id")
    )
    matching_lines = sales.join_products(shop.lines, top_products, "left_semi")
    buyers = (
        shop.orders.filter(sales.is_approved())
        .join(
            with_measured_size(
                matching_lines.select("order_id", "product_id").distinct()
            ),
            "order_id",
        )
        .groupBy("customer_id")
        .agg(count_distinct("product_id").alias("n_products"))
        .filter(col("n_products") >= min_products)
    )
    industry_customers = shop.customers.filter(col(INDUSTRY_COLUMN) == industry)
    return industry_customers.join(buyers, "customer_id", "left_semi").select(
        *CUSTOMER_IDENTITY_COLUMNS
    )


def high_value_customers(
    shop: Shop,
    *,
    industries: Sequence[str] = ("IT", "Health"),
    period: Period = HIGH_VALUE_PERIOD,
    min_orders: int = 3,
    revenue_above: Decimal | int = 10_000,
) -> DataFrame:
    """Return customers in ``industries`` who pass the order and revenue thresholds in ``period``.

    Only approved orders with at least one line are counted.
    """
    orders = shop.orders.filter(sales.is_approved() & period.holds("order_date"))
    high_spenders = (
        sales.join_order_amounts_for_subset(
            orders.select("order_id", "customer_id"), shop.lines
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("order_amount").alias("total_revenue"),
        )
        .filter(
            (col("order_count") >= min_orders) & (col("total_revenue") > revenue_above)
        )
    )
    return (
        shop.customers.filter(col(INDUSTRY_COLUMN).isin(list(industries)))
        .join(high_spenders, "customer_id")
        .select(
            *CUSTOMER_IDENTITY_COLUMNS, INDUSTRY_COLUMN, "order_count", "total_revenue"
        )
    )
