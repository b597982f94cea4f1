"""The two date-dependent customer audiences and their membership history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    isnotnull,
    lead,
    lit,
)

from spokehouse.functions.dates import anniversary_date
from spokehouse.operators.stacking import union_by_name, union_with_label
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.retail import audiences, sales
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import write_table


def update_audiences(
    shop: Shop,
    target: str,
    as_of: date | None = None,
    *,
    since: date = REPORTING_YEARS.first,
) -> DataFrame:
    """Write both audiences and their history as of a date (default: today); return the history.

    The output folders are ``senior_professionals``, ``lapsed_car_owners`` and ``audience_history``.
    The history is derived from birth dates and order dates rather than by diffing daily snapshots,
    so missed runs need no backfill and late-arriving orders are included.
    """
    as_of = as_of or date.today()
    orders_as_of = shop.orders.filter(col("order_date") <= as_of)
    snapshot = Shop.of(customer=shop.customers, orders=orders_as_of)
    tables = {
        "audience_history": audience_history(shop, Period(since, as_of)),
        "senior_professionals": audiences.senior_professionals(snapshot, as_of=as_of),
        "lapsed_car_owners": audiences.lapsed_car_owners(snapshot, as_of=as_of),
    }
    spark = shop.customers.sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{target}/{name}"), tables
    )
    return written["audience_history"]


def audience_history(shop: Shop, period: Period) -> DataFrame:
    """Return one row per ``audience``, customer and continuous membership interval in the period.

    ``left_on`` is exclusive, and null if membership lasts to the end of the period. Membership on
    a given day depends only on orders up to that day.
    """
    intervals = {
        "senior_professionals": _build_senior_intervals(shop),
        "lapsed_car_owners": _build_lapsed_intervals(shop, period),
    }
    return (
        union_with_label(intervals, "audience")
        .withColumn("entered_on", greatest("entered_on", lit(period.first)))
        .filter(col("entered_on") <= coalesce(date_sub("left_on", 1), lit(period.last)))
    )


def _build_senior_intervals(shop: Shop) -> DataFrame:
    eligible_from = anniversary_date(col("dob"), 12 * (audiences.SENIOR_AGE + 1))
    professionals = shop.customers.filter(audiences.has_role() & isnotnull("dob"))
    return professionals.select("customer_id", eligible_from.alias("entered_on"))


def _build_lapsed_intervals(shop: Shop, period: Period) -> DataFrame:
    """Return the intervals before each owner's first order and from each lapse to the next order.

    Each customer has at most one row per day, which bounds the window partition size.
    """
    owners = shop.customers.filter(audiences.is_target_car_owner()).select(
        "customer_id"
    )
    in_lookback = period.starting_earlier(31 * audiences.LAPSE_MONTHS).holds(
        "order_date"
    )
    orders = shop.orders.filter(sales.is_approved_online() & in_lookback)
    order_dates = (
        orders.select("customer_id", "order_date")
        .distinct()
        .join(owners, "customer_id")
    )
    window = Window.partitionBy("customer_id").orderBy(asc_nulls_first("order_date"))
    return union_by_name([owners, order_dates]).select(
        "customer_id",
        anniversary_date(date_add("order_date", 1), audiences.LAPSE_MONTHS).alias(
            "entered_on"
        ),
        lead("order_date").over(window).alias("left_on"),
    )
