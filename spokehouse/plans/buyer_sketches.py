"""Persisted daily sketches to estimate distinct buyers in any period without rescanning orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from spokehouse.operators.intervals import build_date_spine
from spokehouse.periods import Period
from spokehouse.retail.estimates import build_daily_buyer_sketches
from spokehouse.sources.datasets import Shop
from spokehouse.sources.keyed_table import KeyedTable


def update_buyer_sketches(
    shop: Shop, target: str, period: Period | None = None
) -> DataFrame:
    """Update and return ``<target>/buyer_sketches``, which has one row per day.

    If ``period`` is given, only its orders are read and other days are left unchanged. A new
    table is always built from all orders.
    """
    spark = shop.orders.sparkSession
    all_sketches = build_daily_buyer_sketches(shop)
    table = KeyedTable(
        spark, f"{target}/buyer_sketches", all_sketches.schema, "order_date", year
    )
    if period is None or not table.exists():
        table.replace(all_sketches)
    else:
        sketches = all_sketches.filter(period.holds("order_date"))
        # A day whose orders were all cancelled still needs a row to overwrite its stale sketch.
        updates = (
            build_date_spine(spark, period)
            .toDF("order_date")
            .join(sketches, "order_date", "left")
        )
        table.upsert(updates)
    return table.read()
