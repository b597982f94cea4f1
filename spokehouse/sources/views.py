"""Expose the tables as SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from spokehouse.operators.intervals import build_date_spine
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.schemas import RETAIL_TABLES
from spokehouse.sources import folders
from spokehouse.sources.datasets import (
    resolve_bookings_path,
    has_table,
    read_bookings,
    read_shop,
)


def register_views(
    spark: SparkSession, folder: str, period: Period = REPORTING_YEARS
) -> list[str]:
    """Register a temporary view for each table in ``folder`` and return the view names.

    Registers whichever of ``customer``, ``product``, ``orders``, ``order_items`` and ``bookings``
    exist in the export or load target, plus a ``calendar`` date spine covering ``period``.
    """
    shop = read_shop(spark, folder)
    views = {
        table.name: shop[table]
        for table in RETAIL_TABLES
        if has_table(spark, folder, table)
    }
    if folders.exists(spark, resolve_bookings_path(spark, folder)):
        views["bookings"] = read_bookings(spark, folder)
    views["calendar"] = build_date_spine(spark, period)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
