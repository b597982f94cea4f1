"""Batch jobs that write the retail and hotel reports.

Each report overwrites its own directory, and Spark writes a ``_SUCCESS`` marker on completion.
An interrupted run can therefore be safely rerun.
"""

import fnmatch
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spokehouse.functions.numbers import cast_decimals_to_double, coalesce_zero
from spokehouse.hotel import demand, occupancy, stays
from spokehouse.hotel import revenue as hotel_revenue
from spokehouse.operators.intervals import build_date_spine
from spokehouse.operators.stacking import union_with_label
from spokehouse.periods import AS_OF, REPORTING_YEARS, Period
from spokehouse.retail import audiences, brands, loyalty, revenue, sales, spending
from spokehouse.schemas import RETAIL_TABLES, RetailTable
from spokehouse.session import cached, map_concurrently
from spokehouse.sources.booking_files import read_booking_files
from spokehouse.sources.datasets import (
    LOADED_BOOKINGS_DIR,
    Shop,
    read_shop,
    resolve_table_path,
)
from spokehouse.sources.parquet import write_table

# Glob patterns for the columns summed into each hotel report's control total.
_CONTROL_TOTAL_COLUMNS = {
    "average_stay": "mean_booked_nights",
    "top_cancellation_months": "cancelled_pct",
    "average_lead_time": "mean_lead_time_days",
    "segment_revenue_pivot": "revenue_*",
    "top_repeat_guests": "revenue_pct",
    "daily_occupancy": "total_guests",
    "calendar": "",
}


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has a type mismatch."""


def retail_reports(as_of: date = AS_OF) -> dict[str, Callable[[Shop], DataFrame]]:
    """Return the standard retail report functions, keyed by report name."""
    return {
        "premium_brands": brands.premium_brands,
        "daily_online_orders": revenue.daily_online_orders,
        "senior_professionals": partial(audiences.senior_professionals, as_of=as_of),
        "exclusive_brands": brands.exclusive_brands,
        "top_online_buyers": audiences.top_online_buyers,
        "lapsed_car_owners": partial(audiences.lapsed_car_owners, as_of=as_of),
        "top_product_buyers": audiences.top_product_buyers,
        "high_value_customers": audiences.high_value_customers,
        "customers_by_industry": audiences.customers_by_industry,
        "monthly_industry_revenue": revenue.monthly_industry_revenue,
        "brand_online_orders": brands.brand_online_orders,
        "customer_stats": spending.customer_stats,
        "revenue_extremes": spending.revenue_extremes,
        "second_purchase": loyalty.nth_purchase,
        "max_order_gap": loyalty.max_order_gap,
        "top_customers_per_segment": spending.top_customers_per_segment,
    }


def run_retail_reports(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    as_of: date = AS_OF,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Write the named reports (default: all) to ``<target>/<name>`` and return their row counts.

    ``source`` is an export directory or the target of a load. Its schemas are validated first.
    """
    reports = retail_reports(as_of)
    unknown = sorted(set(names or ()) - set(reports))
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {sorted(reports)}")
    map_concurrently(
        spark, lambda table: validate_schema(spark, source, table), RETAIL_TABLES
    )

    shop = read_shop(spark, source)
    selected_reports = {name: partial(reports[name], shop) for name in names or reports}
    # Cache the per-order amounts, which several reports reuse.
    with cached(sales.compute_order_amounts(shop.lines)):
        report_dfs = _publish_reports(spark, selected_reports, target)
    row_counts = {
        name: df.agg(count("*").alias("n_rows")) for name, df in report_dfs.items()
    }
    return union_with_label(row_counts, "report_name")


def validate_schema(spark: SparkSession, folder: str, table: RetailTable) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type.

    Reading with the declared schema would otherwise silently fill a missing column with nulls.
    """
    actual_schema = spark.read.parquet(resolve_table_path(spark, folder, table)).schema
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatched = [
        field for field in table.fields if actual_types.get(field.name) != field.type
    ]
    if mismatched:
        expected = ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in mismatched
        )
        raise SchemaError(f"table {table.name} must have the columns {expected}")


def load_bookings(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Overwrite the typed table ``<target>/bookings`` with the CSV files in ``source``."""
    bookings = read_booking_files(spark, source, sep)
    with_nights = bookings.withColumn("booked_total_nights", stays.total_nights())
    return write_table(with_nights, f"{target}/{LOADED_BOOKINGS_DIR}")


def run_hotel_analysis(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    period: Period = REPORTING_YEARS,
    capacity: int = stays.CAPACITY,
    sep: str = ",",
) -> DataFrame:
    """Load the CSV files in ``source`` and write the bookings, a calendar and six reports.

    The cancellation ranking covers the last year of ``period``. Returns each report's row count
    and a control total of its main measure, which can be used to reconcile two runs.
    """
    bookings = load_bookings(spark, source, target, sep)
    reports = {
        "average_stay": lambda: demand.average_stay(bookings),
        "top_cancellation_months": lambda: demand.top_cancellation_months(
            bookings, year=period.last.year
        ),
        "average_lead_time": lambda: demand.average_lead_time(bookings),
        "segment_revenue_pivot": lambda: hotel_revenue.segment_revenue_pivot(bookings),
        "top_repeat_guests": lambda: hotel_revenue.top_repeat_guests(bookings),
        "daily_occupancy": lambda: occupancy.daily_occupancy(
            bookings, period=period, capacity=capacity
        ),
        "calendar": lambda: build_date_spine(spark, period),
    }
    report_dfs = _publish_reports(spark, reports, target)
    control_totals = {
        name: _compute_control_totals(name, df) for name, df in report_dfs.items()
    }
    return union_with_label(control_totals, "report_name")


def _publish_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], target: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return write_table(cast_decimals_to_double(reports[name]()), f"{target}/{name}")

    return map_concurrently(spark, write_report, reports)


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    measures = fnmatch.filter(report.columns, _CONTROL_TOTAL_COLUMNS[name])
    # The measures have at most five decimal places, so summing them as decimals is exact.
    sums = [
        coalesce_zero(F.sum(col(measure).cast("decimal(38,5)"))) for measure in measures
    ]
    total = sum(sums, lit(0)).cast("double")
    return report.agg(count("*").alias("n_rows"), total.alias("control_total"))
