"""Monthly summary table of approved orders and revenue, refreshed incrementally from the feeds.

Each month has *before* metrics from the stored tables and *after* metrics with the feeds applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, year
from pyspark.sql.types import StructType

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import EXACT_DECIMAL, coalesce_zero
from spokehouse.operators.key_ranges import prefilter_by_key_range
from spokehouse.operators.stacking import union_by_name
from spokehouse.operators.versions import latest_lines
from spokehouse.quality.conform import validate_lines
from spokehouse.retail import sales
from spokehouse.schemas import DATE, ID, ORDER_ITEMS, ORDERS, RetailTable
from spokehouse.session import map_concurrently
from spokehouse.sources.datasets import Shop
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import materialize

_BEFORE_COLUMNS = ["orders_before", "revenue_before"]
_AFTER_COLUMNS = ["orders_after", "revenue_after"]
_SUMMARY_SCHEMA = (
    StructType()
    .add("month_start", DATE)
    .add("orders_before", ID)
    .add("orders_after", ID)
    .add("revenue_before", EXACT_DECIMAL)
    .add("revenue_after", EXACT_DECIMAL)
)


def create_summary(spark: SparkSession, snapshot: Shop, target: str) -> None:
    """Create ``<target>/monthly_revenue``, partitioned by month, if it does not exist."""
    monthly_totals = _aggregate_by_month(snapshot.orders, snapshot.lines).toDF(
        "month_start", *_BEFORE_COLUMNS
    )
    _get_summary_table(spark, target).create(
        monthly_totals.withColumns(dict(zip(_AFTER_COLUMNS, map(col, _BEFORE_COLUMNS))))
    )


def refresh_summary(
    spark: SparkSession, snapshot: Shop, feeds: Shop, target: str
) -> DataFrame:
    """Refresh the summary with all feed records delivered since ``snapshot`` was taken.

    Only affected orders are re-aggregated, and only months whose metrics change are rewritten.
    The delta is added to the *before* metrics, so the refresh is idempotent. Returns the summary
    with a ``changed`` flag for months that differ from the snapshot.
    """
    summary_table = _get_summary_table(spark, target)
    current = summary_table.read()
    baseline = current.withColumns(dict(zip(_AFTER_COLUMNS, map(col, _BEFORE_COLUMNS))))
    refreshed = (
        union_by_name(
            [
                baseline,
                _compute_monthly_delta(spark, snapshot, feeds).toDF(
                    "month_start", *_AFTER_COLUMNS
                ),
            ]
        )
        .groupBy("month_start")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in _SUMMARY_SCHEMA.names[1:]
            ]
        )
    )
    summary_table.upsert(refreshed.subtract(current))
    return (
        summary_table.read()
        .filter(col("orders_before") + col("orders_after") > 0)
        .withColumn("changed", struct(*_BEFORE_COLUMNS) != struct(*_AFTER_COLUMNS))
    )


def _get_summary_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{target}/monthly_revenue",
        _SUMMARY_SCHEMA,
        key="month_start",
        range_of=lambda month: year(month) * 100 + F.month(month),
    )


def _aggregate_by_month(
    orders: DataFrame, lines: DataFrame, sign: int = 1
) -> DataFrame:
    approved_orders = orders.filter(sales.is_approved()).dropna(subset="order_date")
    return (
        sales.join_order_amounts(approved_orders, lines, "left")
        .groupBy(month_start("order_date"))
        .agg(sign * count("*"), sign * coalesce_zero(F.sum("order_amount")))
    )


def _compute_monthly_delta(
    spark: SparkSession, snapshot: Shop, feeds: Shop
) -> DataFrame:
    """Return the affected orders' updated monthly totals unioned with their negated old totals."""

    def get_latest_records(table: RetailTable) -> DataFrame:
        records = latest_lines(validate_lines(feeds[table], table).valid, table.key)
        return materialize(records.select(*table.columns), table.name)

    new_orders, new_lines = map_concurrently(
        spark, get_latest_records, [ORDERS, ORDER_ITEMS]
    ).values()
    affected_ids = materialize(
        _find_affected_orders(snapshot.lines, new_orders, new_lines), "touched"
    )
    old_orders = prefilter_by_key_range(snapshot.orders, affected_ids, "order_id").join(
        affected_ids, "order_id"
    )
    old_lines = sales.join_orders(
        prefilter_by_key_range(snapshot.lines, affected_ids, "order_id"), affected_ids
    )
    updated_totals = _aggregate_by_month(
        old_orders.join(new_orders, "order_id", "left_anti").unionByName(new_orders),
        old_lines.join(new_lines, "order_item_id", "left_anti").unionByName(new_lines),
    )
    return updated_totals.union(_aggregate_by_month(old_orders, old_lines, sign=-1))


def _find_affected_orders(
    lines: DataFrame, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the order IDs in the feeds, plus the previous order ID of each updated order line."""
    key = ORDER_ITEMS.key
    replaced_lines = prefilter_by_key_range(lines, new_lines, key).join(
        new_lines, key, "left_semi"
    )
    return union_by_name(
        df.select("order_id") for df in (new_orders, new_lines, replaced_lines)
    ).distinct()
