"""The scheduled daily report: revenue by industry as of each feed delivery date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from spokehouse.functions.numbers import EXACT_DECIMAL
from spokehouse.operators.versions import (
    VALIDITY,
    holds_on,
    join_overlapping,
    latest_lines,
    with_valid_to,
)
from spokehouse.periods import Period
from spokehouse.plans.running_revenue import RunningRevenueState
from spokehouse.retail import sales
from spokehouse.retail.sales import INDUSTRY_COLUMN
from spokehouse.schemas import (
    CUSTOMER,
    DATE,
    ID,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    RetailTable,
)
from spokehouse.sources.daily_table import DailyTable
from spokehouse.sources.datasets import Shop
from spokehouse.streaming.intake import Intake

REPORTED_FEEDS = (CUSTOMER, ORDERS, ORDER_ITEMS)

# Process up to this many dates incrementally. Beyond that, one full scan is cheaper.
MAX_STEPS = 4

_REPORT_SCHEMA = (
    StructType()
    .add("run_date", DATE)
    .add(INDUSTRY_COLUMN, TEXT)
    .add("n_orders", ID)
    .add("total_revenue", EXACT_DECIMAL)
)


def publish_daily_reports(
    spark: SparkSession,
    source: str,
    target: str,
    run_dates: Period | None = None,
    sep: str = ",",
) -> DataFrame:
    """Ingest new feed files, write each run date's report and return all published reports.

    Every day with a delivery is a run date. Those within ``run_dates`` are computed and overwrite
    their ``daily_revenue/run_date=<day>`` partition. Without ``run_dates``, the job backfills all
    dates that are not yet fully published.

    Each file in ``source`` is read once and its records are stored in ``intake``, invalid ones
    with a rejection reason. A late-arriving file does not change its day's published report, but
    is included in every report computed afterwards.

    A daily run applies only new records to the state in ``running_revenue``. Dates earlier than
    that state, and long backlogs, are recomputed from all ingested data, with the same result.
    """
    intake = Intake(spark, f"{target}/intake", REPORTED_FEEDS)
    intake.take_in(source, sep)
    reports = DailyTable(spark, f"{target}/daily_revenue", "run_date")
    if run_dates is None:
        pending = sorted(set(intake.days()) - reports.published_days())
    else:
        pending = [
            day for day in intake.days() if run_dates.first <= day <= run_dates.last
        ]

    state = RunningRevenueState(intake, f"{target}/running_revenue")
    checkpoint = state.position()
    if len(pending) > MAX_STEPS or (
        pending and checkpoint and pending[0] < checkpoint.day
    ):
        position = intake.position(pending[-1])
        valid_feeds = Shop(lambda table: intake.lines(table, position).valid)
        reports.publish(compute_revenue_as_of(valid_feeds, pending), pending)
    else:
        for day in pending:
            totals = state.advance(intake.position(day))
            reports.publish(totals.withColumn("run_date", lit(day)), [day])
    return reports.read(_REPORT_SCHEMA)


def compute_revenue_as_of(valid_feeds: Shop, run_dates: Sequence[date]) -> DataFrame:
    """Compute approved order counts and revenue per industry as of each run date.

    Each run date uses the latest valid record per key delivered by then. An order line counts once
    its order and that order's customer have arrived. Rows carry validity intervals, and only the
    industry totals are exploded by date, so backfilling a year costs about as much as one day.
    """
    period = Period(min(run_dates), max(run_dates))
    agg_exprs = [F.sum(name).alias(name) for name in ("n_orders", "total_revenue")]
    approved = _build_scd2_versions(valid_feeds, ORDERS, period).filter(
        sales.is_approved()
    )
    amounts = _build_order_amount_history(
        _build_scd2_versions(valid_feeds, ORDER_ITEMS, period)
    )
    per_customer = (
        join_overlapping(amounts, approved, "order_id")
        .withColumn("n_orders", lit(1))
        .groupBy("customer_id", *VALIDITY)
        .agg(*agg_exprs)
    )
    per_industry = (
        join_overlapping(
            per_customer,
            _build_scd2_versions(valid_feeds, CUSTOMER, period),
            "customer_id",
        )
        .groupBy(INDUSTRY_COLUMN, *VALIDITY)
        .agg(*agg_exprs)
    )
    return (
        per_industry.withColumn("run_date", explode(lit(list(run_dates))))
        .filter(holds_on(col("run_date")))
        .groupBy("run_date", INDUSTRY_COLUMN)
        .agg(*agg_exprs)
    )


def _build_order_amount_history(line_versions: DataFrame) -> DataFrame:
    """Return each order's ``total_revenue`` per interval in which its lines exist unchanged.

    Each line version contributes a positive delta on ``valid_from`` and a negative one on
    ``valid_to``. Deltas are pre-aggregated per day, which bounds each order's window partition.
    """
    sign = col("sign")
    revenue = sales.line_revenue()
    day_by_sign = create_map(lit(1), "valid_from", lit(-1), "valid_to")
    delta_exprs = {
        "n_lines": sign,
        "n_priced": when(revenue.isNotNull(), sign),
        "revenue": when(sign > 0, revenue).otherwise(-revenue),
    }
    daily_deltas = (
        line_versions.select("*", explode(day_by_sign).alias("sign", "day"))
        .filter(isnotnull("day"))
        .groupBy("order_id", col("day").alias("valid_from"))
        .agg(*[F.sum(delta).alias(name) for name, delta in delta_exprs.items()])
    )
    window = Window.partitionBy("order_id").orderBy("valid_from")
    cumulative = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in delta_exprs}
    )
    amount = when(col("n_priced") > 0, col("revenue")).alias("total_revenue")
    non_empty_orders = with_valid_to(cumulative, "order_id").filter(col("n_lines") > 0)
    return non_empty_orders.select("order_id", *VALIDITY, amount)


def _build_scd2_versions(
    valid_feeds: Shop, table: RetailTable, period: Period
) -> DataFrame:
    """Return the SCD Type 2 versions of each key that are valid at any time within ``period``.

    Earlier history is collapsed into one version, so each key has at most one version per day of
    the period.
    """
    delivered = valid_feeds[table].filter(col("file_date") <= period.last)
    versions = delivered.withColumn(
        "valid_from", greatest("file_date", lit(period.first))
    )
    return with_valid_to(latest_lines(versions, table.key, "valid_from"), table.key)
