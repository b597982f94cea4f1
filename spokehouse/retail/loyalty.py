"""Customer loyalty reports: repeat purchases, order gaps, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    floor,
    get,
    lit,
    months_between,
    sort_array,
    transform,
    when,
)

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import EXACT_DECIMAL, coalesce_zero
from spokehouse.operators.ranking import (
    nth_per_group,
    add_running_total,
    top_k_per_group,
)
from spokehouse.periods import AS_OF
from spokehouse.retail import sales
from spokehouse.retail.sales import CUSTOMER_IDENTITY_COLUMNS
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import materialize


def nth_purchase(shop: Shop, *, n: int = 2) -> DataFrame:
    """Return each customer's ``n``-th order and its amount, among orders of any status with lines."""
    orders = sales.join_order_amounts(shop.orders, shop.lines)
    nth_orders = nth_per_group(orders, ["customer_id"], _order_by_date_asc(), n)
    customer_orders = shop.customers.join(nth_orders, "customer_id")
    return customer_orders.select(
        *CUSTOMER_IDENTITY_COLUMNS, "order_id", "order_date", "order_amount"
    )


def nth_purchase_line(shop: Shop, *, n: int = 2) -> DataFrame:
    """Return each customer's ``n``-th order line, which may belong to their first order."""
    # Only an order's first n lines can be the customer's n-th, so drop the rest before the join.
    candidate_lines = top_k_per_group(shop.lines, ["order_id"], ["order_item_id"], n)
    lines = candidate_lines.join(shop.orders, "order_id")
    nth_lines = nth_per_group(
        lines, ["customer_id"], [*_order_by_date_asc(), "order_item_id"], n
    )
    amount = sales.line_revenue().alias("line_amount")
    customer_lines = shop.customers.join(nth_lines, "customer_id")
    return customer_lines.select(
        *CUSTOMER_IDENTITY_COLUMNS, "order_id", "order_item_id", "order_date", amount
    )


def max_order_gap(shop: Shop) -> DataFrame:
    """Return each customer's longest gap in days between consecutive dated orders, longest first.

    Orders on the same day have a gap of 0. Partial aggregation deduplicates order dates before the
    single shuffle, so even for a skewed customer the data is bounded by the number of calendar days.
    """
    order_dates = sort_array(collect_set("order_date")).alias("days")
    gaps = transform("days", lambda day, index: datediff(get("days", index + 1), day))
    max_gaps = (
        shop.orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(order_dates, count("*").alias("n_orders"))
        .filter(col("n_orders") > 1)
        .select(
            "customer_id", coalesce_zero(array_max(gaps)).alias("max_interval_days")
        )
    )
    return (
        shop.customers.join(max_gaps, "customer_id")
        .select(*CUSTOMER_IDENTITY_COLUMNS, "job_title", "max_interval_days")
        .orderBy(desc("max_interval_days"), "customer_id")
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, based on approved orders.

    Each customer's month set and each cohort's window partition hold at most one entry per month.
    """
    months_since = months_between("month", "cohort_month").cast("int")
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        sales.filter_attributed_orders(shop.orders)
        .groupBy("customer_id")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def rfm_figures(shop: Shop, *, as_of: date = AS_OF) -> DataFrame:
    """Compute each buyer's recency, frequency and revenue from approved orders up to ``as_of``."""
    orders = sales.filter_attributed_orders(shop.orders).filter(
        col("order_date") <= as_of
    )
    return (
        sales.join_order_amounts(orders, shop.lines, "left")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            coalesce_zero(F.sum("order_amount")).alias("total_revenue"),
        )
    )


def customer_rfm_scores(
    shop: Shop, *, as_of: date = AS_OF, n_scores: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``n_scores`` on recency, frequency and revenue.

    A score is ``1 + floor(n_scores * n_below / n_buyers)``, where ``n_below`` counts the buyers who
    rank strictly lower. Ties therefore get the same score, which ``ntile`` does not guarantee.
    """
    rfm = materialize(rfm_figures(shop, as_of=as_of), "rfm")
    metrics = {
        "r_score": (-col("recency_days")).cast(EXACT_DECIMAL),
        "f_score": col("order_count").cast(EXACT_DECIMAL),
        "m_score": col("total_revenue").cast(EXACT_DECIMAL),
    }
    scores = {name: lit(1) for name in metrics}
    for name, score, threshold in sorted(
        _compute_score_thresholds(rfm, metrics, n_scores).collect()
    ):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return rfm.withColumns(scores)


def _compute_score_thresholds(
    rfm: DataFrame, metrics: dict[str, Column], n_scores: int
) -> DataFrame:
    """Return the minimum metric value for each score, at most ``n_scores`` rows per metric."""
    value_counts = (
        rfm.withColumns(metrics)
        .unpivot([], list(metrics), "kind", "merit")
        .groupBy("kind", "merit")
        .count()
    )
    cumulative_counts = add_running_total(
        value_counts, ["kind", "merit"], "count", "through"
    )
    # Each metric counts every buyer once, so the modulo removes the counts of preceding metrics.
    n_buyers = lit(max(rfm.count(), 1))
    n_below = (col("through") - col("count")) % n_buyers
    score = 1 + floor(n_scores * n_below / n_buyers)
    return cumulative_counts.groupBy("kind", score.alias("score")).agg(F.min("merit"))


def _order_by_date_asc() -> list[Column]:
    return [asc_nulls_last("order_date"), asc("order_id")]
