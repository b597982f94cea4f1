"""Revenue reports by market segment, guest and month of stay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnotnull, lit, when

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import safe_divide, rounded_mean
from spokehouse.hotel import stays
from spokehouse.hotel.stays import ARRIVAL_MONTH_COLS
from spokehouse.operators.comparisons import top_k_with_share
from spokehouse.periods import REPORTING_YEARS, Period

MARKET_SEGMENTS = ("Online", "Offline", "Corporate", "Groups", "Courtesy")


def segment_revenue(bookings: DataFrame) -> DataFrame:
    """Compute mean revenue per confirmed stay by arrival month and market segment."""
    mean_revenue = (
        bookings.filter(stays.is_confirmed())
        .groupBy(*ARRIVAL_MONTH_COLS, "market_segment")
        .agg(rounded_mean(stays.stay_revenue(), 2).alias("revenue"))
    )
    return stays.sort_by_arrival_month(mean_revenue, "market_segment")


def segment_revenue_pivot(
    bookings: DataFrame, *, segments: Sequence[str] = MARKET_SEGMENTS
) -> DataFrame:
    """Compute mean revenue per confirmed stay by arrival month, pivoted on ``segments``.

    ``revenue_other`` covers all other segments, including null.
    """
    segment_cols = {segment: f"revenue_{segment.lower()}" for segment in segments}
    pivot_key = coalesce(
        *[
            when(col("market_segment") == segment, name)
            for segment, name in segment_cols.items()
        ],
        lit("revenue_other"),
    )
    return stays.sort_by_arrival_month(
        bookings.filter(stays.is_confirmed())
        .withColumn("heading", pivot_key)
        .groupBy(*ARRIVAL_MONTH_COLS)
        .pivot("heading", [*segment_cols.values(), "revenue_other"])
        .agg(rounded_mean(stays.stay_revenue(), 2))
    )


def cancelled_price_by_segment(bookings: DataFrame) -> DataFrame:
    """Sum the nightly prices of cancelled bookings by arrival month and market segment."""
    totals = (
        bookings.filter(stays.is_cancelled())
        .groupBy(*ARRIVAL_MONTH_COLS, "market_segment")
        .agg(F.round(F.sum("avg_room_price"), 2).alias("total_price"))
    )
    return stays.sort_by_arrival_month(totals, "market_segment")


def top_repeat_guests(bookings: DataFrame, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` confirmed repeat-guest stays by revenue, with their share of the total."""
    repeat_bookings = bookings.filter(
        stays.is_confirmed() & (col("repeated_guest") == 1)
    )
    with_revenue = repeat_bookings.withColumn("stay_revenue", stays.stay_revenue())
    return _top_bookings_by_share(with_revenue, "stay_revenue", "revenue_pct", k)


def top_price_bookings(bookings: DataFrame, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` confirmed bookings by nightly price, with their share of the total."""
    return _top_bookings_by_share(
        bookings.filter(stays.is_confirmed()), "avg_room_price", "price_pct", k
    )


def monthly_kpis(bookings: DataFrame, *, period: Period = REPORTING_YEARS) -> DataFrame:
    """Compute room nights, guest nights, revenue and average daily rate by month and room type.

    Each night is attributed to the month it falls in, so a stay may count in several months. The
    rate excludes nights with a null price.
    """
    price = col("avg_room_price")
    metrics = {
        "room_nights": lit(1),
        "guest_nights": stays.total_guests(),
        "room_revenue": price,
        "priced_nights": price.isNotNull().cast("int"),
    }
    return (
        stays.aggregate_by_night(bookings, metrics, period, by=["room_type"])
        .groupBy(month_start("calendar_dt").alias("month_start"), "room_type")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn(
            "avg_daily_rate", safe_divide(col("room_revenue"), col("priced_nights"))
        )
        .drop("priced_nights")
    )


def _top_bookings_by_share(
    bookings: DataFrame, amount_col: str, share: str, k: int
) -> DataFrame:
    amounts = bookings.select("booking_id", amount_col).filter(isnotnull(amount_col))
    tiebreaker = asc_nulls_last("booking_id")
    return top_k_with_share(amounts, amount_col, share, places=5, k=k, ties=tiebreaker)
