"""Detect stays that were accepted in excess of the hotel's capacity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from spokehouse.functions.dates import to_epoch_days
from spokehouse.functions.numbers import coalesce_zero
from spokehouse.hotel import stays
from spokehouse.hotel.stays import CAPACITY
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.periods import Period
from spokehouse.sources.parquet import write_table

DEFAULT_BOOKING_PERIOD = Period(date(2016, 1, 1), date(2019, 12, 31))

# Composite key behind the ``pattern`` column. Stays that share it have the same nightly occupancy.
_STAY_KEY_COLS = ["first_night", "last_night", "booked_on"]


def compute_stay_occupancy(
    bookings: DataFrame,
    *,
    period: Period = DEFAULT_BOOKING_PERIOD,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Compute occupancy as of the booking date for each confirmed stay overlapping the period.

    A stay's occupancy on a night is the total guests of all stays covering that night that were
    booked no later than it, itself included. Stays with a null lead time tie for last in booking
    order. ``nights_over`` counts the nights on which that occupancy exceeds ``capacity``.

    Stays are pre-aggregated by stay key before being exploded into nights, so the explode and
    window sizes are bounded by the date range, regardless of the number of bookings.
    """
    arrival = unix_date("arrival_date").cast("long")
    period_start = lit(to_epoch_days(period.first))
    period_end = lit(to_epoch_days(period.last))
    stays_in_period = (
        bookings.filter(stays.is_confirmed() & stays.overlaps_period(period))
        .withColumn("arrival_date", stays.arrival_date())
        .select(
            "booking_id",
            "arrival_date",
            coalesce_zero(stays.total_guests()).alias("n_guests"),
            greatest(arrival, period_start).alias("first_night"),
            least(arrival + stays.total_nights() - 1, period_end).alias("last_night"),
            (arrival - col("lead_time")).alias("booked_on"),
        )
        .withColumn("pattern", concat_ws("/", *_STAY_KEY_COLS))
    )
    cumulative_window = Window.partitionBy("night").orderBy(asc_nulls_last("booked_on"))
    overbooked_night = when(
        col("load") > capacity, date_from_unix_date(col("night").cast("int"))
    )
    occupancy_by_key = (
        stays_in_period.groupBy("pattern", *_STAY_KEY_COLS)
        .agg(F.sum("n_guests").alias("n_guests"))
        .withColumn("night", explode(sequence("first_night", "last_night")))
        .withColumn("load", F.sum("n_guests").over(cumulative_window))
        .groupBy("pattern")
        .agg(
            F.max("load").alias("peak_load"),
            count(overbooked_night).cast("int").alias("nights_over"),
            F.min(overbooked_night).alias("first_night_over"),
        )
    )
    stay_details = stays_in_period.drop(*_STAY_KEY_COLS)
    return lookup(
        stay_details,
        with_measured_size(occupancy_by_key),
        "pattern",
        spread_by="booking_id",
    ).drop("pattern")


def publish_overbooked_stays(
    bookings: DataFrame,
    target: str,
    *,
    period: Period = DEFAULT_BOOKING_PERIOD,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Write the stays that exceed capacity to ``overbooked_stays`` and return all stays."""
    stay_occupancy = compute_stay_occupancy(bookings, period=period, capacity=capacity)
    write_table(
        stay_occupancy.filter(col("nights_over") > 0), f"{target}/overbooked_stays"
    )
    return stay_occupancy
