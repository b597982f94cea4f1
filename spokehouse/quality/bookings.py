"""Deduplicate and validate hotel bookings, whose source enforces no constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, struct, when

from spokehouse.functions.dates import try_add_days
from spokehouse.hotel import stays
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.schemas import BOOKINGS
from spokehouse.sources.parquet import materialize, write_split


def flag_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings and add ``n_copies``, three derived dates and a ``problem`` column.

    ``problem`` is the first match among ``null_id``, ``conflicting_id`` (a different row has the
    same ID), ``bad_date`` and ``bad_nights``, or null for a valid booking.
    """
    duplicate_counts = bookings.groupBy(*BOOKINGS.columns).agg(
        count("*").alias("n_copies")
    )
    deduplicated = materialize(duplicate_counts, "bookings")
    conflict_flags = deduplicated.groupBy("booking_id").agg(
        (count("*") > 1).alias("in_conflict")
    )
    conflicting_ids = with_measured_size(conflict_flags.filter("in_conflict"))
    arrival = col("arrival_date")
    has_valid_nights = (col("week_nights") >= 0) & (col("weekend_nights") >= 0)
    problem = (
        when(isnull("booking_id"), "null_id")
        .when(col("in_conflict"), "conflicting_id")
        .when(arrival.isNull(), "bad_date")
        .when(~has_valid_nights.eqNullSafe(True), "bad_nights")
    )
    return (
        lookup(
            deduplicated,
            conflicting_ids,
            "booking_id",
            "left",
            spread_by=struct(*BOOKINGS.columns),
        )
        .withColumn("arrival_date", stays.arrival_date())
        .withColumns(
            {
                "departure_date": try_add_days(arrival, stays.total_nights()),
                "booked_on": try_add_days(arrival, -col("lead_time").cast("long")),
                "problem": problem,
            }
        )
        .drop("in_conflict")
    )


def clean_bookings(bookings: DataFrame, target: str) -> DataFrame:
    """Overwrite ``<target>/checked_bookings`` in a single pass and return the full table.

    Valid bookings go to the ``outcome=clean`` partition and the rest to ``outcome=quarantine``.
    """
    outcome = when(isnull("problem"), "clean").otherwise("quarantine")
    flagged = flag_bookings(bookings).withColumn("outcome", outcome)
    return write_split(flagged, f"{target}/checked_bookings", "outcome")
