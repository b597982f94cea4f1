"""Date spines and daily aggregation of date intervals without a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from spokehouse.functions.dates import to_epoch_days
from spokehouse.functions.numbers import coalesce_zero
from spokehouse.periods import Period


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``calendar_dt`` row for each day of the period."""
    day = date_add(lit(period.first), col("id").cast("int"))
    return spark.range(0, period.n_days, numPartitions=1).select(
        day.alias("calendar_dt")
    )


def sum_intervals_by_day(
    df: DataFrame,
    start: Column,
    n_days: Column,
    weights: Mapping[str, Column],
    period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum each weight, per ``calendar_dt`` and ``by``, over the intervals that cover the day.

    An interval covers ``n_days`` days from ``start``; it is ignored if either is null or the
    length is not positive. Days not covered by any interval are omitted.

    Intervals are clipped to the period and identical ones are pre-aggregated before being exploded
    into days. The exploded size therefore depends on the period length, not the input row count.
    """
    start_day = unix_date(start).cast("long")
    period_start = to_epoch_days(period.first)
    period_end = to_epoch_days(period.last)
    intervals = (
        df.withColumns({"_first": start_day, "_last": start_day + n_days - 1})
        .filter(col("_last") >= col("_first"))
        .filter((col("_first") <= period_end) & (col("_last") >= period_start))
        .groupBy(
            *by,
            greatest("_first", lit(period_start)).cast("int").alias("_from"),
            least("_last", lit(period_end)).cast("int").alias("_through"),
        )
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
    )
    return (
        intervals.withColumn("_day", explode(sequence("_from", "_through")))
        .groupBy(date_from_unix_date("_day").alias("calendar_dt"), *by)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in weights])
    )
