"""Incremental revenue and occupancy aggregates over Parquet streams of order lines and bookings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, month, year

from spokehouse.hotel import stays
from spokehouse.operators.key_ranges import prefilter_by_key_range
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.retail import sales
from spokehouse.retail.revenue import MONTH_INDUSTRY_COLUMNS
from spokehouse.retail.sales import INDUSTRY_COLUMN
from spokehouse.schemas import BOOKINGS, ORDER_ITEMS, Table
from spokehouse.sources import folders
from spokehouse.sources.datasets import Shop
from spokehouse.sources.parquet import StagingArea
from spokehouse.streaming.batches import StreamRun

_MONTHLY_REVENUE_SCHEMA = (
    "order_year int, order_month int, job_industry_category string, n_lines long, "
    "total_revenue decimal(38,4)"
)
_OCCUPANCY_SCHEMA = (
    "calendar_dt date, room_type string, n_rooms long, total_guests long"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def track_monthly_revenue(run: StreamRun, shop: Shop) -> DataFrame:
    """Maintain approved revenue by month and industry in ``monthly_revenue`` as order lines arrive.

    Orders and customers are static. Each micro-batch is pre-aggregated by order and then by
    customer, and both static tables are pruned to the batch's key ranges before joining. Late
    lines are never dropped.
    """
    month_columns = [
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", "total_revenue")]

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        orders_df = prefilter_by_key_range(
            shop.orders.filter(sales.is_approved()), lines_df, "order_id"
        )
        customer_totals_df = (
            lines_df.withColumns(
                {"n_lines": lit(1), "total_revenue": sales.line_revenue()}
            )
            .groupBy("order_id")
            .agg(*sum_exprs)
            .join(orders_df, "order_id")
            .groupBy("customer_id", *month_columns)
            .agg(*sum_exprs)
        )
        with StagingArea() as staging:
            staged_totals_df = staging.store(customer_totals_df, "buyers")
            customers_df = prefilter_by_key_range(
                shop.customers, staged_totals_df, "customer_id"
            )
            increments_df = staged_totals_df.join(
                customers_df.select("customer_id", INDUSTRY_COLUMN), "customer_id"
            )
            increments_df = increments_df.drop("customer_id")
            run.add_to_totals(
                "monthly_revenue", increments_df, MONTH_INDUSTRY_COLUMNS, batch_id
            )

    run.drain(_read_parquet_stream(run, ORDER_ITEMS), process_batch)
    return run.read("monthly_revenue", _MONTHLY_REVENUE_SCHEMA)


def track_occupancy(run: StreamRun, *, period: Period = REPORTING_YEARS) -> DataFrame:
    """Maintain room and guest counts by night and room type in ``occupancy`` as bookings arrive.

    Duplicate rows are counted once, no matter how late they arrive. The state store therefore has
    no watermark and holds one entry per distinct confirmed booking with a night in the period. It
    has ``spark.sql.shuffle.partitions`` partitions; neither that number nor the period can change
    after the first run.
    """
    _validate_same_period(run, period)
    is_confirmed_in_period = stays.is_confirmed() & stays.overlaps_period(period)
    confirmed_df = _read_parquet_stream(run, BOOKINGS).filter(is_confirmed_in_period)
    measures = {"n_rooms": lit(1), "total_guests": stays.total_guests()}

    def process_batch(bookings_df: DataFrame, batch_id: int) -> None:
        increments_df = stays.aggregate_by_night(
            bookings_df, measures, period, by=["room_type"]
        )
        run.add_to_totals(
            "occupancy", increments_df, ["calendar_dt", "room_type"], batch_id
        )

    with _use_state_store_defaults(run.spark):
        run.drain(_deduplicate_stream(confirmed_df), process_batch, mode="update")
    return run.read("occupancy", _OCCUPANCY_SCHEMA)


def _validate_same_period(run: StreamRun, period: Period) -> None:
    folder = f"{run.progress}/period"
    period_name = f"{period.first}..{period.last}"
    if (saved_periods := folders.entries(run.spark, folder)) not in ([], [period_name]):
        raise ValueError(
            f"{run.progress} is for the period {saved_periods[0]}; start afresh for another"
        )
    folders.make_folder(run.spark, f"{folder}/{period_name}")


def _read_parquet_stream(run: StreamRun, table: Table) -> DataFrame:
    folders.make_folder(run.spark, run.source)
    reader = run.spark.readStream.schema(table.schema)
    return reader.option("maxFilesPerTrigger", run.files_per_batch).parquet(run.source)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if all its occurrences have the same batch timestamp,
    which Spark checkpoints and preserves across restarts.
    """
    return (
        stream_df.withColumn("seen", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the on-disk RocksDB state store without overriding session settings."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
