"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Each command is a function that takes the SparkSession first. Its remaining parameters are looked up
by name in ``_OPTIONS`` to build its options; those without a default are required.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.catalog import (
    get_all_queries,
    get_booking_reports,
    get_query_descriptions,
    get_shop_reports,
)
from spokehouse.hotel.overbooking import publish_overbooked_stays
from spokehouse.hotel.stays import CAPACITY
from spokehouse.models import bookings, forecast, lapse, recommendations, segments
from spokehouse.parameters import parse_report_kwargs, parse_period
from spokehouse.periods import REPORTING_YEARS, Period
from spokehouse.plans import (
    erasure,
    history,
    line_tables,
    reports,
    revenue_summary,
    snowflake,
)
from spokehouse.plans.audience_history import update_audiences
from spokehouse.plans.buyer_sketches import update_buyer_sketches
from spokehouse.plans.colocation import bucket_order_tables
from spokehouse.plans.create_tables import create_tables, describe_tables
from spokehouse.plans.daily_report import publish_daily_reports
from spokehouse.plans.full_load import load_tables
from spokehouse.plans.merge import merge_feeds
from spokehouse.plans.scheduled_merge import PATIENCE_DAYS, merge_deliveries
from spokehouse.plans.table_files import load_table_files
from spokehouse.quality.bookings import clean_bookings
from spokehouse.quality.repair import repair_files
from spokehouse.retail.estimates import approx_active_customers
from spokehouse.schemas import BOOKINGS, ORDER_ITEMS, RETAIL_TABLES_BY_NAME
from spokehouse.session import create_session_builder
from spokehouse.sources.datasets import read_bookings, read_feeds, read_shop
from spokehouse.sources.feed_files import read_feed_files
from spokehouse.sources.parquet import read_table, write_table
from spokehouse.sources.views import register_views
from spokehouse.streaming import file_load, line_match, orders, totals
from spokehouse.streaming.batches import StreamRun

# Model name -> (training job, function that reads its input from an export directory).
_MODELS = {
    "cancellation": (bookings.cancellation_model, read_bookings),
    "room-price": (bookings.room_price_model, read_bookings),
    "occupancy": (forecast.occupancy_forecast, read_bookings),
    "lapse": (lapse.customer_lapse_model, read_shop),
    "segments": (segments.customer_segments, read_shop),
    "recommendations": (recommendations.product_recommendations, read_shop),
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {"help": "folder of delivered files"},
    "tables": {"help": "folder of stored Parquet tables"},
    "target": {"help": "folder in which the job keeps its tables"},
    "progress": {"help": "folder in which the job remembers what it has read"},
    "database": {"help": "name under which the tables are registered"},
    "table": {"choices": RETAIL_TABLES_BY_NAME},
    "model": {"choices": _MODELS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "statement": {
        "help": "SQL over customer, product, orders, order_items, bookings, calendar"
    },
    "only": {
        "nargs": "+",
        "metavar": "REPORT",
        "help": "write these reports instead of all",
    },
    "report": {"choices": get_shop_reports() | get_booking_reports()},
    "settings": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values for its keyword arguments",
    },
    "sep": {"help": "what separates the fields of the CSV files"},
    "ids": {"help": "Parquet table with a column customer_id"},
    "buckets": {"type": int, "help": "one per few hundred megabytes of order lines"},
    "period": {
        "type": parse_period,
        "metavar": "YEAR|DAY..DAY",
        "help": "the nights to cover",
    },
    "capacity": {
        "type": int,
        "metavar": "GUESTS",
        "help": "how many guests the hotel holds",
    },
    "as_of": {
        **_DATE_ARG_KWARGS,
        "help": "the day from which ages and lapses are counted; today by default",
    },
    "run_date": {
        **_DATE_ARG_KWARGS,
        "help": "the day to run for, in place of all that are due",
    },
    "through": {
        **_DATE_ARG_KWARGS,
        "help": "the last day of a range that starts at the run date",
    },
    "patience": {
        "type": int,
        "metavar": "DAYS",
        "help": "how long a line waits for its parent",
    },
    "month_first": {"action": "store_true", "help": "read 03/01/2019 as March 1"},
    "ended": {
        "action": "store_true",
        "help": "no more files will come: publish waiting lines",
    },
}


def create(
    spark: SparkSession, tables: str, target: str, database: str = "retail"
) -> DataFrame:
    """Create the four retail tables from an export if they do not exist."""
    create_tables(spark, read_shop(spark, tables), target, database)
    return describe_tables(spark, database)


def repair(
    spark: SparkSession,
    source: str,
    target: str,
    month_first: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Write repaired copies of the feed files."""
    return repair_files(spark, source, target, day_first=not month_first, sep=sep)


def load(spark: SparkSession, source: str, target: str, sep: str = ",") -> DataFrame:
    """Overwrite the four retail tables with a full load of the feed files."""
    return load_tables(spark, source, target, sep)


def load_files(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Overwrite the four retail tables from CSV files that contain only the table columns."""
    return load_table_files(spark, source, target, sep)


def merge(
    spark: SparkSession,
    source: str,
    target: str,
    tables: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Merge the feed files into the retail tables, seeding missing tables from the stored ones."""
    stored_shop = read_shop(spark, tables) if tables else None
    return merge_feeds(spark, stored_shop, read_feed_files(spark, source, sep), target)


def merge_day(
    spark: SparkSession,
    source: str,
    target: str,
    run_date: date | None = None,
    patience: int = PATIENCE_DAYS,
    sep: str = ",",
) -> DataFrame:
    """Merge the feed files added since the last run, and retry pending orphan records."""
    return merge_deliveries(
        spark, source, target, run_date, patience_days=patience, sep=sep
    )


def erase(
    spark: SparkSession, target: str, ids: str, tables: str | None = None
) -> DataFrame:
    """Erase customers from the target tables and feeds, optionally seeded from an export."""
    if tables:
        erasure.initialize_tables(
            spark, read_shop(spark, tables), read_feeds(spark, tables), target
        )
    return erasure.erase_customers(spark, target, spark.read.parquet(ids))


def colocate(
    spark: SparkSession,
    tables: str,
    target: str,
    buckets: int,
    database: str = "retail",
) -> DataFrame:
    """Register bucketed copies of the orders and order lines that join without a shuffle."""
    return bucket_order_tables(
        spark, read_shop(spark, tables), target, database, buckets
    ).orders


def daily_report(
    spark: SparkSession,
    source: str,
    target: str,
    run_date: date | None = None,
    through: date | None = None,
    sep: str = ",",
) -> DataFrame:
    """Publish revenue by industry as of each delivery date."""
    date_range = (
        Period(run_date or date.min, through or run_date)
        if run_date or through
        else None
    )
    return publish_daily_reports(spark, source, target, date_range, sep)


def retail_reports(
    spark: SparkSession,
    tables: str,
    target: str,
    as_of: date | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the standard retail reports."""
    as_of = as_of or date.today()
    return reports.run_retail_reports(spark, tables, target, as_of=as_of, names=only)


def audiences(
    spark: SparkSession, tables: str, target: str, as_of: date | None = None
) -> DataFrame:
    """Publish the senior and lapsed car owner audiences and their membership history."""
    return update_audiences(read_shop(spark, tables), target, as_of)


def normalize(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Normalize the retail tables into place, customer, product and transaction tables."""
    return snowflake.normalize(spark, read_shop(spark, tables), target)["transaction"]


def line_facts(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Publish the denormalized order line fact table, partitioned by month."""
    return line_tables.publish_order_line_facts(read_shop(spark, tables), target)


def line_stats(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Publish order lines enriched with per-customer statistics, and reconcile them."""
    return line_tables.publish_lines_with_customer_stats(
        read_shop(spark, tables), target
    )


def customer_history(
    spark: SparkSession, tables: str, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Apply the customer feed files to the effective-dated customer history."""
    stored_shop = read_shop(spark, tables)
    feeds = read_feed_files(spark, source, sep)
    return history.update_customer_history(
        stored_shop.customers, feeds.customers, target
    )


def monthly_summary(
    spark: SparkSession, tables: str, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Create the monthly revenue summary if it is missing, and refresh it from the feed files."""
    stored_shop = read_shop(spark, tables)
    feeds = read_feed_files(spark, source, sep)
    revenue_summary.create_summary(spark, stored_shop, target)
    return revenue_summary.refresh_summary(spark, stored_shop, feeds, target)


def active_customers(
    spark: SparkSession,
    tables: str,
    target: str,
    run_date: date | None = None,
    through: date | None = None,
) -> DataFrame:
    """Store daily sketches of distinct buyers, and use them to estimate active customers."""
    date_range = Period(run_date, through or run_date) if run_date else None
    sketches_df = update_buyer_sketches(read_shop(spark, tables), target, date_range)
    return approx_active_customers(sketches_df, period=date_range or REPORTING_YEARS)


def hotel_load(
    spark: SparkSession, source: str, target: str, sep: str = ","
) -> DataFrame:
    """Overwrite the typed bookings table from the hotel's CSV files."""
    return reports.load_bookings(spark, source, target, sep)


def hotel_clean(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split a typed bookings table into valid and quarantined bookings."""
    return clean_bookings(read_table(spark, source, BOOKINGS.schema), target)


def hotel_analysis(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = REPORTING_YEARS,
    capacity: int = CAPACITY,
    sep: str = ",",
) -> DataFrame:
    """Load the hotel's CSV files and publish the six standard reports."""
    options = {"period": period, "capacity": capacity, "sep": sep}
    return reports.run_hotel_analysis(spark, source, target, **options)


def overbooked(
    spark: SparkSession,
    tables: str,
    target: str,
    period: Period,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Publish the stays that were accepted for nights already at capacity."""
    bookings_df = read_bookings(spark, tables)
    stays_df = publish_overbooked_stays(
        bookings_df, target, period=period, capacity=capacity
    )
    return stays_df.filter("nights_over > 0")


def stream_files(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    table: str = ORDER_ITEMS.name,
    sep: str = ",",
) -> DataFrame:
    """Append new feed files to a typed table."""
    stream_run = StreamRun(spark, source, target, progress, sep=sep)
    return file_load.load_new_files(stream_run, RETAIL_TABLES_BY_NAME[table])


def stream_online_orders(
    spark: SparkSession, source: str, target: str, progress: str, sep: str = ","
) -> DataFrame:
    """Update the daily counts of online orders."""
    return orders.count_online_orders(
        StreamRun(spark, source, target, progress, sep=sep)
    )


def stream_order_status(
    spark: SparkSession, source: str, target: str, progress: str, sep: str = ","
) -> DataFrame:
    """Update the current state of every order."""
    return orders.track_order_status(
        StreamRun(spark, source, target, progress, sep=sep)
    )


def stream_line_match(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    ended: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Join newly delivered order lines to their orders."""
    stream_run = StreamRun(spark, source, target, progress, sep=sep)
    return line_match.match_order_lines(stream_run, ended=ended)


def stream_revenue(
    spark: SparkSession, tables: str, source: str, target: str, progress: str
) -> DataFrame:
    """Update monthly revenue by industry from new Parquet files of order lines."""
    stream_run = StreamRun(spark, source, target, progress)
    return totals.track_monthly_revenue(stream_run, read_shop(spark, tables))


def stream_occupancy(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    period: Period = REPORTING_YEARS,
) -> DataFrame:
    """Update occupancy per night and room type from new Parquet files of bookings."""
    return totals.track_occupancy(
        StreamRun(spark, source, target, progress), period=period
    )


def learn(spark: SparkSession, model: str, tables: str, target: str) -> DataFrame:
    """Train a model, and write its scores and evaluation metrics."""
    train_fn, read_fn = _MODELS[model]
    return train_fn(read_fn(spark, tables), target)


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    target: str | None = None,
    settings: Sequence[str] = (),
) -> DataFrame:
    """Run a predefined query on an export directory, and write the result if a target is given."""
    query_fn = get_all_queries()[name]
    result_df = query_fn(spark, tables, **parse_report_kwargs(query_fn, settings))
    return write_table(result_df, f"{target}/{name}") if target else result_df


def custom_report(
    spark: SparkSession,
    report: str,
    tables: str,
    target: str | None = None,
    settings: Sequence[str] = (),
) -> DataFrame:
    """Run a retail or hotel report with custom thresholds, dates or lists."""
    read_fn = read_shop if report in get_shop_reports() else read_bookings
    report_fn = (get_shop_reports() | get_booking_reports())[report]
    result_df = report_fn(
        read_fn(spark, tables), **parse_report_kwargs(report_fn, settings)
    )
    return write_table(result_df, f"{target}/{report}") if target else result_df


def sql(
    spark: SparkSession, statement: str, tables: str, target: str | None = None
) -> DataFrame:
    """Run a Spark SQL query on the tables, and write the result if a target is given."""
    register_views(spark, tables)
    result_df = spark.sql(statement)
    return write_table(result_df, f"{target}/result") if target else result_df


_COMMANDS = (
    create,
    repair,
    load,
    load_files,
    merge,
    merge_day,
    erase,
    colocate,
    daily_report,
    retail_reports,
    audiences,
    normalize,
    line_facts,
    line_stats,
    customer_history,
    monthly_summary,
    active_customers,
    hotel_load,
    hotel_clean,
    hotel_analysis,
    overbooked,
    stream_files,
    stream_online_orders,
    stream_order_status,
    stream_line_match,
    stream_revenue,
    stream_occupancy,
    learn,
    query,
    custom_report,
    sql,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokehouse", description="Retail and hotel data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Say what each ready-made query answers.")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command", None)
    if command is None:
        print(
            "\n".join(
                f"{name:<32} {description}"
                for name, description in get_query_descriptions().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = create_session_builder(f"spokehouse {command.__name__}").getOrCreate()
    command(spark, **options).show(40, truncate=40)
