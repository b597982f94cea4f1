"""Check the output of the batch jobs, and that they are idempotent and safe to restart."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from spokehouse.periods import Period
from spokehouse.plans import history, line_tables, reports, revenue_summary, snowflake
from spokehouse.plans.buyer_sketches import update_buyer_sketches
from spokehouse.plans.create_tables import PrimaryKeyError, create_tables
from spokehouse.retail.estimates import approx_active_customers
from spokehouse.retail.spending import customer_stats
from spokehouse.schemas import CUSTOMER, RETAIL_TABLES
from spokehouse.sources import folders
from spokehouse.sources.datasets import read_feeds, read_shop
from tests.builders import (
    bag,
    customer,
    day,
    jan,
    make_order_line,
    order,
    product,
    rows,
    make_feed_line,
    values,
)
from tests.interruptions import list_data_files, stopped_at


@pytest.fixture
def stored(build):
    return build.shop(
        [customer(1, "IT"), customer(9, "Health")],
        [product(1, "A")],
        [order(1, 1, "2018-11-05"), order(9, 9, "2018-10-05")],
        [
            make_order_line(1, 10, product_id=1),
            make_order_line(9, 70, product_id=1, order_item_id=9),
        ],
    )


@pytest.fixture
def feeds(build):
    """Feeds with synthetic errors. Rejecting invalid customer 2 cascades to order 2 and its line."""
    return build.feeds(
        [
            make_feed_line(2, customer(1, "Retail")),
            make_feed_line(1, customer(1, "Law")),
            customer(2, gender="Female"),
        ],
        [product(1, " A ")],
        [
            order(1, 1, "2018-12-05"),
            order(2, 2, "2019-01-01"),
            order(3, None, "2019-01-01"),
        ],
        [
            make_order_line(1, 20, "3.0", 1),
            make_order_line(2, 5),
            make_order_line(3, 5),
            make_order_line(3, 5, "two"),
        ],
    )


def collect_retail_tables(spark, path) -> list:
    return [bag(read_shop(spark, str(path))[table]) for table in RETAIL_TABLES]


def test_create_tables_leaves_existing_tables_unchanged(spark, build, stored, tmp_path):
    create_tables(spark, stored, str(tmp_path), "created_twice")
    files = list_data_files(tmp_path)
    create_tables(spark, build.shop([customer(5)]), str(tmp_path), "created_twice")
    assert list_data_files(tmp_path) == files
    for table in RETAIL_TABLES:
        table_df = spark.table(f"created_twice.{table.name}")
        assert table_df.schema == table.schema and bag(table_df) == bag(stored[table])


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_create_tables_fails_on_primary_key_violation(spark, build, tmp_path, keys):
    with pytest.raises(PrimaryKeyError, match="product.product_id"):
        create_tables(
            spark, build.shop(products=map(product, keys)), str(tmp_path), "refused"
        )
    assert not list_data_files(tmp_path)


def test_snowflake_schema_reports_key_violations(spark, build, tmp_path):
    shop = build.shop(
        [
            customer(2, postcode="100", state="B", deceased_indicator="y"),
            customer(
                1,
                postcode="0100",
                state="A",
                deceased_indicator="Y",
                property_valuation=2.5,
            ),
            customer(3, postcode="A1", deceased_indicator="N"),
        ],
        [product(1)],
        [order(1, 1), order(2, 404)],
        [
            make_order_line(1, "1.0005", product_id=1),
            make_order_line(2, "9999999.9995", product_id=505),
            make_order_line(606),
        ],
    )
    snowflake.normalize(spark, shop, str(tmp_path))
    tables = snowflake.normalize(spark, shop, str(tmp_path))
    assert rows(tables["place"]) == [(100, "A", None, 3)]
    customer_rows = bag(
        tables["customer"], "customer_id", "postcode", "deceased_indicator"
    )
    assert customer_rows == [(1, 100, True), (2, 100, None), (3, None, False)]
    assert bag(tables["transaction"], "transaction_date", "list_price") == [
        (datetime(2017, 4, 1), Decimal("1.001")),
        (datetime(2017, 4, 1), None),
    ]
    assert bag(spark.read.parquet(f"{tmp_path}/key_violations")) == [
        ("transaction", "customer_id", "foreign_key", 404, 1),
        ("transaction", "product_id", "foreign_key", 505, 1),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/postcode_conflicts"), "postcode") == [
        100
    ]


def test_order_line_facts_are_partitioned_by_month(spark, stored, tmp_path):
    line_tables.publish_order_line_facts(stored, str(tmp_path))
    assert line_tables.publish_order_line_facts(stored, str(tmp_path)).count() == 2
    october_df = spark.read.parquet(
        f"{tmp_path}/order_line_facts/month_start=2018-10-01"
    )
    assert [str(amount) for amount in values(october_df, "revenue")] == ["70.0000"]


def test_reconciliation_detects_missing_lines_and_mismatched_stats(
    spark, stored, tmp_path
):
    lines = line_tables.publish_lines_with_customer_stats(stored, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/differences").isEmpty()
    stats = customer_stats(stored, grain="line")
    missing_df = line_tables.reconcile_customer_stats(
        lines.filter("customer_id = 1"), stats
    )
    mismatched_df = line_tables.reconcile_customer_stats(
        lines.withColumn("order_count", col("customer_id")), stats
    )
    assert (
        values(missing_df, "customer_id") == values(mismatched_df, "customer_id") == [9]
    )


def test_history_matches_across_full_incremental_and_replayed_loads(
    spark, awkward_export, tmp_path
):
    customers = read_shop(spark, awkward_export).customers
    feed = read_feeds(spark, awkward_export).customers
    full_load = bag(
        history.update_customer_history(customers, feed, f"{tmp_path}/at_once")
    )

    target = f"{tmp_path}/stepwise"
    is_early = col("file_date") <= jan(4)
    history.update_customer_history(customers, feed.filter(is_early), target)
    for batch in (feed.filter(~is_early), feed, feed.filter(is_early)):
        assert (
            bag(history.update_customer_history(customers, batch, target)) == full_load
        )


def test_as_of_join_uses_segment_known_on_order_date(build, either_join):
    stored_customers = build.shop([customer(1, wealth_segment="stored")]).customers
    changes = [(5, 1, "first"), (5, 1, "second"), (7, 1, "x" * 300), (6, 2, "new")]
    order_specs = [(1, jan(4)), (1, jan(5)), (1, jan(9)), (1, None)]
    order_specs += [(2, jan(5)), (2, jan(6)), (None, jan(6))]
    feeds = build.feeds(
        [
            make_feed_line(file_day, customer(customer_id, wealth_segment=segment))
            for file_day, customer_id, segment in changes
        ],
        orders=[order(n, *spec) for n, spec in enumerate(order_specs)],
    )
    joined_df = history.orders_with_segment_as_of(
        stored_customers, feeds.customers, feeds.orders
    )
    assert rows(joined_df.orderBy("order_id"), "wealth_segment", "known_from") == [
        ("stored", "stored"),
        ("second", "feed"),
        ("second", "feed"),
        ("stored", "stored"),
        (None, "none"),
        ("new", "feed"),
        (None, "none"),
    ]


def test_refresh_rewrites_only_changed_months(spark, stored, feeds, tmp_path):
    target = f"{tmp_path}/summary"
    revenue_summary.create_summary(spark, stored, target)
    october_files = list_data_files(f"{target}/monthly_revenue/key_range=201810")
    summary = bag(revenue_summary.refresh_summary(spark, stored, feeds, target))
    assert summary == [
        (day("2018-10-01"), 1, 1, 70, 70, False),
        (day("2018-11-01"), 1, 0, 10, 0, True),
        (day("2018-12-01"), 0, 1, 0, 60, True),
        (day("2019-01-01"), 0, 2, 0, 10, True),
    ]
    files = list_data_files(target)
    assert october_files and october_files < files
    assert bag(revenue_summary.refresh_summary(spark, stored, feeds, target)) == summary
    assert list_data_files(target) == files


def test_sketches_are_recomputed_only_for_requested_period(build, tmp_path):
    before = build.shop(orders=[order(n, n, jan(n)) for n in (1, 2, 3)])
    after = build.shop(orders=[order(2, 2, jan(2), "Cancelled"), order(3, 1, jan(3))])
    update_buyer_sketches(before, str(tmp_path))
    sketches = update_buyer_sketches(after, str(tmp_path), Period(jan(2), jan(3)))
    active = approx_active_customers(sketches, period=Period(jan(1), jan(3)))
    assert bag(active) == [(jan(1), 1, 1, 1), (jan(2), 0, 0, 1), (jan(3), 1, 1, 1)]


def test_selected_reports_run_on_created_tables(spark, stored, tmp_path):
    source = f"{tmp_path}/tables"
    target = f"{tmp_path}/reports"
    create_tables(spark, stored, source, "reported")
    names = ["customer_stats", "premium_brands"]
    with stopped_at(reports, "write_table", call=2):
        reports.run_retail_reports(spark, source, target, names=names)
    counts = reports.run_retail_reports(spark, source, target, names=names)
    assert bag(counts) == [("customer_stats", 2), ("premium_brands", 0)]
    assert folders.entries(spark, target) == names
    assert spark.read.parquet(f"{target}/premium_brands").columns == ["brand"]


def test_reports_validate_input_before_writing(spark, stored, tmp_path):
    source = f"{tmp_path}/tables"
    target = f"{tmp_path}/reports"
    for table in RETAIL_TABLES:
        stored[table].drop("quantity").write.parquet(f"{source}/{table.name}")
    with pytest.raises(reports.SchemaError, match="order_items .* quantity int"):
        reports.run_retail_reports(spark, source, target)
    with pytest.raises(ValueError, match="unknown reports"):
        reports.run_retail_reports(spark, source, target, names=["profit"])
    assert not folders.exists(spark, target)


def test_hotel_analysis_overwrites_tables_on_rerun_and_after_interruption(
    spark, tmp_path
):
    def write_bookings_csv(*booking_ids: str) -> None:
        booking_fields = "2,1,0,2,,0,,10,2019,1,31,Online,1,0,0,50,0,Not_Canceled"
        lines = [f"{booking_id},{booking_fields}" for booking_id in booking_ids]
        (source / "hotel.csv").write_text("\n".join(["header", *lines]))

    source = tmp_path / "files"
    target = f"{tmp_path}/study"
    source.mkdir()
    run = partial(reports.run_hotel_analysis, spark, str(source), target)
    write_bookings_csv("a", "b", "c")
    run()
    write_bookings_csv("d", "e")
    with stopped_at(reports, "write_table", call=4, after=True):
        run()
    assert bag(run(period=Period(jan(30), day("2019-02-02")), capacity=8)) == [
        ("average_lead_time", 1, 10),
        ("average_stay", 1, 2),
        ("calendar", 4, 0),
        ("daily_occupancy", 4, 12),
        ("segment_revenue_pivot", 1, 100),
        ("top_cancellation_months", 1, 0),
        ("top_repeat_guests", 2, 100),
    ]
    assert values(spark.read.parquet(f"{target}/bookings"), "booking_id") == ["d", "e"]
    assert values(spark.read.parquet(f"{target}/daily_occupancy"), "load_pct") == [
        0,
        0,
        75,
        75,
    ]
