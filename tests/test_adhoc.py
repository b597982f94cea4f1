"""Tests for every ad hoc query, using a small export with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from spokehouse import schemas
from spokehouse.catalog import get_all_queries
from spokehouse.periods import Period
from tests.builders import (
    make_arrow_table,
    bag,
    make_booking,
    customer,
    day,
    order,
    rows,
    make_feed_line,
)

CUSTOMERS = [
    customer(
        1,
        "IT",
        job_title="Senior Cook",
        dob="1980-12-31",
        state="A",
        property_valuation=1,
    ),
    customer(
        2, job_title="senior cook", dob="1981-01-01", state="A", property_valuation=2
    ),
    customer(3),
]
PRODUCTS = [
    (1, "Trek Bicycles", "Road", None, None, 30, 10),
    (2, "Other", "Road", None, None, 30, 25),
    (3, "Other", "Road", None, None, 12, 7),
    (4, "", None, None, None, 5, None),
    (5, None, "Road", None, None, None, 1),
]
ORDERS = [
    order(1, 1, "2017-01-01"),
    order(2, 1, "2017-01-01", online=False),
    order(3, 1, "2017-12-31", "Cancelled", None),
    order(4, 2, "2018-12-31"),
    order(5, None, None, None),
]
ORDER_ITEMS = [
    (1, 1, 1, 2, 10, 6),
    (2, 1, 2, -1, 4, 4),
    (3, 4, 1, 2, 8, 10),
    (4, 404, None, 1, 0, None),
]
BOOKINGS = [
    make_booking(
        "2018-01-10",
        2,
        price="0.25",
        booking_id="a",
        room_type="Twin",
        car_parking_space=1,
    ),
    make_booking(
        "2018-02-30",
        3,
        price="0.5",
        booking_id="b",
        market_segment="Online",
        n_adults=0,
    ),
    make_booking(
        "2018-01-11", None, "Canceled", None, booking_id=None, car_parking_space=1
    ),
]

QUERY_OPTIONS = {
    "daily_parking": {"period": Period(day("2018-01-11"), day("2018-01-12"))},
    "trading_calendar": {"period": Period(day("2016-12-31"), day("2017-01-01"))},
    "frequent_cancellers": {"min_orders": 1},
    "milestone_orders": {"n": 2},
    "largest_orders": {"k": 3},
    "dearest_per_line": {"k": 1},
    "margin_extremes": {"k": 1},
}
ORDERED_QUERIES = {"price_list_by_line", "largest_orders"}

# Query name -> (columns to select, comma-separated expected rows). A dash represents null.
EXPECTED_RESULTS = {
    "nightly_rates": ("booking_id nightly_rate", "a 0.25, b 0.5, - -"),
    "booked_nights": ("booking_id total_nights", "a 2, b 3, - -"),
    "arrival_dates": ("*", "a 2018-01-10, b -, - 2018-01-11"),
    "price_per_guest": ("*", "a 0.13, b -, - -"),
    "room_bookings_by_status": ("*", "Twin 1 0, - 1 1"),
    "segment_shares": ("*", "Online 1.5 75, - 0.5 25"),
    "daily_parking": ("*", "2018-01-11 1, 2018-01-12 0"),
    "monthly_booking_shares": ("*", "2018 1 2 66.6667, 2018 2 1 33.3333"),
    "customers_with_title": ("customer_id", "1"),
    "customer_ages": ("customer_id age", "1 38, 2 37, 3 -"),
    "valuation_by_state": ("*", "A 1.5, - -"),
    "known_customer_ids": ("*", "1, 2, 3, 7"),
    "customers_without_orders": ("customer_id", "3"),
    "lost_buyers": ("*", "1"),
    "frequent_cancellers": ("*", "1 3 1"),
    "order_count_histogram": ("*", "1 1, 3 1"),
    "customer_lifetimes": ("*", "1 364, 2 0"),
    "numbered_visits": ("*", "1 2017-01-01 2 1, 1 2017-12-31 1 2, 2 2018-12-31 1 1"),
    "previous_visits": ("customer_id previous_date", "1 2017-01-01, 1 -, 2 -"),
    "visits_in_context": (
        "total_orders highest_orders mean_orders",
        "1 1 1, 3 2 1.5, 3 2 1.5",
    ),
    "visits_with_active_months": ("customer_id n_active_months", "1 2, 1 2, 2 1"),
    "orders_in_period": ("order_id", "1, 2, 3, 4"),
    "recent_orders": ("order_id", "3, 4"),
    "order_months": ("*", "1 2017 1, 2 2017 1, 3 2017 12, 4 2018 12, 5 - -"),
    "order_channels": ("*", "1 online, 2 store, 3 -, 4 online, 5 online"),
    "orders_with_names": ("order_id customer_id", "1 1, 2 1, 3 1, 4 2"),
    "milestone_orders": ("customer_id order_id", "1 2"),
    "order_versions": ("origin", "feed, feed, stored, stored, stored, stored, stored"),
    "order_totals": ("*", "1 16, 2 0, 3 0, 4 16, 5 0"),
    "largest_orders": ("*", "1 16, 4 16, 2 0"),
    "orders_by_status": ("*", "Approved 3 3, Cancelled 1 1, - 1 0"),
    "monthly_orders_by_status": (
        "year month n_orders",
        "2017 1 2, 2017 12 1, 2018 12 1, - - 1",
    ),
    "monthly_buyers": ("*", "2017-01-01 1, 2017-12-01 1, 2018-12-01 1, - 0"),
    "daily_cancellers": ("*", "2017-01-01 0, 2017-12-31 1, 2018-12-31 0, - 0"),
    "trading_calendar": ("*", "2016-12-31 0, 2017-01-01 2"),
    "sales_lines": (
        "order_item_id job_industry_category revenue",
        "1 IT 20, 2 IT -4, 3 - 16",
    ),
    "unusual_lines": ("order_item_id", "2, 3"),
    "line_margins": ("*", "1 8 40, 2 0 0, 3 -4 -25, 4 - -"),
    "sales_totals": ("*", "4 4 32"),
    "price_list": ("product_id price", "1 30, 2 30, 3 12, 4 5, 5 -"),
    "price_list_by_line": ("product_id", "1, 2, 3, 5, 4"),
    "featured_products": ("product_id", "1"),
    "branded_products": ("product_id", "1, 2, 3"),
    "brand_ranges": ("*", " -, Other Road, Trek Bicycles Road, - Road"),
    "price_range_by_line": ("*", "Road 12 30, - 5 5"),
    "above_average_prices": ("product_id", "1, 2"),
    "dearest_per_line": ("product_line product_id", "Road 1, - 4"),
    "price_ranks": (
        "product_id from_cheapest from_dearest",
        "1 3 1, 2 4 2, 3 2 3, 4 1 4, 5 5 5",
    ),
    "margin_extremes": ("*", "1 20, 2 5"),
    "sales_by_product": ("*", "1 4 36, 2 -1 -4, - 1 0"),
    "catalogue_with_sales": ("product_id units", "1 4, 2 -1, 3 -, 4 -, 5 -"),
    "returned_products": ("product_id", "2"),
}


def as_text(value) -> str:
    if value is None:
        return "-"
    return str(value) if isinstance(value, (str, date)) else f"{value:g}"


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("by_hand")
    customer_lines = [make_feed_line(1, {"customer_id": key}) for key in (1, 7, None)]
    order_lines = [
        make_feed_line(1, {"order_id": 1, "order_date": raw_date})
        for raw_date in (None, None, "soon")
    ]
    tables = {
        "hotel_bookings": (schemas.BOOKINGS.schema, BOOKINGS),
        "customer_feed": (schemas.CUSTOMER.feed_schema, customer_lines),
        "order_feed": (schemas.ORDERS.feed_schema, order_lines),
    }
    for table, records in zip(
        schemas.RETAIL_TABLES, (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    ):
        record_dicts = [
            r if isinstance(r, dict) else dict(zip(table.columns, r)) for r in records
        ]
        tables[table.export_name] = table.schema, record_dicts
    for name, schema_and_records in tables.items():
        pq.write_table(
            make_arrow_table(*schema_and_records), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def answers(spark, export):
    def run_query(name: str) -> str:
        result_df = get_all_queries()[name](
            spark, export, **QUERY_OPTIONS.get(name, {})
        )
        result_rows = (rows if name in ORDERED_QUERIES else bag)(
            result_df, *EXPECTED_RESULTS[name][0].split()
        )
        return ", ".join(" ".join(map(as_text, row)) for row in result_rows)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize(
    "name", [n for n, q in get_all_queries().items() if ".adhoc." in q.__module__]
)
def test_query_returns_expected_result(answers, name):
    assert answers[name].result() == EXPECTED_RESULTS[name][1]
