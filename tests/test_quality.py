"""Tests for quarantine, cleaning and repair. All invalid values are synthetic."""

import pytest
from pyspark.sql import functions as F
from spokehouse.quality import audits
from spokehouse.quality.bookings import clean_bookings
from spokehouse.quality.conform import write_validated_lines
from spokehouse.quality.controls import repeated_order_lines, revenue_reconciliation
from spokehouse.quality.repair import repair_lines
from spokehouse.retail.revenue import monthly_industry_revenue
from spokehouse.schemas import BOOKINGS, CUSTOMER, ORDER_ITEMS, ORDERS, PRODUCT
from spokehouse.sources.datasets import read_shop
from tests.builders import bag, make_booking, day, jan, make_order_line, rows, values
from tests.comparison import connect_duckdb


def test_quarantine_keeps_raw_fields_and_all_reasons(spark, build, tmp_path):
    feed = build.feed(
        CUSTOMER,
        [
            {"owns_car": " Yes "},
            {"gender": "Female ", "dob": "1991"},
            {"customer_id": None},
        ],
    )
    valid_df = write_validated_lines(feed, CUSTOMER, str(tmp_path))
    assert rows(valid_df, "line_id", "owns_car") == [(1, True)]
    assert bag(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id", "gender", "reason"
    ) == [
        (2, "Female ", "gender: too_long; dob: bad_date"),
        (3, None, "customer_id: null_key"),
    ]


def test_invalid_bookings_are_quarantined_with_first_failed_check(
    spark, build, tmp_path
):
    bookings = build.bookings(
        [
            *[make_booking("2018-01-10", 2, booking_id="good", lead_time=3)] * 2,
            make_booking("2018-02-30", booking_id=None),
            make_booking("2018-02-30", booking_id="twice"),
            make_booking("2018-02-30", booking_id="twice", status="Canceled"),
            make_booking("2018-02-30", -1, booking_id="when"),
            make_booking("2018-02-10", -1, booking_id="minus", weekend_nights=2),
        ]
    )
    assert sum(values(clean_bookings(bookings, str(tmp_path)), "n_copies")) == 7
    clean_df = spark.read.parquet(f"{tmp_path}/checked_bookings/outcome=clean")
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/checked_bookings/outcome=quarantine"
    )
    assert clean_df.columns[:19] == BOOKINGS.columns
    assert [row[19:] for row in rows(clean_df)] == [
        (2, day("2018-01-10"), day("2018-01-12"), day("2018-01-07"), None)
    ]
    problems = values(quarantine_df, "problem")
    assert problems == [
        "bad_date",
        "bad_nights",
        "conflicting_id",
        "conflicting_id",
        "null_id",
    ]


@pytest.mark.parametrize(
    ("table", "column", "mended", "left"),
    [
        (CUSTOMER, "gender", {"Female": "F", " MALE ": "M", "n/a": None}, ["other"]),
        (
            CUSTOMER,
            "dob",
            {"14.03.1966": "1966-03-14", "unknown": None},
            ["1979-02-30", "1991"],
        ),
        (CUSTOMER, "address", {}, ["x" * 256]),
        (
            ORDERS,
            "order_date",
            {
                "03/01/2019": "2019-01-03",
                "2019-01-05 10:30:00": "2019-01-05",
                "0000-00-00": None,
            },
            ["2019-13-01", "31.02.2019", "03/01/19"],
        ),
        (ORDERS, "online_order", {"web": "true", "NaN": None}, ["maybe"]),
        (ORDER_ITEMS, "quantity", {"two": "2", "1 pc": "1"}, ["3.5", "many"]),
        (
            PRODUCT,
            "list_price",
            {
                "$431.42": "431.42",
                "1,249.00": "1249.00",
                "1.249,50 €": "1249.50",
                "3010,00": "3010.00",
                "1e3": "1000.0000",
            },
            ["1,249", "1e30", "on request"],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_repair_fixes_only_unambiguous_values(build, table, column, mended, left):
    feed = build.feed(table, [{column: text} for text in [*mended, *left]])
    lines, repair_log = repair_lines(feed, table)
    assert [text for _, text in bag(lines, "line_id", column)] == [
        *mended.values(),
        *left,
    ]
    assert [outcome for _, outcome in bag(repair_log, "line_id", "outcome")] == (
        ["mended" if text else "cleared" for text in mended.values()]
        + ["left"] * len(left)
    )


def test_repair_preserves_valid_fields_and_fixes_swapped_columns(build):
    valid_fields = {"first_name": " n/a ", "gender": "F", "dob": "1970-01-01"}
    feed = build.feed(
        CUSTOMER, [valid_fields, {**valid_fields, "gender": "1970-01-01", "dob": "F"}]
    )
    lines, repair_log = repair_lines(feed, CUSTOMER)
    assert rows(lines, *valid_fields) == [tuple(valid_fields.values())] * 2
    assert bag(repair_log, "line_id", "column_name") == [(2, "dob"), (2, "gender")]


def test_repair_supports_month_first_dates(build):
    feed = build.feed(ORDERS, [{"order_date": "03/01/2019"}])
    assert values(repair_lines(feed, ORDERS, day_first=False)[0], "order_date") == [
        "2019-03-01"
    ]


def test_reconciliation_matches_source_row_count_and_reported_revenue(
    spark, awkward_export
):
    shop = read_shop(spark, awkward_export)
    outcomes = {row.outcome: row for row in revenue_reconciliation(shop).collect()}
    reported_revenue = (
        monthly_industry_revenue(shop).agg(F.sum("total_revenue")).first()[0]
    )
    assert set(outcomes) == {"no_order", "not_approved", "no_customer", "reported"}
    assert outcomes["reported"].revenue == reported_revenue
    assert sum(row.n_lines for row in outcomes.values()) == shop.lines.count()


def test_column_profile_counts_trimmed_values_per_file_date(build):
    brands = [{"brand": brand} for brand in (" Äb ", "Äb", "äb", "  ", None)]
    feeds = build.feeds(products=[*brands, {"file_date": jan(2)}])
    assert bag(audits.feed_column_profile(feeds).filter("column_name = 'brand'")) == [
        ("product_feed", jan(1), "brand", 5, 2, 2, 2),
        ("product_feed", jan(2), "brand", 1, 1, 0, 0),
    ]


def test_order_lines_differing_only_by_id_are_duplicates(build):
    lines = [
        *[make_order_line(1, 5, 2, 7)] * 3,
        make_order_line(1, 5, 1, 7),
        *[make_order_line(2, None)] * 2,
        *[make_order_line(None)] * 2,
    ]
    expected = [(1, 1, 7, 3, 20), (5, 2, None, 2, None)]
    assert bag(repeated_order_lines(build.shop(lines=lines))) == expected


def test_audit_lists_only_unparseable_values_in_numeric_columns(build):
    records = [
        {"n_adults": "two", "status": "two"},
        {"n_adults": "two", "avg_room_price": "89,50"},
    ]
    schema = ", ".join(f"{name} string" for name in BOOKINGS.columns)
    unparseable_df = audits.unreadable_booking_fields(
        build.frame(schema, [*records, {"n_adults": "2"}])
    )
    assert bag(unparseable_df) == [
        ("avg_room_price", "89,50", 1),
        ("n_adults", "two", 2),
    ]
