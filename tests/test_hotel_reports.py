"""Edge cases and options of the hotel reports, using datasets small enough to verify by hand."""

from decimal import Decimal

import pytest

from spokehouse.hotel import demand, occupancy, overbooking, revenue
from spokehouse.periods import Period
from tests.builders import bag, make_booking, day, rows

NEW_YEAR_PERIOD = Period(day("2017-12-30"), day("2018-01-02"))


def test_cancellations_rank_by_share_and_confirmations_by_count(build):
    january = [
        make_booking("2018-01-05", status="Canceled"),
        make_booking("2018-01-05"),
    ]
    february = [make_booking("2018-02-05", status="Canceled")] * 2 + [
        make_booking("2018-02-05")
    ] * 8
    bookings = build.bookings(january + february)
    assert rows(demand.top_cancellation_months(bookings)) == [
        (1, 2, 1, 50.0),
        (2, 10, 2, 20.0),
    ]
    assert rows(demand.top_confirmed_months(bookings)) == [(2, 8, 66.67), (1, 1, 8.33)]


def test_average_stay_rounds_half_away_from_zero(build):
    stays = [make_booking(nights=n) for n in (1, 1, 1, 2)] + [
        make_booking(nights=-10, status=None)
    ] * 16
    assert rows(demand.average_stay(build.bookings(stays))) == [(2018, 1, 1.3, -7.8)]


def test_occupancy_includes_arrival_day_and_excludes_departure_day(build):
    bookings = build.bookings([make_booking("2017-12-31", nights=2, n_children=1)])
    occupancy_df = occupancy.daily_occupancy(bookings, period=NEW_YEAR_PERIOD)
    assert rows(occupancy_df, "total_guests", "load_pct") == [
        (0, 0),
        (3, 0.8),
        (3, 0.8),
        (0, 0),
    ]


def test_occupancy_clips_stays_to_period_and_skips_invalid_or_cancelled(build):
    bookings = build.bookings(
        [
            make_booking("2017-12-01", nights=2**31 - 1, weekend_nights=2**31 - 1),
            make_booking("2017-12-31", nights=0),
            make_booking("2017-12-32", nights=2),
            make_booking("2017-12-31", status="Canceled"),
            make_booking("2017-12-31", n_children=None),
        ]
    )
    occupancy_df = occupancy.daily_occupancy(
        bookings, period=NEW_YEAR_PERIOD, capacity=1
    )
    assert rows(occupancy_df, "total_guests", "load_pct") == [(2, 200.0)] * 4


def test_monthly_kpis_split_stays_across_months(build):
    bookings = build.bookings(
        [
            make_booking("2017-12-31", 3, price=90),
            make_booking("2018-01-01", price=None),
        ]
    )
    assert bag(revenue.monthly_kpis(bookings)) == [
        (day("2017-12-01"), None, 1, 2, 90, 90.0),
        (day("2018-01-01"), None, 3, 6, 180, 90.0),
    ]


def test_booking_pace_computes_lead_time_per_night(build):
    bookings = build.bookings([make_booking("2017-12-30", 4, "Canceled", lead_time=5)])
    pace = occupancy.booking_pace(bookings, period=NEW_YEAR_PERIOD, horizons=[7])
    assert [row[2:] for row in bag(pace)] == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_peak_days_are_strictly_above_threshold(build):
    daily_guests = enumerate([6, 7, 5, 6, 0, 0], 1)
    bookings = build.bookings(
        [make_booking(f"2018-01-0{d}", n_adults=n) for d, n in daily_guests]
    )
    peaks = occupancy.peak_periods(
        bookings, period=Period(day("2018-01-01"), day("2018-01-06"))
    )
    assert bag(peaks) == [
        (day("2018-01-01"), day("2018-01-02"), 2, 7, 13),
        (day("2018-01-04"), day("2018-01-04"), 1, 6, 6),
    ]


def test_pivot_groups_unlisted_segments_as_other(build):
    prices = {"Online": 10, "online": 20, None: 50}.items()
    bookings = build.bookings(
        [make_booking(price=p, nights=2, market_segment=s) for s, p in prices]
    )
    pivot = revenue.segment_revenue_pivot(bookings, segments=["Online", "Groups"])
    assert pivot.columns[2:] == ["revenue_online", "revenue_groups", "revenue_other"]
    assert rows(pivot) == [(2018, 1, 20.0, None, 70.0)]


def test_shares_are_computed_before_top_k_limit(build):
    guests = [
        make_booking(booking_id=name, repeated_guest=1) for name in ("b", None, "a")
    ]
    top = revenue.top_repeat_guests(
        build.bookings(guests + [make_booking(price=999)]), k=2
    )
    assert rows(top) == [("a", 100, 33.33333), ("b", 100, 33.33333)]


@pytest.fixture
def mixed(build):
    """Bookings with tied prices, a duplicate row, a wrong-case status and mostly null rows."""
    online = {"market_segment": "Online"}
    cancelled = {"status": "Canceled"}
    return build.bookings(
        [
            make_booking("2018-01-10", 2, booking_id="b", lead_time=1, **online),
            make_booking("2018-01-10", 1, booking_id="a", lead_time=2, **online),
            make_booking("2018-01-11", 1, price="0.01", booking_id=None, lead_time=2),
            *[
                make_booking(
                    "2017-12-31",
                    3,
                    price="10.0025",
                    lead_time=400,
                    **online,
                    **cancelled,
                )
            ]
            * 2,
            make_booking("2017-12-31", price=None, **cancelled),
            make_booking("2018-01-11", status="canceled", lead_time=99),
            {"status": "Not_Canceled"},
        ]
    )


def test_average_lead_time_by_month_and_status(mixed):
    expected = [(2017, 12, None, 400), (2018, 1, 1.67, None), (None, None, None, None)]
    assert rows(demand.average_lead_time(mixed)) == expected


def test_daily_arrivals_count_non_null_ids_and_sort_by_date_descending(mixed):
    assert rows(demand.daily_arrivals(mixed)) == [
        (2018, 1, 11, 1, 0.3),
        (2018, 1, 10, 2, 0.5),
        (2017, 12, 31, 3, 0.8),
        (None, None, None, 0, 0.0),
    ]


def test_cancellation_subtotals_distinguish_null_segment_from_grand_total(mixed):
    breakdown = demand.cancellation_breakdown(mixed)
    columns = (
        "grouped_by",
        "market_segment",
        "n_bookings",
        "n_cancelled",
        "lost_revenue",
    )
    assert bag(breakdown.filter("lead_band is null"), *columns) == [
        ("segment", "Online", 4, 2, Decimal("60.015")),
        ("segment", None, 3, 1, 0),
        ("total", None, 7, 3, Decimal("60.015")),
    ]
    by_lead_time = bag(
        breakdown.filter("grouped_by = 'lead'"), "n_bookings", "cancelled_pct"
    )
    assert by_lead_time == [(2, 50), (2, 100), (3, 0)]


def test_revenue_and_cancelled_prices_by_segment(mixed):
    expected_means = [
        (2018, 1, "Online", 150),
        (2018, 1, None, 0.01),
        (None, None, None, None),
    ]
    assert rows(revenue.segment_revenue(mixed)) == expected_means
    expected_totals = [(2017, 12, "Online", Decimal("20.01")), (2017, 12, None, None)]
    assert rows(revenue.cancelled_price_by_segment(mixed)) == expected_totals


def test_price_ties_are_broken_by_booking_id(mixed):
    top = rows(revenue.top_price_bookings(mixed), "booking_id", "price_pct")
    assert top == [("a", 49.9975), ("b", 49.9975), (None, 0.005)]


def test_overbooking_counts_guests_booked_on_or_before_booking_date(
    spark, build, either_join, tmp_path
):
    bookings = [
        make_booking("2017-12-28", 5, booking_id="early", lead_time=30),
        *[make_booking("2017-12-31", 9, booking_id="twice", lead_time=5)] * 2,
        make_booking(
            "2018-01-01", 1, booking_id="same day", lead_time=6, n_adults=None
        ),
        make_booking("2018-01-02", 1, booking_id="walk-in", lead_time=-9),
        make_booking("2018-01-02", 1, booking_id="undated"),
        make_booking("2018-01-02", 1, "Canceled"),
        make_booking("2018-01-02", 0),
        make_booking("2018-01-03"),
    ]
    options = {"period": NEW_YEAR_PERIOD, "capacity": 4}
    stays_df = overbooking.publish_overbooked_stays(
        build.bookings(bookings), str(tmp_path), **options
    )
    assert bag(stays_df.drop("arrival_date")) == [
        ("early", 2, 2, 0, None),
        ("same day", 0, 6, 1, day("2018-01-01")),
        *[("twice", 2, 6, 2, day("2017-12-31"))] * 2,
        ("undated", 2, 8, 1, day("2018-01-02")),
        ("walk-in", 2, 6, 1, day("2018-01-02")),
    ]
    assert spark.read.parquet(f"{tmp_path}/overbooked_stays").count() == 5
