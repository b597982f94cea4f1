"""Test boundary conditions and options of the retail reports on small, hand-checkable datasets."""

from fractions import Fraction

import pytest

from spokehouse.periods import Period
from spokehouse.retail import (
    audiences,
    brands,
    cross_selling,
    identity,
    loyalty,
    revenue,
    spending,
)
from tests.builders import (
    bag,
    customer,
    day,
    make_order_line,
    order,
    product,
    rows,
    values,
)


def test_premium_brands_cost_threshold_is_exclusive_and_units_threshold_is_inclusive(
    build,
):
    shop = build.shop(
        products=[
            product(1, "at limit", standard_cost=1500),
            product(2, "above", standard_cost=1501),
            product(3, "mixed", standard_cost=1501),
            product(4, "mixed", standard_cost=1),
        ],
        lines=[
            make_order_line(1, quantity=n, product_id=p)
            for p, n in [(1, 2000), (2, 1000), (4, 1000)]
        ],
    )
    assert values(brands.premium_brands(shop), "brand") == ["above"]
    assert values(brands.premium_brands(shop, whole_brand=True), "brand") == [
        "above",
        "mixed",
    ]


def test_exclusive_brands_excludes_brands_ordered_by_other_industry(build):
    shop = build.shop(
        [customer(1, "Financial Services"), customer(2, "IT")],
        [product(1, "shared"), product(2, "shared"), product(3, "own"), product(4, "")],
        [order(1, 1), order(2, 2, status="Cancelled")],
        [make_order_line(1, product_id=product_id) for product_id in (1, 1, 3, 4)]
        + [make_order_line(2, product_id=2)],
    )
    assert values(brands.exclusive_brands(shop), "brand") == ["own"]


def test_brand_online_orders_includes_unsold_and_null_brands(build):
    shop = build.shop(
        [customer(1, "IT")],
        [product(1, None), product(2, None), product(3, "unsold")],
        [order(1, 1)],
        [make_order_line(1, product_id=1), make_order_line(1, product_id=2)],
    )
    assert rows(brands.brand_online_orders(shop)) == [(None, 1), ("unsold", 0)]


def test_daily_online_orders_uses_inclusive_date_range_and_can_fill_gaps(build):
    dates = ["2017-03-31", "2017-04-01", "2017-04-01", "2017-04-09", "2017-04-10"]
    shop = build.shop(
        orders=[order(n, 1, order_date) for n, order_date in enumerate(dates)]
    )
    assert rows(revenue.daily_online_orders(shop)) == [
        (day(dates[1]), 2, 1),
        (day(dates[3]), 1, 1),
    ]
    filled_df = revenue.daily_online_orders(shop, fill_days=True)
    assert [count for (count,) in rows(filled_df, "order_count")] == [
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_senior_professionals_must_be_at_least_36_years_old(build):
    shop = build.shop(
        [
            customer(1, "IT", job_title="Senior Smith", dob="1982-12-31"),
            customer(2, "IT", job_title="Senior Smith", dob="1983-01-01"),
            customer(3, "IT", job_title="senior smith", dob="1950-01-01"),
            customer(4, "IT", job_title="Lead Smith", dob="1950-01-01"),
            customer(5, "Financial Services", job_title="Leader", dob="1950-01-01"),
            customer(6, "IT", job_title="Senior Smith"),
        ]
    )
    assert values(audiences.senior_professionals(shop), "customer_id") == [1, 5]
    next_day_df = audiences.senior_professionals(shop, as_of=day("2019-01-01"))
    assert values(next_day_df, "customer_id") == [1, 2, 5]


def test_state_average_valuation_includes_deceased_customers(build):
    customer_rows = [(1, "N", 4), (2, "N", 5), (3, "N", 6), (4, "Y", 1)]
    shop = build.shop(
        [
            customer(n, state="S", deceased_indicator=d, property_valuation=v)
            for n, d, v in customer_rows
        ],
        [product(1, "Trek Bicycles")],
        [order(n, n) for n in (1, 2, 4)],
        [make_order_line(n, product_id=1) for n in (1, 2, 2, 4)],
    )
    assert rows(audiences.top_online_buyers(shop), "customer_id", "order_count") == [
        (2, 2)
    ]
    assert values(audiences.top_online_buyers(shop, grain="order"), "order_count") == [
        1
    ]


def test_lapsed_car_owners_treats_order_on_cutoff_date_as_recent(build):
    owner_attrs = {"owns_car": True, "wealth_segment": "Wealthy"}
    shop = build.shop(
        [
            customer(n, deceased_indicator=d, **owner_attrs)
            for n, d in enumerate("NNY", 1)
        ],
        orders=[
            order(1, 1, "2017-12-31"),
            order(2, 2, "2017-12-30"),
            order(3, None, "2018-05-05"),
        ],
    )
    assert values(audiences.lapsed_car_owners(shop), "customer_id") == [2]
    assert values(
        audiences.lapsed_car_owners(shop, living_only=False), "customer_id"
    ) == [2, 3]


def test_top_product_buyers_counts_distinct_products_and_ranks_null_prices_last(build):
    shop = build.shop(
        [customer(n, "IT") for n in (1, 2, 3)],
        [
            product(n, product_line="Road", list_price=p)
            for n, p in {1: 9, 2: 8, 3: None}.items()
        ],
        [order(n, n) for n in (1, 2, 3)],
        [
            make_order_line(n, product_id=p)
            for n, p in [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 3)]
        ],
    )
    assert values(audiences.top_product_buyers(shop, k=2), "customer_id") == [2]
    unpriced_first_df = audiences.top_product_buyers(shop, k=2, unpriced_first=True)
    assert values(unpriced_first_df, "customer_id") == [3]


def test_high_value_customers_require_revenue_above_threshold_and_orders_with_lines(
    build,
):
    amounts = {1: [5000, 4000, 1000], 2: [5000, 4000, "1000.0001"], 3: [9000, 9000]}
    shop = build.shop(
        [customer(n, "Health") for n in amounts],
        orders=[order(10 * n + i, n, "2017-03-01") for n in amounts for i in range(3)],
        lines=[
            make_order_line(10 * n + i, price)
            for n in amounts
            for i, price in enumerate(amounts[n])
        ],
    )
    assert values(audiences.high_value_customers(shop), "customer_id") == [2]


@pytest.fixture
def two_orders(build):
    return build.shop(
        [customer(1), customer(2)],
        orders=[order(9, 1, "2017-01-01"), order(8, 1, "2017-01-05")],
        lines=[make_order_line(9, 10), make_order_line(9, 30), make_order_line(8, 20)],
    )


@pytest.mark.parametrize(
    "report", [spending.customer_stats, spending.customer_stats_by_window]
)
def test_customer_stats_at_order_and_line_grain(two_orders, report):
    zero_stats = (0, 0, 0, 0, 0)
    assert [r[3:] for r in rows(report(two_orders))] == [
        (60, 40, 20, 2, 30),
        zero_stats,
    ]
    assert [r[3:] for r in rows(report(two_orders, grain="line"))] == [
        (60, 30, 10, 2, 20),
        zero_stats,
    ]
    with pytest.raises(ValueError):
        report(two_orders, grain="basket")


def test_second_purchase_line_can_belong_to_first_order(two_orders):
    assert rows(loyalty.nth_purchase(two_orders), "order_id", "order_amount") == [
        (8, 20)
    ]
    assert rows(loyalty.nth_purchase_line(two_orders), "order_id", "line_amount") == [
        (9, 30)
    ]
    assert rows(loyalty.nth_purchase_line(two_orders, n=3), "order_id") == [(8,)]
    assert rows(loyalty.nth_purchase(two_orders, n=3)) == []


def test_revenue_rankings_do_not_merge_customers_with_same_name(build):
    shop = build.shop(
        [customer(n, first_name="Same", last_name="Name") for n in range(4)],
        orders=[order(n, n) for n in range(4)],
        lines=[make_order_line(n, price) for n, price in enumerate([1, 2, 2, 3])],
    )
    assert rows(spending.revenue_extremes(shop), "customer_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    ranks = bag(
        spending.customer_revenue_rank(shop), "customer_id", "rank_asc", "rank_desc"
    )
    assert ranks == [(0, 1, 4), (1, 2, 2), (2, 3, 3), (3, 4, 1)]


def test_max_order_gap_is_zero_for_same_day_orders(build):
    shop = build.shop(
        [customer(1), customer(2)],
        orders=[order(1, 1), order(2, 1, None), order(3, 2), order(4, 2)],
    )
    assert rows(loyalty.max_order_gap(shop), "customer_id", "max_interval_days") == [
        (2, 0)
    ]


def test_tied_metrics_get_equal_rfm_scores(build):
    shop = build.shop(
        orders=[order(n, n) for n in range(5)],
        lines=[make_order_line(n, price) for n, price in enumerate([1, 1, 1, 2, 3])],
    )
    scores = bag(loyalty.customer_rfm_scores(shop), "m_score", "r_score", "f_score")
    assert scores == [(1, 1, 1)] * 3 + [(4, 1, 1), (5, 1, 1)]


def test_revenue_trend_windows_include_days_before_period(build):
    shop = build.shop(
        products=[product(1, product_line="Road")],
        orders=[
            order(1, 1, "2018-01-01"),
            order(2, 1, "2018-02-23"),
            order(3, 1, "2017-12-31"),
        ],
        lines=[make_order_line(n, 70, product_id=1) for n in (1, 2, 3)],
    )
    trend_df = revenue.daily_revenue_trend(
        shop, period=Period(day("2018-03-01"), day("2018-03-02"))
    )
    assert [row[2:] for row in bag(trend_df)] == [(0, 10, 140), (0, 0, 140)]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(build):
    amounts = [80, 15, 5, 0, -1]
    shop = build.shop(
        products=[product(n) for n in range(5)],
        orders=[order(1, 1)],
        lines=[
            make_order_line(1, amount, product_id=n) for n, amount in enumerate(amounts)
        ],
    )
    classes = [row[3:] for row in bag(revenue.product_abc_classes(shop))]
    assert classes == [(80, "A"), (95, "B"), (100, "C"), (None, "C"), (None, "C")]


def test_frequent_brand_sets_min_support_is_inclusive(build):
    baskets = [(1, 2)] * 7 + [(3,)] * 6 + [(n,) for n in range(4, 91)]
    shop = build.shop(
        products=[product(n, f"b{n}") for n in range(1, 91)],
        orders=[order(n, 1) for n in range(100)],
        lines=[
            make_order_line(n, product_id=p)
            for n, basket in enumerate(baskets)
            for p in basket
        ],
    )
    itemsets_df = cross_selling.frequent_brand_sets(shop, min_support=Fraction(7, 100))
    assert bag(itemsets_df) == [
        ("b1", 1, 7, 0.07),
        ("b1 | b2", 2, 7, 0.07),
        ("b2", 1, 7, 0.07),
    ]


def test_duplicate_customers_are_grouped_transitively(build):
    # Synthetic customer records.
    name = {"first_name": "Émile", "last_name": "Quill"}
    shop = build.shop(
        [
            customer(5, dob="1970-01-01", **name),
            customer(4, dob="1970-01-01", address="1 Elm", postcode="7", **name),
            customer(
                3,
                address=" 1 ELM",
                postcode="7",
                first_name="émile ",
                last_name="QUILL",
            ),
            customer(2, dob="1970-01-01", first_name="Emile", last_name="Quill"),
            customer(1, address="1 Elm", postcode="", **name),
            customer(0, address="1 Elm", postcode="", **name),
        ]
    )
    groups = bag(identity.duplicate_customer_groups(shop))
    assert groups == [(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_monthly_revenue_keeps_null_groups_and_sorts_them_last(build, either_join):
    shop = build.shop(
        customers=[customer(1, "IT"), customer(2, "it"), customer(3)],
        orders=[
            *(order(n, n, "2017-04-30") for n in (1, 2, 3)),
            order(4, 1, "2017-04-01"),
            order(5, 1, "2016-12-31"),
            order(6, 1, None),
            order(7, 1, status="Cancelled"),
            order(8, 404),
            order(9, 1, "2018-01-01"),
        ],
        lines=[
            make_order_line(1, 10, 2),
            make_order_line(1, 10, -1),
            make_order_line(2, None),
            *(make_order_line(n, n) for n in range(3, 9)),
        ],
    )
    assert rows(revenue.monthly_industry_revenue(shop)) == [
        (2016, 12, "IT", 5),
        (2017, 4, "IT", 14),
        (2017, 4, "it", None),
        (2017, 4, None, 3),
        (None, None, "IT", 6),
    ]


def test_industries_sort_by_customer_count_then_name_with_nulls_last(build):
    shop = build.shop(
        map(customer, range(6), [None, "Law", "IT", "Retail", "Retail", None])
    )
    expected = [("Retail", 2), (None, 2), ("IT", 1), ("Law", 1)]
    assert rows(audiences.customers_by_industry(shop)) == expected


def test_top_customers_per_segment_includes_non_buyers_and_breaks_ties_by_lowest_id(
    build,
):
    segments = ["B", "B", "B", None, "A", "A"]
    shop = build.shop(
        customers=[
            customer(n, wealth_segment=segment) for n, segment in enumerate(segments)
        ],
        orders=[order(0, 0), order(1, 1), order(2, 2, status="Cancelled"), order(4, 4)],
        lines=[
            make_order_line(0, 5),
            make_order_line(1, 5),
            make_order_line(2, 9),
            make_order_line(4, 3, -1),
        ],
    )
    top_customers_df = spending.top_customers_per_segment(shop, k=2)
    assert rows(
        top_customers_df,
        "wealth_segment",
        "segment_rank",
        "customer_id",
        "total_revenue",
    ) == [
        ("A", 1, 5, 0),
        ("A", 2, 4, -3),
        ("B", 1, 2, 9),
        ("B", 2, 0, 5),
        (None, 1, 3, 0),
    ]


def test_cohort_retention_counts_distinct_customers_per_month(build):
    purchases = [
        (1, "2017-12-31"),
        (2, "2017-12-01"),
        (1, "2018-02-01"),
        (1, "2018-02-28"),
    ]
    purchases += [(3, "2018-02-05"), (3, None), (None, "2017-12-05")]
    orders = [order(n, *purchase) for n, purchase in enumerate(purchases)]
    shop = build.shop(orders=[*orders, order(9, 3, "2017-01-01", "Cancelled")])
    assert bag(loyalty.cohort_retention(shop)) == [
        (day("2017-12-01"), 0, 2, 2, 1.0),
        (day("2017-12-01"), 2, 1, 2, 0.5),
        (day("2018-02-01"), 0, 1, 1, 1.0),
    ]


def test_margin_rollup_depth_distinguishes_subtotals_from_null_brands(build):
    cost_col = "item_standard_cost_at_sale"
    shop = build.shop(
        products=[
            product(1, "A", product_line="Road"),
            product(2, product_line="Road"),
        ],
        orders=[order(1, 1), order(2, 1, status="Pending")],
        lines=[
            make_order_line(1, 10, 2, 1, **{cost_col: 6}),
            make_order_line(1, 0, 1, 2, **{cost_col: 3}),
            make_order_line(1, 99, 1, 1),
        ]
        + [make_order_line(2, 99, 1, 1, **{cost_col: 1})],
    )
    assert bag(brands.brand_margin_rollup(shop)) == [
        (0, None, None, None, 3, 20, 15, 25),
        (1, "Road", None, None, 3, 20, 15, 25),
        (2, "Road", "A", None, 2, 20, 12, 40),
        (2, "Road", None, None, 1, 0, 3, None),
        (3, "Road", "A", 2017, 2, 20, 12, 40),
        (3, "Road", None, 2017, 1, 0, 3, None),
    ]
