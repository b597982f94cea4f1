"""Tests comparing sketch-based and iterative algorithms against exact results."""

from collections import Counter
from datetime import timedelta

import pytest

from spokehouse.plans.queries import approx_active_customers
from spokehouse.retail import queries
from spokehouse.retail.estimates import approx_brand_buyers
from spokehouse.sources.datasets import Shop, read_shop
from spokehouse.sql_definitions import load_sql_definition
from tests import brute_force
from tests.builders import bag, rows
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sf0.1", "awkward_export", "empty_export"])
def export(request, samples):
    is_sample = request.param.startswith("sf")
    return (
        f"{samples}/{request.param}"
        if is_sample
        else request.getfixturevalue(request.param)
    )


def run_exact_query(export: str, sql: str) -> list[tuple]:
    return connect_duckdb(export).sql(sql).fetchall()


def is_close(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= (max(0.05 * expected, 2) if expected else 0)


def test_brand_buyers(spark, export):
    sql = f"""
        select brand, year(order_date), count(*), count(distinct customer_id)
        from ({load_sql_definition("sold_lines")}) join shop_products using (product_id)
        where order_status = 'Approved' and customer_id is not null
        group by all
    """
    expected = {row[:2]: row[2:] for row in run_exact_query(export, sql)}
    result = rows(queries.approx_brand_buyers(spark, export))
    assert len(result) == len(expected)
    for brand, year, n_lines, n_buyers in result:
        assert n_lines == expected[brand, year][0]
        assert is_close(n_buyers, expected[brand, year][1])


def test_buyer_estimates_are_invariant_to_duplicates_and_row_order(spark, samples):
    shop = read_shop(spark, f"{samples}/sf0.1")
    duplicated_df = shop.lines.union(shop.lines).repartition(5)
    duplicated_shop = Shop.of(
        orders=shop.orders, product=shop.products, order_items=duplicated_df
    )
    expected, actual = (
        bag(approx_brand_buyers(tables).drop("n_lines"))
        for tables in (shop, duplicated_shop)
    )
    assert expected == actual


def test_active_customers(spark, export):
    sql = """
        select order_date, list(customer_id) from shop_orders
        where order_status = 'Approved' and customer_id is not null
        group by all
    """
    buyers_by_day = dict(run_exact_query(export, sql))
    result = rows(approx_active_customers(spark, export))
    assert len(result) == 730
    for day, n_orders, daily_estimate, trailing_estimate in result:
        trailing_buyers = set().union(
            *[buyers_by_day.get(day - timedelta(offset), []) for offset in range(30)]
        )
        assert n_orders == len(buyers_by_day.get(day, []))
        assert is_close(daily_estimate, len(set(buyers_by_day.get(day, []))))
        assert is_close(trailing_estimate, len(trailing_buyers))


def test_order_value_quantiles(spark, export):
    sql = f"""
        select wealth_segment, online_order, list(order_amount order by order_amount)
        from ({load_sql_definition("priced_orders")}) join shop_customers using (customer_id)
        where order_status = 'Approved' and order_amount is not null
        group by all
    """
    amounts_by_group = {
        row[:2]: [float(amount) for amount in row[2]]
        for row in run_exact_query(export, sql)
    }
    result = rows(queries.approx_order_value_quantiles(spark, export))
    assert len(result) == len(amounts_by_group)
    for segment, online, n, *estimates in result:
        amounts = amounts_by_group[segment, online]
        assert n == len(amounts)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            within_tolerance = [
                a
                for rank, a in enumerate(amounts, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
            assert estimate in within_tolerance


def test_frequent_products(spark, export):
    sql = "select product_id, count(*) from shop_order_items group by product_id"
    counts = [row for row in run_exact_query(export, sql) if row[0] is not None]
    total = sum(n for _, n in counts)
    expected = [(product_id, n, total) for product_id, n in counts if 100 * n >= total]
    assert sorted(rows(queries.approx_frequent_products(spark, export))) == sorted(
        expected
    )


def test_copurchase_rank(spark, export):
    edge_weights = brute_force.count_shared_baskets(
        run_exact_query(export, load_sql_definition("product_baskets"))
    )
    result = rows(queries.product_copurchase_rank(spark, export))
    assert {product_id: degree for product_id, degree, _ in result} == Counter(
        src for src, _ in edge_weights
    )
    scores = {product_id: score for product_id, _, score in result}
    assert scores == pytest.approx(brute_force.pagerank(edge_weights), rel=1e-9)
