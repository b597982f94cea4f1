"""Tests for customer data erasure. All customer names are fictional."""

import pyarrow.parquet as pq
import pytest

from spokehouse.plans.erasure import erase_customers, initialize_tables
from spokehouse.sources import keyed_table
from spokehouse.sources.datasets import MissingTableError
from tests.builders import bag, customer, order
from tests.interruptions import list_data_files, stopped_at


@pytest.fixture
def target(spark, build, tmp_path):
    customers = [customer(1, first_name="Gone"), customer(2, first_name="Stays")]
    orders = [order(1, 1), order(2, 2), order(3, None)]
    feeds = build.feeds(
        [*customers, customers[0], customer(None)],
        orders=[*orders, order(4, 1, "soon")],
    )
    initialize_tables(spark, build.shop(customers, orders=orders), feeds, str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def listed(build):
    return build.frame("customer_id long", [(1,), (1,), (None,), (404,)])


def assert_erased(spark, target: str) -> None:
    assert not any(
        "Gone" in str(pq.read_table(file).to_pylist())
        for file in list_data_files(target)
    )
    assert bag(spark.read.parquet(f"{target}/customer_feed"), "line_id") == [(2,), (4,)]
    order_feed_df = spark.read.parquet(f"{target}/order_feed")
    assert bag(order_feed_df, "order_id", "customer_id") == [
        (1, None),
        (2, 2),
        (3, None),
        (4, None),
    ]
    assert bag(order_feed_df, "order_date") == [("2017-04-01",)] * 3 + [("soon",)]


def test_deletes_customers_and_retains_their_orders(spark, target, listed):
    assert bag(erase_customers(spark, target, listed)) == [
        ("customer_feed", 4, 2, 0, 2, 1),
        ("order_feed", 4, 0, 2, 4, 3),
        ("shop_customers", 2, 1, 0, 1, 0),
        ("shop_orders", 3, 0, 1, 3, 2),
    ]
    assert_erased(spark, target)
    table_files = list_data_files(target) - list_data_files(f"{target}/erasure_report")
    assert set(
        bag(erase_customers(spark, target, listed), "n_deleted", "n_detached")
    ) == {(0, 0)}
    assert table_files < list_data_files(target)


@pytest.mark.parametrize("step", ["write_split", "replace_folders"])
def test_rerun_completes_interrupted_erasure(spark, target, listed, step):
    with stopped_at(keyed_table, step, call=3, after=True):
        erase_customers(spark, target, listed)
    assert bag(erase_customers(spark, target, listed), "n_after") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert_erased(spark, target)


def test_raises_when_tables_are_missing(spark, listed, tmp_path):
    with pytest.raises(MissingTableError, match="shop_orders"):
        erase_customers(spark, str(tmp_path), listed)
