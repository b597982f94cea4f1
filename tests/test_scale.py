"""Test properties that only matter at cluster scale: query plan shape and partition skew."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from spokehouse.catalog import get_all_queries
from spokehouse.operators.skew import (
    can_broadcast,
    lookup,
    with_measured_size,
    repeated_lookup,
)
from spokehouse.plans.colocation import bucket_order_tables
from spokehouse.plans.line_tables import order_line_facts
from spokehouse.plans.reports import retail_reports
from spokehouse.quality.conform import validate_lines
from spokehouse.retail import loyalty, revenue, spending
from spokehouse.schemas import CUSTOMER
from spokehouse.sources.datasets import Shop, read_feeds, read_shop
from spokehouse.sources.parquet import write_table
from spokehouse.streaming.line_match import range_join_orders
from tests.builders import bag, jan, values
from tests.conftest import settings
from tests.interruptions import list_data_files

HOTEL_REPORTS = [
    name for name, query in get_all_queries().items() if ".hotel." in query.__module__
]


@pytest.fixture(scope="module")
def sample(samples):
    return f"{samples}/sf0.01"


@pytest.fixture
def many_tasks(spark, without_broadcasts):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def with_hot_key(df: DataFrame, column: str, key: int | None) -> DataFrame:
    """Simulate skew by setting `column` to `key` in about a third of the rows."""
    is_hot_row = pmod(xxhash64(df.columns[0], lit(column)), 3) == 0
    return df.withColumn(column, when(is_hot_row, key).otherwise(col(column)))


@pytest.mark.parametrize("name", [*retail_reports(), *HOTEL_REPORTS])
def test_reports_avoid_python_udfs_cartesian_products_and_forced_broadcasts(
    spark, sample, without_broadcasts, name
):
    plan = get_query_plan(get_all_queries()[name](spark, sample))
    assert not re.search("Python|CartesianProduct|NestedLoop|BroadcastExchange", plan)


def test_filters_and_projections_are_pushed_down_to_scans(spark, sample):
    plan = get_query_plan(
        revenue.monthly_industry_revenue(read_shop(spark, sample)), "formatted"
    )
    assert "EqualTo(order_status,Approved)" in plan
    assert (
        "struct<order_id:bigint,quantity:int,item_list_price_at_sale:decimal(18,4)>"
        in plan
    )
    assert "struct<customer_id:bigint,job_industry_category:string>" in plan


def test_field_validation_codegen_stays_below_jit_method_size_limit(spark, sample):
    validated = validate_lines(read_feeds(spark, sample).customers, CUSTOMER)
    for df in (validated.rows, validated.valid):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < 8_000


def test_export_partitioned_by_status_uses_partition_pruning(spark, sample, tmp_path):
    shop = read_shop(spark, sample)
    write_table(shop.orders, f"{tmp_path}/shop_orders.parquet", ["order_status"])
    report_df = revenue.daily_online_orders(read_shop(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: .*= Approved", get_query_plan(report_df, "formatted")
    )
    assert bag(report_df) == bag(revenue.daily_online_orders(shop))


@pytest.mark.parametrize(
    "report",
    [
        loyalty.nth_purchase,
        loyalty.nth_purchase_line,
        spending.top_customers_per_segment,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample, without_broadcasts, report
):
    plan = get_query_plan(report(read_shop(spark, sample)))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["top_repeat_guests", "top_price_bookings", "top_online_buyers", "largest_orders"],
)
def test_top_n_queries_avoid_global_sort(spark, sample, name):
    plan = get_query_plan(get_all_queries()[name](spark, sample))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_measured_size_allows_broadcasting_small_subset_of_large_table(spark, sample):
    orders_df = read_shop(spark, sample).orders
    one_day_df = orders_df.filter(col("order_date") == "2017-04-01")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not can_broadcast(one_day_df) and can_broadcast(
            with_measured_size(one_day_df)
        )
        assert not can_broadcast(with_measured_size(orders_df))


def test_bucketed_orders_and_lines_join_without_shuffle(
    spark, sample, without_broadcasts, tmp_path
):
    shop = read_shop(spark, sample)
    unbucketed_df = spending.customer_stats(shop)
    bucketed_df = spending.customer_stats(
        bucket_order_tables(spark, shop, str(tmp_path), "near", 8)
    )
    assert get_query_plan(unbucketed_df).count("hashpartitioning(order_id") == 2
    assert get_query_plan(bucketed_df).count("hashpartitioning(order_id") == 0
    assert bag(bucketed_df) == bag(unbucketed_df)


@pytest.mark.parametrize("key", [1, None])
def test_lookup_distributes_hot_key_across_partitions(spark, sample, many_tasks, key):
    shop = read_shop(spark, sample)
    orders_df = with_hot_key(shop.orders, "customer_id", key)
    assert (
        largest_task_share(orders_df.join(shop.customers, "customer_id", "left"))
        > 1 / 3
    )
    joined_df = lookup(
        orders_df, shop.customers, "customer_id", "left", spread_by="order_id"
    )
    assert largest_task_share(joined_df) < 0.2


def test_repeated_lookup_shuffles_only_lookup_table_and_distributes_hot_key(
    spark, many_tasks
):
    ids_df = spark.range(30_000, numPartitions=16)
    skewed_df = with_hot_key(
        ids_df.withColumn("k", nullif(col("id") % 1_000, lit(5))), "k", 1
    )
    lookup_df = (
        spark.range(1_800)
        .groupBy((col("id") % 900).alias("k"))
        .agg(F.max("id").alias("v"))
    )
    with repeated_lookup(skewed_df, "k") as join:
        joined_df = join(lookup_df)
        plan_above_scan, cache_scan, _ = get_query_plan(joined_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_scan
        assert largest_task_share(joined_df) < 1 / 3
        assert bag(joined_df) == bag(skewed_df.join(lookup_df, "k"))


def test_fact_table_partitions_stay_balanced_with_skewed_join_keys(
    spark, sample, many_tasks
):
    shop = read_shop(spark, sample)
    skewed_shop = Shop.of(
        customer=shop.customers,
        product=shop.products,
        orders=with_hot_key(shop.orders, "customer_id", 1),
        order_items=with_hot_key(
            with_hot_key(shop.lines, "order_id", 1), "product_id", 1
        ),
    )
    assert largest_task_share(order_line_facts(skewed_shop)) < 0.2


@pytest.mark.parametrize("hot_side", ["items", "orders"])
def test_range_join_handles_skewed_order_id_on_either_side(spark, many_tasks, hot_side):
    lines_df = spark.range(6_000).select(
        col("id").alias("line_id"),
        nullif(col("id") % 2_000, lit(5)).alias("order_id"),
        date_add(lit(jan(1)), (col("id") % 11).cast("int")).alias("file_date"),
    )
    join_inputs = {
        "items": lines_df,
        "orders": lines_df.filter(col("file_date") < jan(5)),
    }
    join_inputs[hot_side] = with_hot_key(join_inputs[hot_side], "order_id", 1)
    joined_df = range_join_orders(**join_inputs, within_days=3)
    assert largest_task_share(joined_df) < 0.2

    items_df = join_inputs["items"].alias("i")
    orders_df = join_inputs["orders"].alias("o")
    join_condition = expr(
        "i.order_id = o.order_id and abs(datediff(i.file_date, o.file_date)) <= 3"
    )
    expected = bag(
        items_df.join(orders_df, join_condition, "left"), "i.line_id", "o.line_id"
    )
    assert bag(joined_df, "item_feed_line_id", "order_feed_line_id") == expected


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200_000, numPartitions=8).withColumn("month", lit(1))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        write_table(df, f"{tmp_path}/table", ["month"])
    assert len(list_data_files(tmp_path)) >= 4
