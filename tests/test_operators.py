import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, explode, lit, sequence, shiftright, when

from spokehouse.operators import baskets, ranking
from spokehouse.operators.centrality import basket_pagerank
from spokehouse.operators.comparisons import (
    filter_above_group_average,
    add_share_of_total,
)
from spokehouse.operators.components import connected_components
from spokehouse.operators.intervals import build_date_spine, sum_intervals_by_day
from spokehouse.operators.keys import (
    find_primary_key_violations,
    find_missing_parent_keys,
    find_orphans,
)
from spokehouse.operators.skew import count_frequent_keys, find_frequent_keys, lookup
from spokehouse.periods import REPORTING_YEARS, Period
from tests import brute_force
from tests.builders import bag, day, rows, values
from tests.conftest import settings


@pytest.fixture(scope="module")
def memberships():
    """(basket, item) pairs: small and overlapping bulk baskets, a hot item, duplicates, nulls."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [9, 9, 12, 20, 20, 35]
    pairs = [
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    return (
        pairs
        + [(b, 0) for b in range(40)]
        + pairs[:9]
        + [(None, 1), (1, None), (99, 99)]
    )


@pytest.fixture(scope="module")
def members(build, memberships):
    return baskets.build_basket_members(
        build.frame("b long, i long", memberships), "b", "i"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(build, either_join, how):
    keys = [7] * 60 + [None] * 20 + list(range(30))
    fact_df = build.frame("key long, id long", [(key, n) for n, key in enumerate(keys)])
    dim_df = build.frame(
        "key long, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    expected = bag(fact_df.join(dim_df, "key", how))
    assert bag(lookup(fact_df, dim_df, "key", how, spread_by="id")) == expected


def test_find_frequent_keys_detects_hot_key_and_bounds_result_size(spark):
    ids = spark.range(30_000, numPartitions=5)
    keys = ids.select(when(col("id") < 1_000, -1).otherwise(col("id")).alias("key"))
    frequent_keys = find_frequent_keys(keys, "key", share=0.02)
    assert -1 in frequent_keys and len(frequent_keys) <= 50


def test_frequent_key_counts_are_exact_at_threshold(build):
    keys = [1] * 10 + [2] * 9 + [None] * 50 + list(range(100, 181))
    counts = count_frequent_keys(build.frame("key long", zip(keys)), "key", pct=10)
    assert rows(counts) == [(1, 10, 100)]


@pytest.mark.parametrize("threshold", ["1000", "1"], ids=["small_k", "large_k"])
def test_top_k_per_group(spark, build, threshold):
    df = build.frame(
        "g string, v int", [("a", v) for v in range(50)] + [(None, 1), ("b", 3)]
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = bag(ranking.top_k_per_group(df, ["g"], [desc("v")], 2))
    assert top_rows == [("a", 48, 2), ("a", 49, 1), ("b", 3, 1), (None, 1, 1)]


def test_top_and_bottom_k_deduplicates_overlapping_rows(build):
    df = build.frame("id int, v int", [(1, 5), (2, 5), (3, 5)])
    assert values(ranking.top_and_bottom_k(df, "v", 2, key="id"), "id") == [1, 2]


def test_global_order_holds_across_partitions(spark, build):
    rng = random.Random(1)
    records = [(rng.choice([0, 0, rng.randint(-9, 99)]), n) for n in range(400)]
    df = build.frame("v long, id long", records)
    ordered = sorted(records)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = bag(ranking.add_global_row_number(df, ["v", "id"], "n"))
        running_totals = bag(ranking.add_running_total(df, ["v", "id"], "v", "total"))
    assert numbered == [(*record, n) for n, record in enumerate(ordered, 1)]
    assert running_totals == [
        (*r, total) for r, total in zip(ordered, accumulate(v for v, _ in ordered))
    ]


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_list_heads_returns_top_n_items_per_request(build, either_join, block_size):
    lists = {"long": list(range(30)), "short": [5, 3], "unread": [1]}
    requests = [
        (1, "long", 1),
        (2, "long", 9),
        (2, "short", 9),
        (3, "absent", 2),
        (4, None, 2),
    ]
    top_items = ranking.list_heads(
        build.frame("id int, name string, depth int", requests),
        build.frame(
            "name string, v int", [(name, v) for name in lists for v in lists[name]]
        ),
        "name",
        [desc("v")],
        col("depth"),
        spread_by="id",
        block_size=block_size,
    )
    assert bag(top_items, "id", "name", "v") == sorted(
        (request_id, name, v)
        for request_id, name, depth in requests
        for v in sorted(lists.get(name, []), reverse=True)[:depth]
    )


def test_above_group_average_is_strict_and_skips_null_groups(build):
    records = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "a", 3),
        (4, "a", None),
        (5, None, 1),
        (6, None, 9),
    ]
    df = build.frame("id int, g string, v int", records)
    assert values(filter_above_group_average(df, "g", "v", key="id"), "id") == [3]


def test_share_of_zero_total_is_null(build):
    df = build.frame("v int", [(1,), (-1,)])
    assert values(add_share_of_total(df, "v", "pct", 2), "pct") == [None, None]


def test_date_spine_includes_start_and_end_dates(spark):
    days = values(build_date_spine(spark, REPORTING_YEARS), "calendar_dt")
    assert (len(days), days[0], days[-1]) == (730, day("2017-01-01"), day("2018-12-31"))


def test_sum_intervals_by_day_matches_brute_force(build):
    rng = random.Random(2)
    period = Period(day("2018-01-10"), day("2018-01-30"))
    intervals = [
        (period.first + timedelta(rng.randint(-15, 25)), rng.randint(-2, 20), n)
        for n in range(200)
    ]
    expected = Counter()
    for start, length, weight in intervals:
        for covered_date in (start + timedelta(offset) for offset in range(length)):
            if period.first <= covered_date <= period.last:
                expected[covered_date] += weight
    df = build.frame(
        "s date, n int, w int", intervals + [(None, 5, 1), (period.first, None, 1)]
    )
    daily_totals = sum_intervals_by_day(df, col("s"), col("n"), {"w": col("w")}, period)
    assert dict(rows(daily_totals)) == expected


def test_detects_primary_and_foreign_key_violations(build):
    parents = build.frame(
        "k long, v int", [(1, 5), (1, 5), (1, None), (2, 5), (None, 5)]
    )
    children = build.frame("id long, k long", [(1, 1), (2, None), (3, 3)])
    assert bag(find_primary_key_violations(parents, "k")) == [(1, 3, 2), (None, 1, 1)]
    assert bag(find_orphans(children, parents, "k", "id")) == [(3, 3)]
    assert bag(find_missing_parent_keys(children.union(children), parents, "k")) == [
        (3, 2)
    ]


def test_connected_components_handles_long_chains(build, either_join):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(100), 100)))
    star = [(300, leaf) for leaf in range(200, 260)]
    random_edges = [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(60)]
    edges = chain + star + random_edges + chain[:3] + [(7, 7), (900, 900)]
    roots = connected_components(
        build.frame("a long, b long", edges + [(None, 1)]), "a", "b"
    )
    expected_roots = brute_force.find_connected_components(edges)
    assert bag(roots) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (2, 1), (3, 4), (3, 100), (5, 8)]
)
def test_frequent_pairs_are_exact(members, memberships, min_baskets, block_size):
    basket_counts = Counter(
        item for basket, item in set(memberships) if basket is not None
    )
    assert bag(baskets.find_frequent_pairs(members, min_baskets, block_size)) == sorted(
        (a, b, n_shared, basket_counts[a], basket_counts[b])
        for (a, b), n_shared in brute_force.count_shared_baskets(memberships).items()
        if a < b and n_shared >= min_baskets
    )


@pytest.mark.parametrize(
    ("block_size", "bulk_size"), [(1, 1), (4, 3), (4, 10), (100, 1_000)]
)
def test_neighbour_counts_are_exact(members, memberships, block_size, bulk_size):
    expected = Counter(a for a, _ in brute_force.count_shared_baskets(memberships))
    assert (
        dict(rows(baskets.count_neighbours(members, block_size, bulk_size))) == expected
    )


def test_neighbour_counts_are_exact_for_many_overlapping_bulk_baskets(spark):
    """Item n is in basket b if bit b of n % 256 is set, and in a small basket with item n ^ 1."""
    items = spark.range(204_800)
    bulk_df = items.withColumn("b", explode(sequence(lit(0), lit(7))))
    bulk_df = bulk_df.filter("getbit(id, b) = 1")
    small_df = items.withColumn("b", 8 + shiftright("id", 1))
    counts = baskets.count_neighbours(
        baskets.build_basket_members(bulk_df.union(small_df), "b", "id")
    )
    expected = {
        n: 800 * (256 - 2 ** (8 - n.bit_count())) - (n > 0) + (n < 2)
        for n in range(256)
    }
    assert bag(counts.select(col("item") % 256, "n_neighbours").distinct()) == [
        *expected.items()
    ]


def test_bulk_baskets_avoid_pair_explosion(spark, build):
    """Two baskets of 100,000 items yield ten billion pairs; enumerating them would not finish."""
    bulk_df = spark.range(100_000).select(explode(lit([-1, -2])).alias("b"), "id")
    singleton_df = spark.range(100_000).select(col("id").alias("b"), "id")
    members = baskets.build_basket_members(
        bulk_df.union(singleton_df).union(build.frame("b long, id long", [(5, 6)])),
        "b",
        "id",
    )
    assert rows(baskets.find_frequent_pairs(members, 3)) == [(5, 6, 3, 3, 4)]
    counts = baskets.count_neighbours(members).groupBy("n_neighbours").count()
    assert rows(counts) == [(99_999, 100_000)]


@pytest.mark.parametrize("part_size", [5, 1_000], ids=["split", "whole"])
def test_pagerank_matches_brute_force(members, memberships, either_join, part_size):
    expected = brute_force.pagerank(brute_force.count_shared_baskets(memberships), 5)
    scores = dict(rows(basket_pagerank(members, 5, 0.85, part_size)))
    assert scores == pytest.approx(expected, rel=1e-10)
