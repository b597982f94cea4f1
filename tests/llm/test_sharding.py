from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from spokehouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import add_conflicting_columns


def compute_reference_shards(
    rows: list, first_shard: int, n_shards: int, global_ranges: dict
) -> dict[int, int]:
    """Map each doc_id to its shard using a recursive, in-memory k-d tree split."""
    if n_shards == 1 or not rows:
        return {row.doc_id: first_shard for row in rows}
    axis = max(
        global_ranges,
        key=lambda column: compute_value_range(rows, column) / global_ranges[column],
    )
    n_left = (n_shards + 1) // 2
    total_size = sum(row.size for row in rows)
    cumulative_size = 0
    partitions = ([], [])
    for row in sorted(rows, key=lambda row: (row[axis], row.x, row.y)):
        partitions[
            cumulative_size + row.size / 2 >= total_size * n_left / n_shards
        ].append(row)
        cumulative_size += row.size
    left = compute_reference_shards(partitions[0], first_shard, n_left, global_ranges)
    return left | compute_reference_shards(
        partitions[1], first_shard + n_left, n_shards - n_left, global_ranges
    )


def compute_value_range(rows: list, column: str) -> float:
    return max(row[column] for row in rows) - min(row[column] for row in rows)


def make_points_df(spark, n_rows: int):
    x, y, size = (pmod(F.hash("id", lit(salt)), 10**6) for salt in range(3))
    columns = {"x": x**3, "y": y, "size": size % 100 + 1}
    return spark.range(n_rows).withColumns(columns).withColumnRenamed("id", "doc_id")


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_match_reference_kd_tree(spark):
    df = make_points_df(spark, 2_000)
    sharded_df = assign_shards(
        df, ["x", "y"], "size", target_bytes=10_000, keep=df.columns
    )
    rows = sharded_df.collect()
    global_ranges = {column: compute_value_range(rows, column) for column in "xy"}
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert {row.doc_id: row.shard for row in rows} == compute_reference_shards(
        rows, 0, len(sizes), global_ranges
    )
    assert len(sizes) == -(-sizes.total() // 10_000)
    assert max(sizes.values()) - min(sizes.values()) < 200
    assert_contiguous_slots(rows)


def test_only_skewed_key_is_split_across_shards(spark, without_broadcasts):
    group_key = when(col("id") % 3 == 0, 50).otherwise(col("id") % 97)
    df = spark.range(3_000).select(
        col("id").alias("doc_id"), group_key.alias("x"), lit(1)
    )
    rows = assign_shards(df, ["x"], "1", n_shards=6, keep=["x"]).collect()
    shard_counts = Counter(x for x, _ in {(row.x, row.shard) for row in rows})
    assert [x for x, n_shards in shard_counts.items() if n_shards > 1] == [50]
    assert all(475 <= n <= 525 for n in Counter(row.shard for row in rows).values())


def test_edge_case_values_of_any_type_are_assigned_a_shard(spark, tmp_path):
    base_row = (1, 5, 1.0, "a", date(2020, 1, 1), datetime(2020, 1, 1), True)
    rows = [
        base_row,
        base_row,
        (None,) * 7,
        (2, -3, float("nan"), "", date(1, 1, 1), None, False),
    ]
    rows += [(3, 0, float("inf"), *base_row[3:]), (4, 10, -1e300, *base_row[3:])]
    schema = "doc_id long, size long, x double, name string, day date, time timestamp, flag boolean"
    df = add_conflicting_columns(spark.createDataFrame(rows, schema))
    sharded_df = assign_shards(
        df, ["x", "name", "day", "time", "flag"], "size", n_shards=2
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row.doc_id for row in written_rows) == Counter(
        row[0] for row in rows
    )
    assert {row.shard for row in written_rows} == {0, 1}
    assert_contiguous_slots(written_rows)


@pytest.mark.parametrize(
    "goal", [{}, {"n_shards": 2, "target_bytes": 9}, {"n_shards": 0}]
)
def test_rejects_invalid_shard_sizing_options(spark, goal):
    with pytest.raises(ValueError):
        assign_shards(make_points_df(spark, 3), ["x"], "size", **goal)
