import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from spokehouse.operators.key_ranges import prefilter_by_key_range, range_start
from spokehouse.operators.keys import prefilter_by_keys
from spokehouse.schemas import BOOKING_CSV_LINES, CUSTOMER, ORDERS
from spokehouse.sources import folders, keyed_table
from spokehouse.sources.booking_files import read_booking_files, write_booking_files
from spokehouse.sources.keyed_table import KeyedTable
from spokehouse.sources.parquet import StagingArea
from tests.builders import bag, rows, values
from tests.conftest import settings
from tests.interruptions import list_data_files, stopped_at

KEY_VALUE_SCHEMA = "k long, v string"
LARGE_KEY = 3_000_000_000


@pytest.fixture
def table(spark, build, tmp_path):
    schema = StructType.fromDDL(KEY_VALUE_SCHEMA)
    kv_table = KeyedTable(
        spark, f"{tmp_path}/table", schema, "k", lambda key: floor(key / 1_000)
    )
    kv_table.create(
        build.frame(KEY_VALUE_SCHEMA, [(1, "old"), (2, "kept"), (LARGE_KEY, "far")])
    )
    return kv_table


def test_booking_file_columns_are_read_by_position(spark, build, tmp_path):
    # Synthetic lines: quoted commas, non-numeric values, decimal commas and wrong field counts.
    csv_lines = [
        "Some Header",
        'a,2,two,1,2.5,"Full board, drinks",0, Twin ,99999999999,2018,1,1,Web,0,0,0,"89,50",0,X,Y',
        "",
        "   ",
        "b,1",
    ]
    archive_rows = [(n, "f.csv", n, line) for n, line in enumerate(csv_lines, 1)]
    write_booking_files(
        build.frame(BOOKING_CSV_LINES.schema, archive_rows[::-1]), f"{tmp_path}/f", 2
    )
    parts = [path.read_text() for path in tmp_path.rglob("part-*")]
    assert len(parts) == 2 and all(part.startswith("Some Header\n") for part in parts)
    assert bag(read_booking_files(spark, f"{tmp_path}/f")) == [
        (
            "a",
            2,
            None,
            1,
            None,
            "Full board, drinks",
            0,
            " Twin ",
            None,
            2018,
            1,
            1,
            "Web",
        )
        + (0, 0, 0, None, 0, "X"),
        ("b", 1) + (None,) * 17,
    ]


def test_range_start_returns_greatest_boundary_at_or_below_key(build):
    keys_df = build.frame("k long", zip([-9, -5, 0, 9, 10, 2**63 - 1]))
    starts = rows(keys_df, range_start(col("k"), [10, -5, 3, 2**62]))
    assert starts == list(zip([-(2**63), -5, -5, 3, 10, 2**62]))


def test_ranges_adapt_to_key_distribution_and_single_row_upsert_rewrites_one_range_once(
    spark, build, tmp_path
):
    def make_key_value_df(first_key: int, n_rows: int):
        return spark.range(n_rows).select(
            (first_key + col("id") * 30_000).alias("k"), lit("old")
        )

    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), "k")
    table.create(make_key_value_df(10**12, 100_000).toDF("k", "v"))
    initial_files = list_data_files(tmp_path)
    assert len({path.parent for path in initial_files}) == 5

    with stopped_at(folders, "move_files"):
        table.upsert(build.frame(KEY_VALUE_SCHEMA, [(10**12 + 30_000, "new")]))
    staged_files = {
        path.name for path in list_data_files(f"{tmp_path}/_staged/change/_kept")
    }
    assert bag(table.read().groupBy("v").count()) == [("new", 1), ("old", 99_999)]
    (rewritten_partition,) = {
        path.parent for path in initial_files - list_data_files(tmp_path)
    }
    assert staged_files and staged_files < {
        path.name for path in list_data_files(rewritten_partition)
    }

    table.upsert(make_key_value_df(2 * 10**12, 200_000).toDF("k", "v"))
    partition_sizes = values(
        spark.read.parquet(str(tmp_path)).groupBy("key_range").count(), "count"
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 36_000
    assert table.read_keys(make_key_value_df(2 * 10**12, 70_000)).count() == 70_000


@pytest.mark.parametrize(
    ("keys", "near"),
    [
        ([], []),
        ([None], []),
        ([5, 7], [5, 7]),
        ([-1, LARGE_KEY], [-1, LARGE_KEY]),
        ([7, LARGE_KEY], [7, LARGE_KEY]),
        ([5, 7, LARGE_KEY], [5, 6, 7, LARGE_KEY]),
    ],
)
def test_range_prefilter_keeps_only_rows_within_key_ranges(build, keys, near):
    ids_df = build.frame(
        "k long", zip([-1, 4, 5, 6, 7, 8, 10**6, LARGE_KEY, LARGE_KEY + 1, None])
    )
    assert (
        values(
            prefilter_by_key_range(ids_df, build.frame("k long", zip(keys)), "k"), "k"
        )
        == near
    )


def test_range_prefilter_keeps_all_keys_when_gap_count_exceeds_limit(spark):
    ids_df = spark.range(0, 10**8, 10**5)
    keys_df = ids_df.filter(F.hash("id") % 40 == 0)
    assert (
        set(rows(keys_df))
        < set(rows(prefilter_by_key_range(ids_df, keys_df, "id")))
        < set(rows(ids_df))
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, either_join
):
    ids_df = spark.range(-50_000, 50_000)
    keys_df = ids_df.filter("id % 10 = 0").select(col("id").cast("int"))
    candidate_ids = values(prefilter_by_keys(ids_df, keys_df, "id"), "id")
    assert (
        set(range(-50_000, 50_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) < 10_100
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_upsert_series_reads_own_writes_and_compacts_on_exit(
    build, tmp_path, either_join, copies
):
    table = KeyedTable(
        build.spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), "k"
    )
    table.create(
        build.frame(
            KEY_VALUE_SCHEMA, [(1, "old")] * copies + [(2, "kept"), (None, "odd")]
        )
    )
    keys_df = build.frame("k long", zip([1, 5]))
    initial_files = list_data_files(table.path)
    with table.series(keys_df, build.frame("k long", zip([2, 5, 6]))) as series:
        series.upsert(
            build.frame(
                f"{KEY_VALUE_SCHEMA}, is_new boolean", [(1, "a", False), (5, "a", True)]
            )
        )
        series.upsert(
            build.frame(f"{KEY_VALUE_SCHEMA}, is_new boolean", [(5, "b", False)])
        )
        assert (
            bag(series.read_near(keys_df)) == [(1, "a"), (5, "b")]
            and series.count() == 4
        )
        assert set(
            values(series.keys_near(build.frame("k long", zip([2, 5, 6]))), "k")
        ) == {2, 5}
        assert initial_files < list_data_files(table.path) and not table.is_whole()
    assert table.is_whole() and not list_data_files(f"{table.path}/_logs")
    assert bag(table.read(), "v", "k") == [
        ("a", 1),
        ("b", 5),
        ("kept", 2),
        ("odd", None),
    ]


def test_interrupted_upsert_series_is_recovered_exactly_once_on_next_access(
    build, table
):
    keys_df = build.frame("k long", zip([1, 2]))
    with stopped_at(keyed_table.UpsertLog, "append", call=2), table.series(
        keys_df, keys_df
    ) as series:
        for key in (1, 2):
            series.upsert(
                build.frame(
                    f"{KEY_VALUE_SCHEMA}, is_new boolean", [(key, "new", False)]
                )
            )
    assert not table.is_whole() and bag(table.read()) == [
        (1, "new"),
        (2, "kept"),
        (LARGE_KEY, "far"),
    ]
    table.upsert(build.frame(KEY_VALUE_SCHEMA, [(1, "newer")]))
    assert table.is_whole() and bag(table.read()) == [
        (1, "newer"),
        (2, "kept"),
        (LARGE_KEY, "far"),
    ]


def test_upsert_rewrites_only_affected_partitions(build, table):
    unaffected_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/key_range=0"
    )
    table.upsert(build.frame(KEY_VALUE_SCHEMA, [(1, "new"), (-1, None)]), "first")
    assert bag(table.read()) == [
        (-1, None),
        (1, "new"),
        (2, "kept"),
        (LARGE_KEY, "far"),
    ]
    assert unaffected_files and unaffected_files < list_data_files(table.path)
    assert table.has_applied("first") and not table.has_applied("second")
    assert not list_data_files(f"{table.path}/_staged")


def test_upsert_interrupted_during_partition_overwrite_loses_no_data(build, table):
    with stopped_at(keyed_table, "replace_folders"):
        table.upsert(build.frame(KEY_VALUE_SCHEMA, [(1, "new")]))
    # Simulate the worst case: Spark has deleted the old partition but not yet moved the new one in.
    (old_file,) = list_data_files(f"{table.path}/key_range=0")
    old_file.unlink()
    assert bag(table.read()) == [(1, "new"), (2, "kept"), (LARGE_KEY, "far")]
    table.upsert(build.frame(KEY_VALUE_SCHEMA, [(1, "newer")]))
    assert bag(table.read()) == [(1, "newer"), (2, "kept"), (LARGE_KEY, "far")]


@pytest.mark.parametrize("step", ["write_table", "write_split"])
def test_upsert_interrupted_during_staging_leaves_table_unchanged(build, table, step):
    with stopped_at(keyed_table, step, after=True):
        table.upsert(build.frame(KEY_VALUE_SCHEMA, [(1, "new")]))
    assert table.is_whole() and bag(table.read()) == [
        (1, "old"),
        (2, "kept"),
        (LARGE_KEY, "far"),
    ]
    table.upsert(build.frame(KEY_VALUE_SCHEMA, [(LARGE_KEY, "near")]))
    assert bag(table.read()) == [(1, "old"), (2, "kept"), (LARGE_KEY, "near")]


@pytest.mark.parametrize(
    "step", [(keyed_table, "replace_folders"), (folders, "move_files")]
)
def test_interrupted_delete_is_recovered_on_next_access(build, table, step):
    with stopped_at(*step, after=True):
        table.delete(build.frame("k long", [(1,), (LARGE_KEY,), (77,)]))
    assert (
        not table.is_whole() and bag(table.read()) == [(2, "kept")] and table.is_whole()
    )


def test_create_does_not_overwrite_table_when_success_markers_are_disabled(
    spark, build, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), "k")
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.create(build.frame(KEY_VALUE_SCHEMA, [(1, "first")]))
        table.create(build.frame(KEY_VALUE_SCHEMA, [(1, "second")]))
    assert bag(table.read()) == [(1, "first")]


def test_temp_folder_is_created_under_checkpoint_dir(spark):
    temp_folder = folders.create_temp_folder(spark, "test")
    configured_dir = spark.conf.get(folders.CHECKPOINT_DIR_CONF, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert Path(temp_folder).parent == Path(checkpoint_dir) and folders.exists(
        spark, temp_folder
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_CONF):
        folders.create_temp_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_staging_tables_are_deleted_on_replace_and_context_exit(spark):
    with StagingArea() as staging:
        first_df = staging.store(spark.range(3), "first")
        second_df = staging.replace(first_df, first_df.filter("id > 0"), "second")
        assert values(second_df, "id") == [1, 2] and not folders.exists(
            spark, first_df.inputFiles()[0]
        )
    assert not folders.exists(spark, second_df.inputFiles()[0])
