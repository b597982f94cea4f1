"""Ranking, running totals and top-k without shuffling a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)

from spokehouse.functions.numbers import coalesce_zero
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.parquet import MaterializeFn, materialize

Ordering = Sequence[Column | str]

ENTRIES_PER_BLOCK = 1_000

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Ordering,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Below the window group limit threshold, Spark limits each group in every task before the
    shuffle. For larger ``k``, a first pass over salted groups has the same effect.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    spark = df.sparkSession
    if k >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(
            df, *group_cols, pmod(F.hash(*df.columns), get_shuffle_partitions(spark))
        )
    return take_top_k(df, *group_cols)


def nth_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Ordering, n: int
) -> DataFrame:
    """Return the ``n``-th row of each group, omitting groups with fewer rows."""
    return (
        top_k_per_group(df, group_cols, order, n, "_n")
        .filter(col("_n") == n)
        .drop("_n")
    )


def top_and_bottom_k(df: DataFrame, sort_col: str, k: int, key: str) -> DataFrame:
    """Return the top and bottom ``k`` rows, deduplicated, breaking ties by ascending ``key``."""
    bottom_k = df.orderBy(asc_nulls_last(sort_col), key).limit(k)
    top_k = df.orderBy(desc_nulls_last(sort_col), key).limit(k)
    return bottom_k.unionByName(top_k).distinct()


def add_global_row_number(
    df: DataFrame, order: Ordering, output_col: str, store: MaterializeFn = materialize
) -> DataFrame:
    """Add a global row number starting at 1. ``order`` must have no ties."""
    local_row_number = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    numbered = (
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, local_row_number)
    )
    return _add_partition_offsets(store(numbered, "slices"), output_col, count("*"))


def add_running_total(
    df: DataFrame,
    order: Ordering,
    value_col: str,
    output_col: str,
    store: MaterializeFn = materialize,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``. ``order`` must have no ties."""
    partitioned = store(_range_partition(df, order), "slices")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        output_col, coalesce_zero(F.sum(value_col).over(running_window))
    )
    return _add_partition_offsets(local_totals, output_col, F.sum(value_col))


def list_heads(
    readers: DataFrame,
    entries: DataFrame,
    key: str,
    order: Ordering,
    depth: Column,
    *,
    spread_by: str,
    block_size: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Join each row of ``readers`` to the first ``depth`` rows of ``entries`` with the same ``key``.

    This is a top-k join with a per-row ``k``, which must be at least 1. Entries are numbered
    globally, and each ``readers`` row looks up a range of positions. Long ranges are split into
    blocks, so that a large group, a hot key or a large ``depth`` cannot overload a single task.
    """
    numbered = materialize(
        add_global_row_number(entries, [key, *order], "_position"), "entries"
    )
    position_ranges = numbered.groupBy(key).agg(
        F.min("_position").alias("_first"), F.max("_position").alias("_last")
    )
    first, last = col("_first"), col("_last")
    blocks = (
        lookup(readers, with_measured_size(position_ranges), key, spread_by=spread_by)
        .withColumn("_last", least(last, first + depth - 1))
        .withColumn("_first", explode(sequence(first, last, lit(block_size))))
    )
    positions = sequence(first, least(last, first + block_size - 1))
    requested_positions = (
        materialize(blocks, "blocks")
        .repartition(get_shuffle_partitions(blocks.sparkSession), spread_by, "_first")
        .withColumn("_position", explode(positions))
    )
    joined = lookup(
        requested_positions, numbered.drop(key), "_position", spread_by=spread_by
    )
    return joined.drop("_first", "_last", "_position")


def _range_partition(df: DataFrame, order: Ordering) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions, adding the partition id as ``_slice``.

    Spark samples the boundaries, so the result must be materialized before it is read twice.
    """
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _add_partition_offsets(
    partitioned: DataFrame, output_col: str, partition_total: Column
) -> DataFrame:
    # The global window and the broadcast only handle one row per shuffle partition.
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(partition_total.alias("_total"))
        .select(
            "_slice",
            coalesce_zero(F.sum("_total").over(preceding_window)).alias("_offset"),
        )
    )
    return (
        partitioned.join(broadcast(offsets), "_slice")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_slice", "_offset")
    )
