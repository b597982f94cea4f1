"""K-d tree partitioning of a table into size-balanced shards of rows with similar metadata.

The root node covers all shards. Each node is split along the dimension with the widest range, at
the weighted quantile that divides its bytes in the same ratio as its shards. All nodes on a level
are split together in one distributed sort of the metadata. Each shard is a bounding box over the
dimensions, so queries that filter on them can skip most shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    greatest,
    lit,
    shiftright,
    timestamp_diff,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import BooleanType, DataType, DatetimeType, NumericType

from spokehouse.llm import texts
from spokehouse.llm.texts import DEFAULT_KEEP_COLS
from spokehouse.operators.ranking import add_global_row_number, add_running_total
from spokehouse.operators.skew import lookup
from spokehouse.sources.parquet import StagingArea

# The shard count is capped because tables with a few rows per shard are broadcast.
MAX_SHARDS = 1 << 21


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    max_group_share: float = 0.5,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a zero-based ``slot`` within it, by ``doc_id``.

    Rows with equal values in all dimensions form a group. A group stays in one shard, so each split
    deviates from its target by at most half a group. A group larger than ``max_group_share`` of a
    shard may be split by ``doc_id``. A shard can only be empty next to a row larger than half a
    shard.

    Args:
        dimensions: Metadata columns to partition by. Numeric, datetime and boolean columns keep
            their order, with null, NaN and infinite values mapped to 0; other types are treated as
            categorical and hashed. A node's range is normalized by that of the whole table, and
            ties go to the first dimension.
        size: Column with each row's size in bytes. Nulls and values below 1 count as 1.
        target_bytes: Upper bound on the mean shard size. Pass either this or ``n_shards``.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or n_shards"
        )
    data_types = [field.dataType for field in df.select(*dimensions).schema]
    point = array(*map(_to_coordinate, dimensions, data_types))
    points_df = df.select(
        texts.carried(keep, ["shard", "slot"]),
        "doc_id",
        point.alias("point"),
        xxhash64(point).alias("cell"),
        greatest(col(size).cast("long"), lit(1)).alias("weight"),
    )
    with StagingArea() as staging:
        points_df = staging.store(points_df, "located")
        total_bytes, global_ranges = points_df.agg(
            F.sum("weight"), _coordinate_ranges(len(dimensions))
        ).first()
        if n_shards is None:
            n_shards = math.ceil((total_bytes or 1) / target_bytes)
        if not 1 <= n_shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be from 1 to {MAX_SHARDS}, not {n_shards}"
            )

        points_df = _split_oversized_groups(
            points_df, max_group_share * (total_bytes or 0) / n_shards, staging
        )
        root_cols = {"shard": lit(0), "n_shards": lit(n_shards)}
        cells_df = points_df.groupBy("cell").agg(
            F.min("point").alias("point"), F.sum("weight").alias("weight")
        )
        cells_df = staging.store(cells_df.withColumns(root_cols), "cells")
        for _ in range((n_shards - 1).bit_length()):
            with StagingArea() as level_staging:
                cells_df = staging.replace(
                    cells_df,
                    _split_nodes(cells_df, global_ranges, level_staging),
                    "cells",
                )

        assigned_df = lookup(
            points_df, cells_df.select("cell", "shard"), "cell", spread_by="doc_id"
        )
        sort_cols = ["shard", "doc_id", "cell"]
        numbered_df = add_global_row_number(
            assigned_df.select("carried", *sort_cols), sort_cols, "position"
        )

    shard_offsets_df = numbered_df.groupBy("shard").agg(
        F.min("position").alias("first")
    )
    slot = (col("position") - col("first")).alias("slot")
    return numbered_df.join(broadcast(shard_offsets_df), "shard").select(
        "carried.*", "shard", slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_coordinate(name: str, kind: DataType) -> Column:
    if isinstance(kind, DatetimeType):
        value = timestamp_diff("SECOND", lit("1970-01-01").cast(kind), name).cast(
            "double"
        )
    elif isinstance(kind, (NumericType, BooleanType)):
        value = col(name).cast("double")
    else:
        value = xxhash64(name).cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def _coordinate_ranges(n_dimensions: int) -> Column:
    coordinates = (col("point")[dimension] for dimension in range(n_dimensions))
    return array(*(F.max(value) - F.min(value) for value in coordinates))


def _split_oversized_groups(
    points_df: DataFrame, max_weight: float, staging: StagingArea
) -> DataFrame:
    """Split each group that exceeds ``max_weight`` into one cell per ``doc_id``."""
    oversized_df = (
        points_df.groupBy("cell")
        .agg((F.sum("weight") > max_weight).alias("is_heavy"))
        .filter("is_heavy")
    )
    flagged_df = lookup(
        points_df,
        staging.store(oversized_df, "heavy"),
        "cell",
        "left",
        spread_by="doc_id",
    )
    cell = when(col("is_heavy"), xxhash64("cell", "doc_id")).otherwise(col("cell"))
    return flagged_df.withColumn("cell", cell)


def _split_nodes(
    cells_df: DataFrame, global_ranges: list[float], staging: StagingArea
) -> DataFrame:
    """Assign each cell to a child node, identified by its first ``shard`` and its ``n_shards``."""
    relative_ranges = zip_with(
        "spreads",
        lit([global_range or 1.0 for global_range in global_ranges]),
        try_divide,
    )
    # The unpartitioned window and the broadcast only hold one row per node.
    cumulative_node_weight = F.sum("node_weight").over(Window.orderBy("shard"))
    nodes_df = (
        cells_df.groupBy("shard")
        .agg(
            F.sum("weight").alias("node_weight"),
            _coordinate_ranges(len(global_ranges)).alias("spreads"),
        )
        .select(
            "shard",
            "node_weight",
            (cumulative_node_weight - col("node_weight")).alias("before_node"),
            array_position(relative_ranges, array_max(relative_ranges))
            .cast("int")
            .alias("axis"),
        )
    )
    axis_value = element_at("point", col("axis"))
    projected_df = cells_df.join(broadcast(nodes_df), "shard").withColumn(
        "along", axis_value
    )
    sort_cols = ["shard", "along", "point", "cell"]
    cumulative_df = add_running_total(
        projected_df, sort_cols, "weight", "through", staging.store
    )

    shard = col("shard")
    n_shards = col("n_shards")
    n_left = shiftright(n_shards + 1, 1)
    midpoint = col("through") - col("before_node") - col("weight") / 2
    is_left = midpoint * n_shards < col("node_weight").cast("double") * n_left
    return cumulative_df.select(
        "cell",
        "point",
        "weight",
        when(is_left, shard).otherwise(shard + n_left).alias("shard"),
        when(is_left, n_left).otherwise(n_shards - n_left).alias("n_shards"),
    )
