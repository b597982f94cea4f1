"""Exact item co-occurrence counts that avoid quadratic blowup on large baskets.

These functions work on *members*: one row per distinct ``basket`` and ``item``, with the basket's
``size``. Self-joining a basket of n items produces n * n rows, so a single bulk order could
dominate the job. Three optimizations prevent this without affecting results:

* For frequent pairs, each item skips its few largest baskets when probing for candidates. This is
  the prefix filter of set-similarity joins (Chaudhuri et al., "A Primitive Operator for Similarity
  Joins in Data Cleaning", 2006).
* For neighbour counts, items in the same set of bulk baskets are counted as one equivalence class.
* Self-joins are split into blocks of bounded size, which Spark distributes across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    arrays_overlap,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from spokehouse.functions.numbers import coalesce_zero
from spokehouse.operators.ranking import top_k_per_group
from spokehouse.operators.skew import lookup
from spokehouse.operators.stacking import union_by_name
from spokehouse.sources.parquet import materialize

BLOCK_SIZE = 32

# Baskets with more than BULK_SIZE items are bulk baskets. Only the largest MAX_BULK_BASKETS
# qualify, which bounds the per-item array of them; the rest are self-joined like small baskets.
BULK_SIZE = 1_000
MAX_BULK_BASKETS = 10_000


def build_basket_members(
    df: DataFrame, basket_col: str, item_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Materialize the members table from ``df``, optionally limited to the baskets in ``among``.

    Nulls and duplicates are dropped. The basket filter is applied to the aggregated sizes, which
    avoids an extra join on the input rows.
    """
    basket_items = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    ).dropna()
    members = materialize(basket_items.distinct(), "members")
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    if among is not None:
        sizes = sizes.join(
            among.select(col(basket_col).alias("basket")), "basket", "left_semi"
        )
    return materialize(lookup(members, sizes, "basket", spread_by="item"), "members")


def find_frequent_pairs(
    members: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``n_shared`` counts the shared baskets, and ``n_a`` and ``n_b`` the baskets of each item.
    Infrequent items are pruned first. The rest skip at most ``min_baskets - 1`` baskets, so a
    frequent pair is still generated from its smallest shared basket.
    """
    frequent_items = members.groupBy("item").count().filter(col("count") >= min_baskets)
    skipped_baskets = _select_largest_baskets(members, min_baskets - 1, block_size)
    items = materialize(frequent_items.join(skipped_baskets, "item", "left"), "items")
    frequent_members = lookup(members, items, "item", spread_by="basket").filter(
        col("size") > 1
    )
    is_skipped = array_contains("set_aside", col("basket")).eqNullSafe(True)
    left, right = col("one"), col("other")
    is_ordered = left["item"] < right["item"]
    a = when(is_ordered, left).otherwise(right)
    b = when(is_ordered, right).otherwise(left)
    n_skipped_by_both = coalesce_zero(
        array_size(array_intersect(left["set_aside"], right["set_aside"]))
    )
    return (
        _pair_basket_members(
            frequent_members.withColumn("is_aside", is_skipped),
            block_size,
            ~col("is_aside"),
        )
        .filter(is_ordered | right["is_aside"])
        .groupBy(a["item"].alias("item_a"), b["item"].alias("item_b"))
        .agg(
            (count("*") + F.max(n_skipped_by_both)).alias("n_shared"),
            F.max(a["count"]).alias("n_a"),
            F.max(b["count"]).alias("n_b"),
        )
        .filter(col("n_shared") >= min_baskets)
    )


def count_neighbours(
    members: DataFrame, block_size: int = BLOCK_SIZE, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Count the other items that share a basket with each ``item``, as ``n_neighbours``.

    Items without neighbours are omitted. Neighbours in bulk baskets are counted without enumerating
    item pairs; only the remaining baskets are self-joined.
    """
    bulk_sizes = (
        members.filter(col("size") > bulk_size).select("basket", "size").distinct()
    )
    bulk_baskets = (
        bulk_sizes.orderBy(desc("size"), "basket").limit(MAX_BULK_BASKETS).collect()
    )
    rank = array_position(
        lit([row.basket for row in bulk_baskets]), col("basket")
    ).cast("int")
    is_bulk = col("basket").isin([row.basket for row in bulk_baskets])
    bulk_items = (
        members.filter(is_bulk).groupBy("item").agg(sort_array(collect_list(rank)))
    )
    bulk_items = materialize(bulk_items.toDF("item", "bulk"), "bulk_items")

    non_bulk_members = members.filter(~is_bulk & (col("size") > 1))
    shares_bulk_basket = arrays_overlap("one.bulk", "other.bulk").eqNullSafe(True)
    non_bulk_counts = (
        _pair_basket_members(
            lookup(non_bulk_members, bulk_items, "item", "left", spread_by="basket"),
            block_size,
        )
        .filter((col("one.item") < col("other.item")) & ~shares_bulk_basket)
        .select(col("one.item").alias("a"), col("other.item").alias("b"))
        .distinct()
        .select(explode(array("a", "b")).alias("item"), lit(1).alias("n"))
    )
    partial_counts = (
        union_by_name([non_bulk_counts, _count_bulk_neighbours(bulk_items, block_size)])
        if bulk_baskets
        else non_bulk_counts
    )
    return partial_counts.groupBy("item").agg(F.sum("n").alias("n_neighbours"))


def _count_bulk_neighbours(bulk_items: DataFrame, block_size: int) -> DataFrame:
    """Count the other items that share a ``bulk`` basket with each ``item``, as ``n``.

    Each neighbour is counted once, in the largest shared basket. Within a basket, items are grouped
    by the ``larger`` baskets they also belong to, so the k-th largest has at most 2^(k-1) groups.
    """
    items = bulk_items.withColumn("class", concat_ws(",", "bulk"))
    class_baskets = (
        items.groupBy("class", "bulk")
        .agg(count("*").alias("n"))
        .select("*", posexplode("bulk").alias("n_larger", "basket"))
        .select(
            "class", "n", "basket", F.slice("bulk", 1, col("n_larger")).alias("larger")
        )
        .withColumn("kind", concat_ws(",", "larger", "basket"))
    )
    class_baskets = materialize(class_baskets, "bulk_classes")
    groups = class_baskets.groupBy("basket", "kind", "larger").agg(
        F.sum("n").alias("n")
    )
    groups_per_basket = groups.groupBy("basket").agg(count("*").alias("size"))
    neighbours_per_group = (
        _pair_basket_members(
            groups.join(broadcast(groups_per_basket), "basket"), block_size
        )
        .filter(~arrays_overlap("one.larger", "other.larger"))
        .groupBy("one.kind")
        .agg(F.sum("other.n").alias("gain"))
    )
    # Subtract 1 because each item matches itself once, in its largest basket.
    neighbours_per_class = (
        lookup(class_baskets, neighbours_per_group, "kind", spread_by="class")
        .groupBy("class")
        .agg((F.sum("gain") - 1).alias("n"))
    )
    return lookup(items, neighbours_per_class, "class", spread_by="item").select(
        "item", "n"
    )


def _select_largest_baskets(members: DataFrame, n: int, block_size: int) -> DataFrame:
    """Return each item's ``n`` largest baskets among those larger than ``block_size``."""
    large_basket_members = members.filter(col("size") > block_size)
    largest_baskets = top_k_per_group(
        large_basket_members, ["item"], [desc("size"), "basket"], n
    )
    return largest_baskets.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("set_aside")
    )


def _pair_basket_members(
    members: DataFrame, block_size: int, probe_filter: Column | None = None
) -> DataFrame:
    """Pair members matching ``probe_filter`` (``one``) with all in their basket (``other``)."""
    member = struct(*members.drop("basket", "size").columns)
    n_blocks = ceil(col("size") / block_size)
    probes = (members if probe_filter is None else members.filter(probe_filter)).select(
        "basket",
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        member.alias("one"),
    )
    blocks = members.select(
        "basket", pmod(F.hash(member), n_blocks).alias("block"), member.alias("other")
    )
    # Force a sort-merge join: a broadcast would keep a basket's blocks in the task that read it.
    return probes.join(blocks.hint("merge"), ["basket", "block"])
