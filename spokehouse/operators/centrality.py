"""PageRank over the graph of items that co-occur in baskets.

Edges are never materialized. An item sends an equal contribution (``offer``) along each edge, so it
receives the sum of each basket's contributions minus its own. An iteration therefore costs one row
per member (see :mod:`spokehouse.operators.baskets`) instead of one per pair.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from spokehouse.operators.skew import can_broadcast, lookup
from spokehouse.session import cached
from spokehouse.sources.parquet import StagingArea, materialize

# Baskets and items with more rows than this are salted into parts of about this size, so that no
# single task holds all rows of a hot key.
PART_SIZE = 10_000

ITERATIONS_PER_CHECKPOINT = 4

_BASKET_PART_KEYS = ["basket", "basket_part"]
_ITEM_PART_KEYS = ["item", "item_part"]


def basket_pagerank(
    members: DataFrame, iterations: int, damping: float, part_size: int = PART_SIZE
) -> DataFrame:
    """Return each linked ``item``'s ``score`` after ``iterations`` steps from uniform scores."""
    linked_members = members.filter(col("size") > 1)
    items = linked_members.groupBy("item").agg(
        F.sum(col("size") - 1).alias("n_links"),
        ceil(count("*") / part_size).alias("n_item_parts"),
    )
    items = materialize(items, "items")
    n_items = items.count()
    scores = items.withColumn("score", lit(1 / max(n_items, 1)))
    if n_items == 0:
        return scores.select("item", "score")

    salted_members = (
        lookup(linked_members, items, "item", spread_by="basket")
        .withColumn("n_basket_parts", ceil(col("size") / part_size))
        .withColumn("basket_part", pmod(F.hash("item"), col("n_basket_parts")))
    )
    salted_members, join_contributions = _prepare_join(
        salted_members.drop("size"), items
    )
    has_split_baskets = not linked_members.filter(col("size") > part_size).isEmpty()
    score = (1 - damping) / n_items + damping * F.sum(col("pool") - col("offer"))
    with cached(salted_members), StagingArea() as staging:
        checkpoint = None
        for remaining in reversed(range(iterations)):
            contributions = _add_basket_totals(
                join_contributions(scores), has_split_baskets
            )
            scores = contributions.groupBy(*items.columns).agg(score.alias("score"))
            # Split baskets read the scores twice, which would double the plan on every iteration.
            if remaining and (
                has_split_baskets or remaining % ITERATIONS_PER_CHECKPOINT == 0
            ):
                scores = checkpoint = staging.replace(checkpoint, scores, "scores")
        return materialize(scores.select("item", "score"), "scores")


def _prepare_join(
    members: DataFrame, items: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Partition the members once and return them with a function that joins in contributions."""
    contribution = (col("score") / col("n_links")).alias("offer")
    if can_broadcast(items):
        members = members.repartition(*_BASKET_PART_KEYS).sortWithinPartitions(
            *_BASKET_PART_KEYS
        )
        return members, lambda scores: members.join(
            broadcast(scores.select("item", contribution)), "item"
        )

    members = members.withColumn(
        "item_part", pmod(F.hash("basket"), col("n_item_parts"))
    )
    members = members.repartition(*_ITEM_PART_KEYS).sortWithinPartitions(
        *_ITEM_PART_KEYS
    )
    part_ids = _explode_part_ids("n_item_parts").alias("item_part")
    return members, lambda scores: members.join(
        scores.select("item", part_ids, contribution), _ITEM_PART_KEYS
    )


def _explode_part_ids(n_parts_col: str) -> Column:
    return explode(sequence(lit(0), col(n_parts_col) - 1))


def _add_basket_totals(contributions: DataFrame, has_split_baskets: bool) -> DataFrame:
    """Add ``pool``, the sum of all contributions in the row's basket."""
    part_total = F.sum("offer").over(Window.partitionBy(*_BASKET_PART_KEYS))
    if not has_split_baskets:
        return contributions.withColumn("pool", part_total)
    split_basket_totals = (
        contributions.filter(col("n_basket_parts") > 1)
        .groupBy("basket", "n_basket_parts")
        .agg(F.sum("offer").alias("whole_basket"))
        .select(
            "basket",
            _explode_part_ids("n_basket_parts").alias("basket_part"),
            "whole_basket",
        )
    )
    joined = contributions.join(split_basket_totals, _BASKET_PART_KEYS, "left")
    return joined.withColumn("pool", coalesce("whole_basket", part_total))
