"""Skew-resistant joins for when one customer, order or product dominates a table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from spokehouse.session import cached, get_shuffle_partitions
from spokehouse.sources.parquet import materialize

# Keys above this share of the rows are salted. Spark's adaptive skew join handles the rest.
HOT_KEY_MIN_SHARE = 0.02

# Larger tasks in a repeated join make downstream map-side aggregation more effective.
ROWS_PER_TASK = 1_000_000

_MAX_CACHE_ENTRIES = 1_000
_hot_key_cache: dict[tuple, list] = {}


def can_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_measured_size(table: DataFrame) -> DataFrame:
    """Return ``table`` with reliable size statistics, for a join side that is probably small.

    Spark's estimate ignores filter and join selectivity, so a few selected rows look as large as
    their source and the other side of the join is shuffled unnecessarily. Unless the estimate is
    already small enough to broadcast, the table is materialized so Spark uses its actual size.
    """
    return table if can_broadcast(table) else materialize(table, "measured")


def find_frequent_keys(
    rows: DataFrame, key: str, share: float = HOT_KEY_MIN_SHARE
) -> list:
    """Return all non-null keys in more than ``share`` of the rows, and possibly some just below.

    Uses a single pass with a fixed-size sketch and returns at most about ``1 / share`` keys.
    """
    k = math.ceil(1.2 / share)
    max_items_tracked = math.ceil(40 / share)
    sketch = call_function("approx_top_k", col(key), lit(k), lit(max_items_tracked))
    top_k, n_non_null = rows.select(key).dropna().agg(sketch, count("*")).first()
    return [item for item, n_rows in top_k if n_rows >= 0.9 * share * n_non_null]


def get_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the result of :func:`find_frequent_keys`, memoized per table and column.

    Hot keys are only used to balance joins, so a stale cache entry cannot affect correctness.
    """
    keys_df = rows.select(key)
    cache_key = keys_df.dtypes[0], keys_df.semanticHash(), _estimate_size_bytes(keys_df)
    hot_keys = _hot_key_cache.get(cache_key)
    if hot_keys is None:
        if len(_hot_key_cache) >= _MAX_CACHE_ENTRIES:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = find_frequent_keys(keys_df, key)
    return hot_keys


def count_frequent_keys(
    rows: DataFrame, key: str, pct: float = 100 * HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Return exact counts for the keys in at least ``pct`` percent of the rows with a non-null key.

    ``n_rows`` is the count per key and ``n_keyed`` the total with a non-null key. A sketch finds
    the candidates and a second scan counts them, so each task shuffles only the candidate counts.
    """
    candidates = find_frequent_keys(rows, key, share=pct / 100)
    candidate_key = when(col(key).isin(candidates), col(key)).alias(key)
    counts = (
        rows.filter(isnotnull(key))
        .groupBy(candidate_key)
        .agg(count("*").alias("n_rows"))
    )
    candidate_counts = collect_list(struct(key, "n_rows")).alias("candidates")
    return (
        counts.agg(candidate_counts, F.sum("n_rows").alias("n_keyed"))
        .select(inline("candidates"), "n_keyed")
        .filter(isnotnull(key) & (100 * col("n_rows") >= pct * col("n_keyed")))
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per ``key``.

    The table is broadcast if it is small enough. Otherwise :func:`get_hot_keys` runs eagerly and
    :func:`salted_join` distributes the hot keys across partitions.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``rows`` to derive the salt from. It should vary within a key, as a
            row ID does.
        where: An additional join condition.
        keys_from: A DataFrame with the same keys as ``rows`` that is cheaper to scan, such as the
            source table of ``rows`` before any joins.
    """
    if can_broadcast(table):
        broadcast_df = broadcast(table.withColumnRenamed(key, "_key"))
        return rows.join(broadcast_df, _build_join_condition(key, where), how).drop(
            "_key"
        )
    hot_keys = get_hot_keys(rows if keys_from is None else keys_from, key)
    return salted_join(
        rows, table, key, hot_keys, how, spread_by=spread_by, where=where
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a table with one row per ``key``.

    ``rows`` is repartitioned once and cached, so each join shuffles only the lookup table. Rows
    with hot keys skip the shuffle and are broadcast-joined to the matching part of each table.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(rows.count() / ROWS_PER_TASK))
    hot_keys = find_frequent_keys(
        rows, key, share=max(min(HOT_KEY_MIN_SHARE, 1 / n_tasks), 1e-4)
    )
    is_hot = col(key).isin(hot_keys)

    with cached(
        rows.filter(isnotnull(key) & ~is_hot).repartition(n_tasks, key)
    ) as non_hot_df:
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        non_hot_df.count()

        def join(table: DataFrame) -> DataFrame:
            joined = non_hot_df.join(table.repartition(n_tasks, key), key)
            if not hot_keys:
                return joined
            return joined.union(
                rows.filter(is_hot).join(broadcast(table.filter(is_hot)), key)
            )

        yield join


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: list,
    how: str = "inner",
    *,
    spread_by: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting ``hot_keys`` and null keys across all partitions.

    The table's hot-key rows are replicated for each salt value. The salt is a hash of
    ``spread_by``, so partitioning is deterministic across task retries. Both sides get a new
    shuffle, which lets Spark's adaptive skew join handle any remaining skew.
    """
    n_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salt = when(col(key).isin(hot_keys) | isnull(key), pmod(F.hash(spread_by), n_salts))
    max_salt = when(col(key).isin(hot_keys), n_salts - 1).otherwise(0)
    salted = rows.withColumn("_salt", salt.otherwise(0))
    replicated = table.withColumn("_copy", explode(sequence(lit(0), max_salt)))
    join_condition = _build_join_condition(key, where) & (col("_salt") == col("_copy"))
    joined = salted.join(replicated.withColumnRenamed(key, "_key"), join_condition, how)
    return joined.drop("_key", "_salt", "_copy")


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _build_join_condition(key: str, where: Column | None) -> Column:
    keys_match = col(key) == col("_key")
    return keys_match if where is None else keys_match & where
