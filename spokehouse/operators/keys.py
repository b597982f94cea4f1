"""Checks for primary and foreign key constraints, which Parquet cannot enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from spokehouse.operators.skew import can_broadcast, lookup

# Bloom filter size in 64-bit words. The false positive rate is about 3% for a million keys.
BLOOM_FILTER_WORDS = 1 << 17


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their total (``n_rows``) and distinct (``n_versions``) rows.

    Exact duplicates are aggregated before the shuffle. Pass only the key column if ``n_versions``
    is not needed.
    """
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(isnull(key) | (col("n_rows") > 1))
    )


def find_missing_parent_keys(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return non-null ``key`` values missing from ``parents``, with the ``n_rows`` referencing each.

    Only keys are shuffled, and child keys are aggregated before the join.
    """
    referenced_keys = (
        children.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("n_rows"))
    )
    return referenced_keys.join(parents, key, "left_anti")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows matching ``keys`` without shuffling it, allowing a few false positives.

    Keys that fail the broadcast size check are broadcast as a fixed-size Bloom filter instead. Rows
    with the same key are either all kept or all dropped.
    """
    keys = keys.select(col(key).cast(df.schema[key].dataType).alias("_key"))
    if can_broadcast(keys):
        return df.join(broadcast(keys), col(key) == col("_key"), "left_semi")

    def word_index(col_name: str) -> Column:
        return pmod(xxhash64(col_name), BLOOM_FILTER_WORDS)

    def bit_mask(col_name: str) -> Column:
        positions = (
            shiftright(F.hash(col_name), shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda a, b: a.bitwiseOR(b), masks)

    bloom_filter = keys.groupBy(word_index("_key").alias("_word")).agg(
        bit_or(bit_mask("_key")).alias("_bits")
    )
    all_bits_set = bit_mask(key).bitwiseAND(bitwise_not("_bits")) == 0
    return df.join(
        broadcast(bloom_filter),
        (word_index(key) == col("_word")) & all_bits_set,
        "left_semi",
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, child_id_col: str
) -> DataFrame:
    """Return child rows whose non-null ``key`` has no match in ``parents``."""
    non_null_children = children.filter(isnotnull(key))
    return lookup(
        non_null_children, parents.select(key), key, "left_anti", spread_by=child_id_col
    )
