"""Size-bounded table summaries that are safe to broadcast."""

from collections.abc import Callable
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from spokehouse.operators.skew import lookup
from spokehouse.sources.parquet import materialize

# Bloom filter size limits in 64-bit slots (512 KB to 32 MB).
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22

# Offsets of the four 6-bit hash fields that select which bits to set in a slot.
_BLOOM_BIT_SHIFTS = (32, 38, 44, 50)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``, using a histogram to find the cutoff."""
    log_bucket = floor(8 * log2("n"))
    n_rows = 0
    for bucket, bucket_size in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        n_rows += bucket_size
        if n_rows > limit:
            return counts.filter(log_bucket > bucket)
    return counts


def broadcast_lookup_table(df: DataFrame) -> Broadcast:
    """Broadcast a size-bounded table as a key index (first column) and values (second column).

    A trailing 0 is appended to the values, so missing keys (index -1) resolve to 0.
    """
    keys, values = (column.to_numpy() for column in df.toArrow().columns)
    return df.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), np.append(values, 0))
    )


def add_missed_item_sums(
    partial_sums: DataFrame, get_values: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Complete partial sums by joining in the items missing from a frequent-item broadcast table.

    Args:
        partial_sums: Rows with partial sums and a ``missed`` array of (``item``, ``n``) structs.
        get_values: Maps a DataFrame with an ``item`` column to one row per item, with a column for
            each sum. Omitted items contribute nothing.
    """
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "partial"
    )
    missed = partial_sums.select("row", inline("missed"))
    values = get_values(missed.select("item"))
    sum_cols = [name for name in values.columns if name != "item"]
    weighted_sums = struct(
        *(F.sum(col("n") * col(name)).alias(name) for name in sum_cols)
    )
    missed_sums = (
        lookup(missed, values, "item", spread_by="row")
        .groupBy("row")
        .agg(weighted_sums.alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0)) for name in sum_cols
    }
    return (
        partial_sums.join(missed_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "missed", "rest")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` documents by id hash, with their ``text`` and boolean ``label``.

    Null ids and null labels are dropped. If an id has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
    )
    sample_key = pmod(xxhash64("doc_id"), 1 << 53) / (1 << 53)
    # Prefilter to about twice the limit so that the final top-k has few rows to merge.
    candidates = doc_labels.filter(sample_key < 2 * limit / max(doc_labels.count(), 1))
    sampled = candidates.orderBy(sample_key, "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")


class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, with no false negatives.

    Its size is capped, so the false positive rate rises beyond a few million members. Use it only
    as a prefilter before an exact join.
    """

    def __init__(self, slots: np.ndarray):
        self._slots = slots

    @classmethod
    def of(cls, members: DataFrame, hash_col: Column) -> Self:
        n_slots = min(max(1 << members.count().bit_length(), MIN_SLOTS), MAX_SLOTS)
        one, bitmask = lit(1).cast("long"), lit(0)
        for shift in _BLOOM_BIT_SHIFTS:
            bit_index = shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
        slot_masks = (
            members.groupBy(hash_col.bitwiseAND(n_slots - 1))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots[hashes & (len(self._slots) - 1)]
        found = 1
        for shift in _BLOOM_BIT_SHIFTS:
            found = found & (slots >> ((hashes >> shift) & 63))
        return found == 1

    def screen(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash might be in the filter."""
        broadcast_filter = df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.may_hold(hashes.to_numpy()))

        return df.filter(might_contain(hash_col))
