"""Key ranges for pruning a large table to the rows that a few changed keys could affect.

Corrections mostly affect recent ids. This is not required: other ids only make pruning less
effective.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    lit,
    percentile_approx,
    when,
)

MIN_ID = -(1 << 63)
MAX_RANGES = 4096

# Exclude only this many of the widest gaps between keys, to keep the predicate cheap to evaluate.
MAX_GAPS = 8


def get_target_range_size(n_rows: int) -> int:
    """Return the rows per range. Range size and count both grow with the root of ``n_rows``."""
    return max(64 * math.isqrt(n_rows), n_rows // MAX_RANGES, 1)


def compute_range_boundaries(
    df: DataFrame, key: str, range_size: int | None = None
) -> set[int]:
    """Return ids that split ``df`` into ranges of about ``range_size`` rows, or a default size."""
    n_rows = df.count()
    n_ranges = min(
        math.ceil(n_rows / (range_size or get_target_range_size(n_rows))), MAX_RANGES
    )
    if n_ranges <= 1:
        return set()
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return set(df.agg(percentile_approx(key, quantiles)).first()[0] or ())


def range_start(key: Column, starts: Collection[int]) -> Column:
    """Binary search ``starts`` for the greatest value <= ``key``, defaulting to ``MIN_ID``."""
    sorted_starts = sorted({MIN_ID, *starts})
    boundaries = lit(np.array(sorted_starts, np.int64))
    steps = lit([1 << bit for bit in reversed(range(len(sorted_starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance, lambda index: get(boundaries, index))


@dataclass(frozen=True)
class KeyRanges:
    """Min/max bounds of a set of keys within each non-empty range."""

    key: str
    bounds: dict[int, tuple]

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, range_fn: Callable[[Column], Column]
    ) -> "KeyRanges":
        grouped = keys.groupBy(range_fn(col(key)).alias("key_range"))
        range_stats = grouped.agg(F.min(key), F.max(key)).dropna().collect()
        return cls(
            key,
            {
                key_range: (min_key, max_key)
                for key_range, min_key, max_key in range_stats
            },
        )

    def could_match(self) -> Column:
        """Return a Parquet pushdown predicate matching all keys, with possible false positives."""
        if not self.bounds:
            return lit(False)
        key = col(self.key)
        sorted_bounds = sorted(self.bounds.values())
        gaps = [
            (prev_max, next_min)
            for (_, prev_max), (next_min, _) in pairwise(sorted_bounds)
        ]
        condition = key.between(sorted_bounds[0][0], sorted_bounds[-1][1])
        for prev_max, next_min in nlargest(
            MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
        ):
            condition &= (key <= prev_max) | (key >= next_min)
        return condition


def prefilter_by_key_range(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows that could match ``keys``, to reduce the input to a join."""
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    range_width = (max_key - min_key) // MAX_RANGES + 1
    return df.filter(
        KeyRanges.of(keys, key, lambda ids: floor(ids / range_width)).could_match()
    )
