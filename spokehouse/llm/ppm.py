"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context that it followed in training. Every longer context
seen in training adds an escape cost, estimated by method C, and its symbols are excluded from the
shorter contexts. A text's code length measures its similarity to the training data.

An n-gram is a byte and its full context packed into one integer, with the predicted byte in the
lowest bits. The trie is stored as leaf counts and is never pruned or collected. It is partitioned
into subtries by the two bytes before the predicted byte, and each subtrie is built within one task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

from spokehouse.llm import texts
from spokehouse.llm.arrays import (
    RaggedArray,
    byte_windows,
    make_list_array,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from spokehouse.llm.bounded import (
    add_missed_item_sums,
    broadcast_lookup_table,
    most_frequent,
)
from spokehouse.llm.texts import (
    BLOCK_BYTES,
    DEFAULT_KEEP_COLS,
    LARGE_BLOCK_BYTES,
    TextBlock,
    Columns,
)
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.parquet import materialize

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
BOUNDARY = 0xFF
N_SYMBOLS = 256
ORDERS = range(2, 7)

# Most subtries are tiny, so they are grouped into bundles of bounded size, several per task.
_LEAVES_PER_BUNDLE = 1 << 15
_BUNDLES_PER_TASK = 8


@dataclass(frozen=True)
class PpmModel:
    """Counts (``n``) of ``n_leaves`` distinct n-grams (``item``), plus byte bigram counts."""

    order: int
    counts: DataFrame
    n_leaves: int
    pair_counts: np.ndarray


def train(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting each byte in ``docs`` with its ``order`` bytes of context.

    A subtrie has at most ``256 ** (order - 1)`` leaves, regardless of corpus size.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be from {ORDERS[0]} to {ORDERS[-1]}, not {order}")

    def count_ngrams(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            for grams in _iter_ngrams(block.texts, order, 2 * LARGE_BLOCK_BYTES):
                unique_grams, gram_counts = np.unique(grams.values, return_counts=True)
                yield {"item": unique_grams, "n": gram_counts}

    block_counts_df = texts.map_blocks(
        docs, count_ngrams, "item long, n long", block_bytes=LARGE_BLOCK_BYTES
    )
    counts_df = materialize(
        block_counts_df.groupBy("item").agg(F.sum("n").alias("n")), "grams"
    )
    pairs_df = counts_df.groupBy(col("item").bitwiseAND(0xFFFF)).agg(
        F.sum("n"), F.count("*")
    )
    pairs, totals, n_leaves = (
        column.to_numpy() for column in pairs_df.toArrow().columns
    )
    pair_counts = np.zeros(N_SYMBOLS**2, np.int64)
    pair_counts[pairs] = totals
    return PpmModel(order, counts_df, int(n_leaves.sum()), pair_counts)


def score(
    docs: DataFrame,
    model: PpmModel,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
    broadcast_grams: int = 1 << 20,
) -> DataFrame:
    """Compute ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` for each text.

    The end-of-text symbol is also encoded and counts as a byte, so an empty or null text has a
    finite score. With a model trained on no texts, every byte costs 8 bits. Code lengths for the
    ``broadcast_grams`` most frequent n-grams come from a broadcast lookup table and the rest from a
    join; both paths give the same result.
    """
    frequent_df = most_frequent(model.counts, broadcast_grams).select("item")
    lookup_table = broadcast_lookup_table(code_lengths(model, frequent_df))
    order = model.order

    def score_block(block: TextBlock) -> Columns:
        (index, bits), known_bits, missed_batches = lookup_table.value, 0.0, []
        for grams in _iter_ngrams(block.texts, order, 2 * BLOCK_BYTES):
            indices = index.get_indexer(grams.values)
            known_bits += grams.sums(bits[indices])
            missed_batches.append(grams.where(indices < 0).tally())
        missed_grams = RaggedArray.from_parts(
            unique_grams for unique_grams, _ in missed_batches
        )
        missed_counts = np.concatenate([counts for _, counts in missed_batches])
        return {
            "n_bytes": block.texts.lengths,
            "bits": known_bits,
            "missed": make_list_array(
                missed_grams.offsets,
                make_struct_array(item=missed_grams.values, n=missed_counts),
            ),
        }

    passthrough_col = texts.carried(
        keep, ["n_bytes", "bits", "bits_per_byte", "log10_probability"]
    )
    schema = "n_bytes long, bits double, missed array<struct<item: long, n: long>>"
    partial_scores_df = texts.map_texts(
        docs.select(passthrough_col, "text"), score_block, schema, ["carried"]
    )
    return add_missed_item_sums(partial_scores_df, partial(code_lengths, model)).select(
        "carried.*",
        "n_bytes",
        "bits",
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
        (-math.log10(2) * col("bits")).alias("log10_probability"),
    )


def code_lengths(model: PpmModel, grams: DataFrame) -> DataFrame:
    """Return the ``bits`` to encode each distinct n-gram's (``item``) last byte in its context."""
    order = model.order
    pairs = np.flatnonzero(model.pair_counts)
    top_levels = [
        _TrieLevel(depth, pairs, model.pair_counts[pairs]) for depth in range(2)
    ]

    def score_bundle(leaves: pa.Table, queries: pa.Table) -> pa.Table:
        leaf_grams = leaves["item"].to_numpy()
        counts = leaves["n"].to_numpy()
        trie = top_levels + [
            _TrieLevel(depth, leaf_grams, counts) for depth in range(2, order + 1)
        ]
        return pa.table(
            {
                "item": queries["item"],
                "bits": _compute_code_lengths(trie, queries["item"].to_numpy()),
            }
        )

    subtrie_key = shiftright("item", 8).bitwiseAND(0xFFFF)
    n_tasks = get_shuffle_partitions(grams.sparkSession)
    n_bundles = max(model.n_leaves // _LEAVES_PER_BUNDLE, _BUNDLES_PER_TASK * n_tasks)
    bundle_id = pmod(xxhash64(subtrie_key), n_bundles)
    grouped_leaves = model.counts.withColumn("bundle", bundle_id).groupBy("bundle")
    # Without the alias, Spark may prune a column that both sides of the cogroup have in common.
    distinct_df = grams.select(col("item").alias("item")).distinct()
    grouped_queries = distinct_df.withColumn("bundle", bundle_id).groupBy("bundle")
    return grouped_leaves.cogroup(grouped_queries).applyInArrow(
        score_bundle, "item long, bits double"
    )


def _iter_ngrams(
    block: RaggedArray, order: int, batch_size: int
) -> Iterator[RaggedArray]:
    """Yield each text's n-grams in bounded batches: one per byte, plus one for end-of-text."""
    padded = np.insert(block.values, np.repeat(block.offsets, order), BOUNDARY)
    starts = block.starts + order * np.arange(len(block))
    bounds = np.stack([starts, starts + block.lengths + 1])
    for offset in range(0, len(padded) - order, batch_size):
        windows = byte_windows(
            padded[offset : offset + batch_size + order], order + 1
        ).view(np.int64)
        start, end = np.clip(bounds - offset, 0, batch_size)
        yield RaggedArray.of_lengths(
            windows[concat_ranges(start, end - start)], end - start
        )


class _TrieLevel:
    """The trie nodes whose contexts are ``depth`` bytes long, with their symbol counts."""

    def __init__(self, depth: int, grams: np.ndarray, counts: np.ndarray):
        self._mask = (1 << 8 * (depth + 1)) - 1
        self.edges, edge_indices = np.unique(grams & self._mask, return_inverse=True)
        self.counts = np.bincount(edge_indices, counts, len(self.edges))
        self._nodes = RaggedArray(self.edges, run_offsets(self.edges >> 8))

    def count_of(self, grams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's symbol followed its context at this depth."""
        return _lookup_counts(self.edges, self.counts, grams & self._mask)

    def node_sum(self, grams: np.ndarray, edge_values: np.ndarray) -> np.ndarray:
        """Sum ``edge_values`` over the symbols that followed each n-gram's context."""
        contexts = self.edges[self._nodes.starts] >> 8
        return _lookup_counts(
            contexts, self._nodes.sums(edge_values), (grams & self._mask) >> 8
        )


def _lookup_counts(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys)
    return np.where(
        np.append(keys, -1)[indices] == query_keys, np.append(values, 0)[indices], 0
    )


def _compute_code_lengths(trie: list[_TrieLevel], grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    deeper_level = None
    for level in reversed(trie):
        pending_grams = grams[pending]
        count = level.count_of(pending_grams)
        n_symbols = level.node_sum(pending_grams, np.ones(len(level.edges)))
        total = level.node_sum(pending_grams, level.counts) + n_symbols
        if deeper_level is not None:
            # A context includes the symbols of all longer contexts, so the next deeper level
            # is enough to compute the exclusions.
            total -= deeper_level.node_sum(
                pending_grams, level.count_of(deeper_level.edges)
            )
        has_context = n_symbols > 0
        bits[pending[has_context]] += np.log2(
            total[has_context] / np.where(count > 0, count, n_symbols)[has_context]
        )
        pending, deeper_level = pending[count == 0], level
    bits[pending] += math.log2(N_SYMBOLS - len(trie[0].edges))
    return bits
