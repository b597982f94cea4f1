"""Exact substring deduplication with a sparse suffix array built by a distributed merge sort.

A *window* is a substring of ``min_bytes`` bytes within one text. Sorting the suffix of every window
would shuffle the corpus hundreds of times over, so only suffixes at *anchors* are sorted. An anchor
is a minimizer: it depends only on the window's own bytes, so identical windows have it at the same
offset. Adjacent windows usually share an anchor and together form a *segment*.

1. The bytes at each anchor are hashed and counted. An anchor that occurs only once cannot belong to
   a repeated window and is filtered out.
2. Each task sorts the forward and backward suffixes at the remaining anchors and shuffles them to
   buckets as front-coded runs. Suffixes with the same anchor bytes go to the same bucket.
3. Each bucket merges its runs with loser trees. A window is repeated if another anchor matches all
   its bytes before and after the anchor, as determined from the two longest common prefix (LCP)
   arrays.

A *hot* anchor, such as one in a line shared by a third of all documents, would skew its bucket. Its
segments are extracted as ``pieces`` and processed recursively with longer anchors, which extend
into the bytes that distinguish them. At the third level an anchor covers the whole window.

Hashes are only used to route suffixes. Repeats are verified on the actual bytes, so there are no
false positives or false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import (
    RaggedArray,
    make_list_array,
    run_offsets,
    make_struct_array,
)
from spokehouse.llm.bounded import BloomFilter
from spokehouse.llm.suffix_runs import RUN_TYPE, merge_runs, build_sorted_runs
from spokehouse.llm.texts import (
    DEFAULT_KEEP_COLS,
    LARGE_BLOCK_BYTES,
    TextBlock,
    Columns,
)
from spokehouse.operators.skew import lookup
from spokehouse.operators.stacking import union_by_name
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.parquet import StagingArea, materialize

SUFFIXES_PER_BUCKET = 50_000

# Per-task batch sizes: windows when finding anchors, and suffix bytes when sorting.
_WINDOW_BATCH_SIZE = 1 << 15
_SORT_BATCH_BYTES = 1 << 22
_SEGMENT_CACHE_BYTES = 1 << 24
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Each recursion level divides the number of candidate anchor positions per window by this factor.
_NARROWING = 12

# A piece is keyed by its document and start offset. At the first level it is the whole text.
_KEY_TYPE = "struct<doc_id long, text_hash long, origin long>"
_KEY_FIELD = f"key {_KEY_TYPE}"
_SPAN_SCHEMA = f"{_KEY_FIELD}, start long, end long"
_RUNS_SCHEMA = (
    f"bucket int, places array<struct<{_KEY_FIELD}, anchor long>>, forward {RUN_TYPE}, "
    f"backward {RUN_TYPE}, settled array<struct<{_SPAN_SCHEMA}>>"
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
_RESULT_COLS = ("n_bytes", "n_removed", "spans", "kept")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    whole_characters: bool = False,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
    crowded_above: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same text.
    Substrings never span two texts. Duplicate rows count as repeats. Texts shorter than
    ``min_bytes`` are unchanged. Returns ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (``start``, ``end``) in order, and the ``kept`` bytes.

    Args:
        whole_characters: Expand spans to character boundaries so that ``kept`` is valid UTF-8.
        crowded_above: Occurrence count above which an anchor is treated as a hot key. Does not
            affect the result.
    """
    if not 1 <= min_bytes <= 1 << 16:
        raise ValueError(f"min_bytes must be from 1 to 65536, not {min_bytes}")
    key = texts.document_key(lit(0).alias("origin")).cast(_KEY_TYPE).alias("key")
    keyed_df = docs.select(
        key, texts.carried(keep, _RESULT_COLS), texts.valid_text().alias("text")
    )
    origin = col("key.origin")
    document_span = struct(
        *((origin + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans_df = (
        _find_repeats(
            keyed_df, _WindowSizes(min_bytes, max(min_bytes // 3, 1)), crowded_above
        )
        .groupBy(col("key").withField("origin", lit(0)).cast(_KEY_TYPE).alias("key"))
        .agg(collect_set(document_span).alias("spans"))
    )
    # This join reads the same columns as the first-level join, so Spark reuses the shuffle.
    joined_df = keyed_df.join(spans_df, "key", "left")
    deduped_df = texts.map_texts(
        joined_df,
        partial(_remove_spans, whole_characters),
        _RESULT_SCHEMA,
        ["carried"],
        "spans",
    )
    return deduped_df.select("carried.*", *_RESULT_COLS)


class _WindowSizes(NamedTuple):
    """Window and anchor lengths in bytes."""

    window: int
    anchor: int

    @property
    def n_places(self) -> int:
        return self.window - self.anchor + 1

    def next_level(self) -> Self:
        return _WindowSizes(
            self.window, self.window + 1 - max(self.n_places // _NARROWING, 1)
        )


def _find_repeats(
    pieces: DataFrame, sizes: _WindowSizes, crowded_above: int
) -> DataFrame:
    """Return spans that together cover exactly the repeated windows in ``pieces``."""
    is_hot = (col("total") > crowded_above) & lit(sizes.n_places > 1)
    with StagingArea() as staging:
        anchors_df = staging.store(_extract_anchors(pieces, sizes), "anchors")
        totals_df = anchors_df.groupBy("fingerprint").agg(F.sum("n").alias("total"))
        totals_df = staging.store(
            totals_df.filter(col("total") > 1), "repeated-anchors"
        )
        non_hot_count = when(~is_hot, col("total"))
        n_suffixes, has_hot_anchors = totals_df.agg(
            F.sum(non_hot_count), bool_or(is_hot)
        ).first()
        shared_anchors_df = materialize(
            lookup(
                anchors_df,
                totals_df.filter(~is_hot),
                "fingerprint",
                "left_semi",
                spread_by="key",
            )
            .groupBy("key")
            .agg(collect_set("fingerprint").alias("shared")),
            "shared-anchors",
        )
        spans_df = _sort_suffixes(
            pieces.join(shared_anchors_df, "key"), sizes, n_suffixes or 0
        )
        if not has_hot_anchors:
            return spans_df
        hot_anchors = BloomFilter.of(totals_df.filter(is_hot), col("fingerprint"))

    hot_segments_df = materialize(
        _extract_hot_anchor_segments(pieces, sizes, hot_anchors), "crowded"
    )
    key = col("key").withField("origin", col("key.origin") + col("start")).alias("key")
    unresolved_df = hot_segments_df.filter(isnotnull("text")).select(key, "text")
    known_repeats_df = hot_segments_df.filter(isnull("text")).drop("text")
    return union_by_name(
        [
            spans_df,
            known_repeats_df,
            _find_repeats(unresolved_df, sizes.next_level(), crowded_above),
        ]
    )


def _sort_suffixes(
    pieces: DataFrame, sizes: _WindowSizes, n_suffixes: int
) -> DataFrame:
    """Sort the suffixes at the ``shared`` anchors and return the repeated spans around them."""
    n_buckets = max(
        n_suffixes // SUFFIXES_PER_BUCKET, get_shuffle_partitions(pieces.sparkSession)
    )
    # A task's output depends on the rows it has already seen, so retries need a deterministic order.
    sorted_df = pieces.sortWithinPartitions("key")
    sort_partition = partial(_sort_locally, sizes, n_buckets)
    return (
        texts.map_byte_blocks(
            sorted_df, sort_partition, _RUNS_SCHEMA, LARGE_BLOCK_BYTES
        )
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_repeated_spans(bucket, sizes.window), _SPAN_SCHEMA
        )
    )


class _Segments(NamedTuple):
    """Segment offsets in a block: ``start`` to ``end`` covers the windows that share ``anchor``."""

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Self:
        return _Segments(*(column[indexer] for column in self))


def _split_into_segments(block: RaggedArray, sizes: _WindowSizes) -> _Segments:
    """Group each text's consecutive windows into segments that share an anchor."""
    data, window = block.values, sizes.window
    change_points, anchors = _find_minimizers(data, sizes)
    after_last_window = (block.ends - window + 1)[block.lengths >= window]
    boundaries = np.unique(
        np.concatenate([change_points, block.offsets, after_last_window])
    )
    is_within_text = (
        boundaries[:-1] + window <= block.ends[block.row_at(boundaries[:-1])]
    )
    start = boundaries[:-1][is_within_text]
    end = boundaries[1:][is_within_text] + window - 1
    anchor = anchors[np.searchsorted(change_points, start, "right") - 1]
    fingerprint = arrays.hash_spans(data, anchor, anchor + sizes.anchor).view(np.int64)
    return _Segments(start, anchor, end, fingerprint)


def _find_minimizers(data: np.ndarray, sizes: _WindowSizes) -> np.ndarray:
    """Return the window offsets where the anchor changes, and the new anchor positions.

    A window's anchor is its leftmost position with the minimum hash.
    """
    results = [np.empty((2, 0), np.int64)]
    for offset in range(0, len(data) - sizes.window + 1, _WINDOW_BATCH_SIZE):
        batch = data[offset : offset + _WINDOW_BATCH_SIZE + sizes.window - 1]
        positions = np.arange(len(batch) - sizes.anchor + 1, dtype=np.uint64)
        hashes = (
            arrays.byte_windows(batch, min(sizes.anchor, 8))[: len(positions)]
            * arrays.GOLDEN_RATIO_64
        )
        minima = hashes & ~_POSITION_MASK | positions
        width = 1
        while width < sizes.n_places:
            step = min(width, sizes.n_places - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = run_offsets(minima)[:-1]
        results.append(
            offset
            + np.stack(
                [change_points, (minima[change_points] & _POSITION_MASK).view(np.int64)]
            )
        )
    return np.concatenate(results, axis=1)


def _extract_anchors(pieces: DataFrame, sizes: _WindowSizes) -> DataFrame:
    """Return each piece's anchors, run-length encoded as ``fingerprint`` and count ``n``."""

    def emit_anchors(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            segments = _split_into_segments(block.texts, sizes)
            row = block.texts.row_at(segments.start)
            run_bounds = run_offsets(row, segments.fingerprint)
            yield {
                "key": block.rows["key"].take(row[run_bounds[:-1]]),
                "fingerprint": segments.fingerprint[run_bounds[:-1]],
                "n": np.diff(run_bounds),
            }

    schema = f"{_KEY_FIELD}, fingerprint long, n int"
    return texts.map_byte_blocks(pieces.select("key", "text"), emit_anchors, schema)


def _extract_hot_anchor_segments(
    pieces: DataFrame, sizes: _WindowSizes, hot_anchors: BloomFilter
) -> DataFrame:
    """Return the spans of hot anchors with their ``text``, which is null for known repeats.

    Bloom filter false positives are harmless: those anchors are just searched twice.
    """
    broadcast_filter = pieces.sparkSession.sparkContext.broadcast(hot_anchors)

    def emit_segments(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        cache = _SegmentCache(sizes)
        for block in blocks:
            segments = _split_into_segments(block.texts, sizes)
            keys = block.rows["key"]
            hot_segments = segments.take(
                broadcast_filter.value.may_hold(segments.fingerprint)
            )
            for (start, _, end, _), known_repeats in cache.split(
                block.texts, hot_segments
            ):
                text = [block.texts.values[a:b].tobytes() for a, b in zip(start, end)]
                row = block.texts.row_at(start)
                start, end = (
                    start - block.texts.starts[row],
                    end - block.texts.starts[row],
                )
                yield {"key": keys.take(row), "start": start, "end": end, "text": text}
                row, start, end = _merge_overlapping_spans(
                    block.texts, known_repeats.start, known_repeats.end
                )
                yield {
                    "key": keys.take(row),
                    "start": start,
                    "end": end,
                    "text": [None] * len(row),
                }

    return texts.map_byte_blocks(
        pieces.select("key", "text"), emit_segments, f"{_SPAN_SCHEMA}, text binary"
    )


def _sort_locally(
    sizes: _WindowSizes, n_buckets: int, blocks: Iterator[TextBlock]
) -> Iterator[Columns]:
    cache = _SegmentCache(sizes)
    for block in blocks:
        segments = _split_into_segments(block.texts, sizes)
        shared_fingerprints = block.rows["shared"].flatten().to_numpy()
        candidates = segments.take(np.isin(segments.fingerprint, shared_fingerprints))
        for to_sort, known_repeats in cache.split(block.texts, candidates):
            yield from _build_run_rows(block, to_sort, n_buckets)
            yield from _build_known_repeat_rows(block, known_repeats, n_buckets)


class _SegmentCache:
    """Per-task counts of recent segments. Two copies prove a repeat, so later ones skip the sort."""

    def __init__(self, sizes: _WindowSizes):
        self._window, self._n_copies = sizes.window, {}

    def split(
        self, block: RaggedArray, segments: _Segments
    ) -> Iterator[tuple[_Segments, ...]]:
        """Yield (segments to sort, known repeats) pairs in batches of bounded size."""
        data = block.values.tobytes()
        batch_size = _SORT_BATCH_BYTES // self._window
        for offset in range(0, len(segments.start), batch_size):
            if len(self._n_copies) * self._window > _SEGMENT_CACHE_BYTES:
                self._n_copies.clear()
            batch = segments.take(slice(offset, offset + batch_size))
            is_known_repeat = np.zeros(len(batch.start), bool)
            for i, (start, end) in enumerate(
                zip(batch.start.tolist(), batch.end.tolist())
            ):
                content = data[start:end]
                self._n_copies[content] = n_copies = self._n_copies.get(content, 0) + 1
                is_known_repeat[i] = n_copies > 2
            yield batch.take(~is_known_repeat), batch.take(is_known_repeat)


def _build_run_rows(
    block: TextBlock, segments: _Segments, n_buckets: int
) -> Iterator[Columns]:
    """Yield one row per bucket with its sorted runs of forward and backward suffixes."""
    if not len(segments.start):
        return
    buckets = segments.fingerprint % n_buckets
    order = np.argsort(buckets, kind="stable")
    (start, anchor, end, _), run_bounds = segments.take(order), run_offsets(
        buckets[order]
    )
    data = block.texts.values
    row = block.texts.row_at(start)
    locations = make_struct_array(
        key=block.rows["key"].take(row), anchor=anchor - block.texts.starts[row]
    )
    yield {
        "bucket": buckets[order][run_bounds[:-1]],
        "places": make_list_array(run_bounds, locations),
        "forward": build_sorted_runs(data, anchor, end - anchor, run_bounds),
        "backward": build_sorted_runs(
            data[::-1], len(data) - anchor, anchor - start, run_bounds
        ),
        "settled": pa.nulls(len(run_bounds) - 1),
    }


def _build_known_repeat_rows(
    block: TextBlock, known_repeats: _Segments, n_buckets: int
) -> Iterator[Columns]:
    """Yield one row of known repeated spans, which an arbitrary bucket passes through unchanged."""
    if not len(known_repeats.start):
        return
    row, start, end = _merge_overlapping_spans(
        block.texts, known_repeats.start, known_repeats.end
    )
    spans = make_struct_array(key=block.rows["key"].take(row), start=start, end=end)
    yield {
        "bucket": [int(known_repeats.start.sum()) % n_buckets],
        "settled": make_list_array(np.array([0, len(spans)]), spans),
        **dict.fromkeys(["places", "forward", "backward"], pa.nulls(1)),
    }


def _find_repeated_spans(bucket: pa.Table, window: int) -> pa.Table:
    known_repeats = pa.Table.from_struct_array(
        bucket["settled"].combine_chunks().flatten()
    )
    locations, forward, backward = (
        bucket[name].combine_chunks().drop_null()
        for name in ("places", "forward", "backward")
    )
    if not len(locations):
        return known_repeats
    keys, anchors = locations.flatten().flatten()
    n_before, n_after = _compute_repeat_extents(
        _PrefixClasses(backward), _PrefixClasses(forward), window
    )
    anchors = anchors.to_numpy()
    spans = pa.table(
        [keys, anchors - n_before, anchors + n_after], known_repeats.schema
    )
    return pa.concat_tables([known_repeats, spans.filter(n_after > 0)])


class _PrefixClasses:
    """Equivalence classes of the merged suffixes by common prefix."""

    def __init__(self, runs: pa.Array):
        order, self._prefixes = merge_runs(runs)
        self._rank = np.argsort(order)
        next_lcps = np.append(self._prefixes[1:], 0)
        self.longest_match = np.maximum(self._prefixes, next_lcps)[self._rank]

    def of(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return class IDs that are equal iff the ``suffixes`` share a ``length``-byte prefix."""
        return np.cumsum(self._prefixes < length)[self._rank[suffixes]]


def _compute_repeat_extents(
    backward: _PrefixClasses, forward: _PrefixClasses, window: int
) -> np.ndarray:
    """Return how far repeated windows extend before and after each anchor, or (0, 0) if none."""
    extents = np.zeros((2, len(forward.longest_match)), np.int64)
    for n_before in range(int(backward.longest_match.max()) + 1):
        n_after = window - n_before
        candidates = np.flatnonzero(
            (backward.longest_match >= n_before) & (forward.longest_match >= n_after)
        )
        class_ids = arrays.factorize_rows(
            backward.of(candidates, n_before), forward.of(candidates, n_after)
        )
        repeated = candidates[np.bincount(class_ids)[class_ids] > 1]
        extents[:, repeated] = np.maximum(extents[:, repeated], [[n_before], [n_after]])
    return extents


def _merge_overlapping_spans(
    block: RaggedArray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text; return row indices and row-relative bounds."""
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(end[order])
    row = block.row_at(start)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
    row = row[is_boundary[:-1]]
    return (
        row,
        start[is_boundary[:-1]] - block.starts[row],
        end[is_boundary[1:]] - block.starts[row],
    )


def _remove_spans(whole_characters: bool, block: TextBlock) -> Columns:
    source, spans = block.texts, block.rows["spans"]
    text_starts = np.repeat(
        source.starts, spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (text_starts + bound.to_numpy() for bound in spans.flatten().flatten())
    if whole_characters:
        is_continuation_byte = np.append(source.values & 0xC0 == 0x80, False)
        for _ in range(3):
            start = start - is_continuation_byte[start]
            end = end + is_continuation_byte[end]
    row, start, end = _merge_overlapping_spans(source, start, end)
    span_lengths = RaggedArray(
        end - start, np.searchsorted(row, np.arange(len(source) + 1))
    )
    n_removed = span_lengths.sums(span_lengths.values)
    bounds = (np.stack([start, end]) + source.starts[row]).T.ravel()
    lengths = np.diff(bounds, prepend=0, append=len(source.values))
    kept_bytes = source.values[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return {
        "n_bytes": source.lengths,
        "n_removed": n_removed,
        "spans": make_list_array(
            span_lengths.offsets, make_struct_array(start=start, end=end)
        ),
        "kept": RaggedArray.of_lengths(
            kept_bytes, source.lengths - n_removed
        ).to_binary(),
    }
