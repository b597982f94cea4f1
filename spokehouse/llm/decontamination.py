"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend, as in sequence search, with the items' rare n-grams as seeds. A passage that
contains a seed is joined to the seed's item and aligned with it word by word (Smith and Waterman,
1981). Words are lowercased alphanumeric runs or single ideographs, so matching ignores layout and
punctuation.

An n-gram is rare if its words are unlikely to co-occur by chance, given their corpus frequencies.
An item's seeds are independent of the other items, and every verbatim excerpt long enough to match
contains a seed, however common its words are. The benchmark can be any size: only bounded-size
Bloom filters are broadcast, and only documents that pass them are shuffled. Each of those is
tokenized once, and an item is aligned only with the passages around its own seeds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    product,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray, make_list_array, make_struct_array
from spokehouse.llm.bounded import BloomFilter
from spokehouse.llm.texts import DEFAULT_KEEP_COLS, KEY_TYPE, TextBlock, Columns
from spokehouse.operators.skew import lookup
from spokehouse.sources.parquet import StagingArea, materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Code point range of the Chinese and Japanese scripts, which do not separate words with spaces.
_CJK_RANGE = (0x3040, 0x9FFF)

# Sentinel word hash under which the total corpus word count is stored.
_TOTAL_COUNT_KEY = 0


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a passage to an item. Scores are in units of matching words.

    Attributes:
        min_share: Score required for a match, as a fraction of the item's word count.
        min_words: Lower bound on the required score. Shorter items must match in full.
        enough_words: Score that always counts as a match, which catches excerpts of long items.
        seed_words: Seed n-gram length. Shorter items are indistinguishable from chance and never
            match.
        chance_hits: Maximum expected random hits per corpus word for an n-gram to count as rare.
            The rarer half of an item's n-grams, and the rarest in every window of ``min_words``
            words, are always seeds.
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    chance_hits: float = 1e-4


DEFAULT_RULE = ContaminationRule()


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the best alignment's ``score`` from 0 to 1, and its
    zero-based ``first_word`` and ``end_word`` in the document. Ties go to the earliest alignment.
    Items with identical words are deduplicated, keeping the lowest id.
    """
    matches = _compute_matches(docs, items, rule)
    return matches.select("key.doc_id", "item_id", "score", "first_word", "end_word")


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of matching items (``n_items``) to each document.

    ``item_id`` and ``score`` describe the best match, with ties going to the lower id, and are null
    and 0 if there is none. A document is clean if ``items`` is empty or its text is null or empty.
    """
    best_item_id = F.min(struct(-col("score"), "item_id"))["item_id"]
    match_stats = (
        _compute_matches(docs, items, rule)
        .groupBy("key")
        .agg(
            count("*").alias("n"),
            best_item_id.alias("item_id"),
            F.max("score").alias("score"),
        )
    )
    passthrough_cols = texts.carried(
        keep, ["contaminated", "n_items", "item_id", "score"]
    )
    return (
        docs.select(texts.document_key(), passthrough_cols)
        .join(match_stats, "key", "left")
        .select(
            "carried.*",
            isnotnull("n").alias("contaminated"),
            coalesce("n", lit(0)).alias("n_items"),
            "item_id",
            coalesce("score", lit(0.0)).alias("score"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item."""
    keyed_docs = docs.select(texts.document_key(), texts.carried(docs.columns))
    contaminated_keys = _compute_matches(docs, items, rule).select("key")
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("carried.*")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in ``passage``."""
    # Each DP cell packs its score into the high bits and its alignment's start into the low bits.
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    row = initial_row
    best = initial_row
    gap_penalties = initial_row * (GAP * scale)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def _compute_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    with StagingArea() as staging:
        items = staging.store(_deduplicate_items(items, rule.seed_words), "items")
        word_counts = staging.store(_count_corpus_words(docs, items), "word-counts")
        seeds = staging.store(_select_seed_ngrams(items, word_counts, rule), "seeds")
        candidates = staging.store(
            _find_candidate_docs(docs, seeds, rule.seed_words), "suspects"
        )

        hits = lookup(
            candidates.select("key", inline("hits")), seeds, "gram", spread_by="key"
        )
        passages = _extract_candidate_passages(hits, candidates)
        item_words = items.select("item", "words")
        pairs = lookup(passages, item_words, "item", spread_by="key", keys_from=hits)
        schema = (
            f"key {KEY_TYPE}, item long, score double, first_word long, end_word long"
        )
        verified = texts.map_batches(
            pairs, partial(map, partial(_verify_alignments, rule)), schema
        )
        alignment = struct("score", "first_word", "end_word")
        best = min_by(alignment, struct(-col("score"), "end_word")).alias("best")
        matches = (
            verified.groupBy("key", "item").agg(best).select("key", "item", "best.*")
        )
        matches = staging.store(matches, "alignments")
        with_item_ids = lookup(
            matches, items.select("item", "item_id"), "item", spread_by="key"
        )
        return materialize(with_item_ids, "leaks")


def _hash_words(block: RaggedArray) -> RaggedArray:
    """Split each text into words and return their hashes."""
    return RaggedArray.from_parts(map(_hash_part_words, texts.parts(block)))


def _hash_part_words(part: RaggedArray) -> RaggedArray:
    code_points = texts.decode_code_points(part)
    lowercased = texts.lower_case_table(digits=True)[code_points.values]
    cjk_positions = np.flatnonzero(
        (lowercased >= _CJK_RANGE[0]) & (lowercased <= _CJK_RANGE[1])
    )
    boundaries = np.sort(
        np.concatenate([code_points.offsets, cjk_positions, cjk_positions + 1])
    )
    starts, ends = RaggedArray(lowercased, boundaries).runs(lowercased != 0)
    return code_points.group(
        arrays.hash_spans(lowercased, starts, ends).view(np.int64), starts
    )


def _hash_ngrams(words: RaggedArray, length: int) -> RaggedArray:
    ngram_counts = np.maximum(words.lengths - length + 1, 0)
    starts = arrays.concat_ranges(words.starts, ngram_counts)
    hashes = arrays.hash_spans(words.values.view(np.uint64), starts, starts + length)
    return RaggedArray.of_lengths(hashes.view(np.int64), ngram_counts)


def _deduplicate_items(items: DataFrame, seed_words: int) -> DataFrame:
    def tokenize(block: TextBlock) -> Columns:
        words = _hash_words(block.texts)
        return {
            "words": words.to_lists(),
            "grams": _hash_ngrams(words, seed_words).to_lists(),
        }

    return (
        texts.map_texts(
            items, tokenize, "words array<long>, grams array<long>", ["item_id"]
        )
        .groupBy("words", "grams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", monotonically_increasing_id())
    )


def _count_corpus_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each word in the items, plus the total number of words."""
    vocab_filter = BloomFilter.of(
        items.select(explode("words").alias("word")), col("word")
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(vocab_filter)

    def count_words(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            words = _hash_words(block.texts).values
            distinct, counts = (
                a.to_numpy() for a in pa.array(words).value_counts().flatten()
            )
            maybe_in_vocab = broadcast_filter.value.may_hold(distinct)
            yield {
                "word": np.append(distinct[maybe_in_vocab], _TOTAL_COUNT_KEY),
                "n": np.append(counts[maybe_in_vocab], len(words)),
            }

    partial_counts = texts.map_blocks(docs, count_words, "word long, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _select_seed_ngrams(
    items: DataFrame, word_counts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    total_words = word_counts.agg(F.max("n")).scalar()
    zipped = posexplode(arrays_zip("words", "grams")).alias("at_in_item", "pair")
    words = (
        items.select("item", size("words").alias("item_length"), zipped)
        .withColumns({"word": col("pair.words"), "gram": col("pair.grams")})
        .drop("pair")
    )
    item_window = Window.partitionBy("item")
    ordered_window = item_window.orderBy("at_in_item")
    ngram_window = ordered_window.rowsBetween(0, rule.seed_words - 1)
    # Minimum length of a matching excerpt. Shorter items still get seeds from their rarer half.
    excerpt_words = max(min(rule.min_words, rule.enough_words), rule.seed_words)
    max_offset = excerpt_words - rule.seed_words
    is_excerpt_start = col("at_in_item") + excerpt_words <= col("item_length")
    excerpt_min = when(
        is_excerpt_start,
        F.min("chance").over(ordered_window.rowsBetween(0, max_offset)),
    )
    is_rarest = col("chance") == F.max("least_ahead").over(
        ordered_window.rowsBetween(-max_offset, 0)
    )
    return (
        lookup(words, word_counts, "word", "left", spread_by="item")
        .withColumn("frequency", (coalesce("n", lit(0)) + 1) / (total_words + 1))
        .withColumn("chance", product("frequency").over(ngram_window))
        .filter(isnotnull("gram"))
        .withColumn("least_ahead", excerpt_min)
        .withColumn("is_rarest", is_rarest)
        .withColumn("rank", percent_rank().over(item_window.orderBy("chance")))
        .filter(
            col("is_rarest")
            | (col("rank") <= 0.5)
            | (col("chance") <= rule.chance_hits)
        )
        .groupBy("item", "item_length", "gram")
        .agg(F.min("at_in_item").alias("at_in_item"))
    )


def _find_candidate_docs(
    docs: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return documents that may contain a seed, with ``words`` and ``hits`` (n-gram, position)."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(seeds, col("gram"))
    )

    def find_seed_hits(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            words = _hash_words(block.texts)
            ngrams = _hash_ngrams(words, seed_words)
            hit_indices = np.flatnonzero(broadcast_filter.value.may_hold(ngrams.values))
            hit_rows = ngrams.row_at(hit_indices)
            row_offsets = arrays.run_offsets(hit_rows)
            candidate_rows = hit_rows[row_offsets[:-1]]
            hits = make_struct_array(
                gram=ngrams.values[hit_indices],
                at=hit_indices - ngrams.starts[hit_rows],
            )
            yield {
                "key": block.rows["key"].take(candidate_rows),
                "words": _truncate_hashes(words.take(candidate_rows)).to_lists(),
                "hits": make_list_array(row_offsets, hits),
            }

    schema = (
        f"key {KEY_TYPE}, words array<int>, hits array<struct<gram: long, at: long>>"
    )
    return texts.map_blocks(
        docs, find_seed_hits, schema, texts.document_key()
    ).dropDuplicates(["key"])


def _truncate_hashes(words: RaggedArray) -> RaggedArray:
    """Keep the low 32 bits of each hash, enough to distinguish the words of two short texts."""
    return RaggedArray(words.values.astype(np.int32), words.offsets)


def _extract_candidate_passages(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``passage`` around the seed hits and its ``start`` offset, per document and item.

    A hit's *origin* is the implied start of the item in the document. Overlapping passages are
    merged.
    """
    item_length = col("item_length")
    origins = col("origins")
    # An alignment with more gaps than this cannot have a positive score.
    max_gaps = item_length * (MATCH // -GAP)

    def get_boundary_origins(direction: int) -> Column:
        def is_boundary(origin: Column, index: Column) -> Column:
            distance = F.abs(get(origins, index + direction) - origin)
            return coalesce(distance > item_length + 2 * max_gaps, lit(True))

        return F.filter(origins, is_boundary)

    def to_span(first_origin: Column, last_origin: Column) -> Column:
        start = greatest(first_origin - max_gaps, lit(0))
        return struct(
            start.alias("start"),
            (last_origin + item_length + max_gaps - start).alias("n_words"),
        )

    passage = F.slice("words", col("start").cast("int") + 1, col("n_words").cast("int"))
    return (
        hits.groupBy("key", "item", "item_length")
        .agg(sort_array(collect_set(col("at") - col("at_in_item"))).alias("origins"))
        .select(
            "key",
            "item",
            inline(
                zip_with(get_boundary_origins(-1), get_boundary_origins(1), to_span)
            ),
        )
        .join(candidates.select("key", "words"), "key")
        .select("key", "item", "start", passage.alias("passage"))
    )


def _verify_alignments(rule: ContaminationRule, pairs: pa.RecordBatch) -> Columns:
    """Align each row's item with its passage and keep the rows that meet the score threshold."""
    items, passages = (
        RaggedArray.from_lists(pairs[name]) for name in ("words", "passage")
    )
    alignments = map(align, _truncate_hashes(items), passages)
    score, start, end = np.fromiter(alignments, (np.int64, 3), len(items)).T
    required_words = np.clip(
        rule.min_share * items.lengths, rule.min_words, rule.enough_words
    )
    is_match = score >= MATCH * np.minimum(required_words, items.lengths)
    offset = pairs["start"].to_numpy()
    return {
        "key": pairs["key"].filter(is_match),
        "item": pairs["item"].filter(is_match),
        "score": (score / (MATCH * items.lengths))[is_match],
        "first_word": (offset + start)[is_match],
        "end_word": (offset + end)[is_match],
    }
