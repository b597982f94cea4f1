"""Line-level boilerplate detection and document quality filtering.

A conditional random field (CRF) labels the lines of a text jointly, so a short heading between two
paragraphs is content while a well-formed line inside a menu is boilerplate. Features are structural
rather than lexical, so one model works across many languages. Only non-blank lines are labelled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    isnull,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.llm import arrays, crf, texts
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.bounded import sample_labelled_docs
from spokehouse.llm.crf import LinearChainCrf
from spokehouse.llm.texts import DEFAULT_KEEP_COLS, TextBlock, Columns
from spokehouse.operators.skew import lookup, with_measured_size
from spokehouse.sources.parquet import materialize

# ASCII byte classes whose ratios are used as line features. The first class defines n_symbols.
_BYTE_CLASSES = (
    b"#*$%&|<>",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!?/\\=+_~^@[]{}",
)
_SENTENCE_ENDS = list(b".!?\"')")
_SHORT_WORD_BYTES = 3
N_FEATURES = len(_BYTE_CLASSES) + 9

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_labels array<boolean>"
)


def non_blank_lines() -> Column:
    """Return the non-blank lines of ``text``, which align one-to-one with ``line_labels``."""
    lines = split(texts.text_or_empty(), "\n")
    return F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def content_text() -> Column:
    """Strip boilerplate lines from ``text`` in :func:`assess_quality` output that retains it."""
    return array_join(zip_with("line_labels", non_blank_lines(), when), "\n")


def derive_weak_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    min_repeats: int = 10,
) -> DataFrame:
    """Derive ``line_labels`` from the ``quality`` of at most ``max_documents`` labelled documents.

    A line is content if its document is labelled good, unless it appears in at least
    ``min_repeats`` distinct texts across all ``docs`` (labelled or not), as site headers and
    footers do.
    """
    sample_df = materialize(
        sample_labelled_docs(docs, labels, "quality", max_documents), "examples"
    )
    line_hashes = transform(non_blank_lines(), lambda line: xxhash64(line))
    sampled_hashes_df = with_measured_size(
        sample_df.select(explode(line_hashes).alias("line")).distinct()
    )
    all_lines_df = docs.select(
        xxhash64("text").alias("digest"), line_hashes.alias("lines")
    )
    all_lines_df = all_lines_df.select("digest", explode_outer("lines").alias("line"))
    frequent_lines_df = (
        lookup(all_lines_df, sampled_hashes_df, "line", "left_semi", spread_by="digest")
        .groupBy("line")
        .agg(count_distinct("digest").alias("n_texts"))
        .filter(col("n_texts") >= min_repeats)
    )
    lines_df = sample_df.select(
        texts.document_key(), "label", posexplode(line_hashes).alias("at", "line")
    )
    indexed_label = struct("at", (col("label") & isnull("n_texts")).alias("is_content"))
    line_labels_df = (
        lines_df.join(frequent_lines_df, "line", "left")
        .groupBy("key")
        .agg(sort_array(collect_set(indexed_label))["is_content"].alias("line_labels"))
    )
    return (
        sample_df.select(texts.document_key(), "text")
        .join(line_labels_df, "key")
        .drop("key")
    )


def train(
    examples: DataFrame, max_documents: int = 3_000, max_lines: int = 200
) -> LinearChainCrf:
    """Fit the CRF on ``examples`` with ``text`` and ``line_labels`` (true for content) columns.

    Uses a hash-based sample of up to ``max_documents`` distinct examples with at most ``max_lines``
    lines each. With no usable examples, the model labels every line as content.
    """

    def extract_features(block: TextBlock) -> Columns:
        stats = _LineStats(block.texts)
        features = RaggedArray(
            stats.features().ravel(), stats.by_text.offsets * N_FEATURES
        )
        return {"features": features.to_lists()}

    eligible_df = examples.filter(size("line_labels").between(1, max_lines))
    features_df = texts.map_texts(
        eligible_df, extract_features, "features array<double>", ["line_labels"]
    )
    row_hash = xxhash64(*features_df.columns)
    sample = features_df.distinct().orderBy(row_hash).limit(max_documents).toArrow()
    labels, features = (
        RaggedArray.from_lists(column.combine_chunks()) for column in sample.columns
    )
    if (features.lengths != labels.lengths * N_FEATURES).any():
        raise ValueError("line_labels must have one label for each line with a word")
    return crf.fit(features.values.reshape(-1, N_FEATURES), labels)


def assess_quality(
    docs: DataFrame,
    model: LinearChainCrf,
    *,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_pct: int = 50,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Compute quality metrics, line labels and a ``kept`` flag for each document.

    Words are split on ASCII whitespace and lines on line feeds. The output columns are:

    - ``n_words``, ``word_chars``: the number of words and their total character count.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text.
    - ``base_failed``: there are fewer than ``min_words``, or over ``max_repeat_pct`` are repeated.
    - ``line_labels``: true for content, including ties; see :func:`non_blank_lines`.
    - ``content_share``: the fraction of ``word_chars`` in content lines, or 0 with no words.
    - ``kept``: the base rules pass and ``content_share`` is at least ``min_content_share``.
    """

    def compute_metrics(block: TextBlock) -> Columns:
        stats = _LineStats(block.texts)
        by_text = stats.by_text
        is_content = model.decode(stats.features(), by_text.offsets)
        n_words = by_text.sums(stats.n_words)
        n_repeat_words = by_text.sums(stats.n_repeat_words)
        word_chars = by_text.sums(stats.word_chars)
        content_share = by_text.sums(stats.word_chars * is_content) / np.maximum(
            word_chars, 1
        )
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_pct * n_words
        )
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": by_text.sums(stats.bytes_by_kind[:, 0]),
            "n_dup_lines": by_text.lengths - by_text.tally()[0].lengths,
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "line_labels": RaggedArray(is_content, by_text.offsets).to_lists(),
        }

    return texts.map_texts(docs, compute_metrics, _METRICS_SCHEMA, keep)


class _LineStats:
    """Statistics for each non-blank line in a block. Identical lines share an ID in ``by_text``."""

    def __init__(self, block: RaggedArray):
        data = block.values
        word_starts, word_ends = texts.find_word_spans(block)
        line_starts, line_ends = block.runs(data != ord("\n"))
        has_word = np.searchsorted(word_starts, line_starts) < np.searchsorted(
            word_starts, line_ends
        )
        line_starts = line_starts[has_word]
        line_ends = line_ends[has_word]
        line_ids, _ = arrays.factorize(
            arrays.extract_substrings(data, line_starts, line_ends)
        )
        self.by_text = block.group(line_ids, line_starts)

        # Each row extends to the start of the next non-blank line, which only adds whitespace.
        lines = RaggedArray(data, np.append(line_starts, len(data)))
        word_ids, vocabulary = arrays.factorize(
            arrays.extract_substrings(data, word_starts, word_ends)
        )
        words = lines.group(word_ids, word_starts)
        n_chars = pc.utf8_length(vocabulary.view(pa.large_string())).to_numpy()
        self.n_words = words.lengths
        self.word_chars = words.sums(n_chars[word_ids])
        self.n_repeat_words = words.sums(
            _mark_repeated_trigrams(block.group(word_ids, word_starts))
        )
        self.n_short_words = words.sums(word_ends - word_starts <= _SHORT_WORD_BYTES)
        repeats_previous_word = np.diff(word_ids, prepend=-1) == 0
        self.n_echoes = (
            words.sums(repeats_previous_word) - repeats_previous_word[words.starts]
        )
        self.ends_sentence = np.isin(
            data[word_ends[words.ends - 1] - 1], _SENTENCE_ENDS
        )
        self.bytes_by_kind = _count_byte_classes(lines)

    def features(self) -> np.ndarray:
        text_ids = self.by_text.owners()
        line_idx = np.arange(len(text_ids))
        dup_group_ids = arrays.factorize_rows(text_ids, self.by_text.values)
        return np.column_stack(
            [
                np.sqrt(self.bytes_by_kind / self.word_chars[:, None]),
                np.log(self.n_words),
                np.log(self.word_chars / self.n_words),
                self.n_repeat_words / self.n_words,
                self.n_short_words / self.n_words,
                self.n_echoes / self.n_words,
                self.ends_sentence,
                np.bincount(dup_group_ids)[dup_group_ids] > 1,
                line_idx == self.by_text.starts[text_ids],
                line_idx == self.by_text.ends[text_ids] - 1,
            ]
        )


def _mark_repeated_trigrams(words: RaggedArray) -> np.ndarray:
    starts = arrays.concat_ranges(words.starts, np.maximum(words.lengths - 2, 0))
    trigram_columns = [words.values[starts + position] for position in range(3)]
    trigram_ids = arrays.factorize_rows(words.owners()[starts], *trigram_columns)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _count_byte_classes(lines: RaggedArray) -> np.ndarray:
    byte_to_class = np.full(256, -1, np.int8)
    n_classes = len(_BYTE_CLASSES)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    class_ids = byte_to_class[lines.values]
    positions = np.flatnonzero(class_ids >= 0)
    counts = np.bincount(
        lines.row_at(positions) * n_classes + class_ids[positions],
        minlength=len(lines) * n_classes,
    )
    return counts.reshape(len(lines), n_classes)
