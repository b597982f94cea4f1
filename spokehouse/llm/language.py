"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending frequency. Letters
are lowercased, and each run of non-letters is treated as one word boundary. A text is assigned the
language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, map_from_arrays

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.texts import DEFAULT_KEEP_COLS, TextBlock, Columns
from spokehouse.operators.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 5_000_000

_CODE_POINT_BITS = 21

# Texts that only share a language's alphabet score about 0.25; texts in that language exceed 0.4.
_BASE_MIN_SCORE = 0.33

# Parallel arrays of (group, n-gram, count), sorted by group and n-gram.
_NgramCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Inverted index from ``grams`` to their ``places``, encoded as language * size + rank."""

    languages: list[str]
    size: int
    grams: pd.Index
    places: RaggedArray


def train_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking n-grams by frequency across its texts.

    Ties go to the lower n-gram. Documents with a null ``lang`` or no letters are ignored.
    """

    def count_block_ngrams(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
        for block in blocks:
            text_lang_ids, languages = arrays.factorize(block.rows["lang"])
            lang_ids, ngrams, counts = _count_ngrams(block.texts, text_lang_ids)
            yield {"lang": languages.take(lang_ids), "gram": ngrams, "n": counts}

    labelled_df = docs.filter(isnotnull("lang"))
    lang_col = col("lang").cast("string")
    counts_df = (
        texts.map_blocks(
            labelled_df, count_block_ngrams, "lang string, gram long, n long", lang_col
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked_df = top_k_per_group(counts_df, ["lang"], [desc("n"), "gram"], size)
    entries = ranked_df.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("gram")
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            "too many profiles: does the column lang really hold languages?"
        )
    languages, lang_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    postings = RaggedArray(lang_ids * size + ranks, arrays.run_offsets(ngrams))
    return LanguageProfiles(
        languages.tolist(), size, pd.Index(ngrams[postings.starts]), postings
    )


def detect_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    keep: Sequence[str] = DEFAULT_KEEP_COLS,
) -> DataFrame:
    """Return each text's predicted language as ``lang_pred`` and its similarity as ``score``.

    An n-gram's out-of-place distance is the difference between its text and language ranks, or the
    profile size if it is missing from the language. The score is 1 if all ranks match and 0 if all
    n-grams are missing. Ties go to the language that sorts first. Null texts and texts without
    letters get ``und`` with a score of 0, as do all texts if ``profiles`` is empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return texts.map_texts(
        docs,
        lambda block: _predict_language(block.texts, broadcast_profiles.value),
        schema,
        keep,
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows scoring at least ``min_score`` in one of ``languages`` (default: any).

    The default threshold is about 0.3, and lower for scripts with large character sets. Very short
    texts can reach it by chance.
    """
    threshold = _default_min_score(profiles) if min_score is None else min_score
    packed_df = docs.select(texts.carried(docs.columns), "text")
    is_target_language = col("lang_pred").isin(
        *(profiles.languages if languages is None else languages)
    )
    predictions_df = detect_language(packed_df, profiles, keep=["carried"])
    return predictions_df.filter(
        is_target_language & (col("score") >= threshold)
    ).select("carried.*")


def _default_min_score(profiles: LanguageProfiles) -> Column:
    """Return the default score threshold for each row's ``lang_pred``.

    A profile dominated by unigrams, as in Chinese, misses most n-grams even for texts in that
    language, so the threshold decreases with the fraction of unigrams in the profile.
    """
    unigram_postings = profiles.places.take(
        np.flatnonzero(profiles.grams < 1 << _CODE_POINT_BITS)
    )
    n_unigrams = np.bincount(
        unigram_postings.values // profiles.size, minlength=len(profiles.languages)
    )
    thresholds = lit((_BASE_MIN_SCORE * (1 - n_unigrams / profiles.size)).tolist())
    languages = lit(profiles.languages).cast("array<string>")
    return map_from_arrays(languages, thresholds.cast("array<double>"))[
        col("lang_pred")
    ]


def _count_ngrams(block: RaggedArray, group_ids: np.ndarray) -> _NgramCounts:
    """Count n-grams per group of texts. N-grams never span words, so partial counts are additive."""
    return reduce(
        _merge_counts,
        (_count_part_ngrams(part, group_ids) for part in texts.parts(block)),
    )


def _merge_counts(some: _NgramCounts, more: _NgramCounts) -> _NgramCounts:
    groups, ngrams, counts = map(np.append, some, more)
    order = np.lexsort((ngrams, groups))
    run_starts = arrays.run_offsets(groups[order], ngrams[order])[:-1]
    return (
        groups[order[run_starts]],
        ngrams[order[run_starts]],
        np.add.reduceat(counts[order], run_starts),
    )


def _count_part_ngrams(part: RaggedArray, group_ids: np.ndarray) -> _NgramCounts:
    code_points = texts.decode_code_points(part)
    letters = RaggedArray(
        texts.lower_case_table(digits=False)[code_points.values], code_points.offsets
    )
    normalized = texts.normalize_spaces(letters)

    # Dictionary-encode the characters, starting at 1, so the group and n-gram fit in one sort key.
    alphabet = np.append(0, np.flatnonzero(np.bincount(normalized.values)))
    base = len(alphabet)
    char_to_id = np.zeros(alphabet[-1] + 1, np.int64)
    char_to_id[alphabet] = np.arange(base)
    fits_32_bits = (int(group_ids.max()) + 1) * base**3 < 1 << 31
    key_dtype = np.int32 if fits_32_bits else np.int64
    unigrams = char_to_id.astype(key_dtype)[normalized.values]
    group_prefix = np.repeat(
        (group_ids * base**3).astype(key_dtype), normalized.lengths
    )
    bigrams = unigrams[:-1] * base + unigrams[1:]
    trigrams = bigrams[:-1] * base + unigrams[2:]
    is_letter = normalized.values != ord(" ")
    keys = [
        (group_prefix + unigrams)[is_letter],
        (group_prefix[1:] + bigrams)[is_letter[1:] | is_letter[:-1]],
        (group_prefix[2:] + trigrams)[is_letter[1:-1]],
    ]
    packed_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    ngrams = np.zeros(len(packed_keys), np.int64)
    for position in range(3):
        packed_keys, char_ids = np.divmod(packed_keys, base)
        ngrams |= alphabet[char_ids] << (position * _CODE_POINT_BITS)
    return packed_keys.astype(np.int64), ngrams, counts


def _predict_language(block: RaggedArray, profiles: LanguageProfiles) -> Columns:
    n_texts = len(block)
    n_languages = max(len(profiles.languages), 1)
    size = profiles.size
    text_ids, ngrams, counts = _count_ngrams(block, np.arange(n_texts))
    ngrams_per_text = np.bincount(text_ids, minlength=n_texts)
    ngrams = ngrams[np.argsort((text_ids << 40) - counts, kind="stable")]
    ranks = arrays.concat_ranges(np.zeros(n_texts, np.int64), ngrams_per_text)
    text_ids, ngrams, ranks = (
        column[ranks < size] for column in (text_ids, ngrams, ranks)
    )

    ngram_idx = profiles.grams.get_indexer(ngrams)
    postings = profiles.places.take(ngram_idx[ngram_idx >= 0])
    text_ids, ranks = (
        np.repeat(column[ngram_idx >= 0], postings.lengths)
        for column in (text_ids, ranks)
    )
    lang_ids, lang_ranks = np.divmod(postings.values, size)
    # Similarity is the maximum distance minus the actual one, so missing n-grams can be skipped.
    similarity = np.bincount(
        text_ids * n_languages + lang_ids,
        size - abs(ranks - lang_ranks),
        n_texts * n_languages,
    ).reshape(n_texts, n_languages)
    best_lang_ids = np.where(
        ngrams_per_text > 0, similarity.argmax(axis=1), len(profiles.languages)
    )
    return {
        "lang_pred": pa.array([*profiles.languages, UNDETERMINED]).take(best_lang_ids),
        "score": similarity.max(axis=1) / (size * np.clip(ngrams_per_text, 1, size)),
    }
