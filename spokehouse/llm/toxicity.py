"""Toxicity scoring with a weighted lexicon that handles obfuscated spellings.

Text is normalized to lowercase words, with homoglyphs and leetspeak digits and symbols mapped to
the letters they imitate. Accents are preserved because they distinguish words in many languages.

One Aho-Corasick automaton (1975) finds all terms and exception phrases in a single pass. The
weights of the matches outside any exception are summed and normalized by text length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array, sqrt, xxhash64

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.bounded import sample_labelled_docs
from spokehouse.llm.optimize import sigmoid, minimize
from spokehouse.llm.texts import (
    DEFAULT_KEEP_COLS,
    LARGE_BLOCK_BYTES,
    TextBlock,
    Columns,
)
from spokehouse.sources.parquet import StagingArea

# Placeholder for the digit 1 within a word, which can mean either i or l. Normalized text contains
# no other uppercase letters.
_I_OR_L = "I"

# Pairs of (lookalike characters, the Latin letters they map to).
_CYRILLIC_HOMOGLYPHS = ("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")
_GREEK_HOMOGLYPHS = ("αβεζηικμνορτυχ", "abezhikmvoptux")
_PHONETIC_HOMOGLYPHS = ("ɑɡ", "ag")
_LEET_DIGITS = ("0134578", f"o{_I_OR_L}eastb")
_LEET_SYMBOLS = ("@$!", "asi")
# Ranges of invisible characters: soft hyphen, zero-width spaces and joiners, direction
# marks, variation selectors, byte order mark.
_INVISIBLE_RANGES = (
    (0x00AD, 0x00AD),
    (0x200B, 0x200F),
    (0x202A, 0x202E),
    (0x2060, 0x2069),
    (0xFE00, 0xFE0F),
    (0xFEFF, 0xFEFF),
)
# Combining underline and strikethrough marks.
_COMBINING_STROKE_RANGE = (0x0332, 0x0338)

# Allowlist of harmless English phrases containing words that are often insults.
DEFAULT_EXCEPTIONS = (
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

STEM_LENGTHS = range(4, 8)

# Added to each text's word count, so that one match does not dominate the score of a short text.
_LENGTH_PRIOR = 100
_SPACE = ord(" ")
# Sentinel in the normalization table for a character that is dropped without splitting its word.
_SKIPPED = 1


@dataclass(frozen=True)
class Lexicon:
    """Log-odds term ``weights``, an intercept (``bias``) and an allowlist of ``exceptions``.

    Terms and exceptions are words or phrases, normalized the same way as the texts. A trailing
    ``*`` enables prefix matching. Matches contained in an exception are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS

    def match(self, words: RaggedArray) -> RaggedArray:
        """Return the matches in each normalized text as indices into ``weights``."""
        term_ids, starts, ends = self._matcher.find(words.values)
        is_exception = term_ids < 0
        # Sort exceptions first on ties, so they suppress matches with the same start offset.
        order = np.lexsort((~is_exception, starts))
        max_exception_end = np.maximum.accumulate(
            np.where(is_exception, ends, -1)[order]
        )
        valid_idx = order[ends[order] > max_exception_end]
        return words.group(term_ids[valid_idx], starts[valid_idx])

    @cached_property
    def _matcher(self) -> "_Matcher":
        """Build a matcher that maps terms to their index in ``weights`` and exceptions to -1."""
        phrases = [*self.weights, *self.exceptions]
        normalized = normalize_text(
            RaggedArray.from_binary(pa.array(phrases, pa.string()))
        )
        pattern_to_term_id = {}
        for i, (phrase, words) in enumerate(zip(phrases, normalized)):
            if len(words) > 1:
                pattern = texts.code_points_to_string(
                    words[:-1] if phrase.endswith("*") else words
                )
                pattern_to_term_id[pattern] = i if i < len(self.weights) else -1
        return _Matcher(pattern_to_term_id)


class _Matcher:
    """Multi-pattern matcher for normalized text, where the digit 1 matches both i and l.

    The automaton treats all three as equal. Its candidates are then verified per character.
    """

    def __init__(self, pattern_to_term_id: Mapping[str, int]):
        patterns = sorted(pattern_to_term_id, key=self._blurred)
        key_counts = Counter(map(self._blurred, patterns))
        self._terms = np.fromiter(map(pattern_to_term_id.get, patterns), int)
        self._spellings = texts.decode_code_points(
            RaggedArray.from_binary(pa.array(patterns, pa.string()))
        )
        group_sizes = np.fromiter(key_counts.values(), int)
        self._alike = RaggedArray.of_lengths(np.arange(len(patterns)), group_sizes)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for group_id, key in enumerate(key_counts):
            self._automaton.add_word(key, group_id)
        self._automaton.make_automaton()

    def find(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term ID, start and inclusive end offset of each match in ``code_points``."""
        text = self._blurred(texts.code_points_to_string(code_points))
        candidates = self._automaton.iter(text) if len(self._automaton) else ()
        ends, group_ids = np.fromiter(candidates, (np.int64, 2)).T
        patterns = self._alike.take(group_ids)
        expected = self._spellings.take(patterns.values)
        ends = np.repeat(ends, patterns.lengths)
        starts = ends - expected.lengths + 1
        actual = code_points[arrays.concat_ranges(starts, expected.lengths)]
        wildcard = ord(_I_OR_L)
        mismatches = (
            (actual != expected.values)
            & (actual != wildcard)
            & (expected.values != wildcard)
        )
        is_match = expected.sums(mismatches) == 0
        return self._terms[patterns.values[is_match]], starts[is_match], ends[is_match]

    @staticmethod
    def _blurred(text: str) -> str:
        return text.replace("i", _I_OR_L).replace("l", _I_OR_L)


def score(
    docs: DataFrame, lexicon: Lexicon, *, keep: Sequence[str] = DEFAULT_KEEP_COLS
) -> DataFrame:
    """Compute each text's ``score`` from 0 to 1, ``n_matches`` and distinct matched ``terms``.

    The log odds are ``bias + sum(match weights) / sqrt(1 + n_words / 100)``. A text without
    matches, such as a null or empty one, is scored on the bias alone.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_block(block: TextBlock) -> Columns:
        lexicon = broadcast_lexicon.value
        words = normalize_text(block.texts)
        weights = np.fromiter(lexicon.weights.values(), float)
        matches = lexicon.match(words)
        log_odds = lexicon.bias + matches.sums(weights[matches.values]) * _length_norm(
            words
        )
        distinct_ids, _ = matches.tally()
        terms = pa.array(list(lexicon.weights), pa.string()).take(distinct_ids.values)
        return {
            "score": sigmoid(log_odds),
            "n_matches": matches.lengths,
            "terms": arrays.make_list_array(distinct_ids.offsets, terms),
        }

    schema = "score double, n_matches long, terms array<string>"
    return texts.map_texts(docs, score_block, schema, keep).withColumn(
        "terms", sort_array("terms")
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS,
    max_documents: int = 30_000,
    max_terms: int = 5_000,
    sparsity: float = 0.1,
) -> Lexicon:
    """Learn terms and weights from at most ``max_documents`` documents with a ``toxic`` label.

    The candidates are the ``max_terms`` words and stems most reliably associated with toxic texts.
    A logistic regression with an L1 penalty of ``sparsity`` then fits their weights and drops terms
    that merely co-occur with stronger predictors. Texts are deduplicated before training. Returns
    an empty lexicon if there are no examples.
    """
    with StagingArea() as staging:
        sample_df = sample_labelled_docs(docs, labels, "toxic", max_documents)
        deduplicated_df = sample_df.groupBy("text").agg(F.max("label").alias("label"))
        examples = staging.store(deduplicated_df, "examples")
        terms = _select_candidate_terms(examples, max_terms)
        candidate_lexicon = Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions)
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(candidate_lexicon)

        def extract_features(block: TextBlock) -> Columns:
            words = normalize_text(block.texts)
            term_ids, counts = broadcast_lexicon.value.match(words).tally()
            scaled_counts = RaggedArray(
                counts * _length_norm(words)[term_ids.owners()], term_ids.offsets
            )
            return {"terms": term_ids.to_lists(), "amounts": scaled_counts.to_lists()}

        schema = "terms array<int>, amounts array<double>"
        hashed_df = examples.withColumn("draw", xxhash64("text"))
        features_df = texts.map_texts(
            hashed_df, extract_features, schema, ["draw", "label"]
        )
        # Limit again: sampling only caps the number of IDs, and one ID can have many texts.
        table = features_df.orderBy("draw").limit(max_documents).drop("draw").toArrow()
    *weights, bias = _fit(table, len(terms), sparsity).round(4).tolist()
    return Lexicon(
        {t: weight for t, weight in zip(terms, weights) if weight > 0}, bias, exceptions
    )


def normalize_text(block: RaggedArray) -> RaggedArray:
    """Return each text's normalized words as code points, separated and padded by single spaces.

    A leetspeak digit is mapped to a letter if its word contains a letter, and a symbol if a letter
    follows it. After ``@`` and ``$``, one more symbol or digit may precede that letter.
    """
    words = RaggedArray.from_parts(map(_normalize_part, texts.parts(block)))
    return RaggedArray.of_lengths(
        np.insert(words.values, words.starts, _SPACE), words.lengths + 1
    )


def _normalize_part(part: RaggedArray) -> RaggedArray:
    """Return the normalized words of one part, each followed by a single space."""
    char_table, leet_table = _build_normalization_tables()
    characters = texts.decode_code_points(part)
    characters = RaggedArray(char_table[characters.values], characters.offsets)
    if (is_skipped := characters.values == _SKIPPED).any():
        characters = characters.where(~is_skipped)
    normalized = np.append(characters.values, np.zeros(2, np.uint32))

    non_letter_idx = np.flatnonzero((normalized > 0) & (normalized < ord("a")))
    is_symbol = np.isin(normalized[non_letter_idx], list(map(ord, _LEET_SYMBOLS[0])))
    symbol_idx = non_letter_idx[is_symbol]
    digit_idx = non_letter_idx[~is_symbol]
    n_following = characters.ends[characters.row_at(symbol_idx)] - symbol_idx - 1
    next_is_letter, second_is_letter = (
        (normalized[symbol_idx + n] >= ord("a")) & (n <= n_following) for n in (1, 2)
    )
    in_word = next_is_letter | (
        second_is_letter
        & (normalized[symbol_idx + 1] > 0)
        & (normalized[symbol_idx] != ord("!"))
    )
    normalized[symbol_idx] = leet_table[normalized[symbol_idx]] * in_word

    words = texts.normalize_spaces(RaggedArray(normalized[:-1], characters.offsets))
    if len(digit_idx):
        code_points = words.values
        space_idx = np.flatnonzero(code_points == _SPACE)
        digit_idx = np.flatnonzero((code_points > _SPACE) & (code_points < ord("a")))
        word_idx = np.searchsorted(space_idx, digit_idx) - 1
        digit_idx = digit_idx[
            np.bincount(word_idx)[word_idx]
            < space_idx[word_idx + 1] - space_idx[word_idx] - 1
        ]
        code_points[digit_idx] = leet_table[code_points[digit_idx]]
    return RaggedArray.of_lengths(
        np.delete(words.values, words.starts), words.lengths - 1
    )


@cache
def _build_normalization_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables: code point to normalized lowercase or 0, and leetspeak to letter."""
    nfkc_strings = pc.utf8_normalize(texts.all_characters(), "NFKC")
    nfkc_forms = texts.decode_code_points(RaggedArray.from_binary(nfkc_strings))
    nfkc_table = np.where(
        nfkc_forms.lengths == 1,
        nfkc_forms.values[nfkc_forms.starts],
        np.arange(len(nfkc_forms)),
    )
    homoglyph_table = np.arange(texts.N_CODE_POINTS, dtype=np.uint32)
    leet_table = homoglyph_table[:128].copy()
    for table, pairs in (
        (
            homoglyph_table,
            (_CYRILLIC_HOMOGLYPHS, _GREEK_HOMOGLYPHS, _PHONETIC_HOMOGLYPHS),
        ),
        (leet_table, (_LEET_DIGITS, _LEET_SYMBOLS)),
    ):
        for lookalikes, letters in pairs:
            table[list(map(ord, lookalikes))] = list(map(ord, letters))
    char_table = homoglyph_table[texts.lower_case_table(digits=True)[nfkc_table]]
    symbols = list(map(ord, _LEET_SYMBOLS[0]))
    char_table[symbols] = symbols
    for first, last in (*_INVISIBLE_RANGES, _COMBINING_STROKE_RANGE):
        char_table[first : last + 1] = _SKIPPED
    return char_table, leet_table


def _length_norm(words: RaggedArray) -> np.ndarray:
    n_words = words.sums(words.values == _SPACE) - 1
    return 1 / np.sqrt(1 + n_words / _LENGTH_PRIOR)


def _count_terms(blocks: Iterator[TextBlock]) -> Iterator[Columns]:
    """Yield each word's and stem's document frequency per block, overall and in toxic texts."""
    for block in blocks:
        normalized = pa.array(
            [
                texts.code_points_to_string(words)
                for words in normalize_text(block.texts)
            ]
        )
        # Treat 1 as i so counts are not split across two spellings. The term still matches a 1.
        words, vocabulary = texts.factorize_words(
            RaggedArray.from_binary(pc.ascii_lower(normalized))
        )
        words, vocabulary = words.tally()[0], vocabulary.cast(pa.string())
        forms = [vocabulary]
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(vocabulary, length, 1 << 31, "*")
            forms.append(
                pc.if_else(pc.greater(pc.utf8_length(stems), length), stems, "")
            )
        for form in forms:
            word_to_term_id, terms = arrays.factorize(form)
            doc_term_ids, _ = RaggedArray(
                word_to_term_id[words.values], words.offsets
            ).tally()
            toxic_term_ids = doc_term_ids.values[
                texts.to_numpy_mask(block.rows["label"])[doc_term_ids.owners()]
            ]
            yield {
                "term": terms,
                "n": np.bincount(doc_term_ids.values, minlength=len(terms)),
                "n_toxic": np.bincount(toxic_term_ids, minlength=len(terms)),
            }


def _select_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the top terms by the Wilson lower bound on the toxic fraction of their texts."""
    schema = "term string, n long, n_toxic long"
    counts_df = texts.map_blocks(
        examples, _count_terms, schema, "label", block_bytes=LARGE_BLOCK_BYTES
    )
    n, n_toxic = col("n"), col("n_toxic")
    wilson_lower_bound = (n_toxic + 2 - 2 * sqrt(n_toxic * (n - n_toxic) / n + 1)) / (
        n + 4
    )
    top_terms_df = (
        counts_df.groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter((col("term") != "") & (n_toxic >= 2) & (2 * n_toxic >= n))
        .orderBy(wilson_lower_bound.desc(), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms_df.collect()]


def _fit(examples: pa.Table, n_terms: int, sparsity: float) -> np.ndarray:
    """Fit an L1-regularized logistic regression. Return the non-negative weights, then the bias."""
    labels, term_ids, scaled_counts = (
        column.combine_chunks() for column in examples.columns
    )
    is_toxic, term_ids, scaled_counts = texts.to_numpy_mask(labels), *map(
        RaggedArray.from_lists, (term_ids, scaled_counts)
    )
    example_idx = term_ids.owners()

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        error = (
            sigmoid(
                bias + term_ids.sums(weights[term_ids.values] * scaled_counts.values)
            )
            - is_toxic
        )
        weight_grad = np.bincount(
            term_ids.values, error[example_idx] * scaled_counts.values, n_terms
        )
        return np.append(weight_grad + sparsity, error.sum())

    initial_params = np.append(np.zeros(n_terms), Lexicon.bias)
    lower_bounds = np.append(np.zeros(n_terms), -10)
    return minimize(gradient, initial_params, n_steps=1_000, lowest=lower_bounds)
