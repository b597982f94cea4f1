"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from spokehouse.llm import arrays, texts
from spokehouse.llm.arrays import RaggedArray

# Store only the low bits of each MinHash value. Collisions can add candidates but never drop one.
SIGNATURE_DTYPE = np.dtype("<u2")
VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerance for near-duplicate detection.

    Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size yields
    a single shingle containing all its words.

    Attributes:
        threshold: The minimum Jaccard similarity between two shingle sets.
        shingle_words: The number of consecutive words in a shingle.
        n_hashes: The number of MinHash values per text.
        tolerance: A pair is pruned when its probability of reaching the threshold falls below this
            value. Also bounds the probability that a pair at the threshold shares no LSH bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 160
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingles need a word"
            )
        if self._miss_probability(1) > self.tolerance:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for this threshold and tolerance"
            )

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, under a uniform prior.

        This is the upper tail of a beta distribution, computed as the equivalent binomial CDF.
        """
        n, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n_matches + 1)
        )

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` (a 2 x N array of row indices) that pass every pruning step."""
        n_matches = np.zeros(pairs.shape[1], np.int64)
        for hash_slice, min_matches in self._steps:
            left, right = signatures[:, hash_slice][pairs]
            n_matches += (left == right).sum(axis=1, dtype=np.uint8)
            pairs = pairs[:, n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return pairs

    def buckets(self, signature_col: str) -> Column:
        """Return an array of LSH band hashes, using the longest bands the tolerance allows."""
        band_lengths = range(1, self.n_hashes + 1)
        band_length = max(
            n for n in band_lengths if self._miss_probability(n) <= self.tolerance
        )
        band_bytes = band_length * SIGNATURE_DTYPE.itemsize
        bands = range(self.n_hashes // band_length)
        return array(
            *(
                xxhash64(
                    lit(band),
                    substring(signature_col, band * band_bytes + 1, band_bytes),
                )
                for band in bands
            )
        )

    def sign(self, strings: pa.Array) -> pa.Array:
        """Compute the MinHash signature of each text as bytes."""
        lowercased = RaggedArray.from_binary(pc.utf8_lower(strings))
        starts, ends = texts.find_word_spans(lowercased)
        word_hashes = lowercased.group(
            arrays.hash_spans(lowercased.values, starts, ends), starts
        )
        columns, offsets = self._shingles(word_hashes)
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = hashes * arrays.GOLDEN_RATIO_64 + column
        shingle_hashes = arrays.mix64(hashes).astype(np.uint32)
        multipliers = arrays.mix64(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = [
            np.minimum.reduceat(shingle_hashes * multiplier, offsets[:-1])
            for multiplier in multipliers.astype(np.uint32)
        ]
        values = np.stack(min_hashes, axis=1).astype(SIGNATURE_DTYPE).ravel()
        return RaggedArray(
            values, np.arange(len(strings) + 1) * self.n_hashes
        ).to_binary()

    def shingle_sets(self, strings: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as collision-free integer IDs."""
        word_ids, _ = texts.factorize_words(
            RaggedArray.from_binary(pc.utf8_lower(strings))
        )
        columns, offsets = self._shingles(
            RaggedArray(word_ids.values + 1, word_ids.offsets)
        )
        return RaggedArray(arrays.factorize_rows(*columns), offsets).tally()[0]

    def _shingles(self, words: RaggedArray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return all shingles as one array per word position, plus each text's shingle offsets."""
        pad_lengths = np.maximum(self.shingle_words - words.lengths, 0)
        padded = np.insert(words.values, np.repeat(words.ends, pad_lengths), 0)
        n_shingles = words.lengths + pad_lengths - self.shingle_words + 1
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(words.lengths + pad_lengths)[:-1], n_shingles
        )
        columns = [padded[starts + position] for position in range(self.shingle_words)]
        return columns, arrays.lengths_to_offsets(n_shingles)

    def _miss_probability(self, band_length: int) -> float:
        return (1 - self.threshold**band_length) ** (self.n_hashes // band_length)

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.n_hashes, VALUES_PER_STEP):
            end = min(start + VALUES_PER_STEP, self.n_hashes)
            passing_counts = (
                n for n in range(end) if self.posterior(n, end) >= self.tolerance
            )
            steps.append((slice(start, end), next(passing_counts, end)))
        return steps
