"""Naive reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_scores(
    training_texts: list, texts: list
) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            len(freqs),
            sum(n > 0 for n in freqs),
            sum(math.log10((n + 1) / total) for n in freqs),
        )
        for freqs in ([counts[token] for token in tokens(text)] for text in texts)
    ]


class PpmModel:
    """Byte-level PPM model using escape method C with exclusions."""

    def __init__(self, training_texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in training_texts:
            for (context, symbol), n in Counter(self._steps(text)).items():
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += n

    def _steps(self, text: str | None):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = len(counts) + sum(
                    n for other, n in counts.items() if other not in excluded
                )
                if symbol in counts:
                    return probability * counts[symbol] / total
                probability, excluded = probability * len(
                    counts
                ) / total, excluded | set(counts)
        return probability / (256 - len(excluded))

    def bits(self, text: str | None) -> float:
        ngram_counts = Counter(self._steps(text))
        return -sum(
            n * math.log2(self.probability(*ngram)) for ngram, n in ngram_counts.items()
        )


def remove_duplicate_spans(
    texts: list, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + window] for d in encoded for i in range(len(d) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def compute_base_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def compute_local_alignment_score(item: list, passage: list) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best, prev_row = max(best, *row), row
    return best


def get_shingles(text: str | None, length: int = 5) -> set:
    words = WORD_PATTERN.findall((text or "").lower())
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    }


def links(
    texts: list, threshold: float = 0.8, length: int = 5
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each text pair that meets the threshold, keyed by indices."""
    shingles = [get_shingles(text, length) for text in texts]
    similarities = {}
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            jaccard := overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        ) >= threshold:
            similarities[a, b] = jaccard
    return similarities


def compute_similarity_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, cluster ID and degree in the similarity graph."""
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in links([text for _, text in rows]):
        degrees.update((a, b))
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({ids[i] for i in cluster} - {None}, default=None) for cluster in clusters
    ]
    return [(ids[i], cluster_ids[i], degrees[i]) for i in range(len(rows))]


def build_ngram_profile(texts: list, size: int) -> dict[str, int]:
    """Map the ``size`` most frequent character n-grams to their ranks."""
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            counts.update(word)
            for n in (2, 3):
                counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def nearest_language(
    text: str | None, profiles: dict[str, dict], size: int
) -> tuple[str, float]:
    text_profile = build_ngram_profile([text], size)
    if not text_profile or not profiles:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(rank - ranks[ngram]) if ngram in ranks else size
                for ngram, rank in text_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (size * len(text_profile))
