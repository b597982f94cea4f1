import random

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import jaccard
from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)


def make_text_variants(seed: int, n_texts: int) -> list[str]:
    """Generate edited copies of one text, with similarities above and below the threshold."""
    rng = random.Random(seed)
    text = generate_text(seed, 150)
    return [
        replace_words(text, *rng.sample(range(140), rng.randint(0, 4)))
        for _ in range(n_texts)
    ]


def assert_matches_brute_force(clusters_df, rows: list[tuple]) -> None:
    expected = brute_force.compute_similarity_clusters(rows)
    assert to_sorted_tuples(clusters_df.drop("is_first").collect()) == to_sorted_tuples(
        expected
    )


def test_posterior_matches_beta_tail_probability():
    similarities = (np.arange(100_000) + 0.5) / 100_000
    density = similarities**20 * (1 - similarities) ** 12
    tail = density[similarities >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(20, 32) == pytest.approx(tail)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    originals = [generate_text(n, 104, line_words=104) for n in range(300)]
    similar = [" ".join(text.split()[:84]) for text in originals]
    dissimilar = [" ".join(text.split()[:44]) for text in originals]
    signatures = RaggedArray.from_binary(
        config.sign(pa.array(originals + similar + dissimilar))
    )
    pairs = np.stack([np.arange(600) % 300, np.arange(600) + 300])
    candidate_pairs = config.prune(
        signatures.values.view(SIGNATURE_DTYPE).reshape(900, -1), pairs
    )
    assert candidate_pairs.tolist() == pairs[:, :300].tolist()


def test_rejects_threshold_too_low_for_hash_count():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(threshold=0.01)


@pytest.mark.parametrize("block_size", [256, 7])
def test_clusters_and_degrees_match_brute_force(spark, block_size):
    chain = [
        " ".join(generate_text(0, 400).split()[8 * n : 8 * n + 120]) for n in range(25)
    ]
    texts = [
        *make_text_variants(1, 80),
        *make_text_variants(2, 6),
        *chain,
        *(generate_text(n) for n in range(50, 120)),
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    result = jaccard.cluster_near_duplicates(
        make_documents_df(spark, rows), block_size=block_size
    )
    assert_matches_brute_force(result, rows)


def test_clustering_handles_edge_case_rows(spark, without_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        (None, replace_words(generate_text(9), 3)),
        (30, replace_words(generate_text(5, 60_000), 50_000)),
    ]
    result = jaccard.cluster_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_matches_brute_force(result, rows)


def test_similar_pairs_have_exact_similarity_and_inclusive_threshold(spark):
    texts = [*dict.fromkeys(make_text_variants(3, 30)), "a b c d e", "A b  c", "a b"]
    docs = make_documents_df(spark, enumerate(texts))
    pairs = jaccard.find_similar_pairs(docs, SimilarityConfig(0.5, 2), block_size=9)
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force.links(texts, 0.5, 2).items()
    ]
    assert (
        to_sorted_tuples(pairs.collect()) == to_sorted_tuples(expected)
        and expected[-1][2] == 0.5
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, generate_text(1)),
        (3, replace_words(generate_text(1), 0)),
        (None, generate_text(1)),
        *[(7, generate_text(2))] * 2,
    ]
    rows += [(7, generate_text(3)), *[(None, generate_text(4))] * 2, (9, None), (8, "")]
    deduplicated = jaccard.drop_near_duplicates(make_documents_df(spark, rows))
    assert to_sorted_tuples(deduplicated.collect()) == to_sorted_tuples(
        rows[n] for n in (1, 3, 5, 6, 9)
    )
