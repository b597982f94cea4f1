import math

import pytest

from spokehouse.llm import ppm, unigrams
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

TRAINING_TEXTS = [
    *(generate_text(seed) for seed in range(100, 120)),
    None,
    "",
    "Aa aA\tÄ ä",
]


@pytest.fixture(scope="module")
def training(spark):
    return add_conflicting_columns(make_documents_df(spark, enumerate(TRAINING_TEXTS)))


@pytest.mark.parametrize("order, broadcast_grams", [(2, 1 << 20), (4, 300), (6, 0)])
def test_ppm_code_lengths_match_brute_force(spark, training, order, broadcast_grams):
    docs = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    scores = ppm.score(
        docs, ppm.train(training, order), broadcast_grams=broadcast_grams
    )
    reference_model = brute_force.PpmModel(TRAINING_TEXTS, order)
    expected = [(doc_id, reference_model.bits(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(scores.select("doc_id", "bits").collect(), expected)


def test_ppm_code_lengths_are_independent_of_bundle_size(spark, training, monkeypatch):
    monkeypatch.setattr(ppm, "_LEAVES_PER_BUNDLE", 1)
    rows = [(1, generate_text(1)), (2, generate_text(2, lang="ru"))]
    reference_model = brute_force.PpmModel(TRAINING_TEXTS, 4)
    scores = ppm.score(
        make_documents_df(spark, rows), ppm.train(training), broadcast_grams=300
    )
    expected = [(doc_id, reference_model.bits(text)) for doc_id, text in rows]
    assert_same_rows(scores.select("doc_id", "bits").collect(), expected)


def test_ppm_escape_excludes_symbols_from_longer_context(spark):
    model = ppm.train(make_documents_df(spark, [(1, "ab")]), order=2)
    score = ppm.score(make_documents_df(spark, [(1, "")]), model).first()
    # Only "a" follows the start context, so the escape probability is 1/2 at order 2 and 1 at order 1.
    # With "a" excluded, order 0 has a count of 2 and an escape count of 3, so end-of-text gets 1/5.
    assert score.log10_probability == pytest.approx(-1)
    assert score.bits_per_byte == pytest.approx(math.log2(10))


def test_ppm_code_lengths_accepts_ngrams_from_same_model(spark):
    model = ppm.train(make_documents_df(spark, [(1, "ab")]), order=2)
    lengths = ppm.code_lengths(model, model.counts.select("item"))
    assert [row.bits for row in lengths.select("bits").collect()] == [1, 1, 1]


def test_ppm_held_out_in_domain_text_has_lowest_bits_per_byte(spark, training):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1)[::-1]),
        (3, generate_text(1, lang="zé")),
    ]
    scores = collect_by_doc_id(
        ppm.score(make_documents_df(spark, rows), ppm.train(training))
    )
    assert (
        scores[1].bits_per_byte
        < 3
        < min(scores[2].bits_per_byte, scores[3].bits_per_byte)
    )


def test_ppm_empty_model_uses_eight_bits_per_byte(spark):
    model = ppm.train(make_documents_df(spark, []))
    assert ppm.score(make_documents_df(spark, [(1, "é")]), model).first().bits == 24


def test_ppm_rejects_order_exceeding_packed_width(training):
    with pytest.raises(ValueError, match="order"):
        ppm.train(training, 7)


@pytest.mark.parametrize("broadcast_words", [1 << 18, 20])
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, training, without_broadcasts, broadcast_words
):
    docs = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    scores = unigrams.score(
        docs, unigrams.train(training), broadcast_words=broadcast_words
    )
    expected = brute_force.compute_unigram_scores(
        TRAINING_TEXTS, [text for _, text in EDGE_CASE_ROWS]
    )
    assert_same_rows(
        scores.collect(), [(row[0], *s) for row, s in zip(EDGE_CASE_ROWS, expected)]
    )
