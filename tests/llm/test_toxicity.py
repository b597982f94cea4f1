"""Tests for toxicity scoring. All insults and their obfuscated spellings are synthetic."""

import math
import random

import pytest

from spokehouse.llm import toxicity
from spokehouse.llm.toxicity import Lexicon
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

LEXICON = Lexicon(
    {
        "toad": 4.0,
        "slime*": 3.0,
        "Old goose": 5.0,
        "ass": 1.0,
        "mossback": 2.0,
        "gullible": 2.0,
    },
    bias=-3.0,
    exceptions=["toad stool*", "slime mould", "garden toad"],
)

EXPECTED_MATCHES = {
    "You TOAD!! toad$$$": ["toad", "toad"],
    "t04d 7oad to@d": ["toad"] * 3,
    "tоаd ｔｏａｄ 𝐭𝐨𝐚𝐝 to\N{ZERO WIDTH SPACE}ad": ["toad"] * 4,
    "$limeball s1ime": ["slime*"] * 2,
    "t\u0336o\u0336a\u0336d\u0336 to\N{LEFT-TO-RIGHT MARK}ad toɑd": ["toad"] * 3,
    "tóad slimé": [],
    "mo$$back $1ime": ["mossback", "slime*"],
    "gu1lible gu111b1e gull!ble": ["gullible"] * 3,
    "siime guiiibie gulllble": [],
    "toad!!you": ["toad"],
    "old,\n goose": ["Old goose"],
    "toads roadtoad unslime class 455 old": [],
    "goose": [],
    "A toad stool, toad-stools, a garden t0ad and slime mould": [],
    "garden toad toad slime moulder": ["toad", "slime*"],
    "ends in $": [],
    "lime": [],
    "ends in $1": [],
    "ime": [],
}


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    docs_df = (
        make_documents_df(spark, enumerate(EXPECTED_MATCHES))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    actual = [
        (row.n_matches, row.terms) for row in toxicity.score(docs_df, LEXICON).collect()
    ]
    assert actual == [
        (len(terms), sorted(set(terms))) for terms in EXPECTED_MATCHES.values()
    ]


def test_distinguishes_terms_differing_only_in_i_and_l(spark):
    lexicon = Lexicon({"fail": 1.0, "ill": 1.0}, exceptions=["fall"])
    docs_df = make_documents_df(
        spark, enumerate(["fail", "fall", "fai1", "111", "i11"])
    )
    scores = collect_by_doc_id(toxicity.score(docs_df, lexicon))
    assert [scores[n].terms for n in range(5)] == [["fail"], [], ["fail"], [], ["ill"]]


def test_training_sample_is_capped_with_duplicate_doc_ids(spark, monkeypatch):
    original_fit, sample_sizes = toxicity._fit, []

    def fit_spy(examples, *args):
        sample_sizes.append(len(examples))
        return original_fit(examples, *args)

    monkeypatch.setattr(toxicity, "_fit", fit_spy)
    docs_df = make_documents_df(spark, [(1, generate_text(n)) for n in range(60)])
    labels_df = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    toxicity.train_lexicon(docs_df, labels_df, max_documents=20)
    assert sample_sizes == [20]


def test_score_is_normalized_by_document_length(spark):
    rows = [(n_words, "toad slime" + " word" * (n_words - 2)) for n_words in (21, 300)]
    scores = collect_by_doc_id(toxicity.score(make_documents_df(spark, rows), LEXICON))
    assert scores[21].score == pytest.approx(1 / (1 + math.exp(3 - 7 / 1.1)))
    assert scores[300].score == pytest.approx(1 / (1 + math.exp(3 - 7 / 2)))


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({"": 1.0}, exceptions=[])])
def test_edge_case_rows_get_bias_only_score(spark, lexicon):
    scores = toxicity.score(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), lexicon
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(row.score == pytest.approx(1 / (1 + math.exp(3))) for row in scores)


def test_learned_stems_match_unseen_forms_in_held_out_documents(spark):
    def make_text(doc_id: int) -> str:
        insults = [
            f"grob{random.Random(doc_id + k).getrandbits(20):x}x" for k in (0, 1)
        ]
        return " ".join(
            [
                generate_text(doc_id),
                *insults * (doc_id % 8 == 0),
                *["twerp"] * 2 * (doc_id % 8 == 4),
            ]
        )

    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*((n, make_text(n)) for n in range(500)), (1, None)])
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (300, None),
        (None, 1),
        (0, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.train_lexicon(docs_df, labels, max_documents=250)
    flagged_df = toxicity.score(docs_df, lexicon).filter("score >= 0.7")
    assert "grob*" in lexicon.weights and sorted(collect_by_doc_id(flagged_df)) == list(
        range(0, 500, 4)
    )
