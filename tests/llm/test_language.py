import random
from string import ascii_lowercase

import pytest

from spokehouse.llm import language
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 200, lang), lang)
    for n in range(100, 105)
    for lang in SYLLABLES
]
UNUSABLE_ROWS = [(1, "zzz zzz", None), (2, None, "ka"), (3, "123", "numbers")]


def learn(spark, rows, size=400):
    return language.train_profiles(
        add_conflicting_columns(make_documents_df(spark, rows, "lang")), size
    )


@pytest.mark.parametrize("size", [400, 25])
def test_predictions_and_scores_match_brute_force(spark, size):
    cjk_text = "".join(map(chr, range(0x4E00, 0x5600)))
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 9, "zé").upper()),
        (21, generate_text(2, 3, "ru")),
        (22, cjk_text),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    result = language.detect_language(
        docs, learn(spark, TRAINING_ROWS + UNUSABLE_ROWS, size)
    )
    profiles = {
        lang: brute_force.build_ngram_profile(
            [text for _, text, label in TRAINING_ROWS if label == lang], size
        )
        for lang in SYLLABLES
    }
    expected = [
        (n, *brute_force.nearest_language(text, profiles, size)) for n, text in rows
    ]
    assert_same_rows(result.collect(), expected)


def test_detects_language_of_short_held_out_texts(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 4, lang), lang) for n in range(50) for lang in SYLLABLES],
        "lang",
    )
    result = language.detect_language(
        docs, learn(spark, TRAINING_ROWS), keep=["lang"]
    ).collect()
    assert all(row.lang == row.lang_pred and 0.1 < row.score <= 1 for row in result)


def test_breaks_ties_alphabetically_and_returns_und_without_profiles(spark):
    docs = make_documents_df(spark, [(1, "same")])
    identical_profiles = learn(spark, [(1, "same", "b"), (2, "same", "a")])
    assert tuple(language.detect_language(docs, identical_profiles).first()) == (
        1,
        "a",
        1.0,
    )
    assert tuple(
        language.detect_language(docs, learn(spark, UNUSABLE_ROWS)).first()
    ) == (1, "und", 0.0)


def test_filter_keeps_only_requested_languages(spark):
    texts = [
        generate_text(1),
        generate_text(2, lang="ru"),
        "ξένη γλώσσα",
        "12 34",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    profiles = learn(spark, TRAINING_ROWS)
    assert sorted(collect_by_doc_id(language.filter_by_language(docs, profiles))) == [
        0,
        1,
    ]
    assert sorted(
        collect_by_doc_id(language.filter_by_language(docs, profiles, languages=["ru"]))
    ) == [1]


def test_filter_drops_unseen_language_and_noise_but_keeps_short_texts(spark, samples):
    corpus = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    profiles = language.train_profiles(corpus.filter("lang != 'es'"))
    filtered = language.filter_by_language(corpus, profiles)
    assert (
        filtered.filter("lang != 'es'").count()
        >= 0.995 * corpus.filter("lang != 'es'").count()
    )
    assert (
        filtered.filter("lang = 'es'").count()
        <= 0.15 * corpus.filter("lang = 'es'").count()
    )

    # Synthetic noise made of random letters.
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(ascii_lowercase + " " * 5, k=n)) for n in (150, 500, 5_000)
    ]
    docs = make_documents_df(spark, enumerate(["The", "Avec.", "und der", *noise]))
    assert sorted(collect_by_doc_id(language.filter_by_language(docs, profiles))) == [
        0,
        1,
        2,
    ]
    assert language.filter_by_language(docs, profiles, min_score=0.1).count() == 6


def test_filter_keeps_language_with_large_character_set(spark):
    # Synthetic texts sampled from 3,000 CJK characters.
    chars = [chr(0x4E00 + n) for n in range(3_000)]
    weights = [1 / (n + 20) for n in range(3_000)]
    rows = [
        (n, "".join(random.Random(n).choices(chars, weights, k=99)), "zh")
        for n in range(99)
    ]
    docs = make_documents_df(spark, rows, "lang")
    profiles = learn(spark, TRAINING_ROWS + rows)
    assert language.filter_by_language(docs, profiles).count() == 99
    assert language.filter_by_language(docs, profiles, min_score=0.3).count() == 0


def test_filter_drops_all_documents_without_profiles(spark):
    assert language.filter_by_language(
        make_documents_df(spark, [(1, "a")]), learn(spark, UNUSABLE_ROWS)
    ).isEmpty()
