import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import decontamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

# Synthetic benchmark items.
ITEM, OTHER, LONG = (
    generate_text(seed, n, line_words=n)
    for seed, n in [(901, 30), (902, 20), (903, 200)]
)
UNSEGMENTED_TEXT = "山川草木日月星空風雨雪花"
BENCHMARK_ITEMS = [
    (7, ITEM),
    (5, ITEM.upper()),
    (8, OTHER),
    (9, LONG),
    (10, UNSEGMENTED_TEXT),
]
BENCHMARK_ITEMS += [(11, None), (12, ""), (13, "ka lo"), (None, generate_text(904))]

WORDS = st.lists(st.integers(0, 3), max_size=15)


def make_items_df(spark, rows=BENCHMARK_ITEMS):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_matches_brute_force(item, passage):
    score, start, end = decontamination.align(
        np.array(item, int), np.array(passage, int)
    )
    assert score == brute_force.compute_local_alignment_score(item, passage)
    assert score == brute_force.compute_local_alignment_score(item, passage[start:end])


def test_finds_and_scores_only_contaminated_documents(spark, either_join):
    words = ITEM.split()
    injected_texts = [
        ITEM,
        ITEM.upper().replace(" ", ",\n"),
        replace_words(ITEM, 4, 9, 14, 19, 24),
        " ".join([*words[:10], "one", "two", *words[10:20], *words[21:]]),
        f"{OTHER} {ITEM}",
        " ".join(LONG.split()[50:70]),
        f"水{UNSEGMENTED_TEXT}水",
        " ".join(words[:7]),
        " ".join(reversed(words)),
    ]
    prefix = generate_text(1, 40, "zé")
    suffix = generate_text(2, 40, "ru")
    rows = [(n, f"{prefix} {text} {suffix}") for n, text in enumerate(injected_texts)]
    rows += [(n, generate_text(n, 300)) for n in range(100, 150)]
    matches = decontamination.find_contamination(
        make_documents_df(spark, rows), make_items_df(spark)
    )
    assert to_sorted_tuples(matches.collect()) == [
        (0, 5, 1.0, 40, 70),
        (1, 5, 1.0, 40, 70),
        (2, 5, (2 * 25 - 5) / 60, 40, 70),
        (3, 5, (2 * 29 - 3) / 60, 40, 71),
        (4, 5, 1.0, 60, 90),
        (4, 8, 1.0, 40, 60),
        (5, 9, 0.1, 40, 60),
        (6, 10, 1.0, 41, 53),
    ]


def test_detects_item_leaked_into_a_third_of_the_corpus(spark):
    rows = [
        (n, f"{generate_text(n)} {replace_words(ITEM, 5, 12, 20) * (n % 3 == 0)}")
        for n in range(300)
    ]
    clean_docs = decontamination.drop_contaminated(
        make_documents_df(spark, rows), make_items_df(spark)
    )
    assert to_sorted_tuples(clean_docs.collect()) == to_sorted_tuples(
        row for row in rows if row[0] % 3
    )


def test_unrelated_items_do_not_affect_matches(spark):
    words = [f"word{n}" for n in range(40)]
    excerpts = [
        " ".join(words[:13]),
        replace_words(" ".join(words[:19]), 3, 7, 11, 15),
        "",
    ]
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 200)} {excerpts[n % 3]}") for n in range(60)]
    )
    unrelated = [
        (n, " ".join(f"item{n}word{i}" for i in range(30))) for n in range(2, 4_000)
    ]
    baseline, with_unrelated = (
        to_sorted_tuples(
            decontamination.find_contamination(
                docs, make_items_df(spark, items)
            ).collect()
        )
        for items in ([(1, " ".join(words))], [(1, " ".join(words)), *unrelated])
    )
    assert {match[0] for match in baseline} == {n for n in range(60) if excerpts[n % 3]}
    assert with_unrelated == baseline


@pytest.mark.parametrize("n_words", [13, 5])
def test_finds_verbatim_excerpts_regardless_of_word_frequency(spark, n_words):
    words = [f"word{n}" for n in range(60)]
    docs = make_documents_df(
        spark, [(i, " ".join(words[i : i + n_words])) for i in range(20, 24)]
    )
    rule = decontamination.ContaminationRule(enough_words=n_words)
    matches = decontamination.find_contamination(
        docs, make_items_df(spark, [(1, " ".join(words))]), rule
    )
    assert to_sorted_tuples(matches.collect()) == [
        (i, 1, n_words / 60, 0, n_words) for i in range(20, 24)
    ]


def test_reports_earliest_best_match_among_distant_copies(spark):
    copies = [replace_words(ITEM, 4, 9), ITEM, ITEM]
    text = " ".join(
        f"{generate_text(n, 1_000, 'ru')} {copy}" for n, copy in enumerate(copies)
    )
    matches = decontamination.find_contamination(
        make_documents_df(spark, [(1, text)]), make_items_df(spark)
    )
    assert to_sorted_tuples(matches.collect()) == [(1, 5, 1.0, 2_030, 2_060)]


def test_long_document_with_many_seed_hits_matches_only_copied_item(spark, either_join):
    items = [[f"item{item}word{word}" for word in range(30)] for item in range(2_000)]
    fragments = [
        f"{generate_text(n, 96)} {' '.join(item[5:9])}" for n, item in enumerate(items)
    ]
    docs = make_documents_df(spark, [(1, " ".join([*fragments, *items[7]]))])
    matches = decontamination.find_contamination(
        docs, make_items_df(spark, enumerate(map(" ".join, items)))
    )
    assert to_sorted_tuples(matches.collect()) == [(1, 7, 1.0, 200_000, 200_030)]


def test_flag_contaminated_handles_edge_case_rows(spark, without_broadcasts):
    contaminated_rows = [
        (None, OTHER),
        (30, f"{generate_text(30, 50_000)} {OTHER} {ITEM}"),
        (9, OTHER),
        (9, OTHER),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    flagged = decontamination.flag_contaminated(
        docs, add_conflicting_columns(make_items_df(spark))
    )
    expected = [(doc_id, False, 0, None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (None, True, 1, 8, 1.0),
        (30, True, 2, 5, 1.0),
        *[(9, True, 1, 8, 1.0)] * 2,
    ]
    assert to_sorted_tuples(flagged.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("items", [[], [(1, None), (2, "ka lo")]])
def test_keeps_all_documents_when_no_items_are_usable(spark, items):
    docs = make_documents_df(spark, [(1, "ka lo"), (2, ITEM)])
    assert (
        decontamination.drop_contaminated(docs, make_items_df(spark, items)).count()
        == 2
    )
