import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import repeats, suffix_runs
from spokehouse.llm.arrays import lengths_to_offsets
from spokehouse.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)


def runs_of(groups: list[list[bytes]]):
    strings = [string for group in groups for string in group]
    lengths = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings), np.uint8)
    run_offsets = lengths_to_offsets(list(map(len, groups)))
    return strings, suffix_runs.build_sorted_runs(
        data, lengths_to_offsets(lengths)[:-1], lengths, run_offsets
    )


def assert_matches_brute_force(docs_df, rows, window, **options):
    result = remove_repeats(docs_df, window, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.spans)), r.kept)
        for r in result
    ]
    expected = []
    for row, (spans, deduplicated) in zip(
        rows, brute_force.remove_duplicate_spans([r[1] for r in rows], window)
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (row[0], n_removed + len(deduplicated), n_removed, spans, deduplicated)
        )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=8), min_size=1, max_size=9))
def test_merge_runs_returns_sort_order_and_lcp_array(groups):
    strings, runs = runs_of(groups)
    order, lcp_array = suffix_runs.merge_runs(runs)
    merged = [strings[index] for index in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(strings)
    assert lcp_array.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_common_prefix_is_compressed_and_skipped_in_comparisons(monkeypatch):
    _, runs = runs_of(
        [[b"p" * 100 + bytes([n]) for n in range(run, 200, 4)] for run in range(4)]
    )
    skip_lengths = []
    original_compare = suffix_runs._compare
    monkeypatch.setattr(
        suffix_runs,
        "_compare",
        lambda *args: skip_lengths.append(args[2]) or original_compare(*args),
    )
    suffix_runs.merge_runs(runs)
    assert sum(map(len, runs.flatten().field("tail").to_pylist())) == 4 * 100 + 200
    assert skip_lengths[:3] == [0, 0, 0] and set(skip_lengths[3:]) == {100}


@pytest.mark.parametrize(
    "window, crowded_above", [(1, 99), (12, 10**6), (12, 30), (40, 2)]
)
def test_overlapping_repeats_with_small_alphabet(spark, window, crowded_above):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab\x00é", k=rng.randint(1, 2 * window))) for _ in range(40)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 5)))) for n in range(60)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, window, crowded_above=crowded_above
    )


def test_edge_case_rows_match_brute_force(spark, without_broadcasts):
    assert_matches_brute_force(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        EDGE_CASE_ROWS,
        200,
    )


@pytest.mark.parametrize("crowded_above", [10**6, 10])
def test_removes_passage_shared_by_a_third_of_documents(spark, crowded_above):
    passage = generate_text(0, 60)
    rows = [
        (n, generate_text(n, 30) + passage * (n % 3 == 0) + generate_text(n, 30, "zé"))
        for n in range(90)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 200, crowded_above=crowded_above
    )


def test_high_frequency_line_adds_few_suffixes_to_sort(spark, monkeypatch):
    sort_sizes = []
    original_sort = repeats._sort_suffixes
    monkeypatch.setattr(
        repeats,
        "_sort_suffixes",
        lambda *args: sort_sizes.append(args[2]) or original_sort(*args),
    )
    rows = [
        (n, generate_text(n, 30) + generate_text(0)[:170] + generate_text(n, 30, "zé"))
        for n in range(1, 500)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 200, crowded_above=20
    )
    assert len(sort_sizes) == 2 and sum(sort_sizes) < len(rows)


def test_repeat_must_span_full_window_within_one_document(spark):
    too_short = generate_text(1)[:199]
    full_window = generate_text(2)[:200]
    split = generate_text(3)[:300]
    texts = [f"1{too_short}1", f"2{too_short}2", f"3{full_window}3", f"4{full_window}"]
    texts += [split, split[:150], split[150:]]
    result = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, enumerate(texts)).coalesce(1))
    )
    assert [result[n].n_removed for n in range(7)] == [0, 0, 200, 200, 0, 0, 0]
    assert result[2].kept == b"33"


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    docs_df = make_documents_df(spark, [(1, "1é-same-ä1"), (2, "2ũ-same-ö2")])
    assert collect_by_doc_id(remove_repeats(docs_df, 6))[1].kept == b"1\xc3\xa41"
    assert (
        collect_by_doc_id(remove_repeats(docs_df, 6, whole_characters=True))[1].kept
        == b"11"
    )


def test_texts_are_shuffled_only_once(spark, without_broadcasts, tmp_path):
    make_documents_df(
        spark, [(n, generate_text(n // 2)) for n in range(9)]
    ).write.parquet(f"{tmp_path}/docs")
    result_df = remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
