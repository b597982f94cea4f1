from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokehouse.llm import crf, line_quality
from spokehouse.llm.arrays import RaggedArray
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_menu_line(seed: int, n_words: int = 80) -> str:
    return generate_text(seed, n_words).replace(" ", " | ")


def score_label_sequence(scores, transitions, labels) -> float:
    return np.dot(scores, labels) + sum(
        transitions[a, b] for a, b in zip(labels, labels[1:])
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n) if n % 3 else make_menu_line(n)) for n in range(60)],
    )
    labels = [*((n, int(n % 3 > 0)) for n in range(58)), (58, None), (None, 1), (1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return line_quality.train(
        line_quality.derive_weak_labels(add_conflicting_columns(docs), labels)
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    sequences = np.array(list(product([0, 1], repeat=6)))
    weights = np.exp(
        [score_label_sequence(scores, transitions, sequence) for sequence in sequences]
    )
    decoded = crf.LinearChainCrf(np.ones(1), 0, transitions).decode(
        scores[:, None], np.array([0, 0, 6])
    )
    assert decoded.tolist() == sequences[weights.argmax()].astype(bool).tolist()
    marginals, transition_counts = crf._forward_backward(
        scores, transitions, np.arange(1, 6)[:, None]
    )
    assert marginals == pytest.approx(weights @ sequences / weights.sum())
    assert transition_counts[0, 1] == pytest.approx(
        weights @ (np.diff(sequences) == 1).sum(axis=1) / weights.sum()
    )


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    labels = np.repeat([True, False] * 20, 5)
    features = np.where(np.arange(200) % 5 == 2, 0.0, 2.0 * labels - 1)[:, None]
    crf_model = crf.fit(features, RaggedArray.of_lengths(labels, [5] * 40))
    assert (crf_model.decode(features, np.arange(0, 201, 5)) == labels).all()


def test_base_metrics_match_brute_force_on_edge_case_rows(spark, model):
    repetitive_text = "a b c d a b c\n\n \na b c\na b c\n a b c\n<é> #|\n \n"
    rows = [*EDGE_CASE_ROWS, (20, repetitive_text), (21, "a a a a")]
    result = line_quality.assess_quality(
        add_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        [row[name] for name in ("doc_id", *BASE_COLUMNS)] for row in result
    ) == to_sorted_tuples(expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_keeps_documents_based_on_content_share(spark, model):
    article = generate_text(101, 100)
    rows = [
        (1, f"{make_menu_line(102, 20)}\n\n{article}\n{make_menu_line(103, 20)}"),
        (
            2,
            f"{make_menu_line(104, 60)}\n{generate_text(105, 40)}\n{make_menu_line(106, 60)}",
        ),
        (3, generate_text(107, 49)),
    ]
    quality_df = line_quality.assess_quality(
        make_documents_df(spark, rows), model, keep=["doc_id", "text"]
    )
    result = collect_by_doc_id(
        quality_df.withColumn("content", line_quality.content_text())
    )
    assert (
        result[1].line_labels == [False, *[True] * 5, False]
        and result[1].content == article
    )
    assert [result[n].kept for n in (1, 2, 3)] == [True, False, False]
    assert not result[2].base_failed and result[3].content_share == 1


def test_weak_labels_mark_frequent_lines_as_boilerplate(spark):
    docs = make_documents_df(
        spark, [(n, f"{generate_text(n, 20)}\nBack to the top") for n in range(10)]
    )
    examples = line_quality.derive_weak_labels(
        docs, docs.select("doc_id", lit(1).alias("quality"))
    )
    assert [row.line_labels for row in examples.collect()] == [[True, False]] * 10


def test_line_frequency_counts_distinct_texts_across_full_corpus(spark, either_join):
    texts = [
        f"{generate_text(n, 20)}\nBack to the top" + "\nIn nine texts" * (n < 9)
        for n in range(10)
    ]
    docs = make_documents_df(spark, enumerate(texts * 2))
    labels = spark.createDataFrame(
        [(n, 1) for n in range(5)], "doc_id long, quality int"
    )
    examples = line_quality.derive_weak_labels(docs, labels, max_documents=3)
    assert [row.line_labels for row in examples.collect()] == [[True, False, True]] * 3


def test_untrained_model_labels_every_line_as_content(spark):
    empty_examples = spark.createDataFrame(
        [], "text string, line_labels array<boolean>"
    )
    untrained_model = line_quality.train(empty_examples)
    assert (
        line_quality.assess_quality(
            make_documents_df(spark, [(1, make_menu_line(1))]), untrained_model
        )
        .first()
        .kept
    )


def test_train_rejects_mismatched_label_count(spark):
    examples = make_documents_df(spark, [(1, "a\nb")]).withColumn(
        "line_labels", lit([True])
    )
    with pytest.raises(ValueError, match="one label"):
        line_quality.train(examples)
