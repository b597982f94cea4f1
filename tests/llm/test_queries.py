"""Tests for the built-in queries on the sample corpus, edge-case rows and empty tables."""

import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.__main__ import main
from spokehouse.llm.queries import ALL_QUERIES
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples


def run_all_queries(spark, corpus_dir: str) -> dict:
    """Return a future per query. Queries run concurrently, as each mostly waits on small jobs."""
    with ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda query: query(spark, corpus_dir).collect(), q)
            for q in ALL_QUERIES
        }


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(samples):
    labels = pq.read_table(f"{samples}/sf0.01/labels.parquet")
    joined = pq.read_table(f"{samples}/sf0.01/documents.parquet").join(labels, "doc_id")
    return joined.sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def result_of(spark, samples):
    futures = run_all_queries(spark, f"{samples}/sf0.01")
    return lambda query: sorted(futures[query].result())


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_corpus):
    return run_all_queries(spark, odd_corpus)


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_corpus):
    return run_all_queries(spark, empty_corpus)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_edge_case_rows_are_preserved_without_unexpected_nulls(on_odd_rows, query):
    rows = on_odd_rows[query].result()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    null_columns = {
        name for row in rows for name, value in row.asDict().items() if value is None
    }
    assert null_columns <= {"doc_id", "class_id", "item_id", "grown_shard"}


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(on_no_rows, query):
    assert on_no_rows[query].result() == []


def test_query_runs_from_cli(spark, odd_corpus, tmp_path):
    main(["document_languages", "--tables", odd_corpus, "--target", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/document_languages").count() == len(
        EDGE_CASE_ROWS
    )


def test_language_model_scores(docs, result_of):
    rows = result_of(queries.language_model_scores)
    train_texts = [doc["text"] for doc in docs if assign_fold(doc["doc_id"], 7) != 2]
    expected = brute_force.compute_unigram_scores(
        train_texts, [doc["text"] for doc in docs]
    )
    assert [
        (r.n_tokens, r.n_known, pytest.approx(r.base_score)) for r in rows
    ] == expected
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    ppm_model = brute_force.PpmModel(train_texts, 4)
    held_out = [
        (row.score, doc["text"]) for row, doc in zip(rows, docs) if row.held_out
    ]
    assert all(
        score == pytest.approx(-0.30103 * ppm_model.bits(text))
        for score, text in held_out
    )


def test_repeated_passages(docs, result_of):
    expected = brute_force.remove_duplicate_spans([doc["text"] for doc in docs], 200)
    rows = result_of(queries.repeated_passages)
    assert [
        (row.n_bytes - row.n_removed, row.n_spans, row.kept_sha256) for row in rows
    ] == [
        (len(deduplicated), len(spans), sha256(deduplicated).hexdigest())
        for spans, deduplicated in expected
    ]


def test_document_quality(docs, result_of):
    rows = result_of(queries.document_quality)
    assert [row[1:7] for row in rows] == [
        brute_force.compute_base_metrics(doc["text"]) for doc in docs
    ]
    predictions = [
        (row.kept, doc["quality"])
        for row, doc in zip(rows, docs)
        if not row.base_failed
    ]
    assert mean(is_kept for is_kept, quality in predictions if quality == 1) > 0.98
    assert mean(is_kept for is_kept, quality in predictions if quality == 0) < 0.1


def test_benchmark_contamination(samples, docs, result_of):
    benchmark_texts = pq.read_table(f"{samples}/sf0.01/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_shingles = set().union(
        *(brute_force.get_shingles(text, 10) for text in benchmark_texts)
    )
    expected = [
        bool(brute_force.get_shingles(doc["text"], 10) & benchmark_shingles)
        for doc in docs
    ]
    assert [
        row.contaminated for row in result_of(queries.benchmark_contamination)
    ] == expected
    assert any(expected)


def test_token_round_trip(docs, result_of):
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path()))
    for row, doc in zip(result_of(queries.token_round_trip), docs, strict=True):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = map(
            sha256, (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        )
        assert row[1:] == (len(ids), *(digest.hexdigest() for digest in digests))


def test_near_duplicate_classes(docs, result_of):
    expected = brute_force.compute_similarity_clusters(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    assert to_sorted_tuples(
        result_of(queries.near_duplicate_classes)
    ) == to_sorted_tuples(expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    scores_df = queries.toxicity_scores(spark, f"{samples}/sf0.1").filter("held_out")
    rows = scores_df.join(
        queries.read(spark, f"{samples}/sf0.1", "labels"), "doc_id"
    ).collect()
    assert {assign_fold(row.doc_id, 3) for row in rows} == {1}
    assert mean(row.predicted for row in rows if row.toxic) > 0.9
    assert mean(row.toxic for row in rows if row.predicted) > 0.95


def test_language_id_accuracy_on_held_out_documents(docs, result_of):
    rows = result_of(queries.document_languages)
    assert [row.held_out for row in rows] == [
        assign_fold(doc["doc_id"], 3) == 1 for doc in docs
    ]
    assert (
        mean(
            row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
        )
        > 0.97
    )


def test_document_shards(docs, result_of):
    rows = result_of(queries.document_shards)
    sizes = Counter()
    encoded = [doc["text"].encode() for doc in docs]
    assert [row[1:4] for row in rows] == [
        (len(data) + 8, crc32(data), "bytes") for data in encoded
    ]
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(24))
    assert max(abs(size - mean(sizes.values())) for size in sizes.values()) < max(
        map(len, encoded)
    )
