import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokehouse.llm.queries import read, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    replace_words,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

# Number of rows each stage drops when run on the full set of edge-case rows.
EXPECTED_DROP_COUNTS = {
    "language_id": 5,
    "near_duplicates": 4,
    "repeated_passages": 4,
    "decontamination": 1,
    "tokenization": 0,
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(100, 25)
    passage = generate_text(101, 60)
    texts = {
        1: generate_text(1),
        2: generate_text(2, lang="ru"),
        3: "0123 4567",
        4: generate_text(1),
        5: replace_words(generate_text(1), 0),
        6: f"{generate_text(6)}({passage})",
        7: f"{generate_text(7)}[{passage}]",
        8: f"{generate_text(8)} {benchmark_item}",
        9: passage,
    }
    docs = [
        (doc_id, text, "ru" if doc_id == 2 else "ka") for doc_id, text in texts.items()
    ]
    result = collect_by_doc_id(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, docs, [], [(1, benchmark_item)])
        )
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    decoded = {
        doc_id: tokenizer.decode(row.token_ids) for doc_id, row in result.items()
    }
    assert decoded == {
        1: texts[1],
        2: texts[2],
        6: f"{generate_text(6)}()",
        7: f"{generate_text(7)}[]",
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in result.values()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus, name, stage
):
    docs_df = add_conflicting_columns(read(spark, odd_corpus))
    result_df = stage(spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) - EXPECTED_DROP_COUNTS[name]
    if name != "tokenization":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row.key == "key" and (row.n_chars or 0) == len(row.text or "")
            for row in rows
        )


def test_tokenization_uses_one_python_worker_per_task(spark, odd_corpus):
    tokens_df = corpus_pipeline.tokenize(spark, read(spark, odd_corpus), odd_corpus)
    assert [row.round_trip for row in tokens_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert (
        tokens_df._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
