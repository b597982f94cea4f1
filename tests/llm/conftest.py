import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    docs = [
        (*row, None if n % 4 == 0 else "ka") for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    labels = [
        (1, 1, 1),
        (5, 1, 0),
        (6, 0, None),
        (8, None, 1),
        (8, 1, 0),
        (None, 0, 1),
        (99, 1, 1),
    ]
    benchmark_items = [(1, generate_text(13)), (None, None), (2, "")]
    return write_corpus(tmp_path_factory.mktemp("odd"), docs, labels, benchmark_items)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])
