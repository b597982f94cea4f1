"""Test that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.catalog import get_all_queries
from spokehouse.sql_definitions import load_sql_definition, has_sql_definition
from tests.comparison import assert_matches_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward_export, empty_export):
    """Submit the selected comparisons and yield their futures, keyed by test name.

    Four run concurrently because each spends most of its time waiting on small Spark jobs.
    """
    # Results must not depend on the time zone, nor on whether tables are small enough to broadcast.
    alt_session = spark.newSession()
    alt_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    alt_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exports = {
        "sample": (spark, f"{samples}/sf0.01"),
        "awkward": (alt_session, awkward_export),
        "empty": (spark, empty_export),
    }

    def compare_with_sql(name: str, export: str) -> int:
        session, export_dir = exports[export]
        return assert_matches_sql(
            QUERIES[name](session, export_dir), load_sql_definition(name), export_dir
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
def test_query_matches_sql_definition(request, comparisons, export, name):
    n_rows = comparisons[request.node.name].result()
    assert n_rows > 0 or export != "sample"
