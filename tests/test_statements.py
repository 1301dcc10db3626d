"""Test every query with an exact result against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodline.plans.statements import STATEMENTS
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since on tables this small each spends most of its time waiting."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(results[query].result(), run_sql(STATEMENTS[query], data_dir))
