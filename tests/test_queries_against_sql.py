"""Compare each query that has a plain SQL equivalent against that SQL, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadledger.catalog import all_queries
from leadledger.plain_sql import has_plain_sql
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, settings

QUERIES = {name: query for name, query in all_queries().items() if has_plain_sql(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, messy_dir):
    """Yield a future per selected test. Comparisons run concurrently because small queries leave most cores idle."""
    datasets = {"sample": (sample_dir, {}), "messy": (messy_dir, LARGE_SCALE_CONF)}

    def compare(name, tables):
        data_dir, overrides = datasets[tables]
        session = spark.newSession()
        with settings(session, overrides):
            assert_matches_sql(QUERIES[name](session, data_dir), name, data_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
