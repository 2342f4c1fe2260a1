"""Every query that has a SQL definition returns what the definition says, on any kind of input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lossbook import sql_definitions
from lossbook.catalog import get_all_queries
from tests.support import Rows, assert_same_rows, collect_rows, run_sql

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if sql_definitions.has(name)
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases side by side, since each one alone leaves most cores idle."""

    def run(name: str, data_dir: str) -> Rows:
        return collect_rows(QUERIES[name](spark, data_dir))

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_agrees_with_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(run, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir", "sample_dir"])
def test_query_agrees_with_its_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), sql_definitions.sql_for(name))
    assert_same_rows(results[name, data].result(), expected)
    assert expected or data == "empty_dir"
