"""Test every exact query against its SQL specification on realistic, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from courselens import queries, specifications
from courselens.storage.scratch import scratch_scope
from tests.support import to_multiset, run_spec_query

# Maps each case to its Spark session and data directory fixtures.
CASES = {
    "sample": ("spark", "sample_dir"),
    "messy": ("spark", "messy_dir"),
    "hot": ("hot_spark", "messy_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query_and_spec(name, spark, data_dir):
        with scratch_scope(spark):
            return getattr(queries, name)(spark, data_dir).toArrow(), run_spec_query(
                data_dir, name
            )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["case"], params["name"]): pool.submit(
            run_query_and_spec,
            params["name"],
            *map(request.getfixturevalue, CASES[params["case"]]),
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", specifications.names())
def test_query_matches_sql_specification(results, name, case):
    actual, expected = results[case, name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert case == "empty" or expected.num_rows > 0
