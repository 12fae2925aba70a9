"""Test that every query with a plain SQL definition returns the same results as that SQL.

On tables this small, Spark planning and scheduling dominate the runtime, so the selected queries
run concurrently up front and each test then checks its own result.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from salesmart import plain_sql
from salesmart.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    large_table_paths,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder, awkward):
    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted_rows(result_df)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ExitStack() as stack:
        if folder == awkward:
            stack.enter_context(large_table_paths(spark))
            stack.enter_context(
                settings(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
        pool = stack.enter_context(ThreadPoolExecutor(4))
        query_names = dict.fromkeys(
            test.callspec.params["name"] for test in module_tests
        )
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
def test_query_matches_sql_definition(folder, outcomes, name):
    columns, rows = outcomes[name].result()
    expected_columns, expected_rows = run_sql(folder, plain_sql.statement(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
