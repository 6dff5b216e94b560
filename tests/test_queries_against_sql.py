"""Check that each query with equivalent SQL returns the same rows as that SQL does in DuckDB.

Queries run on sample, edge-case and empty tables. Those without equivalent SQL must at least run without error.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from aerostrata.queries.catalogue import all_queries, equivalent_sql
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward, tmp_path_factory):
    """Run the selected checks concurrently, since Spark is mostly idle on small tables, and yield their futures."""
    dataset_dirs = {
        "sample": data_dir,
        "awkward": awkward.folder,
        "empty": write_tables({}, tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, tables: str) -> None:
        actual = QUERIES[name](spark, dataset_dirs[tables]).toArrow()
        if sql := equivalent_sql(QUERIES[name]):
            assert_same_rows(actual, run_sql(sql, dataset_dirs[tables]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    thread_target = inheritable_thread_target(spark)
    yield {
        (case["name"], case["tables"]): pool.submit(thread_target(check_query), **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(checks, name, tables):
    checks[name, tables].result()
