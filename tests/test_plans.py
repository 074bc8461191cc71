"""Compare every plan with its DuckDB reference query on realistic, edge-case (with forced slicing) and empty data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS
from tests.statements import SQL_STATEMENTS


@pytest.fixture(scope="module")
def results(request, spark, site, awkward, empty) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently, since a plan on small data barely uses one core."""
    data_dirs = {"site": site, "awkward": awkward, "empty": empty}

    def run_plan(plan: Callable, dataset: str) -> DataFrame:
        session = spark.newSession()
        if dataset == "awkward":
            for key, value in LARGE_DATA_SETTINGS.items():
                session.conf.set(key, value)
        return plan(session, data_dirs[dataset])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["plan"], case["dataset"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["site", "awkward", "empty"])
@pytest.mark.parametrize("plan", SQL_STATEMENTS)
def test_plan_matches_reference_sql(request, results, plan, dataset):
    row_count = assert_matches_sql(
        results[plan, dataset].result(),
        SQL_STATEMENTS[plan],
        request.getfixturevalue(dataset),
    )
    assert row_count > 0 or dataset == "empty"
