"""Test every job that has an exact SQL equivalent against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doortally.jobs import JOBS
from doortally.sql_checks import find_sql_files
from tests.support import assert_matches_sql

CASES = [
    (tables, name)
    for tables in ("small", "awkward")
    for name in JOBS
    if name in find_sql_files()
]
CASES += [("empty", name) for name in JOBS]


def check(spark, tables, folder, name):
    session = spark.newSession()
    if tables == "awkward":
        # Disable automatic broadcast joins to simulate production-scale tables.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = JOBS[name](session, folder)
    if tables == "empty":
        assert result_df.collect() == []
    else:
        assert_matches_sql(result_df, name, folder)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            check, spark, tables, request.getfixturevalue(tables), name
        )
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_result(checks, case):
    checks[case].result()
