"""Each report with a plain-SQL statement of its result must equal it."""

import pytest

from starhouse.plans import jobs
from starhouse.plans.reference_sql import reference_sql
from tests.compare import assert_same, duckdb_result

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(got, duckdb_result(SQL[name], sf001))
