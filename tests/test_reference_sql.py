"""Each analysis with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from velolake.jobs import analyses, deliveries, landing
from velolake.reference_sql import reference_sql

JOBS = {n: getattr(module, n) for module in (deliveries, analyses, landing) for n in dir(module) if not n.startswith("_")}
SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = JOBS[name](spark, folder).toPandas()
    assert_same_rows(got, duckdb_result(SQL[name], folder))
