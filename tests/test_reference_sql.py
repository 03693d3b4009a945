"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from martworks.plans import commerce, commerce_loads, court, lending, payment_status, taxi
from martworks.plans.sql import reference_sql
from martworks.streaming import payment_status as status_stream
from tests.conftest import duckdb_rows, spark_rows

JOBS = {
    name: getattr(mod, f"run_{name}")
    for mod in (commerce, commerce_loads, court, lending, payment_status, status_stream, taxi)
    for name in reference_sql()
    if hasattr(mod, f"run_{name}")
}


def test_every_reference_sql_has_a_query():
    assert set(JOBS) == set(reference_sql())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, request, folder, name):
    if (name, folder) in {("taxi_month_load", "odd"), ("products_catalog_load", "odd")}:
        pytest.skip("the odd tables hold NULLs in required columns, which the load refuses (tested apart)")
    data_dir = request.getfixturevalue(folder)
    cols, got = spark_rows(JOBS[name](spark, data_dir))
    want = duckdb_rows(reference_sql()[name], data_dir, cols)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
