"""Properties: results equal a brute-force version and do not depend on how the input is partitioned.

Inputs are small random tables with one hot key holding about a third of the rows, NULL keys,
NULL sort values and exact copies (all made up for the test).
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martworks.operators.relational import first_per_key
from martworks.plans import commerce

T0 = dt.datetime(2025, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

key = st.one_of(st.just("hot"), st.sampled_from(["a", "b", "c", "d"]), st.none())
row = st.tuples(
    st.one_of(st.just("hot"), key),
    st.integers(0, 4).map(lambda d: dt.date(2025, 1, 1) + dt.timedelta(days=d)),
    st.one_of(st.none(), st.integers(0, 50).map(lambda h: T0 + dt.timedelta(hours=h))),
    st.integers(0, 3),
)
tables = st.lists(row, min_size=1, max_size=40).map(lambda rs: rs + rs[: len(rs) // 4])
partitions = st.integers(1, 7)

SCHEMA = "k string, run_date date, updated_at timestamp_ntz, v int"


def brute_first(rows):
    """Per key, the row with the greatest updated_at (NULL last), then greatest v, then latest run_date."""
    best = {}
    for r in rows:
        rank = (r[2] is not None, r[2] or T0, r[3], r[1])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return sorted((r for _, r in best.values()), key=repr)


@SETTINGS
@given(rows=tables, n=partitions)
def test_first_per_key_is_brute_force_and_partition_free(spark, rows, n):
    df = spark.createDataFrame(rows, SCHEMA).repartition(n)
    got = first_per_key(df, ["k"], [("updated_at", "desc"), ("v", "desc"),
                                                 ("run_date", "desc")]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_first(rows)


def brute_violations(rows):
    counts = {}
    for k, run, _, _ in rows:
        counts[(run, k)] = counts.get((run, k), 0) + 1
    first = {}
    for (run, k) in counts:
        if k is not None:
            first[k] = min(first.get(k, run), run)
    out = []
    for (run, k), n in counts.items():
        if k is None:
            out.append((run, None, "null", n))
            continue
        if n > 1:
            out.append((run, k, "repeated", n))
        if run > first[k]:
            out.append((run, k, "stored", n))
    return sorted(out, key=repr)


@SETTINGS
@given(rows=tables, n=partitions)
def test_primary_key_violations_are_brute_force_and_partition_free(spark, rows, n):
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("k", "customer_id").repartition(n)
    got = commerce.primary_key_violations(df, "customers", "customer_id").collect()
    assert all(r["table_name"] == "customers" for r in got)
    got = sorted(((r["run_date"], r["key_value"], r["reason"], r["rows"]) for r in got), key=repr)
    assert got == brute_violations(rows)
