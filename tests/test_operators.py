"""Keyed selection, upserts and watermark merges against literal, row-by-row versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from martworks.operators.incremental import append_after, latest_per_key_across_batches, merge_since, upsert_latest
from martworks.operators.quality import check_accepted, check_foreign_key, check_not_null, check_unique
from martworks.operators.relational import first_per_key, top_k_per_group
from martworks.plans import commerce
from martworks.plans.commerce_loads import replay_customer_batches
from martworks.tables import read_table
from tests.conftest import rows_of

T0 = dt.datetime(2025, 1, 1)


def _batches(seed: int, n: int = 120):
    """Random change batches with repeated keys, replays and equal times (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = f"k{rnd.randint(0, 15)}"
        run = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 6))
        upd = T0 + dt.timedelta(hours=rnd.randint(0, 200))
        rows.append((key, run, upd, f"v{i}"))
    # exact replay of a row in a later batch
    k, run, upd, v = rows[0]
    rows.append((k, run + dt.timedelta(days=9), upd, v))
    return rows


def _sequential(rows):
    """Apply batches in run_date order: newest updated_at per key within a batch wins, then overwrite."""
    table = {}
    for run in sorted({r[1] for r in rows}):
        batch = {}
        for k, rd, upd, v in sorted((r for r in rows if r[1] == run), key=lambda r: (r[2], r[3])):
            batch[k] = (k, rd, upd, v)
        table.update(batch)
    return table


def test_backfill_equals_sequential_merges(spark):
    for seed in range(4):
        rows = _batches(seed)
        df = spark.createDataFrame(rows, "k string, run_date date, updated_at timestamp_ntz, v string")
        got = {r["k"]: (r["k"], r["run_date"], r["updated_at"], r["v"]) for r in
               latest_per_key_across_batches(df, ["k"], "run_date", "updated_at").collect()}
        want = _sequential(rows)
        # rows equal in key, run_date and updated_at may differ only in v when the test draws such ties
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][:3] == want[k][:3]


def test_first_per_key_mixed_order(spark):
    rows = [("a", 1, "x"), ("a", 1, "b"), ("a", 0, "a"), ("b", None, "z"), ("b", 3, "y"), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [("n", "desc"), ("s", "asc")]).collect())
    assert got == [("a", 1, "b"), ("b", 3, "y"), ("c", None, None)]


def test_current_rows_carry_only_the_columns_asked_for(spark):
    rows = [*_batches(3), (None, dt.date(2025, 1, 1), T0, "no key"), (None, None, T0, "no key, no day"),
            ("no times", None, None, None), ("no times", None, T0, "newer than none")]
    df = spark.createDataFrame(sorted({r[:3]: r for r in rows}.values(), key=str),
                               "k string, run_date date, updated_at timestamp_ntz, v string")
    whole = commerce.current_rows(df, "k")
    for keep in ([], ["v"], ["updated_at", "v"]):
        got = commerce.current_rows(df, "k", keep)
        assert got.columns == ["k", *keep]
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.select("k", *keep).collect()))


def test_upsert_is_idempotent_and_keeps_keys_unique(spark):
    rows = _batches(7)
    df = spark.createDataFrame(rows, "k string, run_date date, updated_at timestamp_ntz, v string")
    target = upsert_latest(None, df.where("run_date < '2025-01-04'"), ["k"])
    batch = df.where("run_date >= '2025-01-04'")
    once = upsert_latest(target, batch, ["k"])
    twice = upsert_latest(once, batch, ["k"])
    assert once.count() == once.select("k").distinct().count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_merge_since_loads_rows_at_the_watermark(spark):
    schema = "k string, updated_at timestamp_ntz, v string"
    target = spark.createDataFrame([("a", T0, "old"), ("b", T0 + dt.timedelta(hours=1), "old")], schema)
    src = spark.createDataFrame([("a", T0 + dt.timedelta(hours=1), "at"), ("c", T0, "before"),
                                 ("d", T0 + dt.timedelta(hours=2), "after")], schema)
    inclusive = {r["k"]: r["v"] for r in merge_since(target, src, ["k"], "updated_at").collect()}
    assert inclusive == {"a": "at", "b": "old", "d": "after"}
    strict = {r["k"]: r["v"] for r in merge_since(target, src, ["k"], "updated_at", inclusive=False).collect()}
    assert strict == {"a": "old", "b": "old", "d": "after"}
    empty = spark.createDataFrame([], schema)
    assert merge_since(empty, src, ["k"], "updated_at").count() == 3


def test_append_after_is_strict(spark):
    schema = "d date, v int"
    stored = spark.createDataFrame([(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 2), 2)], schema)
    new = spark.createDataFrame([(dt.date(2025, 1, 2), 9), (dt.date(2025, 1, 3), 3)], schema)
    assert [tuple(r) for r in append_after(stored, new, "d").collect()] == [(dt.date(2025, 1, 3), 3)]


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("p", 1, 5), ("p", 2, 5), ("p", 3, 9), ("p", 4, 1), ("q", 1, 1)],
                               "g string, id int, n int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("id")], 3, "rank").collect())
    assert got == [("p", 1, 5, 2), ("p", 2, 5, 3), ("p", 3, 9, 1), ("q", 1, 1, 1)]


def test_checks_count_exactly(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "c string")
    assert check_not_null(df, "m", ["c"]).first()["failures"] == 2
    assert [(r["value"], r["occurrences"]) for r in check_unique(df, "m", "c").collect()] == [("a", 3)]
    assert check_accepted(df, "m", "c", ["a"]).collect()[0]["value"] == "b"
    assert check_accepted(df, "m", "c", ["a", "b"]).count() == 0
    parent = spark.createDataFrame([("a",)], "c string")
    fk = check_foreign_key(df, "child.c", "c", parent, "parent.c", "c").collect()
    assert [(r["key_value"], r["rows"]) for r in fk] == [("b", 1)]


def test_replay_closed_form_equals_literal_replay(spark, odd, tmp_path):
    customers = read_table(spark, odd, "customers")
    dates = [r[0] for r in customers.select("run_date").distinct().orderBy("run_date").limit(12).collect()]
    early = customers.where(F.col("run_date").isin(dates))
    literal = replay_customer_batches(spark, early, str(tmp_path / "replay"), dates)
    closed = commerce.customers_daily_replay(early)
    cols = commerce.CUSTOMER_COLUMNS
    assert rows_of([r.asDict() for r in literal.select(*cols).collect()], cols) == \
        rows_of([r.asDict() for r in closed.select(*cols).collect()], cols)
    # a second call resumes from the persisted dates and gives the same table
    again = replay_customer_batches(spark, early, str(tmp_path / "replay"), dates)
    assert again.count() == literal.count()


def test_replay_watermark_keeps_late_older_rows_out(spark):
    schema = ("customer_id string, name string, email string, birthday date, phone_number string, address string, "
              "join_date date, created_at timestamp_ntz, updated_at timestamp_ntz, run_date date")
    d1, d2, d3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 4)
    rows = [  # made up for the test
        ("c1", "new", None, None, "0812", None, None, T0, T0 + dt.timedelta(hours=5), d1),
        ("c2", "b", None, None, None, None, None, T0, T0 + dt.timedelta(hours=9), d2),
        ("c1", "older re-extract", None, None, None, None, None, T0, T0 + dt.timedelta(hours=1), d3),
        ("c3", "at mark", None, None, None, None, None, T0, T0 + dt.timedelta(hours=9), d3),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r["customer_id"]: r["customer_name"] for r in commerce.customers_daily_replay(df).collect()}
    assert got == {"c1": "new", "c2": "b", "c3": "at mark"}


def test_bounded_broadcast_checks_rows_and_bytes(spark, capsys):
    from martworks.operators.relational import bounded_broadcast

    fact = spark.range(200).select((F.col("id") % 10).alias("k"))
    dim = spark.range(10).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 100).alias("name"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {}
        for label, side in (("fits", bounded_broadcast(dim)), ("too_many_rows", bounded_broadcast(dim, max_rows=9)),
                            ("too_many_bytes", bounded_broadcast(dim, max_bytes=1000))):
            fact.join(side, "k").explain()
            plans[label] = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastExchange" in plans["fits"]
    assert "BroadcastExchange" not in plans["too_many_rows"]
    assert "BroadcastExchange" not in plans["too_many_bytes"]


def test_materialize_reads_back_from_the_checkpoint(spark, capsys):
    from martworks.session import materialize

    df = spark.range(50).select("id", (F.col("id") * 2).alias("d"))
    m = materialize(df)
    m.explain()
    plan = capsys.readouterr().out
    assert "Range" not in plan
    assert sorted(r["d"] for r in m.collect()) == [2 * i for i in range(50)]
