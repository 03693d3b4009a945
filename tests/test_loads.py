"""Loads: CSV round trip, relational export, daily merges and the layered build."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from martworks.plans import commerce as shop
from martworks.plans import commerce_loads as loads
from martworks.tables import read_table
from tests.conftest import data_root, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_round_trip_is_exact(spark, request, folder, tmp_path):
    customers = read_table(spark, request.getfixturevalue(folder), "customers")
    extra = spark.createDataFrame([  # made up for the test: quotes, commas, newlines, empty and padded text
        ("CUST_x", ' lead "q", x', "", None, "  ", 'a,b\n"c"\r\nd', None, None, None, dt.date(2030, 1, 1)),
    ], customers.schema)
    data = customers.unionByName(extra)
    path = str(tmp_path / "csv")
    loads.write_batches_csv(data, path)
    loads.write_batches_csv(data.where("run_date = '2030-01-01'"), path)  # rerun replaces that date only
    back = loads.read_batches_csv(spark, path, customers.schema)
    cols = customers.columns
    assert rows_of([r.asDict() for r in back.collect()], cols) == rows_of([r.asDict() for r in data.collect()], cols)


def test_daily_merges_equal_backfill(spark, odd, tmp_path):
    payments = read_table(spark, odd, "payments")
    dates = [r[0] for r in payments.select("run_date").distinct().orderBy("run_date").limit(5).collect()]
    root = str(tmp_path / "raw_payments")
    for d in dates:
        loads.merge_change_batch(spark, payments.where(F.col("run_date") == F.lit(d)), "payment_id", root, d)
    daily = loads.read_parts(spark, root).select(*payments.columns)
    backfill = loads.change_upsert_backfill(payments.where(F.col("run_date").isin(dates)), "payment_id")
    cols = payments.columns
    assert rows_of([r.asDict() for r in daily.collect()], cols) == rows_of([r.asDict() for r in backfill.collect()], cols)
    # re-applying the last batch leaves the table unchanged
    loads.merge_change_batch(spark, payments.where(F.col("run_date") == F.lit(dates[-1])), "payment_id",
                             root, str(dates[-1]) + "-again")
    assert sorted(map(tuple, loads.read_parts(spark, root).select(*cols).collect()), key=str) == \
        sorted(map(tuple, daily.collect()), key=str)


def test_product_load_refuses_null_required(spark, tmp_path):
    schema = "product_id string, product_name string, category_id string, category_name string, price double, " \
             "created_at timestamp_ntz, updated_at timestamp_ntz"
    t = dt.datetime(2025, 1, 1)
    good = spark.createDataFrame([("P1", "a", "C", "c", 1.0, t, t)], schema)
    table = f"products_{uuid.uuid4().hex[:8]}"
    assert loads.load_product_catalog(spark, good, table, str(tmp_path / "p")).count() == 1
    bad = spark.createDataFrame([("P2", None, "C", "c", 1.0, t, t)], schema)
    with pytest.raises(Exception, match="NULL in required column product_name"):
        loads.load_product_catalog(spark, bad, table, str(tmp_path / "p"))
    assert spark.table(table).count() == 1


def test_build_stops_at_first_failing_layer(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, t) for t in ("customers", "transactions", "payments", "products")]
    report = loads.commerce_build_with_checks(spark, *tables, str(tmp_path / "wh")).collect()
    layers = {r["layer"] for r in report}
    failing = [r for r in report if r["failures"] > 0]
    assert failing and layers == {failing[0]["layer"]}


def test_daily_run_extracts_and_builds(spark, sf001, tmp_path):
    ops = {n: read_table(spark, sf001, n) for n in ("customers", "transactions", "payments")}
    report = loads.commerce_daily_run(spark, ops, read_table(spark, sf001, "products"),
                                      dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2), str(tmp_path / "wh")).collect()
    assert report and {r["layer"] for r in report} <= {"preparation", "core", "mart"}
    raw = loads.read_parts(spark, str(tmp_path / "wh" / "raw" / "customers"))
    assert raw.where("run_date <> '2025-06-02'").count() == 0


def test_daily_run_on_top_of_the_history_equals_one_merge(spark, sf001):
    report = loads.run_commerce_daily_run(spark, sf001).collect()
    once = loads.run_commerce_build_with_checks(spark, sf001).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, once)) and "preparation" in {r["layer"] for r in report}


def test_merging_a_window_twice_leaves_the_raw_table(spark, sf001, tmp_path):
    tables = {n: loads.change_upsert_backfill(read_table(spark, sf001, n), k) for n, (k, _) in loads.CHANGE_TABLES.items()}
    window = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)
    first, again = (sorted(map(str, loads.merge_change_window(spark, tables, *window, str(tmp_path))["customers"].collect()))
                    for _ in range(2))
    assert first and first == again


def test_build_reaches_the_marts_on_clean_rows(spark, tmp_path):
    smallest = f"{data_root()}/sf0.001"
    raw = {n: loads.change_upsert_backfill(read_table(spark, smallest, n), k).na.drop()
           for n, (k, _) in loads.CHANGE_TABLES.items()}
    raw["payments"] = raw["payments"].withColumn("payment_method", F.upper(F.trim("payment_method")))
    products = read_table(spark, smallest, "products").dropDuplicates(["product_id"]).withColumn(
        "category_name", F.col("category_id"))  # one name per category
    report = loads.commerce_build_with_checks(spark, *raw.values(), products, str(tmp_path / "wh")).collect()
    assert [r for r in report if r["failures"]] == []
    assert {r["layer"] for r in report} == {"preparation", "core", "mart"}


def test_prepared_views_turn_unreadable_numbers_into_null(spark, sf001):
    for table, column, prepare in (("transactions", "quantity", shop.prep_transactions), ("products", "price", shop.prep_products)):
        rows = read_table(spark, sf001, table).limit(1).withColumn(column, F.lit("x"))  # "x" is made up for the test
        assert prepare(rows).first()[column] is None
