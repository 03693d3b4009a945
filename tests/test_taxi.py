"""Cab trips: cleaning edge cases, link discovery, and the approximate and forecast queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martworks.operators.cleaning import clean_trip_file
from martworks.plans import taxi
from martworks.tables import read_table


def test_valid_trips_and_defaults(spark, sf001):
    base = dict(VendorID=2, lpep_pickup_datetime=dt.datetime(2024, 1, 5), lpep_dropoff_datetime=dt.datetime(2024, 1, 5, 1),
                store_and_fwd_flag="N", RatecodeID=None, PULocationID=74, DOLocationID=75, passenger_count=1.0,
                fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, ehail_fee=None,
                improvement_surcharge=1.0, total_amount=12.0, payment_type=None, trip_type=float("nan"),
                congestion_surcharge=None, file_month="2024-01")
    rows = []
    for d in (0.0, -1.0, None, float("nan"), 0.1):
        r = dict(base)
        r["trip_distance"] = d
        rows.append(r)
    schema = read_table(spark, sf001, "trips").schema
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    out = clean_trip_file(df, taxi.file_period(F.col("file_month"))).collect()
    assert len(out) == 1
    r = out[0]
    assert r["trip_distance"] == 0.1 and r["ratecode_id"] == 99 and r["payment_type"] == 5 and r["trip_type"] == 1
    assert r["cbd_congestion_fee"] is None and r["data_period"] == dt.date(2024, 1, 1)


PAGE = """<html><head><script>var t='<a href="https://f/green_tripdata_2019-01.parquet">';</script></head><body>
<!-- <a href="https://f/green_tripdata_2019-02.parquet">old</a> -->
<a href=" https://f/green_tripdata_2019-01.parquet ">g</a>
<a href='https://mirror/green_tripdata_2019-01.parquet'>mirror</a>
<a href=https://f/Green_tripdata_2019-03.parquet>capital</a>
<a href="https://f/green_tripdata_2019-04.parquet?a=1&amp;b=2">query</a>
<a href="https://f/yellow_tripdata_2019-05.parquet">yellow</a>
<a href="https://f/green_tripdata_2030-01.parquet">future</a>
</body></html>"""


def test_dataset_month_link(spark):
    idx = spark.createDataFrame([("u", dt.datetime(2025, 1, 1), PAGE)],  # made up for the test
                                "url string, fetched_at timestamp_ntz, html string")
    got = {r["month"]: r["link"] for r in taxi.dataset_month_link(idx).collect()}
    assert got == {"2019-01": "https://mirror/green_tripdata_2019-01.parquet"}
    missing = taxi.missing_dataset_months(idx, taxi.dataset_month_link(idx))
    assert missing.count() == 7 * 12 - 1


def test_quantiles_within_rank_error(spark, sf001):
    fct = taxi.trips_fact(read_table(spark, sf001, "trips"))
    est = {(r["data_period"], r["vendor_id"]): r for r in taxi.approx_fare_quantiles(fct).collect()}
    pdf = fct.select("data_period", "vendor_id", "fare_amount").toPandas()
    for (p, v), g in pdf.groupby(["data_period", "vendor_id"]):
        fares = g["fare_amount"].sort_values().to_numpy()
        n = len(fares)
        r = est[(p, v)]
        assert r["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = r[col]
            assert x in set(fares)
            below = (fares < x).sum() / n
            at_or_below = (fares <= x).sum() / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_zones_hold_their_share(spark, sf001):
    fct = taxi.trips_fact(read_table(spark, sf001, "trips"))
    got = {(r["data_period"], r["pickup_location_id"]): r["est_trips"] for r in taxi.approx_top_zones(fct).collect()}
    pdf = fct.select("data_period", "pickup_location_id").toPandas()
    for p, g in pdf.groupby("data_period"):
        n = len(g)
        counts = g["pickup_location_id"].value_counts()
        for z, c in counts.items():
            if c >= 0.05 * n:
                assert abs(got[(p, z)] - c) <= 0.01 * n
            if c < 0.04 * n:
                assert (p, z) not in got


def test_forecast_beats_the_bar(spark, sf001):
    fct = taxi.trips_fact(read_table(spark, sf001, "trips"))
    pred = taxi.zone_demand_forecast(fct).toPandas()
    assert len(pred) == 265 * 31 and (pred["predicted_trips"] >= 0).all()
    pdf = fct.select("pickup_location_id", "data_period",
                     F.to_date("lpep_pickup_datetime").alias("day")).toPandas()
    dec = pdf[pdf["data_period"] == dt.date(2025, 12, 1)]
    actual = dec.groupby(["pickup_location_id", "day"]).size()
    hist = pdf[(pdf["data_period"] < dt.date(2025, 12, 1)) & (pdf["day"] >= dt.date(2025, 9, 1))
               & (pdf["day"] <= dt.date(2025, 11, 30))]
    base = hist.groupby("pickup_location_id").size() / 91
    err_model = err_base = 0.0
    for r in pred.itertuples():
        a = actual.get((r.pickup_location_id, r.day), 0)
        err_model += abs(r.predicted_trips - a)
        err_base += abs(base.get(r.pickup_location_id, 0.0) - a)
    assert err_model <= 1.1 * err_base


def test_load_refuses_null_required_columns(spark, odd):
    clean = taxi.taxi_month_clean(read_table(spark, odd, "trips"))
    has_null = clean.where(" or ".join(f"{c} is null" for c in taxi.REQUIRED_RAW if c != "run_date")).count() > 0
    try:
        taxi.taxi_month_load(clean).write.format("noop").mode("overwrite").save()
        raised = False
    except Exception as e:  # the load aborts the job
        raised = "NULL in required column" in str(e)
    assert raised == has_null


def test_monthly_run_replaces_only_its_period(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    first = taxi.run_taxi_monthly_run(spark, sf001, dt.date(2025, 4, 10), wh).collect()
    again = taxi.run_taxi_monthly_run(spark, sf001, dt.date(2025, 4, 10), wh).collect()
    assert len(first) == 3 and sorted(r["zone_rank"] for r in again) == [1, 2, 3]
    assert spark.read.parquet(f"{wh}/raw/trips").select("data_period").distinct().count() == 1
    none = taxi.run_taxi_monthly_run(spark, sf001, dt.date(2026, 1, 5), wh)
    assert none.count() == 0
    assert spark.read.parquet(f"{wh}/rejects/taxi_links").where("month = '2025-12'").count() == 1


def test_checks_report_counts_planted_faults(spark, sf001):
    fct = taxi.trips_fact(read_table(spark, sf001, "trips"))
    first = fct.limit(3).collect()
    # made up for the test: copies of real trips with declared-not-null columns emptied
    planted = [r.asDict() | {"vendor_id": None} for r in first[:2]] + [first[2].asDict() | {"trip_id": None}]
    faulty = fct.unionByName(spark.createDataFrame(planted, fct.schema))
    zones = taxi._zones(spark, sf001)
    z0 = zones.limit(1).collect()[0].asDict()
    zones = zones.unionByName(spark.createDataFrame([z0, z0 | {"location_id": 99999, "borough": None}], zones.schema))
    rep = {(r["model"], r["column_name"], r["check_name"]): r["failures"]
           for r in taxi.taxi_checks_report(faulty, zones, spark).collect()}
    assert rep[("fct_trips", "vendor_id", "not_null")] == 2
    assert rep[("prep_trips", "vendor_id", "not_null")] == 2
    assert rep[("fct_trips", "trip_id", "not_null")] == 1
    assert rep[("fct_trips", "fare_amount", "not_null")] == 0
    assert rep[("dim_taxi_zone", "location_id", "unique")] == 1
    assert rep[("dim_taxi_zone", "borough", "not_null")] == 1
    assert rep[("vendor_performance_monthly", "vendor_name", "accepted_values")] == 0
    assert rep[("dim_vendors", "vendor_name", "accepted_values")] == 0
    assert ("prep_trips", "processed_at", "not_null") not in rep
    assert len(rep) == 13 + 12 + 4 * 2 + 2 * 3 + 8 + 9


def test_only_real_months_are_linked(spark):
    html = "".join(f'<a href="green_{m}.parquet">x</a>' for m in ("2024-45", "2023-2024", "2024-05", "2024-13"))
    index = spark.createDataFrame([(dt.datetime(2025, 1, 1), html)], "fetched_at timestamp_ntz, html string")
    assert [r["month"] for r in taxi.dataset_month_link(index).collect()] == ["2024-05"]
