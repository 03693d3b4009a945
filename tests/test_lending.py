"""Lending snapshots: accepted and rejected bodies, business dates and incremental days."""

from __future__ import annotations

import datetime as dt
import json

from martworks.plans import lending
from martworks.sources.parts import read_parts
from martworks.tables import read_table

CAMEL = lending.COUNTERS_CAMEL


def _body(**over):
    content = {k: 1000 + i for i, k in enumerate(CAMEL)}
    content.update(over)
    return json.dumps({"code": "0", "msg": "success", "content": content})


def test_flatten_accepts_and_rejects(spark):
    t = dt.datetime(2025, 5, 1, 17, 5)
    rows = [  # made up for the test
        (t, 200, _body(disburseAmountTotal=3_156_000_000_000)),
        (t + dt.timedelta(days=1), 200, _body(lenderCountYear="12060", borrowerCountMonth=55.9, newCounter=1)),
        (t + dt.timedelta(days=2), 200, _body(lenderCountMonth="N/A")),
        (t + dt.timedelta(days=3), 200, json.dumps({"code": "1", "content": None})),
        (t + dt.timedelta(days=4), 502, "<html><body>Bad gateway</body></html>"),
        (t + dt.timedelta(days=5), 200, json.dumps({"content": {k: 1 for k in CAMEL[:-1]}})),
        (t + dt.timedelta(days=6), 200, _body(borrowerCountMonth=-2.7)),
        (t + dt.timedelta(days=7), 200, _body(lenderCountMonth=" 7 ")),
        (t + dt.timedelta(days=8), 200, _body() + " and more"),
    ]
    df = spark.createDataFrame(rows, "fetch_time timestamp_ntz, status_code int, body string")
    flat = sorted(lending.lending_snapshot_flatten(df).collect(), key=lambda r: r["fetch_time"])
    assert len(flat) == 3
    assert flat[0]["disburse_amount_total"] == 3_156_000_000_000
    assert flat[0]["data_period"] == dt.date(2025, 5, 2)
    assert flat[1]["lender_count_year"] == 12060 and flat[1]["borrower_count_month"] == 55
    assert flat[2]["borrower_count_month"] == -2
    reasons = sorted(r["reason"] for r in lending.lending_rejects(df).collect())
    assert reasons == ["bad_counter", "bad_counter", "missing_counter", "no_content", "not_json", "not_json"]


def test_incremental_days_and_deltas(spark):
    rows = []
    for day, hour, total in ((1, 17, 100), (1, 20, 110), (2, 17, 130), (4, 17, 170), (5, 1, 999)):
        body = json.dumps({"content": {k: (total if k == "disburseAmountTotal" else 7) for k in CAMEL}})
        rows.append((dt.datetime(2025, 1, day, hour), 200, body))
    df = spark.createDataFrame(rows, "fetch_time timestamp_ntz, status_code int, body string")
    flat = lending.lending_snapshot_flatten(df)
    stored_then_new = lending.prep_lending_statistics(flat, dt.date(2025, 1, 3))
    assert stored_then_new.count() == flat.count()
    deltas = {r["data_period"]: r for r in lending.lending_daily_deltas(flat).collect()}
    d = sorted(deltas)
    assert deltas[d[0]]["prev_period"] is None
    assert deltas[d[1]]["disburse_delta"] == deltas[d[1]]["disburse_amount_total"] - deltas[d[0]]["disburse_amount_total"]
    assert all(deltas[x]["days_gap"] == (x - deltas[x]["prev_period"]).days for x in d[1:])


def test_lending_flow_appends_only_new_days(spark, tmp_path):
    rows = [(dt.datetime(2025, 1, d, 17), 200, json.dumps({"content": {k: d for k in CAMEL}})) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "fetch_time timestamp_ntz, status_code int, body string")
    wh = str(tmp_path / "wh")
    paths = lending.lending_flow(spark, df.where("fetch_time < '2025-01-02 12:00'"), wh)
    late = [(dt.datetime(2025, 1, 1, 18), 200, json.dumps({"content": {k: 99 for k in CAMEL}}))]
    lending.lending_flow(spark, df.union(spark.createDataFrame(late, df.schema)), wh)
    prep = spark.read.parquet(paths["prep_lending_statistics"])
    got = sorted((r["data_period"], r["disburse_amount_total"]) for r in prep.collect())
    assert got == [(dt.date(2025, 1, 2), 1), (dt.date(2025, 1, 3), 2), (dt.date(2025, 1, 4), 3)]


def _responses(spark, *times):
    return spark.createDataFrame([(t, 200 if ok else 502, _body() if ok else "<html>") for t, ok in times],
                                 "fetch_time timestamp_ntz, status_code int, body string")


def test_all_responses_of_a_day_are_stored_once(spark, tmp_path):
    early, late = ((dt.datetime(2025, 1, 1, h), True) for h in (1, 5))
    bad = (dt.datetime(2025, 1, 1, 3), False)
    for landed in ([early, bad], [late], [early, early, bad]):  # a repeated response counts as often as it landed last
        paths = lending.lending_flow(spark, _responses(spark, *landed), str(tmp_path))
    raw = read_parts(spark, paths["raw_lending_statistics"])
    assert sorted(r["fetch_time"].hour for r in raw.collect()) == [1, 1, 5]
    assert read_parts(spark, paths["lending_rejects"]).count() == 1


def test_daily_run_logs_every_day_and_resumes(spark, tmp_path):
    day = lambda d, ok=True: (dt.datetime(2025, 1, d, 1), ok)
    every = _responses(spark, day(1), day(1), day(2, False), day(4), day(4, False), day(7))
    log = {r["data_period"].day: tuple(r)[1:] for r in
           lending.lending_daily_run(spark, every, str(tmp_path), last=dt.date(2025, 1, 2)).collect()}
    assert log == {1: (2, 2, 0, "loaded"), 2: (1, 0, 1, "rejected")}
    want = log | {3: (0, 0, 0, "missing"), 4: (2, 1, 1, "loaded"), 5: (0, 0, 0, "missing"), 6: (0, 0, 0, "missing"),
                  7: (1, 1, 0, "loaded")}
    for first in (None, None, dt.date(2025, 1, 4)):  # resume, nothing due, run stored days again
        got = lending.lending_daily_run(spark, every, str(tmp_path), first=first)
        assert {r["data_period"].day: tuple(r)[1:] for r in got.collect()} == want
        stored = spark.read.parquet(f"{tmp_path}/prepared").groupBy("data_period").count().collect()
        assert {r["data_period"].day: r["count"] for r in stored} == {d: r[1] for d, r in want.items() if r[1]}


def test_counter_anomalies_report_each_fallen_counter(spark):
    totals = {1: (100, 50, 9), 2: (90, 60, 9), 3: (95, 55, 8), 5: (95, 55, 8)}
    rows = []
    for day, (disb, borr, lend) in totals.items():
        content = {k: 1 for k in CAMEL}
        content.update(disburseAmountTotal=disb, borrowerCountTotal=borr, lenderCountTotal=lend)
        rows.append((dt.datetime(2025, 1, day, 1), 200, json.dumps({"content": content})))
    # made up for the test: a second response at the same instant with a smaller state, which must lose the tie
    tie = {k: 1 for k in CAMEL}
    tie.update(disburseAmountTotal=10, borrowerCountTotal=10, lenderCountTotal=1)
    rows.append((dt.datetime(2025, 1, 5, 1), 200, json.dumps({"content": tie})))
    df = spark.createDataFrame(rows, "fetch_time timestamp_ntz, status_code int, body string")
    got = sorted((r["data_period"].day, r["counter"], r["value"], r["prev_value"], r["decrease"])
                 for r in lending.lending_counter_anomalies(lending.lending_snapshot_flatten(df)).collect())
    assert got == [(2, "disburse_amount_total", 90, 100, 10), (3, "borrower_count_total", 55, 60, 5),
                   (3, "lender_count_total", 8, 9, 1)]


def test_stored_series_equals_the_prepared_view(spark, sf001):
    stored = lending.run_lending_daily_load(spark, sf001)
    want = lending.lending_snapshot_flatten(read_table(spark, sf001, "lending_responses"))
    assert sorted(map(str, stored.select(*want.columns).collect())) == sorted(map(str, want.collect()))
