"""Histories, change windows, repairs and exact medians on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from martworks.operators.history import daily_changes, held_at
from martworks.plans import commerce, court, payment_status, taxi
from martworks.sources.files import extract_changes
from martworks.sources.parts import current_parts, merge_parts, read_parts

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


def test_customer_states_match_a_loop(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        at = START + dt.timedelta(hours=rng.randrange(60))
        name, email = rng.choice(["Ana", "Ana", "Ben", None]), rng.choice(["a@x.example", "a@x.example", None])
        rows.append((f"C{rng.randrange(12)}", name, email, None, None, None, None, START, at, (START + DAY * (i % 9)).date()))
    # A later extract of a version counts; of equal extracts only one is kept, as in the source.
    latest = {(r[0], r[8], r[9]): r for r in rows}
    versions = {}
    for r in sorted(latest.values(), key=lambda r: r[9]):
        versions[r[0], r[8]] = r
    want = []
    for customer in {c for c, _ in versions}:
        states = []
        for (_, at), r in sorted((k, v) for k, v in versions.items() if k[0] == customer):
            if not states or states[-1][1:3] != r[1:3]:
                states.append((at, *r[1:3]))
        ends = [s[0] for s in states[1:]] + [None]
        want += [(customer, *s[1:], s[0], end, end is None) for s, end in zip(states, ends)]
    batches = spark.createDataFrame(list(latest.values()), "customer_id string, name string, email string, birthday date, "
                                    "phone_number string, address string, join_date date, created_at timestamp_ntz, "
                                    "updated_at timestamp_ntz, run_date date")
    got = commerce.customer_history(batches).select("customer_id", "customer_name", "email", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_daily_changes_equal_extracts_at_each_days_end(spark):
    rng = random.Random(2)
    rows = list({(k, at, run): (k, at, v, run) for k, at, v, run in (
        (rng.randrange(8), START + dt.timedelta(hours=rng.randrange(120)), rng.random(), (START + DAY * rng.randrange(9)).date())
        for _ in range(150))}.values())
    rows.append((99, START + DAY, 1.0, START.date()))  # on the boundary between two days
    history = spark.createDataFrame(rows, "id long, updated_at timestamp_ntz, value double, run_date date")
    want = []
    for d in range(6):
        a, b = START + DAY * d, START + DAY * (d + 1)
        want += map(tuple, extract_changes(held_at(history, "id", b), ["id", "updated_at", "value"], a, b).collect())
    assert sorted(map(tuple, daily_changes(history, "id").collect())) == sorted(want) and len(want) > 20


def test_status_changes(spark):
    at = lambda minute, second=0: dt.datetime(2025, 1, 1, 10, minute, second)
    rows = [("P", "e1", at(0), "PENDING", at(1), "m1"), ("P", "e2", at(5), "PENDING", at(5), "m2"),
            ("P", "e3", at(6), "SUCCESS", at(6), "m3"), ("P", "e3", at(6), "SUCCESS", at(9), "m4"),
            ("P", "e4", at(6, 1), "success", at(7), "m5"), ("Q", "e5", at(0), "FAILED", at(0), "m6"),
            ("Q", "e6", at(3), "FAILED", at(3), "m7")]
    accepted = spark.createDataFrame(rows, "payment_id string, event_id string, event_time timestamp_ntz, status string, "
                                           "publish_time timestamp_ntz, message_id string")
    got = [tuple(r) for r in payment_status.payment_status_transitions(accepted).orderBy("change_no").collect()]
    assert got == [("P", 1, "PENDING", "SUCCESS", at(0), at(6), 60, 360), ("P", 2, "SUCCESS", "success", at(6), at(6, 1), 1, 1)]


def test_repair_rewrites_wrong_days_only(spark, tmp_path):
    day = lambda d: dt.date(2025, 1, d)
    schema = "product_id string, category_name string, snapshot_date date, total_revenue double"
    stored = [("A", "c", day(1), 5.0), ("A", None, day(2), 1.0), ("B", "c", day(2), None), ("A", "c", day(3), 7.0), ("A", "c", day(6), 1.0)]
    full = [("A", "c", day(1), 5.001), ("A", None, day(2), 2.0), ("B", "c", day(2), None), ("B", "c", day(4), None), ("A", "c", day(6), None)]
    root, full = str(tmp_path), spark.createDataFrame(full, schema)
    merge_parts(spark, spark.createDataFrame(stored, schema), ["snapshot_date"], root, "snapshot_date")
    before = current_parts(spark, root)
    found = sorted(map(tuple, commerce.repair_daily_revenue(spark, full, root).collect()), key=lambda r: r[2])
    assert found == [("A", None, day(2), 1.0, 2.0, "changed"), ("A", "c", day(3), 7.0, None, "extra"),
                     ("B", "c", day(4), None, None, "missing"), ("A", "c", day(6), 1.0, None, "changed")]
    after = current_parts(spark, root)
    assert after["2025-01-01"] == before["2025-01-01"] and "2025-01-03" not in after
    assert commerce.repair_daily_revenue(spark, full, root).count() == 0 and current_parts(spark, root) == after
    assert read_parts(spark, root).count() == 5


def test_distances_are_compared_with_exact_medians(spark):
    trips = {(1, 2): [1.0, 1.0, 3.0, 25.0], (1, None): [1.0, 2.0, 20.1], (2, 1): [500.0], (3, 3): [1.0] * 5 + [10.0, 10.1, 10.1]}
    rows = [(None, 1, a, b, START, d, 5.0) for (a, b), ds in trips.items() for d in ds]
    fct = spark.createDataFrame(rows, "data_period date, vendor_id long, pickup_location_id long, dropoff_location_id long, "
                                      "lpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double")
    got = [(r["pickup_location_id"], r["dropoff_location_id"], r["trip_distance"], r["median_distance"])
           for r in taxi.trip_distance_outliers(fct).collect()]
    want = [(a, b, d, statistics.median(ds)) for (a, b), ds in trips.items() for d in ds if d > 10 * statistics.median(ds) + 0.001]
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) == 4


def test_decision_lags(spark):
    read = dt.date(2025, 3, 10)
    cases = [(f"{i}/Pid/2025", court_name, "2025-03", read - DAY * lag if lag is not None else None, read)
             for i, (court_name, lag) in enumerate([("PN A", 10), ("PN A", 20), ("PN A", None), (None, -3), ("PN B", None)])]
    files = [("2025-03/0_Pid_2025.pdf", read + DAY * 4), ("2025-04/0_Pid_2025.pdf", read + DAY * 30),
             ("2025-03/1_Pid_2025.pdf", read - DAY), ("2025-03/2_Pid_2025.zip", read), ("2025-03/77_Pid_2025.pdf", read)]
    got = court.court_decision_lag(
        spark.createDataFrame(cases, "nomor_putusan string, lembaga_peradilan string, putusan_ym string, tanggal_register date, "
                                     "tanggal_dibacakan date"),
        spark.createDataFrame([(p, dt.datetime.combine(d, dt.time(5))) for p, d in files], "path string, published_at timestamp_ntz"))
    assert {r[0]: tuple(r)[2:] for r in got.collect()} == {
        "PN A": (3, 15.0, 15.0, 2, 1.5, 1.5), None: (1, -3.0, -3.0, 0, None, None), "PN B": (1, None, None, 0, None, None)}


def test_rulings_wait_for_a_month_with_cases(spark, tmp_path):
    rng = random.Random(3)
    rulings = {(f"{rng.randrange(15)}/Pid", rng.choice([1, 2, 3, 5, 6, 8])): str(i) for i in range(40)}
    cases = [1, 3, 4, 6, 7]
    loop, raw = {}, {}
    for month in range(1, 9):
        raw |= {k: v for k, v in rulings.items() if k[1] == month}
        if month in cases and any(m == month for _, m in rulings):
            mark = max((m for m, _ in loop.values()), default=0)
            loop |= {number: (m, name) for (number, m), name in sorted(raw.items(), key=lambda r: r[0][1]) if m > mark}
    rows = [(number, dt.date(2025, m, 1), name) for (number, m), name in rulings.items()]
    schema = "nomor_putusan string, putusan_ym date, nama_lengkap string"
    months = lambda last: spark.createDataFrame([(f"2025-{m:02d}",) for m in cases if m <= last], "putusan_ym string")
    for last in (1, 4, 8, 8):  # in three runs, and once more
        due = spark.createDataFrame([r for r in rows if r[1].month <= last], schema)
        got = court.court_rulings_monthly_run(spark, months(last), due, str(tmp_path))
    assert {r[0]: (r[1].month, r[2]) for r in got.collect()} == loop and max(m for m, _ in loop.values()) == 6
    nothing = court.court_rulings_monthly_run(spark, months(0), due.limit(0), str(tmp_path / "new"))
    assert nothing.count() == 0
