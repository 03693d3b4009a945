"""Values worked out by hand for inputs that are valid but unusual. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from martworks.operators.documents import href_values
from martworks.plans import commerce_loads, lending, payment_status, taxi
from martworks.sources.parts import read_parts


@pytest.mark.parametrize("value, want", [
    (12345678.9, 12345678), (3156000000000.5, 3156000000000), ("42", 42), (7, 7), (-1.5, -1),
    ("12.5", None), ("N/A", None), (True, None),
])
def test_lending_counters(spark, value, want):
    content = {c: value if i == 0 else i for i, c in enumerate(lending.COUNTERS_CAMEL)}
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 1), 200, json.dumps({"content": content}))],
                                 "fetch_time timestamp_ntz, status_code int, body string")
    got = lending.lending_snapshot_flatten(rows).collect()
    assert [r[lending.COUNTERS[0]] for r in got] == ([] if want is None else [want])
    assert lending.lending_rejects(rows).count() == (want is None)


@pytest.mark.parametrize("text, want", [
    ("2025-03-01T10:20", dt.datetime(2025, 3, 1, 10, 20)),
    ("2025-03-01T10:20:30+07", dt.datetime(2025, 3, 1, 3, 20, 30)),
    ("2025-03-01T10:20:30.123456789", dt.datetime(2025, 3, 1, 10, 20, 30, 123457)),
    ("2025-03-01T10:20:30+25:00", None), ("2025-03-01T10:20:30+07:99", None), ("2025-02-30T10:20:30", None),
])
def test_event_times(spark, text, want):
    frame = spark.createDataFrame([(text,)], "t string")
    got = frame.select(payment_status.parse_event_time(frame["t"])).first()[0]
    assert got == want or (want and abs(got - want) <= dt.timedelta(microseconds=1))


@pytest.mark.parametrize("body, reason", [
    ('{"event_id":"a","event_id":"b","event_time":"2025-03-01T10:20","payment_id":"p","trx_id":"t","status":"SUCCESS"}', None),
    ('{"event_id":"a"', "invalid_json"), ('{"a":1} {"b":2}', "invalid_json"), ('[{"a":1}]', "invalid_json"),
])
def test_one_json_object(spark, body, reason):
    rows = spark.createDataFrame([("m", bytearray(body.encode()))], "message_id string, value binary")
    assert payment_status.decode_messages(rows).first()["reject_reason"] == reason


def test_links_of_anchor_elements(spark):
    html = ('<a data-href="no" href="one">x</a><a title="a > b" href=\'two\'>x</a><a href="a&#x2F;b&#47;c&amp;d">x</a>'
            '<abbr href="no"><!-- <a href="no"> --><a name=x href=three>')
    frame = spark.createDataFrame([(html,)], "html string")
    assert frame.select(href_values(frame["html"])).first()[0] == ["one", "two", "a/b/c&d", "three"]


def test_merging_a_date_twice_changes_nothing(spark, tmp_path):
    schema = "id string, updated_at timestamp_ntz, run_date date"
    rows = [(k, dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)) for k in "ab"]
    root = str(tmp_path / "raw")
    for batch in (rows, rows, rows[:1]):
        commerce_loads.merge_change_batch(spark, spark.createDataFrame(batch, schema), "id", root, "2025-01-01")
        stored = read_parts(spark, root).select("id", "updated_at", "run_date")
        assert sorted(map(tuple, stored.collect())) == rows


def test_old_trips_count_in_the_forecast(spark):
    def forecast(old: int) -> float:
        days = [dt.datetime(2025, 11, 3)] * 30 + [dt.datetime(2025, 3, 3)] * old
        fct = spark.createDataFrame([(74, d, d.date().replace(day=1)) for d in [dt.datetime(2025, 3, 1), *days]],
                                    "pickup_location_id long, lpep_pickup_datetime timestamp_ntz, data_period date")
        return taxi.zone_demand_forecast(fct, point="mean").agg({"predicted_trips": "sum"}).first()[0]

    assert forecast(500) > forecast(0)
