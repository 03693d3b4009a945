"""Status messages: decoding reasons, encoding law, and the stream across a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from martworks.plans import payment_status as ps
from martworks.streaming import payment_status as stream
from martworks.tables import read_table

SCHEMA = "message_id string, publish_time timestamp_ntz, value binary"
P = dt.datetime(2025, 3, 1, 12, 0)


def _msg(i, body):
    return (f"m{i}", P + dt.timedelta(minutes=i), bytearray(body if isinstance(body, bytes) else body.encode()))


def _event(**kw):
    e = {"event_id": "E1", "event_time": "2025-03-01T10:00:00.123456", "payment_id": "P1", "trx_id": "T1",
         "status": "SUCCESS", "reason": None}
    e.update(kw)
    return json.dumps(e)


def test_decode_reasons(spark):
    rows = [  # made up for the test
        _msg(0, _event()),
        _msg(1, b'\xff\xfe{"event_id": "E"}'),
        _msg(2, '{"event_id": "EV'),
        _msg(3, "[1, 2]"),
        _msg(4, json.dumps({"event_id": "E4", "event_time": "2025-03-01T10:00:00", "payment_id": "P",
                            "trx_id": "T"})),
        _msg(5, _event(event_id="E5", event_time="2025-02-30T10:00:00")),
        _msg(6, _event(event_id="E6", event_time="2025-03-01T12:54:10.985166+07:00", channel="app")),
        _msg(7, _event(event_id="E7", status="refunded", reason="x")),
        _msg(8, _event(event_id="E8", trx_id=None)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    reasons = {r["message_id"]: r["reason"] for r in ps.payment_status_rejects(df).collect()}
    assert reasons == {"m1": "invalid_utf8", "m2": "invalid_json", "m3": "invalid_json", "m4": "missing_field",
                       "m5": "bad_event_time", "m8": "missing_field"}
    acc = {r["message_id"]: r for r in ps.accepted_messages(df).collect()}
    assert set(acc) == {"m0", "m6", "m7"}
    assert acc["m6"]["event_time"] == dt.datetime(2025, 3, 1, 5, 54, 10, 985166)
    assert acc["m0"]["event_time"] == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    assert acc["m7"]["status"] == "refunded"
    assert len(reasons) + len(acc) == len(rows)


def test_encoded_messages_parse_back_to_the_same_fields(spark, sf001):
    accepted = ps.accepted_messages(read_table(spark, sf001, "status_messages"))
    encoded = ps.encode_payment_events(accepted)
    back = ps.accepted_messages(encoded.select("message_id", F.lit(P).cast("timestamp_ntz").alias("publish_time"),
                                               F.encode("value", "UTF-8").alias("value")))
    cols = ps.EVENT_COLUMNS
    a = sorted(tuple(r) for r in accepted.select("message_id", *cols).collect())
    b = sorted(tuple(r) for r in back.select("message_id", *cols).collect())
    assert a == b
    sample = encoded.first()["value"]
    assert list(json.loads(sample)) == cols and ": " not in sample


def test_stream_survives_restart_without_loss_or_repeats(spark, sf001, tmp_path):
    msgs = read_table(spark, sf001, "status_messages").orderBy("publish_time")
    landing = tmp_path / "landing"
    first = msgs.limit(800)
    rest = msgs.subtract(first)
    first.coalesce(2).write.parquet(str(landing / "part1"))
    status, rejects, ckpt = (str(tmp_path / n) for n in ("status", "rejects", "ckpt"))


    src = str(landing) + "/*"
    os.makedirs(landing, exist_ok=True)
    q = stream.start_status_ingest(spark.readStream.schema(stream.MESSAGE_SCHEMA).parquet(src), status, rejects, ckpt)
    q.awaitTermination()
    rest.coalesce(2).write.parquet(str(landing / "part2"))
    q = stream.start_status_ingest(spark.readStream.schema(stream.MESSAGE_SCHEMA).parquet(src), status, rejects, ckpt)
    q.awaitTermination()
    q = stream.start_status_ingest(spark.readStream.schema(stream.MESSAGE_SCHEMA).parquet(src), status, rejects, ckpt)
    q.awaitTermination()
    table = stream.read_status_table(spark, status)
    want = ps.accepted_messages(msgs)
    assert table.count() == want.count()
    cols = ps.EVENT_COLUMNS
    assert sorted(map(tuple, table.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
    assert spark.read.parquet(rejects).count() == ps.payment_status_rejects(msgs).count()


def test_running_counts_equal_batch_counts(spark, sf001):
    got = sorted(map(tuple, stream.run_payment_status_counts_stream(spark, sf001).collect()), key=str)
    want = sorted(map(tuple, ps.status_counts(ps.accepted_messages(read_table(spark, sf001, "status_messages")))
                      .select("event_date", "status", "messages", "events").collect()), key=str)
    assert got == want


def test_event_analyses(spark, sf001):
    acc = ps.accepted_messages(read_table(spark, sf001, "status_messages")).cache()
    pdf = acc.toPandas()
    dup = ps.duplicate_status_events(acc).toPandas().set_index("event_id")
    counts = pdf.groupby("event_id").size()
    assert set(dup.index) == set(counts[counts > 1].index)
    latest = ps.payment_status_latest(acc).toPandas().set_index("payment_id")
    best = pdf.sort_values(["event_time", "publish_time", "message_id"], ascending=[False, False, True]) \
        .drop_duplicates("payment_id").set_index("payment_id")
    assert (latest.loc[best.index, "status"] == best["status"]).all()
    late = ps.late_status_events(acc).toPandas()
    delay = (pdf["publish_time"] - pdf["event_time"]).dt.total_seconds()
    assert len(late) == int((delay > 3600).sum())
    assert (late["delay_seconds"] >= 3600).all()
