"""Payment-status events: message decoding and the analyses over accepted events.

A message is a UTF-8 JSON object with ``event_id``, ``event_time``,
``payment_id``, ``trx_id``, ``status`` and ``reason``. Decoding is one narrow
projection shared by the batch analyses here and the stream in
:mod:`martworks.streaming.payment_status`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions import is_json_object
from martworks.operators.history import equal_runs
from martworks.operators.quality import check_accepted
from martworks.operators.relational import first_per_key, select_where, sort_key_of, spread
from martworks.plans.commerce import fct_payments
from martworks.tables import read_table

# Statuses the declared check accepts.
STATUSES = ["SUCCESS", "PENDING", "FAILED"]
# Fields a message must carry (non-NULL) to be accepted.
REQUIRED_FIELDS = ["event_id", "event_time", "payment_id", "trx_id", "status"]
EVENT_SCHEMA = "event_id string, event_time string, payment_id string, trx_id string, status string, reason string"
EVENT_COLUMNS = ["event_id", "event_time", "payment_id", "trx_id", "status", "reason"]

# ISO-8601 date-time: seconds, their fraction and the zone offset (up to 18 hours) are optional.
_ISO = (r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
        r"(Z|[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?))?$")


def parse_event_time(text: Column) -> Column:
    """ISO-8601 date-time text to a UTC wall-clock timestamp (without zone).

    Text without an offset is taken as UTC; an offset is subtracted. Invalid
    dates and times give NULL. Independent of the session time zone. Two
    regular-expression matches per value; the fields are then cut by position.
    """
    local = F.regexp_extract(text, _ISO, 1)
    off = F.regexp_extract(text, _ISO, 2)

    def num(start, length):
        return F.substring(local, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
                                     F.when(F.length(local) < 18, F.lit("0")).otherwise(F.substring(local, 18, 9))
                                     .cast("decimal(16,6)"))
    digits = F.regexp_replace(off, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(digits, 2, 2).cast("int") * 60 + F.coalesce(F.substring(digits, 4, 2).try_cast("int"), F.lit(0))))
    return F.when(local != "", stamp - F.make_dt_interval(F.lit(0), F.lit(0), minutes))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode and parse each message; add ``reject_reason`` (NULL when accepted).

    Reasons, first that applies: ``invalid_utf8``, ``invalid_json`` (not one JSON
    object), ``missing_field``, ``bad_event_time``.
    """
    text = F.col("value").cast("string")
    fixed = F.make_valid_utf8(text)
    parsed = F.from_json(fixed, EVENT_SCHEMA)
    is_object = is_json_object(fixed)
    out = messages.select("*", F.is_valid_utf8(text).alias("_utf8"), fixed.alias("raw"),
                          is_object.alias("_object"), parsed.alias("_e"))
    out = out.select("*", *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_time"],
                     F.col("_e.event_time").alias("_event_time_text"))
    out = out.withColumn("event_time", parse_event_time(F.col("_event_time_text")))
    missing = None
    for c in REQUIRED_FIELDS:
        cond = F.col("_event_time_text").isNull() if c == "event_time" else F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    reason = (F.when(~F.col("_utf8"), "invalid_utf8")
              .when(~F.col("_object"), "invalid_json")
              .when(missing, "missing_field")
              .when(F.col("event_time").isNull(), "bad_event_time"))
    return out.withColumn("reject_reason", reason).drop("_utf8", "_object", "_e", "_event_time_text")


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages: the message columns plus the six event fields."""
    return select_where(decode_messages(messages), F.col("reject_reason").isNull(),
                        list(messages.columns) + EVENT_COLUMNS)


def payment_status_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded or lack required fields, with the raw text and a reason."""
    rejected = select_where(decode_messages(messages), F.col("reject_reason").isNotNull(),
                            ["message_id", "publish_time", "raw", "reject_reason"])
    return rejected.withColumnRenamed("reject_reason", "reason")


def status_rows(accepted: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Rows of the status table: the six event fields and the ingestion time."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return accepted.select(*EVENT_COLUMNS, stamp.alias("ingestion_time"))


def prep_payment_status(status_table: DataFrame) -> DataFrame:
    """The status table with ``trx_id`` renamed ``transaction_id``."""
    return status_table.select("event_id", "event_time", "payment_id", F.col("trx_id").alias("transaction_id"),
                               "status", "reason", "ingestion_time")


def unaccepted_statuses(prep: DataFrame) -> DataFrame:
    """Status values outside SUCCESS, PENDING, FAILED, with row counts."""
    return check_accepted(prep, "prep_payment_status", "status", STATUSES)


def encode_payment_events(accepted: DataFrame) -> DataFrame:
    """One compact UTF-8 JSON message per accepted event, for republishing."""
    body = F.struct(
        "event_id", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_time"),
        "payment_id", "trx_id", "status", "reason")
    return accepted.select("message_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def late_status_events(accepted: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Accepted messages published more than ``lag_seconds`` after their event time."""
    micros = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("publish_time"))
    return accepted.where(micros > lag_seconds * 1_000_000).select(
        "message_id", "event_id", "event_time", "publish_time",
        F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"))


def duplicate_status_events(accepted: DataFrame) -> DataFrame:
    """Events carried by two or more accepted messages."""
    return (accepted.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"), (F.min("value") == F.max("value")).alias("identical"))
        .where(F.col("copies") > 1))


def payment_status_latest(accepted: DataFrame) -> DataFrame:
    """Latest status of each payment, with the number of distinct events naming it."""
    order = [("event_time", "desc"), ("publish_time", "desc"), ("message_id", "asc")]
    schema = accepted.schema
    sort_key = F.struct(*[sort_key_of(accepted, c, d, schema) for c, d in order])
    picked = accepted.groupBy("payment_id").agg(
        F.min_by(F.struct("status", "reason", "event_time"), sort_key).alias("_latest"),
        F.count_distinct("event_id").alias("events"))
    return picked.select("payment_id", "_latest.status", "_latest.reason", "_latest.event_time", "events")


def payment_status_transitions(accepted: DataFrame) -> DataFrame:
    """Each change of a payment's status from one event to the next, with how long the old status had lasted.

    Redelivered copies of an event count once, as last published. ``seconds_between`` is the
    time since the event just before, ``seconds_in_status`` since the first event in a row
    with the old status. Both are whole seconds, rounded down.
    """
    events = first_per_key(accepted.select("payment_id", "event_id", "event_time", "status", "publish_time", "message_id"),
                           ["payment_id", "event_id"], [("publish_time", "desc"), ("message_id", "asc")])
    order = [F.col("event_time"), F.col("publish_time"), F.col("message_id").desc()]
    by_payment = Window.partitionBy("payment_id").orderBy(*order)
    runs = equal_runs(events, ["payment_id"], order, ["status"]).withColumn(
        "_since", F.last(F.when(F.col("changed"), F.col("event_time")), ignorenulls=True).over(by_payment))
    steps = runs.select("payment_id", "changed", F.lag("status").over(by_payment).alias("from_status"),
                        F.col("status").alias("to_status"), F.lag("_since").over(by_payment).alias("from_since"),
                        F.col("event_time").alias("changed_at"), F.lag("event_time").over(by_payment).alias("_before"),
                        (F.sum(F.col("changed").cast("int")).over(by_payment) - 1).cast("int").alias("change_no"))

    def seconds(since: str) -> Column:
        micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("changed_at", since)]
        return F.floor((micros[0] - micros[1]) / 1_000_000)

    return steps.where("changed and change_no > 0").select(
        "payment_id", "change_no", "from_status", "to_status", "from_since", "changed_at",
        seconds("_before").alias("seconds_between"), seconds("from_since").alias("seconds_in_status"))


def status_failure_reasons_daily(accepted: DataFrame) -> DataFrame:
    """Distinct failed and pending events per event day, status and reason."""
    return (accepted.where(F.col("status").isin("FAILED", "PENDING"))
            .groupBy(F.to_date("event_time").alias("event_date"), "status", "reason")
            .agg(F.count_distinct("event_id").alias("events")))


def payment_status_enriched(accepted: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """Accepted events joined to the current payment they name (unknown payments drop out)."""
    pays = payments_fact.select("payment_id", F.col("transaction_id").alias("_trx"), "amount", "payment_method")
    return accepted.join(pays, "payment_id").select(
        "message_id", "event_id", "payment_id", "status", "event_time", "amount", "payment_method",
        (F.col("trx_id") == F.col("_trx")).alias("trx_matches"))


def unknown_payment_messages(accepted: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """Number of accepted messages naming a payment that is not in the payment fact."""
    return accepted.join(payments_fact.select("payment_id"), "payment_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_payment_messages"))


def status_counts(accepted: DataFrame) -> DataFrame:
    """Messages and distinct events per event day and status (the batch form of the running counts)."""
    return accepted.groupBy(F.to_date("event_time").alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("event_id").alias("events"))


# ---------------------------------------------------------------- jobs over a data folder

def _messages(spark, data_dir):
    return spread(read_table(spark, data_dir, "status_messages"))


def _accepted(spark, data_dir):
    return accepted_messages(_messages(spark, data_dir))


def run_payment_status_rejects(spark, data_dir):
    return payment_status_rejects(_messages(spark, data_dir))


def run_encode_payment_events(spark, data_dir):
    return encode_payment_events(_accepted(spark, data_dir))


def run_late_status_events(spark, data_dir):
    return late_status_events(_accepted(spark, data_dir))


def run_duplicate_status_events(spark, data_dir):
    return duplicate_status_events(_accepted(spark, data_dir))


def run_payment_status_latest(spark, data_dir):
    return payment_status_latest(_accepted(spark, data_dir))


def run_payment_status_transitions(spark, data_dir):
    """How payments moved from one status to the next."""
    return payment_status_transitions(_accepted(spark, data_dir))


def run_status_failure_reasons_daily(spark, data_dir):
    return status_failure_reasons_daily(_accepted(spark, data_dir))


def run_payment_status_enriched(spark, data_dir):
    return payment_status_enriched(_accepted(spark, data_dir), fct_payments(
        read_table(spark, data_dir, "payments"), ["transaction_id", "amount", "payment_method"]))


def run_unknown_payment_messages(spark, data_dir):
    """Number of accepted status messages that name a payment missing from the payment fact."""
    return unknown_payment_messages(_accepted(spark, data_dir), fct_payments(read_table(spark, data_dir, "payments"), []))


def run_unaccepted_payment_statuses(spark, data_dir):
    """Status values outside SUCCESS, PENDING, FAILED among accepted events, with row counts."""
    return unaccepted_statuses(prep_payment_status(status_rows(_accepted(spark, data_dir))))
