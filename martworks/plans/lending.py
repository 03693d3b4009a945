"""Lending statistics: landed daily API responses to a typed daily time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions import business_date, is_json_object, snake_case, snake_case_expr
from martworks.operators.quality import check_not_null
from martworks.operators.relational import first_per_key, high_watermark, select_where
from martworks.session import new_run_dir
from martworks.sources.files import write_new_periods
from martworks.sources.parts import merge_parts
from martworks.sources.store import path_exists, with_day
from martworks.tables import read_table

# The ten counters of a response's ``content`` object, as the API names them.
COUNTERS_CAMEL = ["disburseAmountTotal", "disburseAmountThisYear", "outstandingLoanPrincipalTotal",
                  "borrowerCountTotal", "disburseAmountLastMonth", "lenderCountTotal", "lenderCountYear",
                  "lenderCountMonth", "borrowerCountYear", "borrowerCountMonth"]
COUNTERS = [snake_case(c) for c in COUNTERS_CAMEL]
# Business time zone of the statistics: a day is a calendar day in Jakarta.
BUSINESS_TZ = "Asia/Jakarta"
# Boundary of the incremental example: days before it form the stored table.
DEFAULT_CUT = dt.date(2025, 1, 1)


def _counter(content: Column, name: str) -> Column:
    """JSON value of counter ``name`` (snake case) in the content map, whatever the key's casing style."""
    hits = F.map_filter(content, lambda k, v: snake_case_expr(k) == F.lit(name))
    return F.get(F.map_values(hits), 0)


def _number(value: Column) -> Column:
    """A JSON number, or a JSON string of digits, as a decimal; NULL for anything else."""
    text = F.try_variant_get(value, "$", "string")
    is_text = F.schema_of_variant(value) == "STRING"
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (F.when(is_text & text.rlike(r"^\d+$"), text.try_cast("decimal(38,6)"))
            .when(is_number, F.try_variant_get(value, "$", "decimal(38,6)")))


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Parse each response into the ten counters and a ``reject_reason``.

    Accepted: the body is a JSON object whose ``content`` is an object with all
    ten counters, each an integer, a string of digits or a fractional number.
    """
    parsed = F.from_json("body", "content map<string,variant>")
    is_object = is_json_object(F.col("body"))
    out = responses.select("fetch_time", "status_code", is_object.alias("_object"),
                           parsed["content"].alias("_content"))
    out = out.select("fetch_time", "status_code", "_object", "_content",
                     *[_counter(F.col("_content"), c).alias(f"_{c}") for c in COUNTERS])
    missing = F.lit(False)
    bad = F.lit(False)
    for c in COUNTERS:
        missing = missing | F.col(f"_{c}").isNull() | F.is_variant_null(F.col(f"_{c}"))
        bad = bad | _number(F.col(f"_{c}")).isNull()
    reason = (F.when(~F.col("_object"), "not_json")
              .when(F.col("_content").isNull(), "no_content")
              .when(missing, "missing_counter")
              .when(bad, "bad_counter"))
    return out.withColumn("reject_reason", reason)


def lending_snapshot_flatten(responses: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One typed row of ten counters per accepted response, with fetch time and business date.

    Fractions are truncated toward zero; values beyond 2^31 are kept (bigint).
    """
    parsed = parse_snapshots(responses)
    typed = [_number(F.col(f"_{c}")).cast("bigint").alias(c) for c in COUNTERS]
    return select_where(parsed, F.col("reject_reason").isNull(),
                        [*typed, "fetch_time", business_date("fetch_time", tz).alias("data_period")])


def lending_rejects(responses: DataFrame) -> DataFrame:
    """Responses that do not yield a row, with their fetch time and the reason."""
    return select_where(parse_snapshots(responses), F.col("reject_reason").isNotNull(),
                        ["fetch_time", "status_code", F.col("reject_reason").alias("reason")])


def prep_lending_statistics(flat: DataFrame, cut=DEFAULT_CUT) -> DataFrame:
    """Stored days before ``cut`` plus the days after the last stored one, stamped.

    Rows of a stored day are never replaced; whole new days are written.
    """
    stored = flat.where(F.col("data_period") < F.lit(cut))
    last = high_watermark(stored, "data_period")
    new = flat if last is None else flat.where(F.col("data_period") > F.lit(last))
    return stored.unionByName(new).withColumn("processed_at", F.current_timestamp())


def lending_daily_deltas(flat: DataFrame) -> DataFrame:
    """Day-over-day change of total disbursement and borrowers, from each day's latest fetch.

    Two responses fetched at the same instant are told apart by their
    cumulative counters: these only grow, so the larger state is the later one.
    The window runs over one row per day, a table bounded by the calendar.
    """
    daily = latest_per_day(flat, ["disburse_amount_total", "borrower_count_total"])
    w = Window.orderBy("data_period")
    prev = daily.select("*", F.lag("data_period").over(w).alias("prev_period"),
                        F.lag("disburse_amount_total").over(w).alias("_pd"),
                        F.lag("borrower_count_total").over(w).alias("_pb"))
    return prev.select(
        "data_period", "disburse_amount_total", "borrower_count_total", "prev_period",
        F.datediff("data_period", "prev_period").cast("int").alias("days_gap"),
        (F.col("disburse_amount_total") - F.col("_pd")).alias("disburse_delta"),
        (F.col("borrower_count_total") - F.col("_pb")).alias("borrower_delta"))


# Counters that count since the platform began, so a later day never holds less.
CUMULATIVE_COUNTERS = ["disburse_amount_total", "borrower_count_total", "lender_count_total"]


def latest_per_day(flat: DataFrame, columns) -> DataFrame:
    """The latest fetch of each business day, ties broken by the larger cumulative state."""
    keep = list(dict.fromkeys(["data_period", "fetch_time", *CUMULATIVE_COUNTERS, *columns]))
    order = [("fetch_time", "desc")] + [(c, "desc") for c in CUMULATIVE_COUNTERS]
    return first_per_key(flat.select(*keep), ["data_period"], order)


def lending_counter_anomalies(flat: DataFrame, counters=CUMULATIVE_COUNTERS) -> DataFrame:
    """Days on which a cumulative counter is lower than on the previous stored day.

    Each day is represented by its latest fetch. A decrease means the source
    restated or mis-served its totals; such days need a look before their deltas
    are trusted. One row per (day, counter) that fell.
    """
    daily = latest_per_day(flat, counters)
    w = Window.orderBy("data_period")
    lagged = daily.select("data_period", F.lag("data_period").over(w).alias("prev_period"),
                          *[F.col(c).alias(f"v_{c}") for c in counters],
                          *[F.lag(c).over(w).alias(f"p_{c}") for c in counters])
    pairs = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"v_{c}").alias("value"),
                               F.col(f"p_{c}").alias("prev_value")) for c in counters])
    fell = F.filter(pairs, lambda p: p["value"] < p["prev_value"])
    out = lagged.select("data_period", "prev_period", F.inline(fell))
    return out.select("data_period", "prev_period", "counter", "value", "prev_value",
                      (F.col("prev_value") - F.col("value")).alias("decrease"))


def lending_checks_report(prep: DataFrame) -> DataFrame:
    """Declared not-null checks of the prepared statistics: every counter, the fetch time, day and build time."""
    return check_not_null(prep, "prep_lending_statistics", COUNTERS + ["fetch_time", "data_period", "processed_at"])


# ---------------------------------------------------------------- jobs over a data folder

def _flat(spark, data_dir):
    return lending_snapshot_flatten(read_table(spark, data_dir, "lending_responses"))


def run_lending_snapshot_flatten(spark, data_dir):
    return _flat(spark, data_dir)


def run_prep_lending_statistics(spark, data_dir, cut=DEFAULT_CUT):
    return prep_lending_statistics(_flat(spark, data_dir), cut)


def run_lending_daily_deltas(spark, data_dir):
    return lending_daily_deltas(_flat(spark, data_dir))


def run_lending_counter_anomalies(spark, data_dir):
    """Days whose cumulative counters fell against the previous stored day."""
    return lending_counter_anomalies(_flat(spark, data_dir))


def run_lending_checks_report(spark, data_dir, cut=DEFAULT_CUT):
    """Declared not-null checks of the prepared daily statistics."""
    return lending_checks_report(prep_lending_statistics(_flat(spark, data_dir), cut))


def run_lending_rejects(spark, data_dir):
    """Landed responses that give no statistics row, with the reason."""
    return lending_rejects(read_table(spark, data_dir, "lending_responses"))


# ---------------------------------------------------------------- the persisted lending flow

def lending_flow(spark, responses: DataFrame, warehouse: str) -> dict:
    """Flatten landed responses into ``warehouse`` and extend the prepared daily series.

    The raw table gets every accepted response, in parts by business day, and rejects
    go to their own table, by day of the fetch (:mod:`martworks.sources.parts`). A
    response stands for its fetch time: landed again, it replaces itself, and a later one
    of a stored day is added. The prepared table receives whole new days after its last
    stored day (dynamic partition overwrite, so stored days are never rewritten).
    """
    paths = {n: f"{warehouse}/{n}" for n in ("raw_lending_statistics", "lending_rejects", "prep_lending_statistics")}
    flat = lending_snapshot_flatten(responses)
    merge_parts(spark, flat, ["fetch_time"], paths["raw_lending_statistics"], "data_period")
    merge_parts(spark, with_day(lending_rejects(responses), "fetch_time"), ["fetch_time"], paths["lending_rejects"],
                "fetch_time_day")
    prep_path = paths["prep_lending_statistics"]
    last = high_watermark(spark.read.parquet(prep_path), "data_period") if path_exists(spark, prep_path) else None
    new = flat if last is None else flat.where(F.col("data_period") > F.lit(last))
    write_new_periods(new.withColumn("processed_at", F.current_timestamp()), prep_path, "data_period")
    return paths


LOG_COLUMNS = "data_period date, responses bigint, accepted bigint, rejected bigint, status string"


def lending_run_log(responses: DataFrame, tz: str = BUSINESS_TZ, since: dt.date | None = None) -> DataFrame:
    """Per calendar date, how many responses came and how many gave statistics; dates without any are 'missing'.

    The log runs from the first date with a response, or from ``since`` if that is earlier, to the last.
    """
    parsed = parse_snapshots(responses).select(
        business_date("fetch_time", tz).alias("data_period"), F.col("reject_reason").isNull().alias("_good"))
    counts = parsed.groupBy("data_period").agg(F.count("*").alias("responses"), F.count_if("_good").alias("accepted"))
    span = counts.agg(F.least(F.min("data_period"), F.lit(since).cast("date")).alias("a"), F.max("data_period").alias("b"))
    span = span.where("b is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("data_period"))
    return days.join(counts, "data_period", "left").select(
        "data_period", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("responses", "accepted")],
        F.coalesce(F.col("responses") - F.col("accepted"), F.lit(0)).cast("bigint").alias("rejected"),
        F.when(F.col("accepted") > 0, "loaded").when(F.col("responses") > 0, "rejected").otherwise("missing").alias("status"))


def lending_daily_run(spark, responses: DataFrame, warehouse: str, first: dt.date | None = None,
                      last: dt.date | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Load whole days of responses into the stored tables and log what each day brought; returns the log.

    Without ``first``, the run goes on at the day after the last one logged. All days due are
    loaded in one pass, each into its own partition of the raw, reject and prepared tables.
    The log is written last, so a stopped run loads its days again, and a day loaded again
    replaces itself. Give all responses of the days to load.
    """
    paths = {n: f"{warehouse}/{n}" for n in ("raw", "rejects", "prepared", "log")}
    stored = spark.read.schema(LOG_COLUMNS).parquet(paths["log"]) if path_exists(spark, paths["log"]) else None
    logged = None if stored is None else high_watermark(stored, "data_period")
    if first is None and logged is not None:
        first = logged + dt.timedelta(days=1)
    day = business_date("fetch_time", tz)
    due = responses if first is None else responses.where(day >= F.lit(first))
    due = due if last is None else due.where(day <= F.lit(last))
    flat = lending_snapshot_flatten(due, tz)
    write_new_periods(flat, paths["raw"], "data_period")
    write_new_periods(lending_rejects(due).withColumn("data_period", day), paths["rejects"], "data_period")
    write_new_periods(flat.withColumn("processed_at", F.current_timestamp()), paths["prepared"], "data_period")
    # Days without responses since the last one logged are due as well.
    log = lending_run_log(due, tz, None if logged is None else logged + dt.timedelta(days=1))
    write_new_periods(log.coalesce(1), paths["log"], "data_period")
    return spark.read.schema(LOG_COLUMNS).parquet(paths["log"]).select("data_period", "responses", "accepted", "rejected", "status")


def run_lending_daily_run(spark, data_dir):
    """The run log of loading all landed days into a new warehouse."""
    return lending_daily_run(spark, read_table(spark, data_dir, "lending_responses"), new_run_dir(spark, "lending-days"))


def run_lending_daily_load(spark, data_dir):
    """Store all landed responses, their rejects and the prepared daily series; returns the stored series."""
    paths = lending_flow(spark, read_table(spark, data_dir, "lending_responses"), new_run_dir(spark, "lending"))
    return spark.read.parquet(paths["prep_lending_statistics"])
