"""Green-cab trips: monthly file cleaning, period loads, star schema and marts.

Raw input ``trips`` holds the rows of every monthly file with its original
column names and ``file_month``. Marts are computed per ``data_period`` (the
file's month); every model can take one period or all of them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions import previous_period
from martworks.operators.cleaning import POSITIVE_COLUMNS, clean_trip_file
from martworks.operators.documents import href_values
from martworks.operators.quality import (
    check_accepted, check_not_null, check_unique, declared_checks, failing, union_reports,
)
from martworks.operators.relational import bounded_broadcast, literal_table, top_k_per_group
from martworks.session import new_run_dir
from martworks.sources.store import write_table
from martworks.tables import read_table

# Load date of the examples: the run that loads every period.
DEFAULT_RUN_DATE = dt.date(2026, 1, 5)

# Trip vendors: code and registered name.
VENDORS = [(1, "Creative Mobile Technologies, LLC"), (2, "Curb Mobility, LLC"), (3, "Myle Technologies Inc")]
# Rate codes and their meaning.
RATECODES = [(1, "Standard rate"), (2, "JFK"), (3, "Newark"), (4, "Nassau or Westchester"),
             (5, "Negotiated fare"), (6, "Group ride"), (99, "Null/Unknown")]
# Payment type codes and their meaning.
PAYMENT_TYPES = [(0, "Flex Fare trip"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
                 (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")]
# Trip type codes and their meaning.
TRIP_TYPES = [(1, "Street-hail"), (2, "Dispatch")]

# Columns of the raw trip table that a load refuses to store as NULL.
REQUIRED_RAW = ["vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "ratecode_id",
                "pu_location_id", "do_location_id", "trip_distance", "fare_amount", "mta_tax",
                "total_amount", "data_period", "run_date"]
# Columns of the prepared and fact tables that the declared checks require.
NULLABLE_PREP = {"dropoff_location_id", "passenger_count", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee"}


def processed_at() -> Column:
    return F.current_timestamp().alias("processed_at")


def _period(p) -> Column:
    return F.lit(str(p)).cast("date")


# ---------------------------------------------------------------- code tables

def dim_vendors(spark: SparkSession) -> DataFrame:
    return literal_table(spark, VENDORS, "vendor_id bigint, vendor_name string")


def dim_ratecode(spark: SparkSession) -> DataFrame:
    return literal_table(spark, RATECODES, "ratecode_id bigint, ratecode_type string")


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return literal_table(spark, PAYMENT_TYPES, "payment_id bigint, payment_type string")


def dim_trip_type(spark: SparkSession) -> DataFrame:
    return literal_table(spark, TRIP_TYPES, "trip_id bigint, trip_type string")


def dim_taxi_zone(taxi_zones: DataFrame) -> DataFrame:
    """Zone lookup with warehouse names; values unchanged."""
    return taxi_zones.select(F.col("LocationID").cast("bigint").alias("location_id"),
                             F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), "service_zone")


# ---------------------------------------------------------------- cleaning and loads

def file_period(file_month: Column) -> Column:
    """First day of a ``yyyy-MM`` file month."""
    return F.to_date(F.concat(file_month, F.lit("-01")))


def taxi_month_clean(trips: DataFrame) -> DataFrame:
    """Cleaned rows of every monthly file, with ``data_period`` = the file's month."""
    return clean_trip_file(trips, file_period(F.col("file_month")))


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job when a required column holds NULL (checked as rows are written, no extra pass)."""
    checks = {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"NULL in required column {c}")).cast(df.schema[c].dataType))
              for c in columns}
    return df.withColumns(checks)


def taxi_month_load(clean: DataFrame, run_date=DEFAULT_RUN_DATE, enforce_required: bool = True) -> DataFrame:
    """Rows of the raw trip table: the cleaned rows stamped with the load date.

    With ``enforce_required`` a NULL in a required column fails the load as the
    rows are written. Analyses that only read cleaned trips skip the check.
    """
    raw = clean.withColumn("run_date", F.lit(str(run_date)).cast("date"))
    return require_not_null(raw, REQUIRED_RAW) if enforce_required else raw


def prep_trips(raw: DataFrame, data_period=None) -> DataFrame:
    """Prepared trips of one period (all when ``data_period`` is None), codes renamed; a code that is no number is NULL."""
    src = raw if data_period is None else raw.where(F.col("data_period") == _period(data_period))
    return src.select(
        F.col("vendor_id").try_cast("bigint").alias("vendor_id"), "lpep_pickup_datetime", "lpep_dropoff_datetime",
        F.col("ratecode_id").try_cast("bigint").alias("ratecode_id"), F.col("pu_location_id").try_cast("bigint").alias("pickup_location_id"),
        F.col("do_location_id").try_cast("bigint").alias("dropoff_location_id"),
        F.col("passenger_count").try_cast("bigint").alias("passenger_count"), "trip_distance", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        F.col("payment_type").try_cast("bigint").alias("payment_id"), F.col("trip_type").try_cast("bigint").alias("trip_id"),
        "congestion_surcharge", "cbd_congestion_fee", "data_period", "run_date")


def fct_trips(prep: DataFrame) -> DataFrame:
    """The prepared trips stamped with the build time."""
    return prep.select("*", processed_at())


def trips_fact(trips: DataFrame, run_date=DEFAULT_RUN_DATE, data_period=None) -> DataFrame:
    """Clean, load and prepare in one narrow pipeline: the trip fact of every (or one) period."""
    clean = taxi_month_clean(trips if data_period is None else
                             trips.where(F.col("file_month") == F.date_format(_period(data_period), "yyyy-MM")))
    return fct_trips(prep_trips(taxi_month_load(clean, run_date, enforce_required=False), data_period))


# ---------------------------------------------------------------- marts

def vendor_performance_monthly(fct: DataFrame, vendors: DataFrame) -> DataFrame:
    """Average fare, distance, trips, tips and revenue per named vendor and period."""
    per_vendor = fct.groupBy("vendor_id", "data_period").agg(
        F.avg("fare_amount").alias("avg_fare"), F.sum("trip_distance").alias("total_distance"),
        F.count(F.lit(1)).alias("trip_count"), F.min("tip_amount").alias("min_tips"),
        F.max("tip_amount").alias("max_tips"), F.sum("tip_amount").alias("total_tips_earned"),
        F.sum("total_amount").alias("total_revenue"))
    return per_vendor.join(vendors, "vendor_id").select(
        "vendor_id", "vendor_name", "avg_fare", "total_distance", "trip_count", "min_tips", "max_tips",
        "total_tips_earned", "total_revenue", "data_period", processed_at())


def unnamed_vendor_trips(fct: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips per period whose vendor has no name in the vendor list."""
    return (fct.groupBy("vendor_id", "data_period").agg(F.count(F.lit(1)).alias("trips"))
            .join(vendors, "vendor_id", "left_anti"))


def _zone_totals(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_location_id", "data_period").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.sum("trip_distance").alias("total_distance"), F.avg("fare_amount").alias("avg_fare"),
        F.sum("tip_amount").alias("total_tips_earned"))


def top_3_zone_performance(fct: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zones of each period.

    Trips are reduced to one row per (zone, period) before the zone join and
    the ranking, so the window sees at most a few hundred rows per period.
    """
    totals = _zone_totals(fct).join(
        bounded_broadcast(zones.select(F.col("location_id").alias("pickup_location_id"), "borough", "zone")),
        "pickup_location_id")
    ranked = top_k_per_group(totals, ["data_period"], [F.desc("trip_count"), F.asc("pickup_location_id")], k,
                             rank_col="zone_rank")
    return ranked.select(
        "pickup_location_id", "borough", "zone", "trip_count", "total_revenue", "total_distance", "avg_fare",
        "total_tips_earned",
        F.when(F.col("total_distance") != 0, F.col("total_revenue") / F.col("total_distance")).alias("revenue_per_mile"),
        "data_period", F.col("zone_rank").cast("int"), processed_at())


def zone_pair_flows(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean distance and revenue per (period, pickup zone, drop-off zone) with boroughs."""
    pairs = fct.groupBy("data_period", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("revenue"))
    z = bounded_broadcast(zones.select("location_id", "borough"))
    pu = z.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"))
    return pairs.join(pu, "pickup_location_id").join(do, "dropoff_location_id").select(
        "data_period", "pickup_location_id", "dropoff_location_id", "pickup_borough", "dropoff_borough",
        "trips", "avg_distance", "revenue")


def approx_fare_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate 50th/90th/99th percentile fares per (period, vendor).

    ``percentile_approx`` keeps a mergeable sketch per group, so a vendor with most
    of the trips is summarised map-side like any other.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return fct.groupBy("data_period", "vendor_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "data_period", "vendor_id", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_zones(fct: DataFrame, share: float = 0.05) -> DataFrame:
    """Pickup zones holding at least ``share`` of their period's trips.

    Zones are a bounded domain (a few hundred ids), so per-zone counts are exact
    and cheap after map-side combining; the returned counts carry no error.
    """
    per_zone = fct.groupBy("data_period", "pickup_location_id").agg(F.count(F.lit(1)).alias("est_trips"))
    w = Window.partitionBy("data_period")
    return (per_zone.withColumn("n", F.sum("est_trips").over(w))
            .where(F.col("est_trips") >= F.lit(share) * F.col("n"))
            .select("data_period", "pickup_location_id", F.col("est_trips").cast("bigint")))


def borough_daily_summary(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup day and pickup borough."""
    per_zone_day = fct.groupBy(F.to_date("lpep_pickup_datetime").alias("day"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("dist"), F.count("trip_distance").alias("dist_n"))
    z = bounded_broadcast(zones.select(F.col("location_id").alias("pickup_location_id"), "borough"))
    return (per_zone_day.join(z, "pickup_location_id").groupBy("day", "borough")
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"),
                 (F.sum("dist") / F.sum("dist_n")).alias("avg_distance"))
            .select("day", "borough", F.col("trips").cast("bigint"), "revenue", "avg_distance"))


def vendor_month_over_month(vendor_perf: DataFrame) -> DataFrame:
    """Revenue and trips per vendor and period with the change from the calendar month before.

    The window runs over the monthly mart, one row per vendor and month; a
    month whose previous row is not the calendar month before has no change.
    """
    w = Window.partitionBy("vendor_id").orderBy("data_period")
    follows = F.add_months(F.lag("data_period").over(w), 1) == F.col("data_period")
    out = vendor_perf.select("vendor_id", "data_period", "total_revenue", "trip_count",
                             F.when(follows, F.lag("total_revenue").over(w)).alias("prev_revenue"))
    change = F.when(F.col("prev_revenue") != 0, F.col("total_revenue") / F.col("prev_revenue") - 1)
    return out.select("vendor_id", "data_period", "total_revenue", "trip_count", "prev_revenue",
                      change.alias("revenue_change"))


def payment_mix_monthly(fct: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Share of trips and tip rate per payment type and period."""
    per_type = fct.groupBy("data_period", "payment_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
    joined = per_type.join(payment_types, "payment_id")
    w = Window.partitionBy("data_period")
    return joined.select(
        "data_period", "payment_id", "payment_type", "trips",
        (F.col("trips") / F.sum("trips").over(w)).alias("share"),
        F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")).alias("tip_rate"))


def trip_data_quality_by_month(trips: DataFrame) -> DataFrame:
    """Per file month: rows, rows kept by cleaning, and counts of each defect.

    One scan and one large shuffle: rows are first grouped on every column
    (Spark groups NULL with NULL and NaN with NaN), which both counts copies
    and, since every defect is a function of the row, lets each count be a sum
    of group sizes. Repeated rows are combined map-side, so a hot row is not skew.
    """
    def bad(c):
        return F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= 0)

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    kept = ~bad(POSITIVE_COLUMNS[0]) & ~bad(POSITIVE_COLUMNS[1]) & ~bad(POSITIVE_COLUMNS[2])
    distinct_rows = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct_rows.groupBy("file_month").agg(
        F.sum("_n").alias("rows"), rows_where(kept).alias("kept"),
        rows_where(bad("trip_distance")).alias("bad_distance"),
        rows_where(bad("fare_amount") | bad("total_amount")).alias("bad_amount"),
        rows_where(F.col("RatecodeID").isNull()).alias("missing_codes"),
        rows_where(F.date_format("lpep_pickup_datetime", "yyyy-MM") != F.col("file_month")).alias("outside_month"),
        rows_where(F.col("lpep_dropoff_datetime") < F.col("lpep_pickup_datetime")).alias("dropoff_before_pickup"),
        F.sum(F.col("_n") - 1).alias("duplicate_rows"))
    return counts.select("file_month", *[F.col(c).cast("bigint") for c in [
        "rows", "kept", "bad_distance", "bad_amount", "missing_codes", "outside_month", "dropoff_before_pickup",
        "duplicate_rows"]])


def zone_demand_forecast(fct: DataFrame, target_month=dt.date(2025, 12, 1), zones: int = 265,
                         half_life: int = 45, point: str = "median") -> DataFrame:
    """Daily pickups per zone for ``target_month`` from the periods before it.

    Level: the zone's pickups per day over all earlier periods; a day counts half as
    much as one ``half_life`` days later. Shape: a weekday factor shared by all zones
    (pickups on that weekday, weighted alike, relative to the weekday average), which
    keeps sparse zones from being over-fitted. Every zone 1..``zones`` and day of the month gets a row.
    The point forecast is the Poisson median of that rate (``point="median"``),
    which minimises absolute error on sparse daily counts, or the rate itself.
    """
    start = F.lit(str(target_month)).cast("date")
    end = F.date_sub(F.add_months(start, 1), 1)
    days = (F.to_date("lpep_pickup_datetime"))
    recent = (fct.where(F.col("data_period") < start)
              .select("pickup_location_id", "data_period", days.alias("day")).where(F.col("day") < start))
    fade = 0.5 ** (1 / half_life)
    weight = F.pow(F.lit(fade), F.date_diff(start, F.col("day")))
    # One pass over the trips: pickups per (zone, weekday); level and shape are sums of it.
    zone_dow = recent.groupBy("pickup_location_id", F.dayofweek("day").alias("dow")).agg(
        F.sum(weight).alias("n"), F.min("data_period").alias("since"))
    # The summed weights of all days since the first period.
    all_days = fade * (1 - F.pow(F.lit(fade), F.date_diff(start, F.min("since").over(Window.partitionBy())))) / (1 - fade)
    zone_dow = zone_dow.withColumn("days", all_days)
    level = zone_dow.groupBy("pickup_location_id").agg((F.sum("n") / F.first("days")).alias("level"))
    per_dow = zone_dow.groupBy("dow").agg(F.sum("n").alias("n"))
    weekday_factor = per_dow.select("dow", (F.col("n") / (F.sum("n").over(Window.partitionBy()) / 7.0)).alias("g"))
    calendar = (fct.sparkSession.range(1, zones + 1).select(F.col("id").alias("pickup_location_id"))
                .withColumn("day", F.explode(F.sequence(start, end))))
    shaped = (calendar.withColumn("dow", F.dayofweek("day"))
              .join(F.broadcast(weekday_factor), "dow", "left")
              .join(level, "pickup_location_id", "left"))
    rate = F.greatest(F.coalesce("level", F.lit(0.0)) * F.coalesce("g", F.lit(1.0)), F.lit(0.0))
    pred = poisson_median(rate) if point == "median" else rate
    return shaped.select("pickup_location_id", "day", pred.cast("double").alias("predicted_trips"))


def poisson_median(rate: Column) -> Column:
    """Median of a Poisson count with mean ``rate``: the point forecast with the least absolute error.

    0 up to ln 2, 1 below 1, else floor(rate + 1/3 - 0.02 / rate), which is exact
    for the median of a Poisson law at these rates.
    """
    return (F.when(rate <= math.log(2), F.lit(0.0)).when(rate < 1, F.lit(1.0))
            .otherwise(F.floor(rate + F.lit(1 / 3) - F.lit(0.02) / rate)))


# ---------------------------------------------------------------- declared checks

# Columns the prepared trips declare not-null; the fact adds its build time.
PREP_TRIPS_NOT_NULL = ["vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "ratecode_id",
                       "pickup_location_id", "trip_distance", "fare_amount", "total_amount", "payment_id", "trip_id",
                       "data_period", "run_date"]


def taxi_checks_report(fct: DataFrame, zones: DataFrame, spark: SparkSession) -> DataFrame:
    """Declared checks of every cab-trip model, built over all periods of ``fct``.

    One row per (model, column, check) with its failure count, zero included.
    The prepared trips are the fact without its build time, so their NULL
    counts come from the same single aggregate over the fact. The marts are
    aggregates of the fact; the code tables and zones are small.
    """
    fct_nn = check_not_null(fct, "fct_trips", PREP_TRIPS_NOT_NULL + ["processed_at"])
    prep_nn = fct_nn.where(F.col("column_name") != "processed_at").withColumn("model", F.lit("prep_trips"))
    vendors = dim_vendors(spark)
    names = {"dim_vendors": [n for _, n in VENDORS], "dim_ratecode": [n for _, n in RATECODES],
             "dim_payment_type": [n for _, n in PAYMENT_TYPES], "dim_trip_type": [n for _, n in TRIP_TYPES]}
    codes = {"dim_vendors": (vendors, "vendor_id", "vendor_name"),
             "dim_ratecode": (dim_ratecode(spark), "ratecode_id", "ratecode_type"),
             "dim_payment_type": (dim_payment_type(spark), "payment_id", "payment_type"),
             "dim_trip_type": (dim_trip_type(spark), "trip_id", "trip_type")}
    frames = [fct_nn, prep_nn]
    frames += [declared_checks(df, m, [key], accepted={label: names[m]}) for m, (df, key, label) in codes.items()]
    frames += [declared_checks(zones, m, ["location_id", "borough"], ["location_id"])
               for m in ("prep_taxi_zone", "dim_taxi_zone")]
    frames.append(declared_checks(
        vendor_performance_monthly(fct, vendors), "vendor_performance_monthly",
        ["vendor_id", "avg_fare", "total_distance", "trip_count", "total_revenue", "data_period", "processed_at"],
        accepted={"vendor_name": names["dim_vendors"]}))
    frames.append(declared_checks(
        top_3_zone_performance(fct, zones), "top_3_zone_performance",
        ["pickup_location_id", "borough", "trip_count", "total_revenue", "total_distance", "avg_fare", "data_period",
         "zone_rank", "processed_at"]))
    return union_reports(frames)


# ---------------------------------------------------------------- implausible distances

def trip_distance_outliers(fct: DataFrame, factor: float = 10) -> DataFrame:
    """Trips much longer than the median trip between their two zones (in that direction, NULL being a zone).

    The exact median is kept as a count per different distance, combined before the
    shuffle, so the trips of a busy pair never meet in one task.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    usual = fct.groupBy(*pair).agg(F.median("trip_distance").alias("median_distance"))
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"m.{c}")) for c in pair]
    far = F.col("trip_distance") > factor * F.col("median_distance") + 0.001
    return fct.alias("t").join(usual.alias("m"), same[0] & same[1] & far).select(
        "data_period", "vendor_id", *[f"t.{c}" for c in pair], "lpep_pickup_datetime", "trip_distance", "fare_amount",
        "median_distance")


def run_trip_distance_outliers(spark, data_dir):
    """Trips whose recorded distance distorts revenue per mile."""
    return trip_distance_outliers(_fact(spark, data_dir).select(
        "data_period", "vendor_id", "pickup_location_id", "dropoff_location_id", "lpep_pickup_datetime", "trip_distance",
        "fare_amount"))


# ---------------------------------------------------------------- dataset index

def dataset_month_link(index: DataFrame, first_month: str = "2019-01", last_month: str = "2025-12",
                       kind: str = "green") -> DataFrame:
    """Per snapshot and month, the last link that contains ``kind`` and the month and ends in ``.parquet``.

    Months a link mentions are read from the link itself (every ``yyyy-MM`` in it),
    so matching is an equi-grouping rather than a month-by-link comparison.
    """
    links = index.select("fetched_at", F.posexplode(href_values(F.col("html"))).alias("pos", "raw"))
    links = links.select("fetched_at", "pos", F.trim(F.col("raw")).alias("link"))
    # Spark's trim drops only spaces; strip all surrounding white space like a parser would.
    links = links.withColumn("link", F.regexp_replace("link", r"(?U)^\s+|\s+$", ""))
    cand = links.where(F.col("link").contains(kind) & F.col("link").endswith(".parquet"))
    months = cand.select("fetched_at", "pos", "link",
                         F.explode(F.array_distinct(F.regexp_extract_all("link", F.lit(r"(?=(\d{4}-(?:0[1-9]|1[0-2])))"), 1)))
                         .alias("month"))
    months = months.where((F.col("month") >= first_month) & (F.col("month") <= last_month))
    return months.groupBy("fetched_at", "month").agg(F.max_by("link", "pos").alias("link"))


def missing_dataset_months(index: DataFrame, found: DataFrame, first_month: str = "2019-01",
                           last_month: str = "2025-12") -> DataFrame:
    """Months asked for but without a link, per snapshot: the rejects of the link search."""
    wanted = index.select("fetched_at", F.explode(F.sequence(
        F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")), F.expr("interval 1 month")))
        .alias("m")).select("fetched_at", F.date_format("m", "yyyy-MM").alias("month"))
    return wanted.join(found, ["fetched_at", "month"], "left_anti").select(
        "fetched_at", "month", F.lit("no_link").alias("reason"))


# ---------------------------------------------------------------- monthly entry job

def taxi_monthly_run(spark: SparkSession, trips: DataFrame, zones: DataFrame, index: DataFrame,
                     run_date, warehouse: str) -> DataFrame:
    """Load last month's file and rebuild that month's tables under ``warehouse``.

    Steps: pick P, the month before ``run_date``; find its link in the latest
    index snapshot (a missing link is recorded as a reject and the run stops);
    stage the cleaned file; replace partition P of the raw, prepared and fact
    tables and both marts; run the declared checks before the marts. Returns
    the zone mart rows of P. A rerun replaces the same partitions.
    """
    period = spark.range(1).select(previous_period(F.lit(str(run_date)).cast("date")).alias("p")).first()["p"]
    month = period.strftime("%Y-%m")
    latest = index.orderBy(F.desc("fetched_at")).limit(1)
    link = dataset_month_link(latest).where(F.col("month") == month)
    if link.limit(1).count() == 0:
        reject = spark.createDataFrame([(month, "no_link", str(run_date))], "month string, reason string, run_date string")
        write_table(reject, f"{warehouse}/rejects/taxi_links", ["run_date"], dynamic=True)
        return _empty_zone_mart(spark)
    staged = taxi_month_clean(trips.where(F.col("file_month") == month))
    if staged.isEmpty():
        return _empty_zone_mart(spark)
    write_table(staged, f"{warehouse}/staging/trips", ["data_period"], dynamic=True)
    raw = taxi_month_load(spark.read.parquet(f"{warehouse}/staging/trips").where(F.col("data_period") == F.lit(period)),
                          run_date)
    write_table(raw, f"{warehouse}/raw/trips", ["data_period"], ["run_date", "vendor_id", "payment_type",
                                                                 "pu_location_id"], dynamic=True)
    prep = prep_trips(spark.read.parquet(f"{warehouse}/raw/trips"), period)
    write_table(prep, f"{warehouse}/prep_trips", ["data_period"], dynamic=True)
    fct = fct_trips(spark.read.parquet(f"{warehouse}/prep_trips").where(F.col("data_period") == F.lit(period)))
    write_table(fct, f"{warehouse}/fct_trips", ["data_period"], ["vendor_id", "run_date", "payment_id"], dynamic=True)
    fct = spark.read.parquet(f"{warehouse}/fct_trips").where(F.col("data_period") == F.lit(period))
    dims = dim_taxi_zone(zones)
    checks = union_reports([
        check_not_null(fct, "fct_trips", [c for c in fct.columns if c not in NULLABLE_PREP]),
        check_not_null(dims, "dim_taxi_zone", ["location_id", "borough"]).withColumnRenamed("failures", "failures"),
    ])
    unique = check_unique(dims, "dim_taxi_zone", "location_id")
    accepted = check_accepted(dim_vendors(spark), "dim_vendors", "vendor_name", [n for _, n in VENDORS])
    if failing(checks, "failures") or failing(unique, "occurrences") or failing(accepted, "rows"):
        raise RuntimeError(f"declared checks failed for period {month}; marts not rebuilt")
    write_table(vendor_performance_monthly(fct, dim_vendors(spark)), f"{warehouse}/vendor_performance_monthly",
                ["data_period"], ["vendor_id"], dynamic=True)
    write_table(top_3_zone_performance(fct, dims), f"{warehouse}/top_3_zone_performance",
                ["data_period"], ["borough", "zone"], dynamic=True)
    return spark.read.parquet(f"{warehouse}/top_3_zone_performance").where(F.col("data_period") == F.lit(period)).select(
        *ZONE_MART_COLUMNS)


ZONE_MART_COLUMNS = ["pickup_location_id", "borough", "zone", "trip_count", "total_revenue", "total_distance",
                     "avg_fare", "total_tips_earned", "revenue_per_mile", "data_period", "zone_rank", "processed_at"]


def _empty_zone_mart(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "pickup_location_id bigint, borough string, zone string, trip_count bigint, "
                                     "total_revenue double, total_distance double, avg_fare double, "
                                     "total_tips_earned double, revenue_per_mile double, data_period date, "
                                     "zone_rank int, processed_at timestamp")


# ---------------------------------------------------------------- jobs over a data folder

def _fact(spark, data_dir):
    return trips_fact(read_table(spark, data_dir, "trips"))


def _zones(spark, data_dir):
    return dim_taxi_zone(read_table(spark, data_dir, "taxi_zones"))


def run_taxi_month_clean(spark, data_dir):
    return taxi_month_clean(read_table(spark, data_dir, "trips"))


def run_taxi_month_load(spark, data_dir, run_date=DEFAULT_RUN_DATE):
    return taxi_month_load(taxi_month_clean(read_table(spark, data_dir, "trips")), run_date)


def run_prep_trips(spark, data_dir, run_date=DEFAULT_RUN_DATE):
    return prep_trips(taxi_month_load(taxi_month_clean(read_table(spark, data_dir, "trips")), run_date,
                                      enforce_required=False))


def run_fct_trips(spark, data_dir):
    return _fact(spark, data_dir)


def run_dim_taxi_zone(spark, data_dir):
    return _zones(spark, data_dir)


def run_dim_vendors(spark, data_dir):
    return dim_vendors(spark)


def run_dim_ratecode(spark, data_dir):
    return dim_ratecode(spark)


def run_dim_payment_type(spark, data_dir):
    return dim_payment_type(spark)


def run_dim_trip_type(spark, data_dir):
    return dim_trip_type(spark)


def run_vendor_performance_monthly(spark, data_dir):
    return vendor_performance_monthly(_fact(spark, data_dir), dim_vendors(spark))


def run_top_3_zone_performance(spark, data_dir):
    return top_3_zone_performance(_fact(spark, data_dir), _zones(spark, data_dir))


def run_taxi_checks_report(spark, data_dir):
    """Declared not-null, unique and accepted-value checks of every cab-trip model, all periods."""
    return taxi_checks_report(_fact(spark, data_dir), _zones(spark, data_dir), spark)


def run_zone_pair_flows(spark, data_dir):
    return zone_pair_flows(_fact(spark, data_dir), _zones(spark, data_dir))


def run_approx_fare_quantiles(spark, data_dir):
    return approx_fare_quantiles(_fact(spark, data_dir))


def run_approx_top_zones(spark, data_dir):
    return approx_top_zones(_fact(spark, data_dir))


def run_borough_daily_summary(spark, data_dir):
    return borough_daily_summary(_fact(spark, data_dir), _zones(spark, data_dir))


def run_vendor_month_over_month(spark, data_dir):
    return vendor_month_over_month(vendor_performance_monthly(_fact(spark, data_dir), dim_vendors(spark)))


def run_payment_mix_monthly(spark, data_dir):
    return payment_mix_monthly(_fact(spark, data_dir), dim_payment_type(spark))


def run_trip_data_quality_by_month(spark, data_dir):
    return trip_data_quality_by_month(read_table(spark, data_dir, "trips"))


def run_zone_demand_forecast(spark, data_dir):
    return zone_demand_forecast(_fact(spark, data_dir))


def run_dataset_month_link(spark, data_dir):
    return dataset_month_link(read_table(spark, data_dir, "dataset_index"))


def run_taxi_monthly_run(spark, data_dir, run_date=dt.date(2025, 4, 10), warehouse: str | None = None):
    warehouse = warehouse or new_run_dir(spark, "taxi-warehouse")
    return taxi_monthly_run(spark, read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "taxi_zones"),
                            read_table(spark, data_dir, "dataset_index"), run_date, warehouse)


def run_dataset_month_rejects(spark, data_dir):
    """Months asked for on each index snapshot that have no green-file link."""
    index = read_table(spark, data_dir, "dataset_index")
    return missing_dataset_months(index, dataset_month_link(index))


def run_unnamed_vendor_trips(spark, data_dir):
    """Trips per period whose vendor code has no name, which the vendor mart leaves out."""
    return unnamed_vendor_trips(_fact(spark, data_dir), dim_vendors(spark))
