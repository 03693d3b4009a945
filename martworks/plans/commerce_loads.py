"""Loads of the online shop: change batches into raw tables, the product list,
relational exports and the layered model build with checks.

Daily jobs merge one change batch at a time into a persisted raw table. A
backfill over many batches uses :func:`latest_per_key_across_batches`, which
gives the same table in one shuffle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.operators.history import daily_changes
from martworks.operators.incremental import latest_per_key_across_batches, upsert
from martworks.operators.quality import declared_checks, union_reports
from martworks.operators.relational import first_per_key
from martworks.plans import commerce as shop
from martworks.plans.layouts import LAYOUTS, store_model
from martworks.session import new_run_dir
from martworks.sources.jdbc import jdbc_load, type_by_suffix_rows
from martworks.sources.parts import merge_parts, read_parts
from martworks.sources.store import completed, remove_tree, write_table
from martworks.tables import read_table

# Raw change tables: key column and the columns the schema declares required.
CHANGE_TABLES = {
    "customers": ("customer_id", ["customer_id", "name", "email", "birthday", "phone_number", "join_date",
                                  "created_at", "updated_at", "run_date"]),
    "transactions": ("trx_id", ["trx_id", "customer_id", "product_id", "unit_price", "quantity", "total_amount",
                                "created_at", "updated_at", "run_date"]),
    "payments": ("payment_id", ["payment_id", "trx_id", "amount", "payment_method", "created_at", "updated_at",
                                "run_date"]),
}
# Column descriptions of the warehouse product table.
PRODUCT_COLUMNS = {
    "product_id": ("string", True, "Product code"),
    "product_name": ("string", True, "Product name as listed"),
    "category_id": ("string", True, "Category code"),
    "category_name": ("string", True, "Category name"),
    "price": ("double", True, "List price in rupiah"),
    "created_at": ("timestamp_ntz", True, "Time the product was listed"),
    "updated_at": ("timestamp_ntz", True, "Time of this version"),
    "loaded_at": ("timestamp", True, "Time of the load"),
}


# ---------------------------------------------------------------- change batches

def change_upsert_backfill(batches: DataFrame, key: str) -> DataFrame:
    """Raw table after merging every run_date batch in order (one pass)."""
    return latest_per_key_across_batches(batches, [key], "run_date", "updated_at")


def stage_change_windows(changes: DataFrame, path: str) -> None:
    """Store each day's changes in a folder of its own; a day staged again replaces its folder only."""
    write_table(changes, path, ["run_date"], dynamic=True, rebalance=True)


def batch_null_report(batches: DataFrame, required: list[str]) -> DataFrame:
    """Per run_date batch, the NULL count of each required column (one pass, one row per batch and column)."""
    counts = batches.groupBy("run_date").agg(*[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in required])
    return counts.select("run_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").cast("bigint").alias("nulls")) for c in required
    ])).alias("r")).select("run_date", "r.column_name", "r.nulls")


def merge_change_batch(spark: SparkSession, batch: DataFrame, key: str, table_root: str, run_date) -> list[str]:
    """Daily job: stage one batch, upsert it by ``key`` into the raw table, drop the stage.

    The table at ``table_root`` is kept in parts by ``run_date`` (:mod:`martworks.sources.parts`).
    Only the days that the batch brings or takes rows from are rewritten, and these are
    returned. Merging a date again leaves the same rows.
    """
    stage = f"{table_root}/_staging/{run_date}-{uuid.uuid4().hex[:8]}"
    write_table(batch, stage)
    source = first_per_key(spark.read.parquet(stage), [key], [("updated_at", "desc")])
    changed = merge_parts(spark, source, [key], table_root, "run_date")
    remove_tree(spark, stage)
    return changed


def replay_customer_batches(spark: SparkSession, customers: DataFrame, root: str, dates: list) -> DataFrame:
    """Replay daily batches literally: raw upsert, then the watermark merge into the dimension.

    RAW and DIM are persisted under ``root`` after every date (``raw/d=<date>``,
    ``dim/d=<date>``); dates whose DIM folder is complete are skipped, so a
    stopped replay resumes at the next date. Returns the final dimension.
    """
    raw = dim = None
    for d in dates:
        raw_path, dim_path = f"{root}/raw/d={d}", f"{root}/dim/d={d}"
        if not completed(spark, dim_path):
            batch = first_per_key(customers.where(F.col("run_date") == F.lit(d)), ["customer_id"],
                                  [("updated_at", "desc")])
            write_table(upsert(raw, batch, ["customer_id"]), raw_path)
            new_raw = spark.read.parquet(raw_path)
            mark = None if dim is None else dim.agg(F.max("updated_at")).first()[0]
            fresh = new_raw if mark is None else new_raw.where(F.col("updated_at") >= F.lit(mark))
            fresh = shop.prep_customers(fresh).select(*shop.CUSTOMER_COLUMNS)
            write_table(upsert(dim, fresh, ["customer_id"]), dim_path)
        raw, dim = spark.read.parquet(raw_path), spark.read.parquet(dim_path)
    if dim is None:
        return shop.prep_customers(customers).select(*shop.CUSTOMER_COLUMNS).limit(0)
    return dim


# ---------------------------------------------------------------- product list

def product_table_ddl(name: str, location: str) -> str:
    cols = ", ".join(f"{c} {t.upper()} COMMENT '{doc}'" for c, (t, _, doc) in PRODUCT_COLUMNS.items())
    return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'"


def conform(df: DataFrame, columns: dict) -> DataFrame:
    """Cast and order columns to a declared schema; a NULL in a required column fails the write."""
    out = []
    for c, (t, required, _) in columns.items():
        v = F.col(c).cast(t)
        if required:
            v = F.coalesce(v, F.raise_error(F.lit(f"NULL in required column {c}")).cast(t))
        out.append(v.alias(c))
    return df.select(*out)


def products_catalog_rows(products: DataFrame) -> DataFrame:
    """Every product row (all versions) with the load time."""
    return shop.prep_products(products).withColumn("loaded_at", F.current_timestamp())


def load_product_catalog(spark: SparkSession, products: DataFrame, table: str, location: str) -> DataFrame:
    """Create the product table if absent, append the stamped list under its schema, return the table."""
    spark.sql(product_table_ddl(table, location))
    conform(products_catalog_rows(products), PRODUCT_COLUMNS).write.mode("append").insertInto(table)
    return spark.table(table)


# ---------------------------------------------------------------- relational export

def operational_rejects(customers: DataFrame, transactions: DataFrame, payments: DataFrame):
    """Current rows of the three tables split into loadable rows and rejects.

    A row is rejected when a VARCHAR(255) column holds more than 255 characters
    (reason ``length``), or when its foreign key is non-NULL and has no loaded
    parent (reason ``key``); length wins when both apply.
    """
    current = {
        "customers": shop.current_rows(customers, "customer_id"),
        "transactions": shop.current_rows(transactions, "trx_id"),
        "payments": shop.current_rows(payments, "payment_id"),
    }

    def too_long(df):
        cols = [c for c, t in type_by_suffix_rows(df.schema) if t == "VARCHAR(255)"]
        cond = F.lit(False)
        for c in cols:
            cond = cond | (F.coalesce(F.char_length(c), F.lit(0)) > 255)
        return cond

    out = {}
    cust = current["customers"].withColumn("_reason", F.when(too_long(current["customers"]), "length"))
    out["customers"] = cust
    loaded_c = cust.where(F.col("_reason").isNull()).select(F.col("customer_id").alias("_parent"))
    tx = current["transactions"]
    tx = tx.join(loaded_c, tx["customer_id"] == loaded_c["_parent"], "left").withColumn(
        "_reason", F.when(too_long(current["transactions"]), "length")
        .when(F.col("customer_id").isNotNull() & F.col("_parent").isNull(), "key")).drop("_parent")
    out["transactions"] = tx
    loaded_t = tx.where(F.col("_reason").isNull()).select(F.col("trx_id").alias("_parent"))
    pay = current["payments"]
    pay = pay.join(loaded_t, pay["trx_id"] == loaded_t["_parent"], "left").withColumn(
        "_reason", F.when(too_long(current["payments"]), "length")
        .when(F.col("trx_id").isNotNull() & F.col("_parent").isNull(), "key")).drop("_parent")
    out["payments"] = pay
    return out


def operational_db_summary(split: dict) -> DataFrame:
    frames = [df.groupBy().agg(F.count_if(F.col("_reason").isNull()).alias("loaded"),
                               F.count_if(F.col("_reason") == "length").alias("rejected_length"),
                               F.count_if(F.col("_reason") == "key").alias("rejected_key"))
              .select(F.lit(name).alias("table_name"), *[F.col(c).cast("bigint") for c in
                                                          ("loaded", "rejected_length", "rejected_key")])
              for name, df in split.items()]
    return reduce(DataFrame.unionByName, frames)


OPERATIONAL_KEYS = {
    "customers": ("customer_id", None),
    "transactions": ("trx_id", ("customer_id", "customers", "customer_id")),
    "payments": ("payment_id", ("trx_id", "transactions", "trx_id")),
}


def operational_db_load(spark: SparkSession, customers: DataFrame, transactions: DataFrame, payments: DataFrame,
                        url: str) -> DataFrame:
    """Load current rows into relational tables over JDBC and report loaded and rejected counts."""
    split = operational_rejects(customers, transactions, payments)
    for name in ("customers", "transactions", "payments"):
        rows = split[name].where(F.col("_reason").isNull()).drop("_reason")
        key, fk = OPERATIONAL_KEYS[name]
        jdbc_load(rows, url, name, key, fk)
    return operational_db_summary(split)


# ---------------------------------------------------------------- CSV round trip

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "lineSep": "\n",
}


def write_batches_csv(batches: DataFrame, path: str) -> None:
    """One CSV folder per run_date (``run_date=<date>``), replacing that date on rerun.

    Rows are regrouped by date first, so a date gets about one file, not one per task.
    """
    (batches.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .option("emptyValue", '""')
     .partitionBy("run_date").csv(path))


# Marker the reader gives a quoted empty field, so that it can be told apart from NULL (an unquoted one).
_EMPTY_MARK = "\u0001empty\u0001"


def read_batches_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the exported batches back under the declared schema, columns in declared order.

    Spark's reader maps both an empty unquoted field and a quoted empty string
    to NULL when they share a representation; a marker for the quoted case
    keeps empty strings empty.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    fix = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
           for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fix).select(*schema.fieldNames())


# ---------------------------------------------------------------- layered build with checks

def _checks(model: str, df: DataFrame, not_null: list[str], unique: list[str] = (),
            accepted: dict | None = None) -> DataFrame:
    return declared_checks(df, model, not_null, unique, accepted)


def commerce_build_with_checks(spark: SparkSession, customers, transactions, payments, products,
                               warehouse: str, as_of=shop.DEFAULT_AS_OF) -> DataFrame:
    """Build prepared, core and mart layers in order, checking each; stop at the first failing layer.

    Every model of a layer is written under ``warehouse`` and read back before
    its checks run. Returns the check report of the layers that ran:
    ``layer, model, column_name, check_name, failures``.
    """
    from martworks.functions import AGE_GROUPS, CUSTOMER_STATUSES

    def build(layer, models):
        for name, df in models.items():
            if name in LAYOUTS:
                store_model(df, name, f"{warehouse}/{layer}/{name}")
            else:
                write_table(df, f"{warehouse}/{layer}/{name}")
        return {name: spark.read.parquet(f"{warehouse}/{layer}/{name}").select(*models[name].columns)
                for name in models}

    reports = []

    def run(layer, models, checks):
        built = build(layer, models)
        rep = union_reports([_checks(m, built[m], *args) for m, args in checks.items()])
        rep = rep.select(F.lit(layer).alias("layer"), "*")
        rows = rep.collect()  # one row per declared check: bounded by the schema, not the data
        reports.extend(rows)
        return built, any(r["failures"] > 0 for r in rows)

    pm = [m.lower() for m in shop.PAYMENT_METHODS]
    prep, failed = run("preparation", {
        "prep_customers": shop.prep_customers(customers), "prep_transactions": shop.prep_transactions(transactions),
        "prep_payments": shop.prep_payments(payments), "prep_products": shop.prep_products(products)}, {
        "prep_customers": (shop.NOT_NULL_COLUMNS["prep_customers"], ["customer_id"]),
        "prep_transactions": (shop.NOT_NULL_COLUMNS["prep_transactions"], ["transaction_id"]),
        "prep_payments": (shop.NOT_NULL_COLUMNS["prep_payments"], ["payment_id"],
                          {"payment_method": shop.PAYMENT_METHODS}),
        "prep_products": (shop.NOT_NULL_COLUMNS["prep_products"],)})
    if not failed:
        core, failed = run("core", {
            "dim_customers": shop.dim_customers(customers), "dim_products": shop.dim_products(products),
            "dim_category": shop.dim_category(products), "fct_transactions": shop.fct_transactions(transactions),
            "fct_payments": shop.fct_payments(payments)}, {
            "dim_customers": ([c for c in shop.CUSTOMER_COLUMNS + ["processed_at"] if c != "address"], ["customer_id"]),
            "dim_products": (["product_id", "product_name", "category_id", "price", "created_at", "updated_at",
                              "processed_at"], ["product_id"]),
            "dim_category": (["category_id", "category_name", "processed_at"], ["category_id"]),
            "fct_transactions": ([c for c in shop.TRANSACTION_COLUMNS + ["processed_at"] if c != "total_amount"],
                                 ["transaction_id"]),
            "fct_payments": ([c for c in shop.PAYMENT_COLUMNS + ["processed_at"] if c != "payment_method"],
                             ["payment_id"], {"payment_method": pm})})
        if not failed:
            run("mart", {
                "customer_segmentation": shop.customer_segmentation(core["dim_customers"], as_of),
                "category_performance_per_age_group": shop.category_performance_per_age_group(
                    core["fct_transactions"], core["dim_products"], core["dim_category"], core["dim_customers"], as_of),
                "payment_behavior_per_age_segment": shop.payment_behavior_per_age_segment(
                    core["fct_payments"], core["fct_transactions"], core["dim_customers"], as_of),
                "top_selling_products_daily": shop.top_selling_products_daily(
                    core["fct_transactions"], core["dim_products"], core["dim_category"])}, {
                "customer_segmentation": (["customer_id", "customer_name", "email", "birth_date", "phone_number",
                                           "join_date", "processed_at"], ["customer_id"],
                                          {"age_group": AGE_GROUPS, "customer_status": CUSTOMER_STATUSES}),
                "category_performance_per_age_group": (["category_name", "processed_at"], [],
                                                       {"age_group": AGE_GROUPS}),
                "payment_behavior_per_age_segment": (["payment_method", "total_payment_count",
                                                      "total_payment_values", "processed_at"], [],
                                                     {"age_group": AGE_GROUPS, "customer_status": CUSTOMER_STATUSES}),
                "top_selling_products_daily": (["product_id", "product_name", "category_name", "snapshot_date",
                                                "total_revenue", "processed_at"],)})
    return spark.createDataFrame(reports, "layer string, model string, column_name string, check_name string, "
                                          "failures bigint")


# ---------------------------------------------------------------- jobs over a data folder

def _upsert_job(spark, data_dir, name):
    key, _ = CHANGE_TABLES[name]
    root = new_run_dir(spark, f"raw-{name}")
    table = change_upsert_backfill(read_table(spark, data_dir, name), key)
    write_table(table, f"{root}/{name}", ["run_date"], [key], rebalance=True)
    return spark.read.parquet(f"{root}/{name}").select(*read_table(spark, data_dir, name).columns)


def run_customers_change_upsert(spark, data_dir):
    return _upsert_job(spark, data_dir, "customers")


def run_transactions_change_upsert(spark, data_dir):
    return _upsert_job(spark, data_dir, "transactions")


def run_payments_change_upsert(spark, data_dir):
    return _upsert_job(spark, data_dir, "payments")


def run_change_window_extract(spark, data_dir, table: str = "payments"):
    """The daily change batches of an operational table, rebuilt from all its landed versions and staged by day."""
    history = read_table(spark, data_dir, table)
    path = f"{new_run_dir(spark, 'change-windows')}/{table}"
    stage_change_windows(daily_changes(history, CHANGE_TABLES[table][0]), path)
    return spark.read.schema(history.schema).parquet(path)


def run_products_catalog_load(spark, data_dir):
    root = new_run_dir(spark, "products")
    table = f"products_{uuid.uuid4().hex[:10]}"
    return load_product_catalog(spark, read_table(spark, data_dir, "products"), table, f"{root}/products")


def run_type_by_suffix(spark, data_dir):
    rows = [(t, c, db) for t in ("customers", "transactions", "payments", "products")
            for c, db in type_by_suffix_rows(read_table(spark, data_dir, t).schema)]
    return spark.createDataFrame(rows, "table_name string, column_name string, db_type string")


def run_operational_db_load(spark, data_dir, url: str | None = None):
    """Load the current rows into the database at ``url``; a local session may use one in memory."""
    if url is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("give the url of a database that all executors reach")
    url = url or f"jdbc:derby:memory:martworks_{uuid.uuid4().hex[:10]};create=true"
    return operational_db_load(spark, *[read_table(spark, data_dir, t) for t in ("customers", "transactions",
                                                                                 "payments")], url)


def run_change_batch_csv_export(spark, data_dir):
    customers = read_table(spark, data_dir, "customers")
    path = f"{new_run_dir(spark, 'customer-batches')}/csv"
    write_batches_csv(customers, path)
    return read_batches_csv(spark, path, customers.schema)


def run_commerce_build_with_checks(spark, data_dir):
    """Merge the change batches into current raw tables, then build and check every layer."""
    raw = [change_upsert_backfill(read_table(spark, data_dir, t), key) for t, (key, _) in CHANGE_TABLES.items()]
    return commerce_build_with_checks(spark, *raw, read_table(spark, data_dir, "products"),
                                      new_run_dir(spark, "shop-warehouse"))


def run_change_batch_null_report(spark, data_dir):
    """Per table and run_date batch, the NULL count of each column the raw schema requires."""
    return reduce(DataFrame.unionByName, [
        batch_null_report(read_table(spark, data_dir, name), required).select(F.lit(name).alias("table_name"), "*")
        for name, (_, required) in CHANGE_TABLES.items()])


# ---------------------------------------------------------------- the daily shop run

def commerce_daily_run(spark: SparkSession, operational: dict, products: DataFrame, start, end,
                       warehouse: str) -> DataFrame:
    """One day of the shop flow: extract the change window, upsert the raw tables, build and check the models.

    Returns the check report of the layered build.
    """
    raw = merge_change_window(spark, operational, start, end, warehouse)
    return commerce_build_with_checks(spark, raw["customers"], raw["transactions"], raw["payments"], products,
                                      f"{warehouse}/models")


def merge_change_window(spark: SparkSession, operational: dict, start, end, warehouse: str) -> dict:
    """Merge the rows changed in a window into the raw tables, and return those by name.

    ``operational`` maps customers, transactions and payments to DataFrames of
    the operational tables (a JDBC source in production). Each table's rows
    with ``start <= updated_at < end`` become the batch of run date ``end``;
    the raw tables are kept in parts by run date under ``warehouse/raw``.
    """
    from martworks.sources.files import extract_changes

    raw = {}
    for name, (key, _) in CHANGE_TABLES.items():
        src = operational[name]
        columns = [c for c in src.columns if c != "run_date"]
        batch = extract_changes(src, columns, start, end)
        root = f"{warehouse}/raw/{name}"
        merge_change_batch(spark, batch, key, root, end.date().isoformat())
        stored = read_parts(spark, root)
        raw[name] = (batch.limit(0) if stored is None else stored).select(*columns, "run_date")
    return raw


def run_commerce_daily_run(spark, data_dir):
    """Store the shop's history, then run its newest day on top: extract, merge, build and check every layer."""
    operational = {name: change_upsert_backfill(read_table(spark, data_dir, name), key)
                   for name, (key, _) in CHANGE_TABLES.items()}
    newest = max((t for df in operational.values() if (t := df.agg(F.max("updated_at")).first()[0])),
                 default=dt.datetime(1970, 1, 1))
    day = dt.datetime.combine(newest.date(), dt.time())
    warehouse = new_run_dir(spark, "shop-daily")
    merge_change_window(spark, operational, dt.datetime(1900, 1, 1), day, warehouse)
    return commerce_daily_run(spark, operational, read_table(spark, data_dir, "products"),
                              day, day + dt.timedelta(days=1), warehouse)
