"""Online-shop warehouse: prepared views, star schema, marts and checks.

Inputs are the daily change extracts ``customers``, ``transactions`` and
``payments`` (one batch per ``run_date``) and the product list ``products``.

Model functions take DataFrames and return DataFrames; the job functions at the
bottom of the module take ``(spark, data_dir)`` and read the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions import age_group, normalize_phone, tenure_status
from martworks.operators.incremental import latest_per_key_across_batches, merge_since
from martworks.operators.history import equal_runs
from martworks.operators.quality import (
    check_accepted, check_foreign_key, check_not_null, check_unique, union_reports,
)
from martworks.operators.relational import bounded_broadcast, first_per_key, high_watermark
from martworks.session import materialize, new_run_dir
from martworks.sources.parts import merge_parts, read_parts, replace_parts
from martworks.tables import read_table

# Run date the marts are computed as of, unless a caller passes its own.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Batch boundary of the incremental examples: batches before it form the first build.
DEFAULT_CUT = dt.date(2025, 7, 1)
# Payment methods the operational system emits.
PAYMENT_METHODS = ["E_WALLET", "BANK_TRANSFER", "CREDIT_CARD", "CASH_ON_DELIVERY"]

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "birth_date", "phone_number", "address",
                    "join_date", "created_at", "updated_at"]
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "product_id", "unit_price", "quantity",
                       "total_amount", "created_at", "updated_at"]
#: What makes two versions of a customer different states.
STATE_COLUMNS = ["customer_name", "email", "birth_date", "phone_number", "address", "join_date"]
#: What daily product revenue is compared by.
REVENUE_KEY = ["product_id", "category_name", "snapshot_date"]
PAYMENT_COLUMNS = ["payment_id", "transaction_id", "amount", "payment_method", "created_at", "updated_at"]


def processed_at() -> Column:
    """Build time of a model (one value per query)."""
    return F.current_timestamp().alias("processed_at")


# ---------------------------------------------------------------- prepared views

def prep_customers(customers: DataFrame) -> DataFrame:
    """Raw customers renamed, with normalised phone numbers; one row per input row."""
    return customers.select(
        "customer_id", F.col("name").alias("customer_name"), "email",
        F.col("birthday").alias("birth_date"), normalize_phone("phone_number").alias("phone_number"),
        "address", "join_date", "created_at", "updated_at", "run_date")


def prep_transactions(transactions: DataFrame) -> DataFrame:
    """Raw transactions with ``trx_id`` renamed ``transaction_id``; a quantity that is no number is NULL."""
    return transactions.select(
        F.col("trx_id").alias("transaction_id"), "customer_id", "product_id", "unit_price",
        F.col("quantity").try_cast("bigint").alias("quantity"), "total_amount", "created_at", "updated_at",
        "run_date")


def prep_payments(payments: DataFrame) -> DataFrame:
    """Raw payments with ``trx_id`` renamed ``transaction_id``; methods untouched."""
    return payments.select("payment_id", F.col("trx_id").alias("transaction_id"), "amount",
                           "payment_method", "created_at", "updated_at", "run_date")


def prep_products(products: DataFrame) -> DataFrame:
    """The product list with its seven declared columns; a price that is no number is NULL."""
    return products.select("product_id", "product_name", "category_id", "category_name",
                           F.col("price").try_cast("double").alias("price"), "created_at", "updated_at")


# ---------------------------------------------------------------- core layer

def current_rows(batches: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """The current row per key of a change extract: greatest run_date, then greatest updated_at.

    ``keep`` names the columns to return besides the key, by default all. The current-row
    selection is an aggregate, which Catalyst cannot prune through, so callers that need a
    few columns pass them here.
    """
    return latest_per_key_across_batches(batches, [key], "run_date", "updated_at", keep)


# Raw names of renamed model columns.
_RAW_NAMES = {"customer_name": "name", "birth_date": "birthday", "transaction_id": "trx_id"}


def _raw(columns) -> list[str]:
    return [_RAW_NAMES.get(c, c) for c in columns]


def dim_customers(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Type-1 customer dimension: one current row per customer (``columns`` narrows it)."""
    if columns is None:
        return prep_customers(current_rows(customers, "customer_id")).select(*CUSTOMER_COLUMNS, processed_at())
    cur = current_rows(customers, "customer_id", _raw(columns))
    named = {"customer_id": F.col("customer_id"), "customer_name": F.col("name"), "birth_date": F.col("birthday"),
             "phone_number": normalize_phone("phone_number")}
    return cur.select(*[named.get(c, F.col(c)).alias(c) for c in dict.fromkeys(["customer_id", *columns])])


def dim_products(products: DataFrame) -> DataFrame:
    """Latest version of each product, without the category name."""
    latest = first_per_key(prep_products(products), ["product_id"], [("updated_at", "desc")])
    return latest.select("product_id", "product_name", "category_id", "price", "created_at",
                         "updated_at", processed_at())


def dim_category(products: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name) pairs over all product versions."""
    return (prep_products(products).select("category_id", "category_name").distinct()
            .select("category_id", "category_name", processed_at()))


def fct_transactions(transactions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per transaction (``columns`` narrows it)."""
    if columns is None:
        return (prep_transactions(current_rows(transactions, "trx_id"))
                .select(*TRANSACTION_COLUMNS, processed_at()))
    cur = current_rows(transactions, "trx_id", _raw(columns))
    return cur.select(*[(F.col("trx_id") if c == "transaction_id" else F.col(c)).alias(c)
                        for c in dict.fromkeys(["transaction_id", *columns])])


def fct_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per payment, method lower-cased, not trimmed (``columns`` narrows it)."""
    if columns is None:
        cur = prep_payments(current_rows(payments, "payment_id"))
        return cur.withColumn("payment_method", F.lower("payment_method")).select(*PAYMENT_COLUMNS, processed_at())
    cur = current_rows(payments, "payment_id", _raw(columns))
    named = {"transaction_id": F.col("trx_id"), "payment_method": F.lower("payment_method")}
    return cur.select(*[named.get(c, F.col(c)).alias(c) for c in dict.fromkeys(["payment_id", *columns])])


def fct_transactions_incremental(transactions: DataFrame, cut=DEFAULT_CUT) -> DataFrame:
    """A first build from batches before ``cut``, then one merge of rows at or after its watermark."""
    first = fct_transactions(transactions.where(F.col("run_date") < F.lit(cut)))
    source = fct_transactions(transactions)
    return merge_since(first, source, ["transaction_id"], "updated_at", inclusive=True)


# ---------------------------------------------------------------- marts

def _product_categories(dim_prod: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Products joined to every name of their category (a bounded lookup, broadcast when small).

    One size check covers the joined lookup; the join of the two dimensions is
    left to the planner, since both sides are small whenever the result is.
    """
    cats = dim_cat.select("category_id", "category_name")
    return bounded_broadcast(dim_prod.select("product_id", "product_name", "category_id").join(cats, "category_id"))


def customer_segmentation(dim_cust: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age band and tenure band of each current customer as of ``as_of``."""
    return dim_cust.select(
        "customer_id", "customer_name", "email", "birth_date", "phone_number", "join_date",
        age_group("birth_date", as_of).alias("age_group"),
        tenure_status("join_date", as_of).alias("customer_status"), "updated_at", processed_at())


def category_performance_per_age_group(fct_tx: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame,
                                       dim_cust: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue per age band and category name, largest first.

    Transactions are summed per (customer, category) before the customer join,
    so a heavy buyer reaches the join as a few rows.
    """
    lines = fct_tx.select("customer_id", "product_id", "total_amount").join(
        _product_categories(dim_prod, dim_cat).select("product_id", "category_name"), "product_id")
    per_customer = lines.groupBy("customer_id", "category_name").agg(F.sum("total_amount").alias("revenue"))
    bands = dim_cust.select("customer_id", age_group("birth_date", as_of).alias("age_group"))
    return (per_customer.join(bands, "customer_id")
            .groupBy("age_group", "category_name").agg(F.sum("revenue").alias("total_revenue"))
            .select("age_group", "category_name", "total_revenue", processed_at())
            .orderBy(F.desc_nulls_last("total_revenue"), "age_group", "category_name"))


def payment_behavior_per_age_segment(fct_pay: DataFrame, fct_tx: DataFrame, dim_cust: DataFrame,
                                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per age band and tenure band, the payment method with the greatest paid value.

    Ties go to the method first in ascending order, NULL last.
    """
    paid = fct_pay.select("transaction_id", "payment_method", "amount").join(
        fct_tx.select("transaction_id", "customer_id"), "transaction_id")
    per_customer = paid.groupBy("customer_id", "payment_method").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    bands = dim_cust.select("customer_id", age_group("birth_date", as_of).alias("age_group"),
                            tenure_status("join_date", as_of).alias("customer_status"))
    grouped = (per_customer.join(bands, "customer_id")
               .groupBy("age_group", "customer_status", "payment_method")
               .agg(F.sum("n").alias("total_payment_count"), F.sum("v").alias("total_payment_values")))
    best = first_per_key(grouped, ["age_group", "customer_status"],
                         [("total_payment_values", "desc"), ("payment_method", "asc")])
    return best.select("age_group", "customer_status", "payment_method",
                       F.col("total_payment_count").cast("bigint").alias("total_payment_count"),
                       "total_payment_values", processed_at())


def top_selling_products_daily(fct_tx: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Daily revenue per product with its name and category (no ranking)."""
    return _daily_product_revenue(fct_tx, _product_categories(dim_prod, dim_cat))


def _daily_product_revenue(fct_tx: DataFrame, lookup: DataFrame) -> DataFrame:
    lines = fct_tx.select("product_id", F.to_date("created_at").alias("snapshot_date"), "total_amount")
    return (lines.join(lookup, "product_id")
            .groupBy("product_id", "product_name", "category_name", "snapshot_date")
            .agg(F.sum("total_amount").alias("total_revenue"))
            .select("product_id", "product_name", "category_name", "snapshot_date", "total_revenue",
                    processed_at()))


def top_selling_products_daily_append(transactions: DataFrame, products: DataFrame,
                                      cut=DEFAULT_CUT) -> DataFrame:
    """A first build from batches before ``cut``, then only days after its last stored day."""
    lookup = _product_categories(dim_products(products), dim_category(products))
    stored = _daily_product_revenue(fct_transactions(transactions.where(F.col("run_date") < F.lit(cut))), lookup)
    last_day = high_watermark(stored, "snapshot_date")
    new = _daily_product_revenue(fct_transactions(transactions), lookup)
    if last_day is not None:
        new = new.where(F.col("snapshot_date") > F.lit(last_day))
    return stored.unionByName(new)


def revenue_differences(stored: DataFrame, full: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Where stored daily product revenue differs from its recomputation ``full``.

    ``problem`` is 'missing' for a product and day that only ``full`` has, 'extra' for one that
    only ``stored`` has, and 'changed' where the revenues differ by more than ``tolerance``
    or just one is NULL. Both sides are grouped together, so rows meet in one shuffle.
    """
    sides = [df.select(*REVENUE_KEY, "total_revenue", F.lit(name).alias("_side"))
             for df, name in ((stored, "stored"), (full, "full"))]
    on = {name: F.col("_side") == name for name in ("stored", "full")}
    both = sides[0].unionByName(sides[1]).groupBy(*REVENUE_KEY).agg(
        *[F.sum(F.when(side, F.col("total_revenue"))).alias(f"{name}_revenue") for name, side in on.items()],
        *[F.max(side).alias(f"_{name}") for name, side in on.items()])
    apart = F.abs(F.col("stored_revenue") - F.col("full_revenue")) > tolerance
    one_null = F.col("stored_revenue").isNull() != F.col("full_revenue").isNull()
    problem = F.when(~F.col("_stored"), "missing").when(~F.col("_full"), "extra").when(one_null | apart, "changed")
    return both.select(*REVENUE_KEY, "stored_revenue", "full_revenue", problem.alias("problem")).where("problem is not null")


def repair_daily_revenue(spark, full: DataFrame, root: str) -> DataFrame:
    """Replace the stored days at ``root`` that differ from ``full``, and return the differences found.

    The table is kept in parts by ``snapshot_date``; right days keep their files.
    """
    stored = read_parts(spark, root)
    found = materialize(revenue_differences(full.limit(0) if stored is None else stored, full))
    days = [str(r[0]) for r in found.select("snapshot_date").distinct().collect()]
    replace_parts(spark, full, days, root, "snapshot_date")
    return found


def customer_history(customers: DataFrame) -> DataFrame:
    """Every state of each customer with the time span in which it held; the last one is current.

    Versions that differ in no value of :data:`STATE_COLUMNS` are one state. A state's span
    ends where the next one begins, so spans neither overlap nor leave gaps.
    """
    versions = prep_customers(first_per_key(customers, ["customer_id", "updated_at"], [("run_date", "desc")]))
    states = equal_runs(versions, ["customer_id"], [F.col("updated_at")], STATE_COLUMNS).where("changed")
    end = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    return states.select("customer_id", *STATE_COLUMNS, F.col("updated_at").alias("valid_from"), end.alias("valid_to"),
                         end.isNull().alias("is_current"))


def customer_lifetime_value(dim_cust: DataFrame, fct_tx: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and first/last purchase per current customer."""
    per_customer = fct_tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("valued"), F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"))
    joined = dim_cust.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.when(F.col("valued") > 0, F.col("revenue") / F.col("valued")).alias("avg_order"),
        "first_purchase", "last_purchase")


def approx_distinct_payers_daily(fct_pay: DataFrame, fct_tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per payment day (HyperLogLog++, relative error ``rsd``)."""
    joined = fct_pay.select("transaction_id", F.to_date("created_at").alias("day")).join(
        fct_tx.select("transaction_id", "customer_id"), "transaction_id")
    return joined.groupBy("day").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("payers"))


def priced_order_lines(fct_tx: DataFrame, products: DataFrame) -> DataFrame:
    """Price each current transaction from the product list and flag totals that differ.

    The list price is that of the latest product version not after the
    transaction's creation, else of the earliest version. Versions are gathered
    per product into a sorted array and broadcast once the number of versions
    is checked, so pricing is a map-side join followed by array lookups and
    transactions are not shuffled again.
    """
    listed = prep_products(products).select("product_id", "updated_at", "price")
    versions = (listed.groupBy("product_id")
                .agg(F.array_sort(F.collect_list(F.struct("updated_at", "price"))).alias("versions")))
    tx = fct_tx.select(F.col("transaction_id").alias("trx_id"), "product_id", "quantity",
                       "total_amount", "created_at")
    joined = tx.join(bounded_broadcast(versions, measure=listed), "product_id", "left")
    eligible = F.filter("versions", lambda v: v["updated_at"] <= F.col("created_at"))
    price = F.when(F.size(eligible) > 0, F.element_at(eligible, -1)["price"]).otherwise(
        F.get("versions", 0)["price"])
    priced = joined.select("trx_id", "product_id", "quantity", price.alias("list_price"),
                           F.col("total_amount").alias("recorded_total"))
    line_total = F.col("list_price") * F.col("quantity")
    return priced.select(
        "trx_id", "product_id", "quantity", "list_price", line_total.alias("line_total"), "recorded_total",
        (line_total.isNull() | F.col("recorded_total").isNull()
         | (F.abs(line_total - F.col("recorded_total")) > 0.005)).alias("differs"))


def payment_reconciliation(fct_tx: DataFrame, fct_pay: DataFrame) -> DataFrame:
    """Each transaction's total against the sum of its payments, classified."""
    paid = fct_pay.groupBy("transaction_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payment_count"))
    tx = fct_tx.select("transaction_id", F.col("total_amount").alias("total"), F.lit(True).alias("_known"))
    joined = tx.join(paid, "transaction_id", "full")
    paid_v = F.coalesce("paid", F.lit(0.0))
    count_v = F.coalesce("payment_count", F.lit(0)).cast("bigint")
    status = (F.when(F.col("_known").isNull(), "unknown_transaction")
              .when(F.col("total").isNull(), "no_total")
              .when(count_v == 0, "unpaid")
              .when(F.abs(paid_v - F.col("total")) <= 0.01, "match")
              .when(paid_v < F.col("total"), "short")
              .otherwise("over"))
    return joined.select("transaction_id", "total", paid_v.alias("paid"), count_v.alias("payment_count"),
                         status.alias("status"))


# ---------------------------------------------------------------- checks

# Columns the prepared views declare not-null.
NOT_NULL_COLUMNS = {
    "prep_customers": [c for c in CUSTOMER_COLUMNS + ["run_date"] if c != "address"],
    "prep_transactions": TRANSACTION_COLUMNS + ["run_date"],
    "prep_payments": [c for c in PAYMENT_COLUMNS + ["run_date"] if c != "payment_method"],
    "prep_products": ["product_id", "product_name", "category_id", "category_name", "price",
                      "created_at", "updated_at"],
}


def check_not_null_report(customers, transactions, payments, products) -> DataFrame:
    views = {"prep_customers": prep_customers(customers), "prep_transactions": prep_transactions(transactions),
             "prep_payments": prep_payments(payments), "prep_products": prep_products(products)}
    return union_reports([check_not_null(views[m], m, cols) for m, cols in NOT_NULL_COLUMNS.items()])


def check_unique_report(customers, transactions, payments, products) -> DataFrame:
    return union_reports([
        check_unique(prep_customers(customers), "prep_customers", "customer_id"),
        check_unique(prep_transactions(transactions), "prep_transactions", "transaction_id"),
        check_unique(prep_payments(payments), "prep_payments", "payment_id"),
        check_unique(dim_category(products), "dim_category", "category_id"),
    ])


def check_accepted_values_report(payments: DataFrame) -> DataFrame:
    return union_reports([
        check_accepted(prep_payments(payments), "prep_payments", "payment_method", PAYMENT_METHODS),
        check_accepted(fct_payments(payments), "fct_payments", "payment_method",
                       [m.lower() for m in PAYMENT_METHODS]),
    ])


def orphan_foreign_keys(customers, products, transactions, payments) -> DataFrame:
    return union_reports([
        check_foreign_key(transactions, "transactions.customer_id", "customer_id",
                          customers, "customers.customer_id", "customer_id"),
        check_foreign_key(transactions, "transactions.product_id", "product_id",
                          products, "products.product_id", "product_id"),
        check_foreign_key(payments, "payments.trx_id", "trx_id",
                          transactions, "transactions.trx_id", "trx_id"),
    ])


def primary_key_violations(batches: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys of each run_date batch that a primary key would refuse.

    Reasons: ``null`` (key NULL), ``repeated`` (on two or more rows of the batch)
    and ``stored`` (present in an earlier batch); a key can have both of the
    last two. Rows are first counted per (key, batch) with a map-side combine,
    so a hot key reaches the later steps as one row per batch. The earliest
    batch of each key then comes from a window over those rows, so the table
    is scanned once and shuffled twice.
    """
    counted = batches.groupBy("run_date", F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    first_run = F.min("run_date").over(Window.partitionBy("key_value"))
    keyed = F.col("key_value").isNotNull()
    reasons = F.filter(F.array(
        F.when(~keyed, F.lit("null")),
        F.when(keyed & (F.col("rows") > 1), F.lit("repeated")),
        F.when(keyed & (F.col("run_date") > F.col("first_run")), F.lit("stored"))), lambda r: r.isNotNull())
    out = counted.select("run_date", "key_value", "rows", first_run.alias("first_run"))
    return out.select(F.lit(table_name).alias("table_name"), "run_date",
                      F.col("key_value").cast("string").alias("key_value"), F.explode(reasons).alias("reason"),
                      F.col("rows").cast("bigint").alias("rows"))


def normalize_phone_numbers(customers: DataFrame) -> DataFrame:
    """Every distinct raw phone value (NULL included), its normalised form and its row count."""
    counted = customers.groupBy(F.col("phone_number").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", normalize_phone("raw").alias("normalised"), "rows")


# ---------------------------------------------------------------- replays

def customers_daily_replay(customers: DataFrame) -> DataFrame:
    """Final customer dimension of a day-by-day replay: raw upsert, then a watermark merge.

    On date D the dimension takes the raw rows with ``updated_at`` at or after
    W(D-1), its greatest ``updated_at`` so far. W(D-1) equals the greatest
    ``updated_at`` of all batches before D, and a key's raw row only changes on
    the dates its batch arrives. So the final row of a key is the newest-in-batch
    row of the last batch whose row passed the watermark of its date. This is
    computed in one pass: per-date maxima (one row per date) and a running max
    give the watermarks, which are joined to the per-batch rows.
    """
    per_batch = first_per_key(customers, ["customer_id", "run_date"], [("updated_at", "desc")])
    # A batch's newest row per customer holds the batch's greatest updated_at, so the
    # batch maxima come from the reduced rows, not from a second scan of the input.
    daily_max = per_batch.groupBy("run_date").agg(F.max("updated_at").alias("day_max"))
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = daily_max.select("run_date", F.max("day_max").over(w).alias("mark"))
    passed = (per_batch.join(F.broadcast(marks), "run_date")
              .where(F.col("mark").isNull() | (F.col("updated_at") >= F.col("mark"))))
    final = first_per_key(passed.drop("mark"), ["customer_id"], [("run_date", "desc")])
    return prep_customers(final).select(*CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- jobs over a data folder

def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_prep_customers(spark, data_dir):
    return prep_customers(_t(spark, data_dir, "customers"))


def run_prep_transactions(spark, data_dir):
    return prep_transactions(_t(spark, data_dir, "transactions"))


def run_prep_payments(spark, data_dir):
    return prep_payments(_t(spark, data_dir, "payments"))


def run_prep_products(spark, data_dir):
    return prep_products(_t(spark, data_dir, "products"))


def run_dim_customers(spark, data_dir):
    return dim_customers(_t(spark, data_dir, "customers"))


def run_dim_products(spark, data_dir):
    return dim_products(_t(spark, data_dir, "products"))


def run_dim_category(spark, data_dir):
    return dim_category(_t(spark, data_dir, "products"))


def run_fct_transactions(spark, data_dir):
    return fct_transactions(_t(spark, data_dir, "transactions"))


def run_fct_payments(spark, data_dir):
    return fct_payments(_t(spark, data_dir, "payments"))


def run_fct_transactions_incremental(spark, data_dir, cut=DEFAULT_CUT):
    return fct_transactions_incremental(_t(spark, data_dir, "transactions"), cut)


def run_customer_segmentation(spark, data_dir, as_of=DEFAULT_AS_OF):
    return customer_segmentation(dim_customers(_t(spark, data_dir, "customers")), as_of)


def run_category_performance_per_age_group(spark, data_dir, as_of=DEFAULT_AS_OF):
    products = _t(spark, data_dir, "products")
    return category_performance_per_age_group(
        fct_transactions(_t(spark, data_dir, "transactions"), ["customer_id", "product_id", "total_amount"]),
        dim_products(products), dim_category(products),
        dim_customers(_t(spark, data_dir, "customers"), ["birth_date"]), as_of)


def run_payment_behavior_per_age_segment(spark, data_dir, as_of=DEFAULT_AS_OF):
    return payment_behavior_per_age_segment(
        fct_payments(_t(spark, data_dir, "payments"), ["transaction_id", "payment_method", "amount"]),
        fct_transactions(_t(spark, data_dir, "transactions"), ["customer_id"]),
        dim_customers(_t(spark, data_dir, "customers"), ["birth_date", "join_date"]), as_of)


def run_top_selling_products_daily(spark, data_dir):
    products = _t(spark, data_dir, "products")
    return top_selling_products_daily(
        fct_transactions(_t(spark, data_dir, "transactions"), ["product_id", "created_at", "total_amount"]),
        dim_products(products), dim_category(products))


def run_top_selling_products_daily_append(spark, data_dir, cut=DEFAULT_CUT):
    return top_selling_products_daily_append(_t(spark, data_dir, "transactions"),
                                             _t(spark, data_dir, "products"), cut)


def run_daily_revenue_repair(spark, data_dir, cut=DEFAULT_CUT):
    """Store daily product revenue as the append-only load leaves it, repair its wrong days and report them."""
    root = f"{new_run_dir(spark, 'daily-revenue')}/top_selling_products_daily"
    merge_parts(spark, run_top_selling_products_daily_append(spark, data_dir, cut), ["snapshot_date"], root, "snapshot_date")
    return repair_daily_revenue(spark, run_top_selling_products_daily(spark, data_dir), root)


def run_customer_history(spark, data_dir):
    """All states that customers have had, from every landed change batch."""
    return customer_history(_t(spark, data_dir, "customers"))


def run_customer_lifetime_value(spark, data_dir):
    return customer_lifetime_value(
        dim_customers(_t(spark, data_dir, "customers"), []),
        fct_transactions(_t(spark, data_dir, "transactions"), ["customer_id", "total_amount", "created_at"]))


def run_approx_distinct_payers_daily(spark, data_dir):
    return approx_distinct_payers_daily(
        fct_payments(_t(spark, data_dir, "payments"), ["transaction_id", "created_at"]),
        fct_transactions(_t(spark, data_dir, "transactions"), ["customer_id"]))


def run_priced_order_lines(spark, data_dir):
    return priced_order_lines(
        fct_transactions(_t(spark, data_dir, "transactions"), ["product_id", "quantity", "total_amount", "created_at"]),
        _t(spark, data_dir, "products"))


def run_payment_reconciliation(spark, data_dir):
    return payment_reconciliation(fct_transactions(_t(spark, data_dir, "transactions"), ["total_amount"]),
                                  fct_payments(_t(spark, data_dir, "payments"), ["transaction_id", "amount"]))


def _shop(spark, data_dir):
    return [_t(spark, data_dir, n) for n in ("customers", "transactions", "payments", "products")]


def run_check_not_null_report(spark, data_dir):
    return check_not_null_report(*_shop(spark, data_dir))


def run_check_unique_report(spark, data_dir):
    return check_unique_report(*_shop(spark, data_dir))


def run_check_accepted_values_report(spark, data_dir):
    return check_accepted_values_report(_t(spark, data_dir, "payments"))


def run_orphan_foreign_keys(spark, data_dir):
    c, t, p, pr = _shop(spark, data_dir)
    return orphan_foreign_keys(c, pr, t, p)


def run_primary_key_violations(spark, data_dir):
    return reduce(DataFrame.unionByName, [
        primary_key_violations(_t(spark, data_dir, "customers"), "customers", "customer_id"),
        primary_key_violations(_t(spark, data_dir, "transactions"), "transactions", "trx_id"),
        primary_key_violations(_t(spark, data_dir, "payments"), "payments", "payment_id"),
    ])


def run_normalize_phone_numbers(spark, data_dir):
    return normalize_phone_numbers(_t(spark, data_dir, "customers"))


def run_customers_daily_replay(spark, data_dir):
    return customers_daily_replay(_t(spark, data_dir, "customers"))
