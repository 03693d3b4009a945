"""Storage layout of each warehouse model: partition column and cluster keys.

Partition columns are derived (day or month of a time column) and added as
``<column>_day`` / ``<column>_month`` when the model stores its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.sources.store import write_table

# model: (partition source column, unit, cluster keys)
LAYOUTS = {
    "dim_customers": ("updated_at", "day", ["customer_id"]),
    "dim_products": ("updated_at", "day", ["product_id"]),
    "fct_transactions": ("updated_at", "day", ["product_id"]),
    "fct_payments": ("updated_at", "day", ["payment_method"]),
    "customer_segmentation": ("updated_at", "day", ["customer_id", "age_group", "customer_status"]),
    "top_selling_products_daily": ("snapshot_date", None, ["product_id"]),
    "raw_customers": ("run_date", None, ["customer_id", "email"]),
    "raw_transactions": ("run_date", None, ["customer_id", "trx_id"]),
    "raw_payments": ("run_date", None, ["payment_id", "trx_id"]),
    "raw_trips": ("data_period", None, ["run_date", "vendor_id", "payment_type", "pu_location_id"]),
    "fct_trips": ("data_period", None, ["vendor_id", "run_date", "payment_id"]),
    "vendor_performance_monthly": ("data_period", None, ["vendor_id"]),
    "top_3_zone_performance": ("data_period", None, ["borough", "zone"]),
    "lending_statistics": ("data_period", None, []),
    "case_details": ("tanggal_dibacakan", "month", ["nomor_putusan", "putusan_ym"]),
    "prep_case_details": ("tanggal_dibacakan", "month", ["nomor_putusan"]),
    "prep_pdf_details": ("putusan_ym", "month", ["nomor_putusan"]),
    "payment_status": ("ingestion_time", "day", ["status", "payment_id"]),
}


def with_partition(df: DataFrame, model: str) -> tuple[DataFrame, list[str], list[str]]:
    """``df`` with its partition column added, the partition columns and the cluster keys."""
    source, unit, cluster = LAYOUTS[model]
    if unit is None:
        return df, [source], cluster
    name = f"{source}_{unit}"
    value = F.to_date(F.col(source)) if unit == "day" else F.trunc(F.col(source), "month")
    return df.withColumn(name, value), [name], cluster


def store_model(df: DataFrame, model: str, path: str, dynamic: bool = False) -> None:
    """Write a model's table in its declared layout (whole table, or only the partitions in ``df``).

    A whole-table write spans many days or months, so its rows are regrouped by
    partition value first to keep the file count near one per value.
    """
    out, parts, cluster = with_partition(df, model)
    write_table(out, path, parts, cluster, dynamic=dynamic, rebalance=not dynamic)
