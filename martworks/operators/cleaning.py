"""Cleaning of monthly cab-trip files.

Every step is a narrow projection or filter, so the whole cleaning of a file
fuses into one shuffle-free stage.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Original trip-file id columns and their warehouse names.
ID_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
# Columns the warehouse does not keep.
UNUSED_COLUMNS = ["ehail_fee", "store_and_fwd_flag"]
# Codes used when a trip has none: rate code 99 (unknown), payment 5 (unknown), street hail.
CODE_DEFAULTS = {"ratecode_id": 99, "payment_type": 5, "trip_type": 1}
# Columns that must be positive for a trip to be kept.
POSITIVE_COLUMNS = ["fare_amount", "total_amount", "trip_distance"]
# Column added to the files in 2025; older files get it as NULL.
LATE_COLUMNS = {"cbd_congestion_fee": "double"}


def normalize_columns(df: DataFrame, renames: Mapping[str, str] = ID_RENAMES) -> DataFrame:
    """Lower-case and strip column names, then apply ``renames``."""
    lowered = df.toDF(*[c.strip().lower() for c in df.columns])
    present = {k: v for k, v in renames.items() if k in lowered.columns}
    return lowered.withColumnsRenamed(present)


def drop_columns(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*columns)


def align_schema(df: DataFrame, columns: Mapping[str, str] = LATE_COLUMNS) -> DataFrame:
    """Add each missing column of ``columns`` as a typed NULL."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = CODE_DEFAULTS) -> DataFrame:
    """Replace missing values (NULL or NaN) of the present columns with defaults."""
    fills = {}
    for c, v in defaults.items():
        if c in df.columns:
            dtype = df.schema[c].dataType
            fills[c] = F.when(_missing(F.col(c), dtype), F.lit(v).cast(dtype)).otherwise(F.col(c))
    return df.withColumns(fills) if fills else df


def coerce_by_suffix(df: DataFrame, suffixes: Sequence[str] = ("_count", "_type"),
                     to: str = "int") -> DataFrame:
    """Columns ending in one of ``suffixes`` become integers; unusable values become NULL."""
    targets = [c for c in df.columns if any(c.endswith(s) for s in suffixes)]
    return df.withColumns({c: F.col(c).try_cast("double").try_cast(to) for c in targets})


def valid_trips(df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows whose ``columns`` are all > 0; NULL and NaN fail (Spark orders NaN above all)."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) > 0)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


# Column order of a cleaned trip file.
CLEAN_COLUMNS = [
    ("vendor_id", "bigint"), ("lpep_pickup_datetime", None), ("lpep_dropoff_datetime", None),
    ("ratecode_id", "bigint"), ("pu_location_id", "bigint"), ("do_location_id", "bigint"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("payment_type", "int"), ("trip_type", "int"), ("congestion_surcharge", "double"),
    ("cbd_congestion_fee", "double"),
]


def clean_trip_file(df: DataFrame, period: Column) -> DataFrame:
    """Apply the full cleaning of one trip file and stamp its ``data_period``."""
    out = normalize_columns(df)
    out = drop_columns(out)
    out = align_schema(out)
    out = fill_defaults(out)
    out = coerce_by_suffix(out)
    out = valid_trips(out)
    cols = [(F.col(c).cast(t) if t else F.col(c)).alias(c) for c, t in CLEAN_COLUMNS]
    return out.select(*cols, period.alias("data_period"))
