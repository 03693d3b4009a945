"""Readers and writers of landed files and warehouse tables.

* ``extract_changes``: the daily change window of an operational table
* ``scan_csv`` / ``write_csv``: CSV with a header and quoted multi-line values
* ``scan_documents``: bytes of document files under a period folder
* ``scan_optional_period``: a period folder that may be missing or empty
* ``write_by_month``: one dataset per month, replacing only the months written
* ``TableSpec`` / ``create_table`` / ``append_conformed``: declared warehouse tables
* ``refresh``: expose a model as a view or rebuild it as a table
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.store import completed, path_exists, write_table


# ---------------------------------------------------------------- change extracts

def extract_changes(table: DataFrame, columns: list[str], start: dt.datetime, end: dt.datetime,
                    time_col: str = "updated_at") -> DataFrame:
    """Rows changed in ``[start, end)`` with the declared ``columns`` and ``run_date`` = date of ``end``.

    On a JDBC or Parquet source the window filter and the column list reach the
    scan, so only the window is read.
    """
    window = (F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end))
    return table.where(window).select(*columns, F.lit(end.date() if isinstance(end, dt.datetime) else end)
                                      .cast("date").alias("run_date"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    fetch_size: int = 10_000) -> DataFrame:
    """An operational table over JDBC, read in ``partitions`` parallel ranges when a numeric column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


# ---------------------------------------------------------------- CSV

CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def scan_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """CSV files with a header, read under a declared schema (quoted multi-line values allowed)."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; values with commas, quotes or newlines are quoted, quotes doubled."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


# ---------------------------------------------------------------- documents

def scan_documents(spark: SparkSession, root: str, period: str | None = None, pattern: str = "*.pdf") -> DataFrame:
    """``path, modificationTime, length, content`` of the files matching ``pattern`` under ``root[/period]``.

    Files are read as whole binary values, one row each, spread over tasks by
    Spark's file splitting.
    """
    base = f"{root.rstrip('/')}/{period}" if period else root
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(base))


def scan_optional_period(spark: SparkSession, root: str, period: str) -> DataFrame | None:
    """The Parquet dataset of one period folder, or None when it is missing or holds no rows."""
    path = f"{root.rstrip('/')}/{period}"
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return None if df.isEmpty() else df


# ---------------------------------------------------------------- writers

def write_by_month(df: DataFrame, path: str, month_col: str = "putusan_ym", cluster_by=()) -> None:
    """One folder per month value; rerunning a month replaces that month only."""
    write_table(df, path, [month_col], cluster_by, dynamic=True)


def write_new_periods(df: DataFrame, path: str, period_col: str) -> None:
    """Write whole period partitions; periods not in ``df`` stay as stored."""
    write_table(df, path, [period_col], dynamic=True)


#: Time units by which a declared table may be partitioned, with the type of the column that holds them.
TIME_UNITS = {"hour": "timestamp_ntz", "day": "date", "month": "date", "year": "date"}


@dataclass
class TableSpec:
    """A declared warehouse table: columns (type, required, description), layout and keys.

    ``partition_by`` names columns, or times cut to a unit, such as ``month(created_at)``.
    These are stored in a column of their own, here ``created_at_month``. Partition columns
    come last in the table.
    """

    name: str
    columns: dict
    partition_by: list[str] = field(default_factory=list)
    cluster_by: list[str] = field(default_factory=list)
    dedup_keys: list[str] = field(default_factory=list)

    def time_parts(self) -> dict[str, tuple[str, str]]:
        """Unit and source column of each partition column that is cut from a time."""
        found = [re.fullmatch(rf"({'|'.join(TIME_UNITS)})\((\w+)\)", p) for p in self.partition_by]
        return {f"{m[2]}_{m[1]}": (m[1], m[2]) for m in found if m}

    def partition_columns(self) -> list[str]:
        cut = {f"{unit}({source})": name for name, (unit, source) in self.time_parts().items()}
        return [cut.get(p, p) for p in self.partition_by]

    def ddl(self, location: str) -> str:
        declared = self.columns | {name: (TIME_UNITS[unit], False, f"{unit.capitalize()} of {source}")
                                   for name, (unit, source) in self.time_parts().items()}
        texts = {c: doc.replace("\\", "\\\\").replace("'", "\\'") for c, (_, _, doc) in declared.items()}
        cols = ", ".join(f"`{c}` {t.upper()}{' NOT NULL' if req else ''} COMMENT '{texts[c]}'"
                         for c, (t, req, _) in declared.items())
        part = f" PARTITIONED BY ({', '.join(self.partition_columns())})" if self.partition_by else ""
        return f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet{part} LOCATION '{location}'"


def create_table(spark: SparkSession, spec: TableSpec, location: str) -> None:
    """Create the table with column descriptions if it does not exist."""
    spark.sql(spec.ddl(location))


def conform_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns cast and ordered as declared; a NULL in a required column fails the write."""
    out = []
    for c, (t, required, _) in spec.columns.items():
        v: Column = F.col(c).cast(t)
        if required:
            v = F.coalesce(v, F.raise_error(F.lit(f"NULL in required column {c}")).cast(t))
        out.append(v.alias(c))
    rows = df.select(*out).withColumns({name: F.date_trunc(unit, source).cast(TIME_UNITS[unit])
                                        for name, (unit, source) in spec.time_parts().items()})
    last = spec.partition_columns()
    return rows.select(*[c for c in rows.columns if c not in last], *last)


def append_conformed(spark: SparkSession, df: DataFrame, spec: TableSpec, location: str) -> None:
    """Create the table if needed and append ``df`` under its declared schema, sorted by its cluster keys."""
    create_table(spark, spec, location)
    rows = conform_to(df, spec)
    if spec.partition_by or spec.cluster_by:
        rows = rows.sortWithinPartitions(*spec.partition_columns(), *spec.cluster_by)
    rows.write.mode("append").insertInto(spec.name)


def column_descriptions(df: DataFrame) -> dict[str, str]:
    """The description of each column that has one."""
    return {f.name: f.metadata["comment"] for f in df.schema.fields if f.metadata.get("comment")}


def describe(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """Give columns a description, which Parquet files keep; names that ``df`` lacks are ignored."""
    for f in df.schema.fields:
        if f.name in descriptions:
            df = df.withMetadata(f.name, {**f.metadata, "comment": descriptions[f.name]})
    return df


def refresh(df: DataFrame, name: str, materialized: str = "view", location: str | None = None,
            descriptions: dict[str, str] | None = None) -> DataFrame:
    """Expose a model as a temporary view, or rebuild it whole as a table at ``location``.

    A table keeps the column descriptions it had, unless ``descriptions`` or ``df`` has others.
    """
    spark = df.sparkSession
    if materialized == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if location is None:
        raise ValueError("a table needs a location")
    known = column_descriptions(spark.read.parquet(location)) if completed(spark, location) else {}
    write_table(describe(df, known | column_descriptions(df) | (descriptions or {})), location)
    spark.read.parquet(location).createOrReplaceTempView(name)
    return spark.table(name)
