"""Writing warehouse tables as partitioned Parquet folders.

Tables are laid out by a partition column (a day or month) and sorted by their
cluster keys within each file, so readers prune partitions and skip row groups
through Parquet statistics.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per output file: keeps files near a few hundred MB on wide tables.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), mode: str = "overwrite",
                dynamic: bool = False, rebalance: bool = False) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by`` and sorted by ``cluster_by``.

    With ``dynamic`` only the partitions present in ``df`` are replaced; an empty
    ``df`` then leaves the table as it was. With ``rebalance`` the rows are first
    regrouped by the partition columns (adaptive execution splits a large
    partition value over several tasks and merges small ones), so a table with
    many partition values gets a few files per value instead of one per value
    and input task; this costs a shuffle, so it is for full rebuilds.
    """
    out = df
    if rebalance and partition_by:
        out = out.hint("rebalance", *partition_by)
    if partition_by or cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    writer = (out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    # Explicit either way, so a session default cannot turn a full rewrite into a partial one.
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_day(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Add the day of a timestamp as a partition column (``<column>_day`` by default)."""
    return df.withColumn(name or f"{column}_day", F.to_date(F.col(column)))


def with_month(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Add the first day of the month of ``column`` as a partition column."""
    return df.withColumn(name or f"{column}_month", F.trunc(F.col(column), "month"))


def read_stored(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (Hadoop API, any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was fully written (its commit marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version of a versioned table, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("version="))
    for name in reversed(names):
        if completed(spark, f"{table_root}/{name}"):
            return f"{table_root}/{name}"
    return None


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created in this run (staging data)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
