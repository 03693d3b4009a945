"""Stored tables that a merge rewrites only where it changes them.

A table's rows lie in one folder per value of its part column (a day or a month). Each
merge writes new folders for the parts it changes and then a small list of all current
folders. Readers follow the newest complete list, so they never see half a merge, and a
stopped merge leaves the table as it was. Older folders and lists stay until someone removes them.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators.incremental import upsert
from martworks.sources.store import latest_version, path_exists, write_table


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each part of the table at ``root``, relative to it; empty if nothing is stored."""
    newest = latest_version(spark, root)
    return {r["part"]: r["folder"] for r in spark.read.parquet(newest).collect()} if newest else {}


def read_parts(spark: SparkSession, root: str, parts: Collection[str] | None = None) -> DataFrame | None:
    """The table stored at ``root``, or only some of its parts; None when there are no rows."""
    folders = [f"{root}/{folder}" for part, folder in current_parts(spark, root).items() if parts is None or part in parts]
    return spark.read.parquet(*folders) if folders else None


def _label(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


def merge_parts(spark: SparkSession, rows: DataFrame, keys: Sequence[str], root: str, part_column: str) -> list[str]:
    """Put ``rows`` in place of all stored rows with the same ``keys``; returns the parts rewritten.

    Several rows may share a key; they then stand together for what was stored under it.
    A row whose ``part_column`` (a date or a text that can name a folder) has changed leaves
    its old part, and a part without rows goes. All other parts keep their files. To find
    the parts that hold a key, only the key columns of the table are read. Rows with a null
    in ``keys`` replace nothing.
    """
    current = current_parts(spark, root)
    touched = {r[0] for r in rows.select(_label(part_column)).distinct().collect()}
    if current:
        stored = read_parts(spark, root)
        held = stored.select(*keys, _label(part_column).alias("_part")).join(rows.select(*keys), list(keys), "left_semi")
        touched |= {r[0] for r in held.select("_part").distinct().collect()}
    if not touched:
        return []
    _rewrite(spark, upsert(read_parts(spark, root, touched), rows, keys), touched, root, part_column, keys)
    return sorted(touched)


def replace_parts(spark: SparkSession, rows: DataFrame, parts: Collection[str], root: str, part_column: str) -> None:
    """Put those of ``rows`` that belong to ``parts`` in place of what these parts held; others keep their files.

    A part is named by the text of its ``part_column``. One that gets no rows goes.
    """
    if parts:
        _rewrite(spark, rows.where(_label(part_column).isin(sorted(parts))), set(parts), root, part_column, ())


def _rewrite(spark: SparkSession, rows: DataFrame, parts: set[str], root: str, part_column: str,
             cluster_by: Sequence[str]) -> None:
    now = time.time_ns()
    folders = {part: folder for part, folder in current_parts(spark, root).items() if part not in parts}
    write_table(rows.withColumn("part", _label(part_column)), f"{root}/rows={now}", ["part"], cluster_by, rebalance=True)
    folders |= {part: f"rows={now}/part={part}" for part in parts if path_exists(spark, f"{root}/rows={now}/part={part}")}
    write_table(spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1), f"{root}/version={now}")
