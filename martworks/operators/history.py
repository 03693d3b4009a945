"""Histories of keyed rows: runs of equal neighbours, and the state at the end of each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.operators.relational import first_per_key


def equal_runs(versions: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str],
               changed: str = "changed") -> DataFrame:
    """Mark the versions that differ from the one before, per ``keys`` in ``order``, in column ``changed``.

    The first version of a key is marked. NULL equals NULL. All versions of one key
    are ordered in one task, so this is for keys with a moderate number of them.
    """
    row = F.struct(*values)
    before = F.lag(row).over(Window.partitionBy(*keys).orderBy(*order))
    return versions.withColumn(changed, before.isNull() | ~row.eqNullSafe(before))


def held_at(history: DataFrame, key: str, moment) -> DataFrame:
    """The rows a table held just before ``moment``: per key the version with the greatest ``updated_at``.

    ``history`` has a version's extracts with their ``run_date``; the last extract counts.
    """
    return first_per_key(history.where(F.col("updated_at") < F.lit(moment)), [key],
                         [("updated_at", "desc"), ("run_date", "desc")])


def daily_changes(history: DataFrame, key: str) -> DataFrame:
    """What extracting each UTC day's changes at its end brings, for all days in one pass.

    A row appears once for every day on which it was updated, with the day's last version
    and ``run_date`` the day after. ``history`` is as in :func:`held_at`.
    """
    days = history.withColumn("_day", F.to_date("updated_at"))
    last = first_per_key(days, [key, "_day"], [("updated_at", "desc"), ("run_date", "desc")])
    return last.withColumn("run_date", F.date_add("_day", 1)).select(*history.columns)
