"""Data-quality checks. Each returns failing values as a DataFrame; nothing is collected.

Report shapes:

* not-null:  ``model, column_name, check_name, failures`` (one row per column, zero included)
* unique:    ``model, column_name, value, occurrences`` (non-NULL values on two or more rows)
* accepted:  ``model, column_name, value, rows`` (values outside the list; NULL passes)
* foreign key: ``child, parent, key_value, rows``
* declared checks of a model: ``model, column_name, check_name, failures`` (one row per check)
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """NULL counts of ``columns`` in one pass over ``df``, one output row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns
    ])).alias("r"))
    return stacked.select(F.lit(model).alias("model"), "r.column_name",
                          F.lit("not_null").alias("check_name"), F.col("r.failures").cast("bigint").alias("failures"))


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring on two or more rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), F.col("count").alias("occurrences")))


def check_accepted(df: DataFrame, model: str, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact match), with row counts."""
    values = list(values)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values)).groupBy(column).count()
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), F.col("count").alias("rows")))


def check_foreign_key(child: DataFrame, child_name: str, child_col: str,
                      parent: DataFrame, parent_name: str, parent_col: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows holding each.

    The child is pre-aggregated to one row per value before the anti join, so
    a hot value costs one row in the shuffle, not all of its rows.
    """
    values = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("key_value")).distinct()
    orphans = values.join(parents, "key_value", "left_anti")
    return orphans.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                          F.col("key_value").cast("string").alias("key_value"), "rows")


def failing(report: DataFrame, count_col: str) -> bool:
    """True when any row of a report has a positive ``count_col`` (one scalar to the driver)."""
    return report.where(F.col(count_col) > 0).limit(1).count() > 0


def union_reports(frames: list[DataFrame]) -> DataFrame:
    return _union(frames)


def declared_checks(df: DataFrame, model: str, not_null: Sequence[str], unique: Sequence[str] = (),
                    accepted: dict | None = None) -> DataFrame:
    """Failure counts of one model's declared checks, one row per (column, check), zero included.

    ``not_null`` failures are NULL rows, ``unique`` failures are values on two or
    more rows, ``accepted_values`` failures are rows holding a value outside the
    list (NULL passes).
    """
    spark = df.sparkSession
    zero = "model string, column_name string, check_name string, failures bigint"
    frames = [check_not_null(df, model, not_null)]
    for c in unique:
        frames.append(check_unique(df, model, c).groupBy("model", "column_name").agg(
            F.lit("unique").alias("check_name"), F.count(F.lit(1)).alias("failures")))
        frames.append(spark.createDataFrame([(model, c, "unique", 0)], zero))
    for c, values in (accepted or {}).items():
        frames.append(check_accepted(df, model, c, values).groupBy("model", "column_name").agg(
            F.lit("accepted_values").alias("check_name"), F.sum("rows").alias("failures")))
        frames.append(spark.createDataFrame([(model, c, "accepted_values", 0)], zero))
    rep = union_reports([f.select("model", "column_name", "check_name", F.col("failures").cast("bigint"))
                         for f in frames])
    return rep.groupBy("model", "column_name", "check_name").agg(F.sum("failures").cast("bigint").alias("failures"))
