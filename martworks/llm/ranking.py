"""Row numbers over large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.session import materialize

#: Slices into which each group is cut; their counts, not their rows, meet in one task.
SLICES = 4096


def with_rank(df: DataFrame, group: list[str], slice_: Column, order: list[Column],
              rank: str, total: str) -> DataFrame:
    """Add each row's 0-based ``rank`` in its group and the group's row count ``total``.

    ``slice_`` is a number from 0 to :data:`SLICES` - 1 that never falls as the order
    goes on. Rows are sorted within their slice only. The slices' counts give the
    number of rows before each slice. An empty ``group`` ranks the whole input.
    """
    keys = [*group, "_slice"]
    sliced = df.withColumn("_slice", slice_)
    upto = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (sliced.groupBy(*keys).agg(F.count("*").alias("_n"))
               .withColumn("_before", F.sum("_n").over(upto) - F.col("_n"))
               .withColumn(total, F.sum("_n").over(Window.partitionBy(*group))).drop("_n"))
    ranked = sliced.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (ranked.join(offsets, keys)
            .withColumn(rank, F.col("_before") + F.col("_row") - 1).drop("_slice", "_before", "_row"))


def in_order(df: DataFrame, group: str, order: list[str], position: str, total: str) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group's row count ``total``.

    Rows are dealt by range, so a large group spreads over many tasks. They are stored
    with their places, because ranges may be cut elsewhere when they are dealt again.
    ``group`` must not hold nulls.
    """
    part = F.shiftright("_place", 33)
    placed = materialize(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    parts = Window.partitionBy(group)
    before = parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (placed.groupBy(group, part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
               .select(group, "_part", (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(parts).alias(total)))
    return (placed.withColumn("_part", part).join(offsets, [group, "_part"])
            .withColumn(position, F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))
