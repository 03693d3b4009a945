"""Keyed selection, ranking and join helpers.

``first_per_key`` is the workhorse for "current row per key": it is written as a
grouped ``min_by`` over a sort-key struct rather than a ``row_number`` window, so
Spark combines rows map-side before the shuffle and a key holding a large share of
the rows never has to be sorted or held in one task as a whole.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds on a dimension that may be broadcast to every task: rows, and bytes
# of its rows written as JSON text (close to, and usually above, their size in memory).
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def sort_key_of(df: DataFrame, name: str, direction: str, schema: T.StructType | None = None) -> Column:
    """An expression whose ascending order is the requested order of ``name``.

    Descending keys are negated (timestamps and dates through their epoch
    numbers), so one ``min`` over a struct of keys realises mixed orders. NULLs
    sort last either way. Pass ``schema`` (``df.schema``) when calling this for
    several columns, so the plan is analysed once.
    """
    dtype = (schema or df.schema)[name].dataType
    c = F.col(name)
    if direction == "asc":
        key = c
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        key = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        key = -F.unix_date(c)
    elif isinstance(dtype, T.BooleanType):
        key = ~c
    elif isinstance(dtype, T.NumericType):
        key = -c.cast("double") if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)) else -c
    else:
        raise TypeError(f"cannot sort {name} ({dtype.simpleString()}) descending in first_per_key")
    return F.struct(c.isNull().alias("n"), key.alias("k"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order`` (a list of ``(column, 'asc'|'desc')``).

    ``keep`` names the columns to return besides the keys, by default all. Only they and
    the order are shuffled; Catalyst cannot leave out columns of the picked row by itself.

    Rows equal in every order column are expected to be identical (as for
    copies of a change row); among such ties the pick is arbitrary. Pass every
    deciding column in ``order`` when ties can differ.
    """
    keys = list(keys)
    schema = df.schema
    sort_struct = F.struct(*[sort_key_of(df, c, d, schema).alias(f"o{i}") for i, (c, d) in enumerate(order)])
    names = [c for c in schema.names if keep is None or c in keys or c in keep]
    if keep is not None and set(names) == set(keys):
        return df.select(*names).distinct()
    payload = F.struct(*[F.col(c) for c in names if c not in keys])
    picked = df.groupBy(*keys).agg(F.min_by(payload, sort_struct).alias("_row"))
    return picked.select(*keys, "_row.*").select(*names)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; optionally keep the rank.

    Spark plans this as a window with a per-partition group limit, so only ``k``
    rows per group and input partition reach the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def high_watermark(df: DataFrame, column: str):
    """Greatest value of ``column`` (None for an empty table). One scalar to the driver."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def after_watermark(df: DataFrame, column: str, watermark, inclusive: bool = True) -> DataFrame:
    """Rows at or after (``inclusive``) or strictly after ``watermark``; all rows if it is None."""
    if watermark is None:
        return df
    value = F.lit(watermark)
    return df.where(F.col(column) >= value) if inclusive else df.where(F.col(column) > value)


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      measure: DataFrame | None = None, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast of ``dim`` only after checking its size: at most ``max_rows`` rows
    and ``max_bytes`` bytes.

    One job reads at most ``max_rows + 1`` rows of ``dim`` and measures them.
    ``measure`` is counted instead when the rows of ``dim`` nest others (a
    grouped array per key): then the nested rows are what must fit. Larger
    inputs are returned unhinted, leaving the choice to adaptive execution,
    which can still switch to a broadcast from measured shuffle sizes.
    """
    probe = (dim if measure is None else measure).limit(max_rows + 1)
    size = probe.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(probe)).alias("b")).first()
    fits = size["n"] <= max_rows and (size["b"] or 0) <= max_bytes
    return F.broadcast(dim) if fits else dim


def row_bytes(df: DataFrame) -> Column:
    """Estimated bytes of a row: text and binary by their length, nested values by their JSON
    text, other values 8 bytes each."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def literal_table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small code table from literal rows (its size is fixed by the code)."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the input has fewer partitions.

    A large input already has at least as many partitions as cores, so this is
    then a no-op; a small file read as one partition is split round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def select_where(df: DataFrame, condition: Column, columns) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, without a Filter operator.

    Catalyst pushes a filter below the projection that computes its inputs and
    substitutes the expressions, so an expensive parse (JSON, regular
    expressions, dates) is evaluated again for the filter, outside generated
    code. Emitting each row as a zero- or one-element array keeps the parse a
    single projection with shared subexpressions.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type)))))
