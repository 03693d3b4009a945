"""Exact top-k inner products from a bit-sliced index of quantised vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.session import ship_package
from martworks.tables import read_table

#: Vectors of one index block, and queries answered against it in one task.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 256
#: Least value that neither a quantised component nor a score may reach, so that both fit 64 bits.
TOO_LARGE = 2.0**62


def _slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of non-negative integers: [bit][column] is one bit per row, in 64-bit words."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((rows, values.shape[1]), dtype=np.int64)
    padded[: len(values)] = values
    bits = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([np.ascontiguousarray(np.packbits((padded >> b & 1).astype(bool), axis=0, bitorder="little").T)
                     .view(np.uint64) for b in range(bits)])


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the rows' sums of column * weight, up to a constant.

    Bitmaps of equal weight are added three at a time into a sum and a carry. A negative
    weight takes the complement of its column, which moves every row by the same amount.
    """
    columns: list[list[np.ndarray]] = [[]]
    for column, weight in enumerate(weights.tolist()):
        for shift in range(abs(weight).bit_length()):
            if abs(weight) >> shift & 1:
                for b in range(len(slices)):
                    while len(columns) <= shift + b:
                        columns.append([])
                    columns[shift + b].append(slices[b, column] if weight > 0 else ~slices[b, column])
    total = []
    place = 0
    while place < len(columns):
        stack = columns[place]
        if len(stack) > 1 and place + 1 == len(columns):
            columns.append([])
        while len(stack) > 2:
            a, b, c = stack.pop(), stack.pop(), stack.pop()
            half = a ^ b
            stack.append(half ^ c)
            columns[place + 1].append((a & b) | (half & c))
        if len(stack) == 2:
            a, b = stack
            stack[:] = [a ^ b]
            columns[place + 1].append(a & b)
        total.append(stack[0] if stack else np.zeros_like(slices[0, 0]))
        place += 1
    return total


def _top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` allowed rows with the highest sums, from the top bitmap down; ties to earlier rows."""
    count = lambda bitmap: int(np.bitwise_count(bitmap).sum())
    sure, open_ = np.zeros_like(allowed), allowed
    have = 0
    for bitmap in reversed(total):
        high = open_ & bitmap
        n = count(high)
        if have + n > k:
            open_ = high
        else:
            sure, open_, have = sure | high, open_ & ~bitmap, have + n
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([rows(sure), rows(open_)[: k - have]])


def _search_block(k: int) -> Callable[[pa.Table], pa.Table]:
    """The best ``k`` rows of one block for each of its queries."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        is_query = table.column("query").to_numpy(zero_copy_only=False)
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(ids), -1) if len(flat) else np.zeros((len(ids), 0), dtype=np.int64)
        rows = np.flatnonzero(~is_query)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        own, data = ids[rows], vectors[rows]
        out: list[np.ndarray] = [np.zeros((0, 3), dtype=np.int64)]
        if len(rows) and data.shape[1]:
            slices = _slices(data - data.min(axis=0))
            for query, weights in zip(ids[is_query], vectors[is_query]):
                mask = np.zeros(slices.shape[2] * 64, dtype=bool)
                mask[: len(rows)] = own != query
                allowed = np.packbits(mask, bitorder="little").view(np.uint64)
                best = _top_rows(_weighted_sum(slices, weights), allowed, k)
                out.append(np.stack([np.full(len(best), query), own[best], data[best] @ weights], axis=1))
        found = np.concatenate(out)
        return pa.table({n: pa.array(found[:, i]) for i, n in enumerate(("query_id", "vec_id", "score"))})

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest scores of each query among all other vectors: query_id, rank, vec_id, score.

    Components are quantised to floor(scale * x), and the score is their integer inner
    product. Equal scores go to the smaller vec_id. Rows with a query's own vec_id are not
    its candidates. Vectors meet vectors of their own length only. Null and empty vectors,
    and those with a null or non-finite component, take no part. A ValueError is raised if
    vectors are so long that a score might not fit 64 bits.

    Vectors are dealt to blocks and queries to batches; every block meets every batch in a
    task of its own. There the quantised components are bitmaps, one per bit. Bitmap
    arithmetic adds them up for all rows at once, and the best rows are read off from the
    most significant bit down. The blocks' best rows are then ranked exactly.
    """
    ship_package(vectors.sparkSession)
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    # No inner product exceeds the product of the two lengths; rounding down adds at most 1 per component.
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double") * scale) + 1, 2.0)))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(usable, F.lit(False)))
            .select("vec_id", is_query.alias("query"), quantised.alias("vector"), length.alias("length")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max("length").alias("longest"),
                      F.max(F.when(F.col("query"), F.col("length"))).alias("longest_query")).first()
    if (counts["longest"] or 0) * max(1, counts["longest_query"] or 0) >= TOO_LARGE:
        raise ValueError("scores of these vectors may not fit 64 bits; use a smaller scale")
    blocks, batches = -(-counts["rows"] // BLOCK_ROWS) or 1, -(-counts["queries"] // BLOCK_QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    index = rows.select("vec_id", F.lit(False).alias("query"), "vector", dealt(blocks).alias("block"),
                        every(batches).alias("batch"))
    asked = rows.filter("query").select("vec_id", "query", "vector", every(blocks).alias("block"),
                                        dealt(batches).alias("batch"))
    best = (index.unionByName(asked).groupBy(F.size("vector"), "block", "batch")
            .applyInArrow(_search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
