"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.session import materialize, ship_package

#: Links that one task holds at a time.
BLOCK_LINKS = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node that its links lead to) for every node but the smallest ones."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    top = np.arange(len(nodes))
    while len(a):
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while (top[top] != top).any():
            top = top[top]
        a, b = top[a], top[b]
        apart = a != b
        a, b = a[apart], b[apart]
    below = top != np.arange(len(nodes))
    return nodes[below], nodes[top[below]]


def _shrink(block: int) -> Callable:
    """Links (a, b) to fewer ones that connect the same nodes, ``block`` links at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def stars() -> pa.RecordBatch:
            a, b = (np.concatenate([x.column(c).to_numpy() for x in held]) for c in ("a", "b"))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_reached(a, b)], ["a", "b"])

        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                if count + part.num_rows > block:
                    yield stars()
                    held, count = [], 0
                held.append(part)
                count += part.num_rows
        if held:
            yield stars()

    return run


def connected_components(links: DataFrame, block: int = BLOCK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``, both long, never null).

    ``component`` is the smallest node of the component. Links of a node to itself are
    ignored. Tasks first replace each ``block`` of links by the fewest that connect the same
    nodes, and the remaining links are dealt to fewer blocks, for as long as that halves them.
    If one block is left, it is the result. Otherwise links are rewired in turns: each node
    first hands its larger neighbours to the smallest one, then its smaller neighbours, until
    every component is a star around its smallest node. The number of turns grows with the
    logarithm of a component's diameter. Each step is stored, so lost executors repeat one
    step only.
    """
    ship_package(links.sparkSession)
    pairs = materialize(links.select("a", "b").filter("a <> b").mapInArrow(_shrink(block), "a long, b long"))
    count = pairs.count()
    while True:
        blocks = max(1, -(-count // block))
        pairs = materialize(pairs.coalesce(blocks).mapInArrow(_shrink(block), "a long, b long"))
        if blocks == 1:
            return _members(pairs)
        left = pairs.count()
        if left > block and 2 * left > count:
            break
        count = left
    return _members(_rewire(pairs))


def _members(stars: DataFrame) -> DataFrame:
    """(node, component) of links that lead from each node to its component's smallest one."""
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _rewire(pairs: DataFrame) -> DataFrame:
    """Turn links, the larger node first, into stars around each component's smallest node."""
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = (both.join(least, "a").filter(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(least, "a")
        pairs = materialize(narrow.select("a", F.col("least").alias("b"))
                            .unionByName(narrow.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs
        state = now
