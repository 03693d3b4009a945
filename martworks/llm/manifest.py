"""A Merkle manifest of a table: one root digest, and for every row the witness that ties it to the root.

Each tree is built by appending digests in order. Nodes of equal height wait in an open run
until it has :data:`FANOUT` of them. A run that completes becomes one node further up, and
extends the witness of every leaf below it by the leaf's new siblings. Large trees are built
in aligned blocks, whose roots are appended to the next tree in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.ranking import in_order
from martworks.llm.rows import row_and, stratum, whole_groups, whole_row
from martworks.session import materialize, ship_package

#: Siblings that share a parent.
FANOUT = 8
WITNESS = "array<struct<left:string,right:string>>"


class WitnessTree:
    """A Merkle tree that grows by one digest at a time and keeps the witness of every leaf.

    A witness has one step per level: the digests to the left and to the right of the node.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._attach(0, digest, len(self.witnesses) - 1)

    def close(self, height: int | None = None) -> str:
        """Complete the open runs and return the root, or the node at ``height`` if more blocks surround this one."""
        level = 0
        while level < height if height is not None else len(self._open) > level + 1 or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]

    def _attach(self, level: int, digest: str, first_leaf: int) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, first_leaf))
        if len(self._open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._attach(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])


def _grow(digests: list[str], total: int, height: int) -> tuple[str, WitnessTree]:
    """The root and the tree of one block; ``total`` is the number of nodes in all its blocks."""
    tree = WitnessTree()
    for digest in digests:
        tree.append(digest)
    return tree.close(height if total > FANOUT ** height else None), tree


def _block_roots(height: int) -> Callable:
    """Nodes sorted by block to one node per block."""
    block = FANOUT ** height

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            at, total, digest = (table.column(c).to_pylist() for c in ("at", "total", "digest"))
            first = [i for i, place in enumerate(at) if place % block == 0]
            roots = [_grow(digest[a:b], total[a], height)[0] for a, b in zip(first, [*first[1:], len(at)])]
            yield pa.RecordBatch.from_arrays(
                [table.column("tree").combine_chunks().take(pa.array(first, pa.int64())),
                 pa.array([at[i] // block for i in first], pa.int64()),
                 pa.array([-(-total[i] // block) for i in first], pa.int64()), pa.array(roots, pa.string())],
                ["tree", "at", "total", "digest"])

    return run


def _extend(height: int) -> Callable:
    """Each block's own row, then its nodes: every node with its witness up to the root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            head, total, digest, witness = (table.column(c).to_pylist() for c in ("head", "total", "digest", "witness"))
            heads = [i for i, h in enumerate(head) if h]
            left, right, ends, nodes, parent = [], [], [0], [], []
            for a, b in zip(heads, [*heads[1:], len(head)]):
                above = [(s["left"], s["right"]) for s in witness[a]]
                for path in _grow(digest[a + 1: b], total[a + 1], height)[1].witnesses:
                    for before, after in (*path, *above):
                        left.append(before)
                        right.append(after)
                    ends.append(len(left))
                nodes += range(a + 1, b)
                parent += [a] * (b - a - 1)
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            node, parent = pa.array(nodes, pa.int64()), pa.array(parent, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [table.column("row").combine_chunks().take(node), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps),
                 table.column("subroot").combine_chunks().take(parent), table.column("root").combine_chunks().take(parent)],
                ["row", "witness", "subroot", "root"])

    return run


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (tree, at, total, digest), their block roots, and so on to one node per tree."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].filter("total > 1").isEmpty():
        block = F.xxhash64("tree", F.expr(f"at div {FANOUT ** height}"))
        levels.append(materialize(
            levels[-1].select(block.alias("block"), "tree", "at", "total", "digest").repartition("block")
            .sortWithinPartitions("block", "tree", "at")
            .mapInArrow(_block_roots(height), "tree string, at long, total long, digest string")))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """Witnesses of the lowest level, from ``tops`` (tree, at, witness, subroot, root) of the highest."""
    for nodes in reversed(levels[:-1]):
        row = F.col("row") if "row" in nodes.columns else F.struct("tree", "at")
        heads = tops.select("tree", (F.col("at") * FANOUT ** height).alias("at"), F.lit(True).alias("head"), "witness",
                            "subroot", "root")
        members = nodes.select("tree", "at", F.lit(False).alias("head"), "total", "digest", row.alias("row"))
        rows = heads.unionByName(members, allowMissingColumns=True).withColumn(
            "block", F.xxhash64("tree", F.expr(f"at div {FANOUT ** height}")))
        tops = (rows.repartition("block").sortWithinPartitions("block", "tree", "at", F.desc("head"))
                .mapInArrow(_extend(height), row_and(rows, f"witness {WITNESS}, subroot string, root string")))
        if nodes is not levels[0]:
            tops = tops.select("row.*", "witness", "subroot", "root")
    return tops


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and its text; a null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def merkle_manifest(records: DataFrame, tree: str = "lang", order: str = "doc_id", height: int = 4) -> DataFrame:
    """Add ``witness``, ``subroot`` and ``root`` to rows that have their digest in ``leaf``.

    Rows with one value of ``tree`` form a tree, in ascending ``order``. The trees' roots
    (``subroot``), nulls first and then by the bytes of the value, form the last one. Runs of
    eight nodes share a parent; the last run may be shorter, and a lone node is its own root.
    ``witness`` lists, from the leaf up, the digests left and right of the row's node.

    Rows that share ``order`` follow each other by their leaf, and a null counts as the
    smallest value. A null leaf is an empty text. All columns are kept, but for those named
    like the new ones. An empty table gives an empty manifest. Select only the columns that
    are needed, since rows are moved twice. A task builds ``height`` levels of a tree at once.
    """
    ship_package(records.sparkSession)
    kept = records.drop("witness", "subroot", "root")
    nodes = kept.select(stratum(tree).alias("tree"), F.col(order).alias("place"), F.coalesce("leaf", F.lit("")).alias("digest"),
                        whole_row(kept))
    leaves = _levels(in_order(nodes, "tree", ["place", "digest"], "at", "total"), height)
    crown = leaves[-1].select(F.lit("").alias("tree"), F.struct(F.col("tree"), F.col("at")).alias("row"),
                              F.col("tree").alias("name"), "digest")
    upper = _levels(in_order(crown, "tree", ["name"], "at", "total"), height)
    root = upper[-1].select("tree", "at", F.array().cast(WITNESS).alias("witness"), F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"))
    subroots = _descend(upper, root, height).select("row.*", "witness", "root").join(
        leaves[-1].select("tree", F.col("digest").alias("subroot")), "tree")
    return _descend(leaves, subroots, height).select("row.*", "witness", "subroot", "root")


def folded_root(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf and its witness lead to; it equals the manifest's root only for the original record."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: Column | str = "witness") -> Column:
    """SHA-256 of all sibling digests of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
