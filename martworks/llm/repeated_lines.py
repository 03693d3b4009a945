"""Removal of lines that recur in many documents, such as menus, notices and licence texts.

The lines that recur are numbered by a minimal perfect hash, in shards. Each shard is three
arrays: a fingerprint, the count of documents and the last document of every line. Documents
send the packed hashes of their lines to the shards and get back which ones to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.perfect_hash import PerfectHash, pack, unpack
from martworks.llm.rows import row_and, row_key, whole_groups, whole_row
from martworks.session import materialize, ship_package
from martworks.tables import read_table

#: Lines of one shard of the index.
SHARD_LINES = 1 << 18
#: A line is common if it has more than this share of all documents' recurring lines, and at
#: least so many documents. So there are at most 4096 common lines, and every task knows them.
COMMON_SHARE, COMMON_DOCUMENTS = 4096, 4096
#: A missing doc_id counts as the smallest.
NO_ID = -2**63


def line_digests(text: bytes, shortest: int) -> Iterator[tuple[int, bytes]]:
    """Number and digest of each line that has at least ``shortest`` characters.

    White space around a line and the case of A-Z do not matter.
    """
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(b" \t\n\v\f\r").lower()
        if len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode("utf-8", "replace")) >= shortest):
            yield number, hashlib.blake2b(key, digest_size=16).digest()


def _documents(batch: pa.RecordBatch, shortest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Row number and distinct line digests of each document that has any."""
    for row, text in enumerate(batch.column("text").cast(pa.binary())):
        digests = list({digest for _, digest in line_digests(text.as_py() or b"", shortest)})
        if digests:
            yield row, digests


def _numbers(digests: list[bytes]) -> np.ndarray:
    """One row of two 64-bit numbers per digest."""
    return np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)


def _lines(shortest: int) -> Callable:
    """The distinct lines of every document, as digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_documents(batch, shortest))
            both = _numbers([d for _, digests in found for d in digests])
            row = np.repeat([r for r, _ in found], [len(d) for _, d in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0]), pa.array(both[:, 1]), batch.column("id").take(pa.array(row))], ["high", "low", "id"])

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted lines sorted by shard to one row per shard, with its arrays packed."""
    for table in whole_groups(batches, "shard"):
        columns = {c: table.column(c).to_numpy() for c in ("shard", "high", "low", "count", "last")}
        cuts = np.append(np.flatnonzero(np.diff(columns["shard"], prepend=-1)), len(table))
        packed = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            high, low = (columns[c][a:b].view(np.uint64) for c in ("high", "low"))
            numbers = PerfectHash.of(high, low)
            order = np.argsort(numbers(high, low))
            packed.append(pack(sizes=numbers.sizes, taken=numbers.taken, fingerprint=low[order],
                               count=columns["count"][a:b][order].astype(np.uint32), last=columns["last"][a:b][order]))
        yield pa.RecordBatch.from_arrays([pa.array(columns["shard"][cuts[:-1]]), pa.array(packed, pa.binary())],
                                         ["shard", "index"])


def _probes(shortest: int, shards: int, common: dict[bytes, int]) -> Callable:
    """For each batch of documents and each shard one row of packed line hashes, common lines left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, [d for d in digests if d not in common]) for row, digests in _documents(batch, shortest)]
            both = _numbers([d for _, digests in found for d in digests])
            row = np.repeat([r for r, _ in found], [len(d) for _, d in found]).astype(np.int64)
            ids, keys = (batch.column(c).to_numpy()[row] for c in ("id", "key"))
            shard = both[:, 0] % shards
            order = np.argsort(shard, kind="stable")
            probes = np.column_stack([both, ids, keys])[order]
            cuts = np.append(np.flatnonzero(np.diff(shard[order], prepend=-1)), len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[order][cuts[:-1]]),
                 pa.array([probes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["shard", "probes"])

    return run


def _probe(fewest: int) -> Callable:
    """Each shard's arrays, then the probes sent to it: the key of the document and the line to drop."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, arrays, number = None, {}, None
        for batch in batches:
            keys, lines = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for shard, index, packed in zip(*(batch.column(c).to_pylist() for c in ("shard", "index", "probes"))):
                if index is not None:
                    here, arrays = shard, unpack(index)
                    number = PerfectHash(arrays["sizes"], arrays["taken"])
                elif shard == here:
                    high, low, ids, key = np.frombuffer(packed, dtype=np.int64).reshape(-1, 4).T
                    place = number(high.view(np.uint64), low.view(np.uint64))
                    drop = ((place >= 0) & (arrays["fingerprint"][place] == low.view(np.uint64))
                            & (arrays["count"][place] >= fewest) & (arrays["last"][place] != ids))
                    keys.append(key[drop])
                    lines.append(high[drop])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(lines))], ["key", "line"])

    return run


def _cut(shortest: int, common: dict[bytes, int]) -> Callable:
    """What stays of every text, its number of lines and of those dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, dropped = [], [], []
            for text, drop, doc in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("drop"),
                                       batch.column("id").to_pylist()):
                lines = (text or b"").split(b"\n")
                known = set(drop.as_py() or ())
                gone = {i for i, digest in line_digests(text or b"", shortest)
                        if common.get(digest, doc) != doc or known and int.from_bytes(digest[:8], "little", signed=True) in known}
                kept.append(text if not gone else b"\n".join(line for i, line in enumerate(lines) if i not in gone))
                sizes.append(len(lines))
                dropped.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, fewest: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``fewest`` documents hold, with ``n_lines`` and ``n_dropped``.

    Lines are compared without the white space around them and without the case of A-Z. Those
    of fewer than ``shortest`` characters always stay. The document with the largest doc_id
    among those that hold a line keeps it, as often as it is there.

    Every row counts as a document. Rows that share the largest doc_id all keep the line, and
    a null doc_id counts as the smallest. A null text stays null and has one line, as an empty
    one does. ``text`` comes after the other columns, and columns named ``n_lines`` or
    ``n_dropped`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), row_key("doc_id", "text").alias("key"), "text",
                       whole_row(docs, "text", "n_lines", "n_dropped"))
    counted = materialize(rows.select("id", "text").mapInArrow(_lines(shortest), "high long, low long, id long")
                          .groupBy("high", "low").agg(F.count("*").alias("count"), F.max("id").alias("last"))
                          .filter(F.col("count") >= fewest))
    size = counted.agg(F.count("*").alias("lines"), F.coalesce(F.sum("count"), F.lit(0)).alias("uses")).first()
    often = F.col("count") > max(size["uses"] // COMMON_SHARE, COMMON_DOCUMENTS)
    common = {int(r["high"]).to_bytes(8, "little", signed=True) + int(r["low"]).to_bytes(8, "little", signed=True): r["last"]
              for r in counted.filter(often).collect()}
    shards = max(-(-size["lines"] // SHARD_LINES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index = (counted.filter(~often).withColumn("shard", F.expr(f"pmod(high, {shards}L)")).repartition(shards, "shard").sortWithinPartitions("shard")
             .mapInArrow(_index, "shard long, index binary"))
    probes = rows.select("id", "key", "text").mapInArrow(_probes(shortest, shards, common), "shard long, probes binary")
    drops = (index.unionByName(probes, allowMissingColumns=True).repartition(shards, "shard")
             .sortWithinPartitions("shard", F.col("index").isNull()).mapInArrow(_probe(fewest), "key long, line long")
             .groupBy("key").agg(F.collect_set("line").alias("drop")))
    cut = rows.join(drops, "key", "left").select("row", "id", "text", "drop").mapInArrow(
        _cut(shortest, common), row_and(rows, "text string, n_lines long, n_dropped long"))
    return cut.select("row.*", "text", "n_lines", "n_dropped")


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and a digest of what is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
