"""Near-duplicate documents: an exact similarity join on word shingles.

Each document's shingle set is hashed into blocks. A block is a parity sketch: the XOR of
its shingles' hashes. Two sets that differ in d shingles differ in at most d blocks, so
with more than d blocks at least one is equal. Sets of similar size share a number of
blocks and meet on equal blocks. Those that meet are compared by parity sketches of the
whole sets, in bits, which never differ in more than d places. What is left is compared
exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.byte_hashing import mix, shingle_set, text_chunks, word_hashes
from martworks.llm.components import connected_components
from martworks.llm.rows import row_key, whole_groups
from martworks.session import materialize, ship_package
from martworks.tables import read_table

#: Limits of the documents, and of their shingles, in one of the two tiles that a task compares.
TILE_DOCS, TILE_SHINGLES = 4096, 500_000
#: The same when only sketches are compared, which take a quarter of a byte per shingle, or half at most.
SKETCH_DOCS, SKETCH_SHINGLES = 8192, 32_000_000
#: Bits of the smallest parity sketch.
LEAST_BITS = 512


def _bands() -> np.ndarray:
    """First set size of each size band; a band ends at 1.5 times its first size."""
    firsts = [1]
    while firsts[-1] < 2**40:
        firsts.append(max(firsts[-1] + 1, firsts[-1] * 3 // 2))
    return np.array(firsts)


_FIRST = _bands()


def band_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(band, block keys) under which a set meets every other set that is similar enough.

    A set uses the band of its own size, and every band below in which a smaller partner can
    lie. A block without shingles gives no key, since unrelated sets share it. If a set
    has so many empty blocks that they could be all it shares with a partner, it is
    hashed into blocks once more; its partner then is too, or the two have met already.
    """
    n = len(shingles)
    # Twice the share of blocks that are empty for the smallest sets of a band.
    spare = 2 * np.exp(-percent / (100 - percent) / 1.5)
    own = int(np.searchsorted(_FIRST, n, "right")) - 1
    spread = [mix(shingles)]
    for band in range(own, -1, -1):
        if band < own and -(-n * percent // 100) >= _FIRST[band + 1]:
            break
        most = int(_FIRST[band + 1] - 1) * (100 - percent) // percent
        if most == 0:
            continue
        blocks = most + 1 + int(most * spare)
        keys = []
        for attempt in range(64):
            if attempt == len(spread):
                spread.append(mix(shingles + np.uint64(attempt)))
            h = spread[attempt]
            block = ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            # Small numbers are sorted by radix, in linear time.
            order = np.argsort(block.astype(np.uint16) if blocks < 2**16 else block, kind="stable")
            block, h = block[order], h[order]
            cut = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            keys.append(mix(np.bitwise_xor.reduceat(h, cut) + mix(block[cut] + np.uint64((attempt << 8 | band) << 40))))
            if blocks - len(cut) < blocks - most:
                break
        yield band, np.concatenate(keys).view(np.int64)


def _signatures(width: int, percent: int) -> Callable:
    """Rows of (key, doc_id, text) to their set's size, hash (``item``) and sketch, once per size band.

    The first row of a document has ``band`` 0. Each row holds the document's node in its
    band and the block keys there; a document too small for any block has neither.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, sketches = [], [], []
            for start, data, offsets in text_chunks(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:]), start):
                    s = shingle_set(hashes[a:b], width)
                    item = np.bitwise_xor.reduce(mix(s)) if len(s) else np.uint64(0)
                    found = list(band_keys(s, percent)) if len(s) else []
                    sketch = parity_sketch(s).tobytes() if found else None
                    for k, (band, block_keys) in enumerate(found or [(0, np.zeros(0, dtype=np.int64))]):
                        rows.append((i, k, len(s), item, mix(np.array([item]) + np.uint64(band))[0], len(block_keys)))
                        keys.append(block_keys)
                        sketches.append(sketch)
            row, band, size, item, node, count = (np.array(c) for c in zip(*rows)) if rows else [np.zeros(0)] * 6
            row = pa.array(row.astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(row), batch.column("doc_id").take(row), pa.array(band.astype(np.int32)),
                 pa.array(size.astype(np.int64)), pa.array(item.astype(np.uint64).view(np.int64), mask=size == 0),
                 pa.array(node.astype(np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *keys]))),
                 pa.array(sketches, pa.binary())],
                ["key", "doc_id", "band", "n_shingles", "item", "node", "keys", "sketch"])

    return run


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes of each block key to its first node, from rows sorted by key.

    The first and last key of a partition may go on in the next one. Their first nodes
    are linked to the key itself, which both partitions know.
    """
    key, leader = None, None

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([a, b], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "node"))
        if key is None:
            yield links(keys[:1], nodes[:1])
        starts = np.flatnonzero(np.append(keys[0] != key, keys[1:] != keys[:-1]))
        run = np.cumsum(np.append(keys[0] != key, keys[1:] != keys[:-1]))
        leaders = np.append(leader if leader is not None else nodes[0], nodes[starts])[run]
        key, leader = keys[-1], leaders[-1]
        apart = leaders != nodes
        if apart.any():
            yield links(leaders[apart], nodes[apart])
    if key is not None:
        yield links(np.array([key]), np.array([leader]))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles that fall on each bit, with at least two bits per shingle, as 64-bit words."""
    bits = max(LEAST_BITS, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The same set's sketch with fewer bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def connect(sizes: np.ndarray, sketches: list[np.ndarray], percent: int,
            similar: Callable[[int, int], bool] = lambda i, j: True) -> Iterator[tuple[int, int]]:
    """Pairs of sets that their sketches do not rule out and that are ``similar``.

    Pairs that earlier ones connect already are skipped. ``similar`` is called with the
    smaller set first, and one after the other for the same smaller set.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, top, first = sizes[order], np.arange(len(order)), 0
    while first < len(order):
        # Sets whose sketches are equally wide, and the larger ones that they may be similar to.
        words = len(sketches[order[first]])
        stop = first + 1
        while stop < len(order) and len(sketches[order[stop]]) == words:
            stop += 1
        reach = int(np.searchsorted(sizes, sizes[stop - 1] * 100 // percent, "right"))
        table = np.stack([_folded(sketches[i], words) for i in order[first:reach]])
        for k in range(first, stop):
            near = np.arange(k + 1, int(np.searchsorted(sizes, sizes[k] * 100 // percent, "right")))
            near = near[top[near] != top[k]]
            apart = np.bitwise_count(table[near - first] ^ table[k - first]).sum(axis=1, dtype=np.int64)
            for j in near[apart * (100 + percent) <= (sizes[near] + sizes[k]) * (100 - percent)]:
                if top[j] != top[k] and similar(order[k], order[j]):
                    top[top == top[j]] = top[k]
                    yield int(order[k]), int(order[j])
        first = stop


def _compare_sketches(percent: int) -> Callable:
    """Rows of (group, node, n, sketch) sorted by group to links (a, b) between nodes that may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group, node, sizes = (table.column(c).to_numpy() for c in ("group", "node", "n"))
            packed = table.column("sketch").combine_chunks()
            found = []
            bounds = np.append(np.flatnonzero(np.diff(group, prepend=group[0] - 1)), len(group))
            for a, b in zip(bounds[:-1], bounds[1:]):
                sketches = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in packed.slice(a, b - a)]
                found += [(node[a + i], node[a + j]) for i, j in connect(sizes[a:b], sketches, percent)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets with intersection/union of at least ``percent`` / 100 that connect all linked ones."""
    sizes = np.array([len(s) for s in sets])
    # Shingles are numbered, so that one set's can be marked and counted in the others.
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(numbers, np.cumsum(sizes)[:-1])
    held, holder = np.zeros(len(known), dtype=bool), 0

    def similar(i: int, j: int) -> bool:
        nonlocal holder
        if i != holder or not held[members[i][0]]:
            held[members[holder]] = False
            held[members[i]] = True
            holder = i
        both = np.count_nonzero(held[members[j]])
        return 100 * both >= percent * (sizes[i] + sizes[j] - both)

    return connect(sizes, [parity_sketch(s) for s in sets], percent, similar)


def _compare_groups(width: int, percent: int) -> Callable:
    """Rows of (group, item, text) sorted by group to exact links (a, b) between items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group, item = (table.column(c).to_numpy() for c in ("group", "item"))
            bounds = np.append(np.flatnonzero(np.diff(group, prepend=group[0] - 1)), len(group))
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                sets = []
                for chunk in table.column("text").slice(a, b - a).chunks:
                    for _, data, offsets in text_chunks(chunk):
                        hashes, first = word_hashes(data, offsets)
                        sets += [shingle_set(hashes[i:j], width) for i, j in zip(first[:-1], first[1:])]
                found += [(item[a + i], item[a + j]) for i, j in linked_pairs(sets, percent)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _tiles(members: DataFrame, docs: int, shingles: int) -> DataFrame:
    """Deal the rows of each component to groups in which they are compared with each other.

    A component of more than ``docs`` rows or ``shingles`` in all is cut into tiles, and
    every two tiles are a group. A component of one row is left out.
    """
    sizes = (members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
             .filter("docs > 1")
             .select("component", F.greatest(F.ceil(F.col("docs") / docs), F.ceil(F.col("shingles") / shingles)).alias("tiles")))
    return (members.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .filter((F.col("tiles") == 1) | (F.col("tile") != F.col("other")))
            .withColumn("group", F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")))
            .drop("component", "tiles", "tile", "other"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, doc_id, ``n_shingles``, ``component_id`` and ``component``.

    Two documents are linked if the shingles of ``width`` words that they share are at
    least ``percent`` % of all that either has. ``component_id`` is the smallest doc_id
    that links lead to, the document's own included. ``key`` identifies the row by its
    doc_id and text, and ``component`` is a key of the component that is never null.

    Letters A-Z compare without case. A text of fewer words is one shingle. Documents
    without words (null, empty or blank) have no shingles and are linked with nothing.
    A null doc_id counts as larger than any other. Other columns are ignored.

    Documents that share a block key form a candidate group, found as a connected
    component of links to each key's first document. Every true link lies inside a group.
    The sketches of its documents split a group into those that may really be similar, and
    only these groups are compared by their texts. Large groups are cut into tiles, and every
    two tiles are compared in a task of their own, so no task holds a whole large group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", "text")
    hashed = keyed.mapInArrow(_signatures(width, percent), "key long, doc_id long, band int, n_shingles long, "
                              "item long, node long, keys array<long>, sketch binary")
    signed = materialize(hashed)
    links = (signed.select("node", F.explode("keys").alias("key")).repartitionByRange("key", "node")
             .sortWithinPartitions("key", "node").mapInArrow(_link_runs, "a long, b long"))
    met = (signed.filter(F.size("keys") > 0).join(connected_components(links), "node")
           .groupBy("component", F.col("item").alias("node"))
           .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    near = (_tiles(met, SKETCH_DOCS, SKETCH_SHINGLES).select("group", "node", "n", "sketch")
            .repartition("group").sortWithinPartitions("group").mapInArrow(_compare_sketches(percent), "a long, b long"))
    members = materialize(connected_components(near).join(
        signed.filter("band = 0").groupBy(F.col("item").alias("node"))
        .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n")), "node"))
    dealt = _tiles(members, TILE_DOCS, TILE_SHINGLES).select("group", "key", F.col("node").alias("item"))
    exact = (keyed.select("key", "text").join(dealt, "key").select("group", "item", "text")
             .repartition("group").sortWithinPartitions("group")
             .mapInArrow(_compare_groups(width, percent), "a long, b long"))
    linked = connected_components(exact)
    classes = signed.filter("band = 0").select("key", "doc_id", "n_shingles", "item").join(
        linked.select(F.col("node").alias("item"), "component"), "item", "left").withColumn(
        "class", F.coalesce("component", "item"))
    smallest = classes.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return classes.join(smallest, "class", "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce("class", "key").alias("component"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of documents that share 90 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
