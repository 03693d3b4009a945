"""Removal of long passages that occur earlier in the corpus, byte for byte.

Every string of the wanted length has an anchor: the smallest hash of the short strings
in it. Equal strings have equal anchors, so only text around anchors that occur more than
once is compared, by hashes of all its strings of the wanted length. No suffixes are sorted.
All different texts around one anchor are compared in one task and must fit its memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.byte_hashing import RangeHash, text_chunks
from martworks.llm.rows import whole_groups
from martworks.session import ship_package
from martworks.tables import read_table

#: Bytes hashed at a position; the smallest hash of a window is its anchor.
GRAM = 24


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` successive values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


class Anchors:
    """Anchors of one text: ``of_window[p]`` belongs to the ``length`` bytes from p.

    Equal strings have equal anchors. Successive windows with one anchor form a run.
    """

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.hashes = RangeHash(data)
        self.grams = self.hashes.windows(GRAM)
        self.of_window = _sliding(self.grams, length - GRAM + 1, np.minimum)

    def positions(self) -> np.ndarray:
        """Places whose hash is the anchor of a window over them."""
        width = self.length - GRAM + 1
        edge = np.zeros(width - 1, dtype=np.uint64)
        highest = _sliding(np.concatenate([edge, self.of_window, edge]), width, np.maximum)
        return np.flatnonzero(highest == self.grams)

    def runs(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end window of the runs whose anchor is at one of the ``repeated`` places."""
        first = np.flatnonzero(np.append(True, self.of_window[1:] != self.of_window[:-1]))
        end = np.append(first[1:], len(self.of_window))
        known = np.isin(self.of_window[first], self.grams[repeated[repeated < len(self.grams)]])
        return first[known], end[known]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for start, data, offsets in text_chunks(batch.column("text")):
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), start):
            yield i, data[a:b]


def _places(length: int) -> Callable:
    """(anchor, doc, at) of every anchor position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, at = [], [], []
            for i, data in _texts(batch):
                if len(data) >= length:
                    found = Anchors(data, length)
                    places = found.positions()
                    rows.append(np.full(len(places), i))
                    anchors.append(found.grams[places].view(np.int64))
                    at.append(places)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors)), batch.column("doc").take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(at).astype(np.int32))], ["anchor", "doc", "at"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, (doc, at) of the anchors that occur more than once.

    The first and the last anchor of a partition may occur in the next one too, so they
    are passed on; a needless one is found to be unique later.
    """
    held: pa.RecordBatch | None = None
    first = True
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor = batch.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = np.append(same, False) | np.append(first or held is not None and held_repeats, same)
        held, held_repeats, first = batch.slice(batch.num_rows - 1), bool(keep[-1]), False
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1])).select(["doc", "at"])
    if held is not None:
        yield held.select(["doc", "at"])


def _segments(length: int) -> Callable:
    """The text of every run with a repeated anchor: (anchor, doc, start, segment).

    Copies of a whole earlier document are passed over: all their windows occur there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, starts, parts = [], [], [], []
            for i, data in _texts(batch):
                places = batch.column("places")[i].as_py()
                if not places or len(data) < length or batch.column("copy")[i].as_py():
                    continue
                found = Anchors(data, length)
                first, end = found.runs(np.array(places))
                raw = data.tobytes()
                parts += [raw[a: b + length - 1] for a, b in zip(first.tolist(), end.tolist())]
                rows.append(np.full(len(first), i))
                anchors.append(found.of_window[first].view(np.int64))
                starts.append(first)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors)), batch.column("doc").take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(parts, pa.binary())],
                    ["anchor", "doc", "start", "segment"])

    return run


def _first_windows(length: int) -> Callable:
    """From segments sorted by anchor, document and start: the windows that occur nowhere earlier.

    Returns (doc, start, checksum of the segment, bitmap of its new windows).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            docs, starts, marks, bitmaps = [], [], [], []
            anchors = table.column("anchor").to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1)), len(anchors))
            segments = table.column("segment").combine_chunks()
            for lo, hi in zip(np.searchsorted(cuts, np.arange(0, len(anchors), 4096)),
                              np.searchsorted(cuts, np.append(np.arange(4096, len(anchors), 4096), len(anchors)))):
                if lo == hi:
                    continue
                a, b = int(cuts[lo]), int(cuts[hi])
                data = np.frombuffer(b"".join(segments.slice(a, b - a).to_pylist()), dtype=np.uint8)
                sizes = np.array([len(s.as_buffer()) for s in segments.slice(a, b - a)])
                ends = np.cumsum(sizes)
                valid = np.ones(len(data), dtype=bool)
                for k in range(1, length):
                    valid[ends - k] = False
                seen = RangeHash(data).windows(length)[valid[: len(data) - length + 1]]
                new = np.zeros(len(seen), dtype=bool)
                new[np.unique(seen, return_index=True)[1]] = True
                at = np.concatenate([[0], np.cumsum(sizes - length + 1)])
                for i in np.flatnonzero(np.logical_or.reduceat(new, at[:-1])):
                    docs.append(a + i)
                    marks.append(hashlib.blake2b(data[ends[i] - sizes[i]: ends[i]].tobytes(), digest_size=8).digest())
                    bitmaps.append(np.packbits(new[at[i]: at[i + 1]]).tobytes())
            row = pa.array(np.array(docs, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [table.column("doc").combine_chunks().take(row), table.column("start").combine_chunks().take(row),
                 pa.array(marks, pa.binary()), pa.array(bitmaps, pa.binary())], ["doc", "start", "mark", "new"])

    return run


def _cut(length: int) -> Callable:
    """The bytes that stay of every text, with its size and what was removed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes]] = []
            for i, data in _texts(batch):
                gone = np.zeros(len(data) + 1, dtype=np.int32)
                places = batch.column("places")[i].as_py()
                if batch.column("copy")[i].as_py():
                    gone[0], gone[-1] = 1, -1
                elif places and len(data) >= length:
                    new = {(r["start"], r["mark"]): r["new"] for r in batch.column("firsts")[i].as_py() or []}
                    for a, b in zip(*(x.tolist() for x in Anchors(data, length).runs(np.array(places)))):
                        bitmap = new and new.get((a, hashlib.blake2b(
                            data[a: b + length - 1].tobytes(), digest_size=8).digest()))
                        if not bitmap:
                            gone[a] += 1
                            gone[b + length - 1] -= 1
                            continue
                        again = a + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))[: b - a] == 0)
                        np.add.at(gone, again, 1)
                        np.add.at(gone, again + length, -1)
                cut = np.cumsum(gone)[:-1] > 0
                spans = int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(data), int(cut.sum()), spans, data[~cut].tobytes()))
            columns = list(zip(*out)) if out else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte is removed if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. Strings are taken from the
    texts as given, as UTF-8, and never cross documents. A cut may fall inside a
    character, so what is kept is binary. ``n_spans`` counts the removed runs.

    A null text is empty. Documents with a null doc_id come last, in the order of a hash of
    their text. Rows that share a doc_id count as one place: text that they have at the
    same position is kept in each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    rows = docs.select("doc_id", F.coalesce("doc_id", last).alias("doc"), "text")
    places = (rows.select("doc", "text").mapInArrow(_places(length), "anchor long, doc long, at int")
              .repartitionByRange("anchor", "doc").sortWithinPartitions("anchor")
              .mapInArrow(_repeated, "doc long, at int")
              .groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("places")))
    digests = rows.filter(F.octet_length("text") >= length).select("doc", F.md5("text").alias("digest"))
    copies = (digests.join(digests.groupBy("digest").agg(F.min("doc").alias("original")), "digest")
              .filter("doc > original").select("doc", F.lit(True).alias("copy")).distinct())
    # Both uses of this join read the same shuffled texts.
    marked = rows.join(places.join(copies, "doc", "left"), "doc", "left").select("doc", "doc_id", "text", "places", "copy")
    segments = (marked.mapInArrow(_segments(length), "anchor long, doc long, start int, segment binary")
                .groupBy("anchor", "segment").agg(F.min(F.struct("doc", "start")).alias("first")))
    firsts = (segments.select("anchor", "first.*", "segment").repartition("anchor")
              .sortWithinPartitions("anchor", "doc", "start")
              .mapInArrow(_first_windows(length), "doc long, start int, mark binary, new binary")
              .groupBy("doc").agg(F.collect_list(F.struct("start", "mark", "new")).alias("firsts")))
    return (marked.join(firsts, "doc", "left").select("doc_id", "text", "places", "copy", "firsts")
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is kept."""
    return remove_repeated_text(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
