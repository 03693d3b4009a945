"""Runs of words that repeat periodically, and texts with each run cut down to one period.

Suffixes of a text are united in descending order of the prefix they share. Each class is
an ordered set of positions. When two positions become neighbours in their class and lie
closer together than the prefix they share, the text between them repeats: a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martworks.llm.byte_hashing import mix, text_chunks, word_hashes
from martworks.llm.rows import row_and, whole_row
from martworks.session import ship_package

RUNS = "array<struct<start:int,length:int,period:int>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _suffix_order(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours in the suffix order that share at least ``least`` words or nearly so, as two columns.

    ``ends`` is where the text of each word ends. Suffixes are ordered by one word, then by
    two, four and so on, and only those not told apart yet are sorted again.
    """
    order = np.argsort(words, kind="stable")
    slots = np.arange(len(words))
    keys, rank, width, near = words[order], np.zeros(len(words), dtype=np.int64), 1, None
    while True:
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        group = slots[np.flatnonzero(new)][np.cumsum(new) - 1] if len(slots) else slots
        rank[order[slots]] = group
        twin = ~new | ~np.append(new[1:], True)[: len(new)]
        slots, group = slots[twin], group[twin]
        if near is None and (width * 2 > least or len(slots) == 0):
            near = slots[1:][group[1:] == group[:-1]]
        if len(slots) == 0:
            return order[near - 1], order[near]
        at = order[slots]
        after = at + width
        follow = np.where(after < ends[at], rank[np.minimum(after, len(words) - 1)] + 1, 0)
        keys = group * (len(words) + 1) + follow
        resorted = np.argsort(keys, kind="stable")
        order[slots], keys = at[resorted], keys[resorted]
        width *= 2


def _shared_prefix(words: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of words that the suffixes at ``a`` and at ``b`` share."""
    power = np.full(len(words) + 1, _BASE)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * power[:-1])])
    low, high = np.minimum(a, b), np.maximum(a, b)
    most, apart = np.minimum(ends[a] - a, ends[b] - b), power[high - low]
    shared = np.zeros(len(a), dtype=np.int64)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        tried = shared + (1 << bit)
        reach = np.minimum(tried, most)
        equal = (sums[low + reach] - sums[low]) * apart == sums[high + reach] - sums[high]
        shared = np.where((tried <= most) & equal, tried, shared)
    return shared


def _unite(pairs: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """From (position, position, shared words), most shared first: neighbours in one class, at the time they meet."""
    members: dict[int, list[int]] = {}
    for a, b, shared in pairs:
        few, many = members.get(a) or [a], members.get(b) or [b]
        if len(few) > len(many):
            few, many = many, few
        if len(many) == 1:
            members[many[0]] = many
        previous = None
        for i, x in enumerate(few):
            place = bisect_left(many, x)
            if place and many[place - 1] != previous:
                yield many[place - 1], x, shared
            if place < len(many) and (i + 1 == len(few) or few[i + 1] > many[place]):
                yield x, many[place], shared
            many.insert(place, x)
            members[x] = many
            previous = x


def find_runs(words: np.ndarray, ends: np.ndarray, periods: int, shortest: int) -> np.ndarray:
    """Rows of (start, length, period), sorted, of all runs in the texts that ``words`` holds one after the other.

    A run has at least ``periods`` (2 or more) periods and ``shortest`` words.
    """
    least = min(max((periods - 1) * q, shortest - q) for q in range(1, shortest + 1))
    a, b = _suffix_order(words, ends, least)
    same = ends[a] == ends[b]
    a, b = a[same], b[same]
    shared = _shared_prefix(words, ends, a, b)
    order = np.argsort(-shared, kind="stable")
    order = order[: int(np.count_nonzero(shared >= least))]
    found = []
    for i, j, n in _unite(zip(a[order].tolist(), b[order].tolist(), shared[order].tolist())):
        if n >= (periods - 1) * (j - i) and n + j - i >= shortest:
            found.append((i, n + j - i, j - i))
    runs = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
    start, period = runs[:, 0], runs[:, 2]
    # A run that could begin a word earlier is found there too.
    first = (start == 0) | (ends[start - 1] != ends[start]) | (words[start - 1] != words[start + period - 1])
    return runs[first]


def _collapse(periods: int, shortest: int) -> Callable:
    """The runs of every text, and the text without the repetitions in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [np.zeros((0, 3), dtype=np.int64)], []
            for _, data, offsets in text_chunks(batch.column("text")):
                words, first = word_hashes(data, offsets, lower=False)
                ends = np.repeat(first[1:], np.diff(first))
                # The same word in another text is another word.
                runs = find_runs(mix(words + ends.astype(np.uint64) * _BASE), ends, periods, shortest)
                repeats = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(repeats) == 0
                cuts = np.searchsorted(runs[:, 0], first)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    text = data[offsets[i]: offsets[i + 1]].tobytes().split()
                    texts.append(b" ".join(text if cuts[i] == cuts[i + 1] else
                                           [w for w, keep in zip(text, kept[a:b].tolist()) if keep]))
                counts.append(np.diff(cuts))
                found.append(runs - np.column_stack([np.repeat(first[:-1], counts[-1]), *[np.zeros(len(runs), dtype=np.int64)] * 2]))
            start, length, period = (pa.array(c.astype(np.int32)) for c in np.concatenate(found).T)
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, dtype=np.int64), *counts]))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(
                    pa.array(bounds), pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["row", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, periods: int = 4, shortest: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed``: the periodic runs of every text, and the text without their repetitions.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, with
    the smallest such period. It has at least ``periods`` (2 or more) periods and ``shortest``
    words, and no word beside it goes on with the period. ``start`` counts words from 0. Runs
    are sorted by start and period.

    ``collapsed`` keeps the first period of each run, and joins words by one space. Words are
    separated by spaces and the controls tab to carriage return, and compare with case. A null
    or blank text has no runs and collapses to an empty one. All rows and columns are kept, but
    for columns named like the new ones. A text is searched in one task, whatever its length.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("text", whole_row(docs, "runs", "collapsed"))
    return rows.mapInArrow(_collapse(periods, shortest), row_and(rows, f"runs {RUNS}, collapsed string")).select(
        "row.*", "runs", "collapsed")
