"""Vectorised hashing of UTF-8 text inside Python tasks.

Texts of one Arrow batch are hashed together as one byte array: a polynomial
prefix hash gives the hash of any byte range in constant time, so words,
shingles and fixed-length windows need no Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is hashed alone.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    grow = [np.full(n + 1, b, dtype=np.uint64) for b in (_BASE, inverse)]
    for g in grow:
        g[0] = 1
        np.multiply.accumulate(g, out=g)
    return grow[0], grow[1]


class RangeHash:
    """Hashes of byte ranges of one array; ASCII letters may be folded to lower case."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        power, self._inverse = _powers(1 << max(20, int(len(data)).bit_length()))
        codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * power[: len(data)], out=self._prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has so many."""
        n = len(self._prefix) - width
        return mix((self._prefix[width:] - self._prefix[:n]) * self._inverse[:n])


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of each row's text) for successive rows of a string column.

    A null text counts as an empty one.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    With ``lower``, A-Z count as lower case.
    Words are maximal runs of bytes other than space and the controls tab to carriage return.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return RangeHash(data, lower)(first, last), np.searchsorted(first, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    places = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    h = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        h += words[k: k + n] * places[k]
    return distinct(mix(h))
