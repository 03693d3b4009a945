"""A minimal perfect hash: numbers distinct 128-bit keys without gaps, in a few bits per key."""

from __future__ import annotations

import io

import numpy as np

from martworks.llm.byte_hashing import mix


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(mix(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers keys by levels of places.

    On each level, every key that is left gets a random place. Keys alone at their place
    keep it, and the others go on to a smaller level. A key's number is how many places
    before its own are taken. Only one bit per place is stored, and a running count.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(taken), dtype=np.int64)])

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """For distinct pairs of unsigned 64-bit numbers."""
        sizes, taken = [], []
        while len(high):
            size = 64 * (1 + len(high) // 32)
            place = _places(high, low, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            taken.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = ~alone[place]
            high, low = high[left], low[left]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate([np.zeros(0, dtype=np.uint64), *taken]))

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not among those numbered."""
        number = np.full(len(high), -1, dtype=np.int64)
        left, start = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            place = _places(high[left], low[left], level, int(size)) + start
            word, bit = self.taken[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            under = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            number[left[found]] = (self._before[place >> 6] + under)[found]
            left, start = left[~found], start + int(size)
        return number


def pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))
