"""Rolling hashes over bytes and words, computed for whole arrays at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x5851F42D4C957F2D
#: BASE times this is 1 modulo 2**64.
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    found = np.full(length, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def table_size(length: int) -> int:
    return 1 << max(16, int(length).bit_length())


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return hashes ^ (hashes >> np.uint64(29))


class ByteHashes:
    """Hashes of any byte ranges of ``data``; equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray):
        size = table_size(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size)[:len(data)], out=self.sums[1:])
        self.inverse = powers(INVERSE, size)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive items, from the items' own 64-bit hashes."""
    count = max(0, len(items) - size + 1)
    found = np.zeros(count, np.uint64)
    for k in range(size):
        found = found * np.uint64(BASE) + items[k:k + count]
    return mixed(found)
