"""Hashed byte n-grams of a text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: An odd 64-bit multiplier; the product's upper bits are the bucket.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a text whose n-grams are held at once when they are counted.
SLICE = 1 << 20


def ngram_buckets(text: str, sizes: Sequence[int], bits: int) -> np.ndarray:
    """Bucket (0 to 2**bits - 1) of every n-gram of the text's UTF-8 bytes, A-Z lower-cased, for n in ``sizes``.

    A space is set before and after the text, so that words at its ends look like others. n is 8 at most.
    """
    found = list(_buckets(_padded(text), sizes, bits))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def bucket_slices(text: str, sizes: Sequence[int], bits: int, step: int = SLICE) -> Iterator[np.ndarray]:
    """The buckets of ``ngram_buckets`` in parts, each from ``step`` bytes of the text, so that long texts need little memory."""
    data = _padded(text)
    for start in range(0, len(data), step):
        for buckets in _buckets(data[start:start + step + max(sizes) - 1], sizes, bits, step):
            yield buckets.astype(np.int64)


def ngram_counts(text: str, sizes: Sequence[int], bits: int, step: int = SLICE) -> np.ndarray:
    """How many n-grams of the text fall into each of the 2**bits buckets."""
    counts = np.zeros(1 << bits, np.int64)
    for buckets in bucket_slices(text, sizes, bits, step):
        counts += np.bincount(buckets, minlength=1 << bits)
    return counts


def _padded(text: str) -> np.ndarray:
    return np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)


def _buckets(data: np.ndarray, sizes: Sequence[int], bits: int, starts: int | None = None) -> Iterator[np.ndarray]:
    """The buckets of the n-grams that begin in the first ``starts`` bytes, one array for each n."""
    data = data.astype(np.uint64)
    codes = np.zeros(len(data), np.uint64)
    for n in range(1, max(sizes) + 1):
        if n > len(data):
            break
        codes = (codes[:len(data) - n + 1] << np.uint64(8)) | data[n - 1:]
        if n in sizes:
            yield ((codes[:starts] + np.uint64(n)) * SPREAD) >> np.uint64(64 - bits)
