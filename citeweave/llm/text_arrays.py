"""Whole texts as numpy arrays: words, hashes and n-grams of an Arrow column.

An Arrow string column keeps its texts back to back in one UTF-8 buffer.  The
functions here work on that buffer with array operations, a few megabytes at a
time, so a task needs the same memory for any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Odd, and 3 modulo 4, so that no power of it makes swapped letters collide.
BASE = np.uint64(0x9E3779B97F4A7C17)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_rng = np.random.default_rng(20)
BYTE_VALUES = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z hash as a-z

# White space of the ASCII range: tab to carriage return, and the blank.
SPACE = np.zeros(256, bool)
SPACE[9:14] = SPACE[32] = True


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``size`` bytes.

    Row ``first + k`` is ``bytes[offsets[k]:offsets[k + 1]]``.  A null text is
    empty.  A text longer than ``size`` is a run of its own and stays whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, body[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        grown = []
        for factor in (BASE, INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(grown)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words of a slice: maximal runs of bytes outside ``gaps`` within one text."""
    size = len(data)
    inside = np.zeros(size + 1, bool)
    np.logical_not(gaps[data], out=inside[:size])
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.zeros(size + 1, bool)
    before[1:] = inside[:-1]
    return np.flatnonzero(inside & (edge | ~before)), np.flatnonzero(before & (edge | ~inside))


def words(data: np.ndarray, offsets: np.ndarray,
          gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, row bounds) of the words of a slice.

    A-Z hashes as a-z.  Words of row k are ``bounds[k]:bounds[k + 1]``.
    """
    size = len(data)
    starts, ends = word_bounds(data, offsets, gaps)
    power, inverse = _power_tables(max(size + 1, SLICE_BYTES + 1))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def word_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, in order; the caller drops runs that cross texts."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k:k + count]
    return mix(total)


def byte_grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``n`` bytes (at most 8) as one integer, A-Z folded, and whether it lies in one text."""
    low = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint64)
    count = max(len(data) - n + 1, 0)
    grams = np.zeros(count, np.uint64)
    for k in range(n):
        grams = (grams << np.uint64(8)) | low[k:k + count]
    whole = np.ones(count + n, bool)
    for k in range(1, n):
        whole[np.maximum(offsets - k, 0)] &= offsets - k < 0
    return grams, whole[:count]
