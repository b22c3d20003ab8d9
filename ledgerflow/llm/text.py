"""Words and their hashes over blocks of UTF-8 texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All helpers work inside one task on one block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class Words(NamedTuple):
    """Words of a block: ``data[start[i]:end[i]]``; text ``d`` holds the words
    ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows holding about ``limit`` bytes (one longer text goes alone),
    as (first row, texts); a null text is empty."""
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def split_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(start, begins))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.start), np.uint64)
    i = 0
    while i < len(out):
        low = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, low + BLOCK_BYTES, "right")))
        size = int(words.end[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[low:low + size]] * _powers(_BASE, size), out=sums[1:])
        a, b = words.start[i:j] - low, words.end[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * _powers(_INVERSE, size)[a] + (b - a).astype(np.uint64))
        i = j
    return out


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start[i]:end[i]]`` of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(values) + 1)[start] + (end - start).astype(np.uint64))


_KEPT: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    found = _KEPT.get(int(base))
    if found is None or len(found) < size:
        found = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        found[0] = 1
        found = np.cumprod(found, dtype=np.uint64)
        if size <= 4 * BLOCK_BYTES:
            _KEPT[int(base)] = found
    return found[:size]


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, to the last full one."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)
