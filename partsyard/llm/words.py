"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``.  Texts are handled as the UTF-8 bytes Arrow already
holds, so no Python string is made per word.  Word hashes are 64 bits and
depend on the word's bytes alone: equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes (one longer text
# makes a longer slice), which bounds the arrays held at once.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept for the next call."""
    have = _tables.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * SLICE_BYTES:
            _tables[base] = have
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[starts[i]:ends[i]]``; equal runs have equal hashes."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, n + 1)[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of byte ranges, with A-Z folded if ``lower``."""
    return span_hashes(byte_values(data, lower), starts, ends)


def byte_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """A fixed random number for each byte, for the hashes of this module."""
    return _BYTE_KEYS[_LOWER[data] if lower else data]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of slices of a string array; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a slice of texts, in order: text index, byte range and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry closes the last text


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z before hashing."""
    n = len(data)
    solid = np.zeros(n + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    hashed = range_hashes(data, start, end, lower)
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(offsets) - 1), np.diff(first)), start, end, hashed, first)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words starting at each position (the last n - 1 positions have none)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + len(out)]
    return mix(out)
