"""Words and word shingles of whole texts as 64-bit hashes, in NumPy passes over Arrow buffers.

A word is a run of characters other than the six ASCII white-space characters;
A to Z count as a to z. A text is never cut: texts are taken in groups of about
a megabyte so that the working arrays stay small, and a longer text forms a
group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
WINDOW = 1 << 16

_random = np.random.default_rng(20240229)


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers, the same in every process."""
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES[SPACES] = 0
PLACES = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C17, dtype=np.uint64), dtype=np.uint64)
SHINGLE_PLACES = odd_constants(64, 7)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the bounds of each; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def groups(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive texts of about GROUP_BYTES together, as (first, end) positions."""
    first = 0
    while first < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(bounds) - 1)
        yield first, end
        first = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in ``data``, and the bounds of each text's words."""
    space = SPACES[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = True
    before[1:] = space[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weight = PLACES[place & (WINDOW - 1)]
    if place.max() >= WINDOW:
        weight = weight + (place >> 16).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    codes = BYTE_CODES[data[starts[0]:]] * weight
    return mixed(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the bounds of each text's runs.

    A text of fewer words has one run, the whole text; one without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(ends[-1]) - np.repeat(ends[:-1], runs) + np.repeat(bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for j in range(size):
        at = first + j
        total += np.where(at < last, padded[at], np.uint64(0)) * SHINGLE_PLACES[j]
    return mixed(total), ends
