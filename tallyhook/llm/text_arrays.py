"""Text columns of Arrow batches as numpy arrays: words, their hashes and word shingles.

Hashing works on whole slices of a batch at once.  A word is a run of bytes other
than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums whose differences, times an inverse power, hash any substring of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes`` (one row at least).

    Yields first row, end row, the rows' UTF-8 bytes and the rows' offsets in
    them.  Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and how many words each row has."""
    size, space = len(data), _SPACE[data]
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    before, after = np.ones(size, bool), np.ones(size, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    cuts = offsets[1:-1]
    before[cuts[cuts < size]] = True
    after[cuts[cuts > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    sums = prefix_hashes(data, lower)
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix((sums[ends] - sums[starts]) * powers(size)[1][starts]), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words within a row, and how many each row has.

    A row with fewer words has one shingle of all its words; a row without
    words has none.
    """
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    size = max(0, len(words) - n + 1)
    runs = np.full(size, np.uint64(n))
    for k in range(n):
        runs = runs * _STEP + words[k:k + size]
    inside = np.ones(size, bool)
    for k in range(1, n):
        at = ends[:-1] - k
        inside[at[(at >= 0) & (at < size)]] = False
    # The single shingle of a short row goes where the row's runs would begin.
    whole = []
    for row in short:
        value = np.full(1, np.uint64(counts[row]))
        for k in range(ends[row] - counts[row], ends[row]):
            value = value * _STEP + words[k:k + 1]
        whole.append(value)
    per_row = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    runs = runs[inside]
    if whole:
        where = np.cumsum(np.where(counts >= n, counts - n + 1, 0))[short]
        runs = np.insert(runs, where, np.concatenate(whole))
    return mix(runs), per_row
