"""Vectorized word splitting and hashing over Arrow string columns.

A word is a maximal run of characters other than space and the control
characters tab to carriage return.  All functions work on whole Arrow arrays
with numpy, so a batch of texts costs a few passes over its bytes and no
Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Odd multiplier of the polynomial word hash and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at a time; bounds the memory of the prefix sums.
_PIECE = 1 << 18
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, up to ``n``."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, _PIECE + 4096)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (with a last total)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes.  ``lower`` folds A-Z first."""
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + _PIECE)))
        base, stop = starts[lo], ends[hi - 1]
        up, down = _power_tables(int(stop - base))
        piece = data[base:stop]
        terms = (_LOWER[piece] if lower else piece).astype(np.uint64)
        terms += np.uint64(1)
        terms *= up[: len(terms)]
        sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        first, last = starts[lo:hi] - base, ends[lo:hi] - base
        out[lo:hi] = (sums[last] - sums[first]) * down[first]
        lo = hi
    return mix(out)


def hashed_texts(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the index of each text's first word (with a last total)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    return hash_words(data, starts, ends, lower), first


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions are left out."""
    total = len(words) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += words[k : k + total]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: int, size: int):
    """Slices of an Arrow batch with about ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to
