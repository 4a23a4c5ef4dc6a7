"""Tokenizing texts by their distinct words.

Most tokenizers never join what stands on both sides of a space.  Texts are
therefore cut into units before their spaces, each distinct unit of a batch is
encoded once, and the ids are gathered back with numpy.  The result equals
encoding the whole texts, in a fraction of the time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from newslake.llm.words import text_bytes

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_STOP = np.isin(_BYTES, list(b".,;:!?"))
# First bytes of the characters among which are white space beyond ASCII.
_WIDE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Encoded units remembered by a worker, in each of two generations.
MAX_UNITS = 300_000


def unit_starts(data: np.ndarray, offsets: np.ndarray, spaces_only: bool = False) -> np.ndarray:
    """First byte of every unit: where a text begins and where white space follows something else.

    Marks such as a comma after a letter begin a unit as well.  With
    ``spaces_only`` just the space character does.  White space beyond ASCII
    begins no unit, and none begins right after it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    space = _SPACE[data]
    cut[1:-1] = (data[1:] == 32 if spaces_only else space[1:]) & ~space[:-1]
    after = np.flatnonzero(cut)
    wide = _WIDE[data[after - 2]] & (after > 1) | _WIDE[data[after - 3]] & (after > 2)
    cut[after[wide & (data[after - 1] >= 128)]] = False
    if not spaces_only:
        cut[1:-1] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class UnitEncoder:
    """Ids of texts by a function that encodes a list of units, each into 32-bit ids as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], spaces_only: bool = False, max_units: int = MAX_UNITS):
        self.encode, self.spaces_only, self.max_units = encode, spaces_only, max_units
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, units: list[str]) -> list[bytes]:
        """The ids of distinct units; those not met lately are encoded."""
        if len(self.recent) > self.max_units:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        new = []
        for unit in units:
            if unit not in recent:
                known = older.get(unit)
                if known is None:
                    new.append(unit)
                else:
                    recent[unit] = known
        recent.update(zip(new, self.encode(new)))
        return [recent[unit] for unit in units]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the position of each text's first (with a last total); a null counts as empty."""
        data, offsets = text_bytes(texts)
        starts = unit_starts(data, offsets, self.spaces_only)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = np.append(starts, len(data))
        units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        found = self.look_up(units.dictionary.to_numpy(zero_copy_only=False).tolist())
        values = np.frombuffer(b"".join(found), dtype=np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        chosen = units.indices.to_numpy()
        lengths = sizes[chosen]
        totals = np.append(0, np.cumsum(lengths))
        return gather(values, (np.cumsum(sizes) - sizes)[chosen], lengths), totals[np.searchsorted(starts, offsets)]
