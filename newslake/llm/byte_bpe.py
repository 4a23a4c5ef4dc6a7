"""Byte-level BPE ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from newslake.llm.text_units import UnitEncoder, gather

_JOINED = 100  # units joined to one text for the library


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that spells each byte in the entries of a byte-level vocabulary, with its byte.

    Printable Latin-1 bytes spell themselves; the others take the letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for one tokenizer file's content; special tokens inside texts are plain text."""

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.encode_special_tokens = True
        letters = byte_letters()
        self.content = [b""] * self.library.get_vocab_size()
        for token, i in self.library.get_vocab(with_added_tokens=False).items():
            self.content[i] = bytes([letters[letter] for letter in token])
        self.spaced = np.array([token[:1] == b" " for token in self.content])
        self.units = UnitEncoder(self.encode_units)

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit.  Units of one leading space go to the library many at a time."""
        joinable = [u for u in units if u[0] == " " and u[1:2] and not u[1].isspace() and " " not in u[1:]]
        alone = list(set(units).difference(joinable))
        texts = ["".join(joinable[at : at + _JOINED]) for at in range(0, len(joinable), _JOINED)]
        encoded = self.library.encode_batch_fast(texts + alone, add_special_tokens=False)
        ids = np.array([i for text in encoded[: len(texts)] for i in text.ids], dtype=np.uint32)
        data, bounds = ids.tobytes(), [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
        found = dict(zip(joinable, [data[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        found.update((unit, array("I", text.ids).tobytes()) for unit, text in zip(alone, encoded[len(texts) :]))
        return [found[unit] for unit in units]


@lru_cache(1)
def loaded(content: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return ByteBpe(content)
