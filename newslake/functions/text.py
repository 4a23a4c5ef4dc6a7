"""Label folding: lower-case, ASCII-like text, as a JVM-side column expression.

``fold`` lower-cases, strips the accents of Latin letters, expands the three
ligatures, normalizes typographic quotes, dashes and no-break spaces, and
leaves every other character (other scripts included) unchanged.  An empty
result is NULL.  The expression is idempotent and keeps whole-stage codegen:
no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin blocks whose precomposed letters carry diacritics.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]

# Typographic characters folded to their ASCII forms: single quotes and
# apostrophes, double quotes, en and em dashes, no-break spaces.
_PUNCTUATION = {
    "\u2018": "'",
    "\u2019": "'",
    "\u201a": "'",
    "\u201b": "'",
    "\u02bc": "'",
    "\u201c": '"',
    "\u201d": '"',
    "\u201e": '"',
    "\u201f": '"',
    "\u2013": "-",
    "\u2014": "-",
    "\u00a0": " ",
    "\u202f": " ",
}

# Ligatures and the sharp s, expanded after lower-casing.
_EXPANSIONS = {"\u0153": "oe", "\u00e6": "ae", "\u00df": "ss"}

# Combining diacritical marks left after lower-casing decomposed text.
_COMBINING_MARKS = r"(?<=\p{IsLatin})[\u0300-\u036F]+"


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each accented Latin letter to its base.

    Built from the Unicode decomposition of every letter in the Latin blocks,
    ligatures with an accent included.
    """
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in _EXPANSIONS:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isalpha():
                src.append(ch)
                dst.append(base.lower())
    for k, v in _PUNCTUATION.items():
        src.append(k)
        dst.append(v)
    return "".join(src), "".join(dst)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fold(col: Column) -> Column:
    """Fold a label: lower-case, unaccented Latin, plain punctuation; '' -> NULL."""
    src, dst = accent_table()
    out = F.translate(F.lower(col), src, dst)
    for k, v in _EXPANSIONS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    out = F.regexp_replace(out, _COMBINING_MARKS, "")
    # No step empties a text, so only an empty one gives an empty one.
    return F.when(col != "", out)


def fold_py(value: str | None) -> str | None:
    """The same fold in plain Python, for small driver-side values and tests."""
    if value is None:
        return None
    src, dst = accent_table()
    out = value.lower().translate(str.maketrans(src, dst))
    for k, v in _EXPANSIONS.items():
        out = out.replace(k, v)
    out = regex.sub(r"(?<=\p{Latin})[\u0300-\u036F]+", "", out)
    return out or None
