"""Document quality from weak labels.

Simple heuristics about a text's form each vote good, bad or nothing.  Expectation
maximization over the vote patterns of all documents estimates how accurate each
heuristic is, and so how likely each document is good.  These posteriors train a
linear scorer on hashed word shapes, which then scores every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.sampling import spread
from newslake.llm.words import hash_words, mix, pieces, text_bytes, word_bounds

# Kinds of bytes, the alphabet of word shapes.
LOWER, UPPER, DIGIT, STOP, MARK, OTHER = 1, 2, 3, 4, 5, 6
KIND = np.full(256, LOWER, dtype=np.uint8)  # bytes above 127 belong to letters mostly
KIND[:128] = OTHER
KIND[[*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = MARK
KIND[[*b".,;:?'\"()-"]] = STOP
KIND[48:58], KIND[65:91], KIND[97:123] = DIGIT, UPPER, LOWER
BITS = 12
# Texts are read in pieces of about so many bytes.
_PIECE = 1 << 21

# (statistic, bad from, good up to): a statistic at least "bad from" votes bad,
# one of at most "good up to" votes good, and one between doesn't vote.
HEURISTICS = [
    ("marks per byte", 0.05, 0.02),
    ("capitals per byte", 0.3, 0.08),
    ("words that end in a mark", 0.3, 0.05),
    ("words that repeat the one before", 0.2, 0.05),
    ("lines that repeat an earlier one", 0.4, 0.2),
    ("lines without an end mark", 0.7, 0.2),
    ("words repeated in the text", 0.75, 0.55),
]


def _shares(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Share of true values in each text's stretch."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(length, 1)


def _repeated(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True where an earlier entry of the same text has the same key."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    both = mix(keys + text * np.uint64(0x9E3779B97F4A7C15))
    out = np.ones(len(keys), dtype=bool)
    out[np.unique(both, return_index=True)[1]] = False
    return out


def text_form(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of each text (rows as in HEURISTICS), the hashed shape of each word, and each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    size, words = np.diff(offsets), np.diff(first)
    if not len(starts):
        return np.zeros((len(HEURISTICS), len(words))), np.zeros(0, np.int64), first
    kinds, hashes = KIND[data], hash_words(data, starts, ends)
    head, tail = kinds[starts].astype(np.int64), kinds[ends - 1]
    again = np.zeros(len(starts), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][words > 0]] = False
    # Lines: the words up to each line break.
    breaks = np.cumsum(data == 10)[starts]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = breaks[1:] != breaks[:-1]
    opens[first[:-1][words > 0]] = True
    at = np.flatnonzero(opens)
    lines = np.add.reduceat(hashes * (np.arange(len(hashes)) - np.repeat(at, np.diff([*at, len(hashes)])) + 1).astype(np.uint64), at)
    last = np.concatenate([at[1:], [len(starts)]]) - 1
    line_first = np.searchsorted(at, first)
    line_count = np.diff(line_first)
    statistics = np.array(
        [
            _shares(kinds == MARK, offsets, size),
            _shares(kinds == UPPER, offsets, size),
            _shares(tail == MARK, first, words),
            _shares(again, first, words),
            _shares(_repeated(lines, line_first), line_first, line_count),
            _shares(tail[last] != STOP, line_first, line_count),
            _shares(_repeated(hashes, first), first, words) / np.maximum(1, np.log10(np.maximum(words, 1)) / 2.5),
        ]
    )
    length = np.minimum(ends - starts, 15)
    shape = ((head * 8 + tail) * 16 + length) * 2 + again
    before = np.concatenate([[0], shape[:-1]])
    before[first[:-1][words > 0]] = 0
    bins = mix(shape.astype(np.uint64) * np.uint64(1 << 20) + before.astype(np.uint64) // np.uint64(32)) >> np.uint64(64 - BITS)
    return statistics, bins.astype(np.int64), first


def vote_patterns(statistics: np.ndarray) -> np.ndarray:
    """All votes of each text as one number in base 3: 0 nothing, 1 good, 2 bad."""
    pattern = np.zeros(statistics.shape[1], dtype=np.int64)
    for values, (_, bad, good) in zip(statistics, HEURISTICS):
        pattern = pattern * 3 + np.where(values >= bad, 2, np.where(values <= good, 1, 0))
    return pattern


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a text with each vote pattern is good, by expectation maximization.

    Each heuristic votes by a distribution of its own for good and for bad
    texts.  The start takes a text for bad where any heuristic says so.
    """
    votes = np.array([patterns // 3**k % 3 for k in range(len(HEURISTICS))][::-1])
    good = np.where((votes == 2).any(axis=0), 0.1, 0.95)
    for _ in range(rounds):
        chance = np.log([(counts * (1 - good)).sum() + 1, (counts * good).sum() + 1])[:, None]
        for vote in votes:
            table = np.array([[(counts * w * (vote == v)).sum() + 0.1 for v in range(3)] for w in (1 - good, good)])
            chance = chance + np.log(table / table.sum(axis=1, keepdims=True))[:, vote]
        good = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return good


@dataclass
class QualityModel:
    """Weight of each hashed word shape, and the constant."""

    weights: np.ndarray
    bias: float = 0.0

    def scores(self, bins: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[bins])])
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))), 0.0)


def _patterns(batches):
    for batch in batches:
        for piece in pieces(batch, 1, _PIECE):
            yield pa.record_batch([pa.array(vote_patterns(text_form(piece.column(1))[0]))], ["pattern"])


def _examples(batches):
    for batch in batches:
        for piece in pieces(batch, 1, _PIECE):
            statistics, bins, first = text_form(piece.column(1))
            shares = [(np.bincount(bins[a:b], minlength=1 << BITS) / max(b - a, 1)).astype(np.float32) for a, b in zip(first, first[1:])]
            yield pa.record_batch([piece.column(0), pa.array(vote_patterns(statistics)), pa.array([s.tobytes() for s in shares])], ["id", "pattern", "shares"])


def fit_quality_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 4000) -> QualityModel:
    """Learn from the texts alone; votes are counted over all of them.

    ``sample_rows`` bounds the rows that the linear scorer is fitted on.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    seen = sorted(rows.mapInArrow(_patterns, "pattern long").groupBy("pattern").count().collect())
    model = QualityModel(np.zeros(1 << BITS))
    if not seen:
        return model
    patterns, counts = np.array(seen).T
    good = dict(zip(patterns.tolist(), pattern_posteriors(patterns, counts)))
    sample = rows.filter(spread(F.col("id")) < sample_rows / counts.sum()).mapInArrow(_examples, "id string, pattern long, shares binary").collect()
    if sample:
        sample.sort(key=lambda r: (r["id"] or "", r["pattern"]))
        x = np.array([np.frombuffer(r["shares"], np.float32) for r in sample])
        used = np.flatnonzero(x.any(axis=0))
        x, y = x[:, used], np.array([good[r["pattern"]] for r in sample], dtype=np.float32)
        # Adaptive gradient steps on the logistic loss with a small ridge penalty.
        w, b, past, past_b = np.zeros(len(used), np.float32), np.float32(0), np.full(len(used), 1e-8, np.float32), np.float32(1e-8)
        for _ in range(200):
            error = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y
            step, step_b = error @ x / np.float32(len(y)) + np.float32(1e-6) * w, error.mean()
            past, past_b = past + step**2, past_b + step_b**2
            w, b = w - step / np.sqrt(past), b - np.float32(0.3) * step_b / np.sqrt(past_b)
        model.weights[used], model.bias = w, float(b)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every row; texts without words score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for piece in pieces(batch, 1, _PIECE):
                _, bins, first = text_form(piece.column(1))
                yield pa.record_batch([piece.column(0), pa.array(shared.value.scores(bins, first), pa.float64())], ["id", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is worth keeping."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, fit_quality_model(docs)).select(F.col("id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("keep"))
