"""Phrases whose words occur together far more often than apart.

Prefix-free parsing cuts the word sequences of a corpus into chunks where
their content says so, so that repeated passages give equal chunks.  The chunks
overlap by one word less than the longest phrase.  Counting works on the
distinct chunks, each weighted with its number of occurrences; a phrase that
begins in an overlap counts in the later chunk only.

A phrase can be frequent only if the phrases within it are.  One counting pass
for each length therefore marks the frequent phrases in a bit table of fixed
size, and the next looks only at phrases whose parts are marked.  The table may
mark too many, never too few: a last pass counts the marked phrases themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.llm.text_units import gather
from newslake.llm.words import gram_hashes, hash_words, hashed_texts, mix, pieces, text_bytes, word_bounds
from newslake.session import run_folder

MAX_WORDS = 5  # words of the longest phrase
_PIECE = 1 << 23  # bytes of text handled at a time
_CHUNK = 8  # about one window of words in this many ends a chunk
BITS = 1 << 27  # of the table of frequent phrases: 16 MiB in every task
_BLOCK = 1 << 15  # bits of one row of Spark's bitmap aggregate
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CONTINUES, _ENDS = 10, 32  # last byte of a chunk: whether its text goes on in the next one


def parse(texts: pa.Array, max_words: int = MAX_WORDS) -> tuple[pa.Array, np.ndarray]:
    """Chunks of all texts, each word followed by one separator, and the text of each chunk."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    breaks = _BREAK[data]
    starts, ends, first = word_bounds(np.where(breaks, np.uint8(32), data), offsets)
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64)
    text = np.searchsorted(first, np.arange(len(starts)), "right") - 1
    part = np.cumsum(breaks)[starts]
    begins = np.append(True, (part[1:] != part[:-1]) | (text[1:] != text[:-1]))
    overlap = max_words - 1
    windows = gram_hashes(hash_words(data, starts, ends), overlap)
    whole = np.cumsum(begins)
    cut = begins.copy()
    inside = (whole[: len(windows)] == whole[overlap - 1 :]) if len(windows) else np.zeros(0, bool)
    cut[: len(windows)] |= inside & (windows % np.uint64(_CHUNK) == 0)
    lo = np.flatnonzero(cut)
    hi = np.append(lo[1:], len(starts))
    continues = np.append(~begins[lo[1:]], False)
    hi = hi + overlap * continues
    words = gather(np.arange(len(starts)), lo, hi - lo)
    sizes = ends[words] - starts[words] + 1
    out = gather(np.append(data, np.uint8(32)), starts[words], sizes)
    word_ends = np.cumsum(sizes)
    out[word_ends - 1] = _ENDS
    bounds = np.append(0, word_ends[np.cumsum(hi - lo) - 1])
    out[bounds[1:] - 1] = np.where(continues, _CONTINUES, _ENDS)
    return pa.LargeStringArray.from_buffers(len(lo), pa.py_buffer(bounds), pa.py_buffer(out)), text[lo]


def distinct_chunks(docs: DataFrame, text_col: str, group_col: str, max_words: int) -> DataFrame:
    """``lang``, ``chunk`` and ``times``: how often the parse of all texts holds each chunk."""

    def chunks(batches):
        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                found, text = parse(part.column(1), max_words)
                for at in range(0, len(found), 100_000):
                    piece = slice(at, at + 100_000)
                    yield pa.record_batch([part.column(0).take(pa.array(text[piece])), found[piece].cast(pa.string())], ["lang", "chunk"])

    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("lang")
    rows = docs.select(group, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(chunks, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class Phrases:
    """Phrases of one language in a slice of distinct chunks."""

    def __init__(self, lang: str, chunks: pa.Array, times: np.ndarray, max_words: int):
        self.data, offsets = text_bytes(chunks)
        self.starts, self.ends, first = word_bounds(self.data, offsets)
        self.words = hash_words(self.data, self.starts, self.ends)
        self.salt = hashed_texts(pa.array([f"lang-{lang}"]))[0][:1]
        sizes = np.diff(first)
        continues = self.data[offsets[1:] - 1] == _CONTINUES
        self.times = np.repeat(times, sizes)
        # Words after each one in its chunk, and whether phrases from it on count here.
        self.left = np.repeat(first[1:], sizes) - np.arange(len(self.words))
        self.own = self.left > np.repeat((max_words - 1) * continues, sizes)

    def keys(self, n: int) -> np.ndarray:
        """A hash of the ``n`` words from each position on, within their language."""
        return mix(gram_hashes(self.words, n) ^ self.salt + np.uint64(n))

    def marked(self, n: int, bits: np.ndarray) -> np.ndarray:
        at = self.keys(n) & np.uint64(BITS - 1)
        return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    def begin(self, n: int) -> np.ndarray:
        """Whether a phrase of ``n`` words begins at each position and counts here."""
        size = max(0, len(self.words) - n + 1)
        return self.own[:size] & (self.left[:size] >= n)


def _by_language(batches, max_words: int):
    for batch in batches:
        for part in pieces(batch, 1, _PIECE):
            for lang in part.column(0).unique():
                rows = part.filter(pc.equal(part.column(0), lang))
                yield lang, Phrases(lang.as_py(), rows.column(1), rows.column(2).to_numpy(), max_words)


def _totals(keys: pa.Array, times: np.ndarray) -> list[pa.Array]:
    """Distinct keys with the sum of their ``times``."""
    found = keys.dictionary_encode()
    sums = np.bincount(found.indices.to_numpy(), times, len(found.dictionary))
    return [found.dictionary, pa.array(sums.astype(np.int64))]


def mark_frequent(chunks: DataFrame, min_count: int, max_words: int) -> np.ndarray:
    """The table of marks: every phrase that occurs ``min_count`` times has its bit set."""
    sc = chunks.sparkSession.sparkContext
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for n in range(1, max_words + 1):
        shared = sc.broadcast(bits)

        def count(batches, n=n, shared=shared):
            for _, phrases in _by_language(batches, max_words):
                wanted = phrases.begin(n)
                if n > 1:
                    parts = phrases.marked(n - 1, shared.value)
                    wanted &= parts[:-1] & parts[1:]
                keys = phrases.keys(n)[wanted].view(np.int64)
                yield pa.record_batch(_totals(pa.array(keys), phrases.times[: len(wanted)][wanted]), ["key", "times"])

        counted = chunks.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
        bit = F.col("key").bitwiseAND(F.lit(BITS - 1))
        frequent = counted.filter(F.col("times") >= min_count).select(F.shiftright(bit, 15).alias("block"), bit.bitwiseAND(F.lit(_BLOCK - 1)).alias("bit"))
        found = frequent.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
        bits = bits.copy()
        for block, row in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
            bits.reshape(-1, _BLOCK // 8)[block] |= np.frombuffer(row, np.uint8)
        shared.unpersist()
    return bits


def count_phrases(chunks: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f`` where that is ``min_count`` or more; the empty phrase counts all words."""
    shared = chunks.sparkSession.sparkContext.broadcast(mark_frequent(chunks, min_count, max_words))

    def count(batches):
        for lang, phrases in _by_language(batches, max_words):
            total = pa.array([int(phrases.times[phrases.own].sum())])
            yield pa.record_batch([pa.array([lang.as_py()]), pa.array([""]), total], ["lang", "phrase", "f"])
            for n in range(1, max_words + 1):
                at = np.flatnonzero(phrases.begin(n) & phrases.marked(n, shared.value))
                sizes = phrases.ends[at + n - 1] - phrases.starts[at]
                text = gather(phrases.data, phrases.starts[at], sizes)
                bounds = np.append(0, np.cumsum(sizes))
                found, f = _totals(pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(text)), phrases.times[at])
                yield pa.record_batch([pa.array([lang.as_py()] * len(f), pa.string()), found.cast(pa.string()), f], ["lang", "phrase", "f"])

    counted = chunks.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.filter((F.col("f") >= min_count) | (F.col("phrase") == ""))


def find_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = 100,
    top: int = 2000,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """The phrases of two to ``max_words`` words that hold together best, ``top`` for each language.

    Texts are read with A to Z in lower case; phrases don't reach over
    punctuation or line ends.  A phrase that occurs ``a`` times, cut into parts
    that occur ``l`` and ``r`` times among ``n`` words, scores
    ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts, the
    earliest on ties.  A phrase is left out if a longer one holds all its
    occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")
    distinct_chunks(docs, text_col, lang_col, max_words).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    count_phrases(spark.read.parquet(f"{folder}/chunks"), min_count, max_words).write.parquet(f"{folder}/phrases")
    counted = spark.read.parquet(f"{folder}/phrases")

    # One row for each language.
    words = counted.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    parts = F.split("phrase", " ")
    phrases = counted.filter("phrase != ''").withColumn("words", parts).filter("size(words) > 1").select("lang", "phrase", F.col("f").alias("a"), "words")
    cut = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", cut(F.lit(1), F.col("k")).alias("left"), cut(F.col("k") + 1, F.size("words")).alias("right"))
    known = lambda part, count: counted.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
    cuts = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(words, "lang")
    # Decimals of 38 digits keep the products exact.
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A longer phrase with all occurrences implies one of a single word more.
    shorter = F.explode(F.array(cut(F.lit(1), F.size("words") - 1), cut(F.lit(2), F.size("words"))))
    held = phrases.filter("size(words) > 2").select("lang", shorter.alias("phrase"), F.col("a").alias("held")).groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    alone = scored.join(held, ["lang", "phrase"], "left").filter("held is null or held < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
