"""Toxicity scoring of texts, disguised words included.

Words that look disguised ("1d.i0t", "idiooot", "i d i o t") are restored first: each
is a noisy form of plain words, every sign stands for one of a few letters or
for nothing, a gap between single signs may end a word or not, and a Viterbi
pass finds the likeliest letters and word ends under a character language model.  The restored text is scored by word beginnings that mark toxic
texts, learned from labelled rows.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.sampling import class_sample, spread
from newslake.llm.words import gram_hashes, text_bytes, word_bounds
from newslake.session import run_folder

# What a sign may stand for inside a word; signs not listed stand for nothing.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "<": "c",
}
# Signs that begin a disguised word rather than quote or bracket it.
LEADING = "$@!|+"
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’…–—¿¡"
# Costs in nats of a sign that stands for nothing and of dropping a repeated letter.
DROP, REPEAT = 10.0, 1.0
# Three or more single signs with gaps between; marks around them don't belong to them.
_SINGLE = r"(?:[^\W_]|[@$!|+€(<](?=[\s.\-_*]+[^\W_]))"
SPACED = re.compile(rf"(?<![^\W_]){_SINGLE}(?:[\s.\-_*]+{_SINGLE}){{2,}}(?![^\W_])")
GAP = re.compile(r"[\s.\-_*]+")
TWICE = re.compile(r"([^\W\d_])\1")
# Letters that a letter's chance depends on; with fewer, words can't be told from their parts.
CONTEXT = 4
# Distinct words whose letters are counted, or whose marks are remembered, at a time.
MAX_WORDS = 500_000
# Words whose letters are laid out side by side; bounds the memory of counting them.
WORDS_AT_ONCE = 1 << 15
# Letter sequences are counted in so many cells each, so the counts have one size for any corpus.
CELLS = 1 << 22
# First bytes of letters and digits; other signs beyond ASCII count as well.
_LETTERS = np.array([chr(b).isalnum() if b < 128 else b >= 0xC3 and b != 0xE2 for b in range(256)])
# Lengths of the word beginnings that may mark a toxic text; whole words count too.
BEGINNINGS = (4, 5, 7)
# Evidence in nats that a mark needs, so that chance alone rarely makes one.
EVIDENCE = 9.0


def letter_sequences(words: dict[str, int]) -> dict[str, int]:
    """How often each letter follows the ``CONTEXT`` before it; ``^`` opens a word and ``$`` ends it."""
    found = Counter()
    items = iter(words.items())
    while part := dict(islice(items, WORDS_AT_ONCE)):
        text = "".join(["^" * CONTEXT + word + "$" for word in part])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        each = np.fromiter(map(len, part), np.int64, len(part)) + 1
        starts = np.arange(each.sum()) + np.repeat(np.arange(len(part)) * CONTEXT, each)
        _, first, group = np.unique(gram_hashes(codes, CONTEXT + 1)[starts], return_index=True, return_inverse=True)
        counts = np.bincount(group, np.repeat(np.fromiter(part.values(), np.int64, len(part)), each))
        for at, n in zip(starts[first].tolist(), counts.tolist()):
            found[text[at : at + CONTEXT + 1]] += int(n)
    return found


def cell(letters: str) -> int:
    return crc32(letters.encode("utf-8", "replace")) % CELLS


@dataclass
class LetterModel:
    """Chances of a letter after those before it; the rarer these are, the more count shorter contexts.

    A cell stands for all letter sequences with its checksum.  ``counts`` says
    how often these occur, ``totals`` how often a letter follows them and
    ``kinds`` how many different ones do.
    """

    counts: array
    totals: array
    kinds: array

    @classmethod
    def fit(cls, words: dict[str, int]) -> LetterModel:
        """Learn from words with their counts."""
        sequences = Counter()
        for letters, n in letter_sequences(words).items():
            for start in range(len(letters)):
                sequences[letters[start:]] += n
        tables = np.zeros((3, CELLS), np.float32)
        for letters, n in sequences.items():
            tables[0, cell(letters)] += n
            tables[1:, cell(letters[:-1])] += n, 1
        return cls(*(array("f", t.tobytes()) for t in tables))

    @classmethod
    def of_table(cls, sequences: DataFrame) -> LetterModel:
        """Learn from the longest sequences, ``letters``, and their counts ``n``; Spark adds up the cells."""
        ends = F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)), lambda k: F.right("letters", k))
        distinct = sequences.select(F.explode(ends).alias("letters"), "n").groupBy("letters").agg(F.sum("n").alias("n"))
        before = F.left("letters", F.length("letters") - 1)
        roles = F.array(*(F.struct(F.lit(i).alias("role"), (F.crc32(part) % CELLS).cast("int").alias("cell")) for i, part in enumerate(["letters", before])))
        cells = distinct.select(F.explode(roles).alias("at"), "n").groupBy("at.role", "at.cell").agg(F.sum("n").cast("float").alias("n"), F.count("*").cast("float").alias("kinds"))
        found = {name: column.to_numpy() for name, column in zip(["role", "cell", "n", "kinds"], cells.toArrow().columns)}
        tables = np.zeros((3, CELLS), np.float32)
        follows = found["role"] == 1
        tables[0, found["cell"][~follows]] = found["n"][~follows]
        tables[1, found["cell"][follows]] = found["n"][follows]
        tables[2, found["cell"][follows]] = found["kinds"][follows]
        return cls(*(array("f", t.tobytes()) for t in tables))

    def cost(self, before: str, letter: str) -> float:
        chance = 1e-5
        for start in range(len(before), -1, -1):
            at = cell(before[start:])
            if not self.totals[at]:
                break
            chance = (self.counts[cell(before[start:] + letter)] + self.kinds[at] * chance) / (self.totals[at] + self.kinds[at])
        return -math.log(chance)

    def decoder(self):
        """``restore`` with a memory of words and of letters' costs."""
        cost = lru_cache(maxsize=1 << 17)(self.cost)
        return lru_cache(maxsize=1 << 16)(lambda word: restore(word, self, cost))


def restore(word: str, model: LetterModel, cost_of=None) -> str:
    """The likeliest plain word behind a lower-cased one; a space in it may end a word or mean nothing.

    A state is the last few letters of the plain word, so the pass is linear in
    the word's length.
    """
    cost_of = cost_of or model.cost
    states = {"^" * CONTEXT: (0.0, None)}  # last letters: cost and chain of letters so far
    previous = ""
    for sign in word:
        letters = sign if sign.isalpha() else SIGNS.get(sign, "")
        choices = [(c, 0.0) for c in letters]
        if not letters:
            choices.append(("", 0.0))
        elif sign == previous:
            choices.append(("", REPEAT))
        elif not sign.isalpha():
            choices.append(("", DROP))
        if sign == " ":
            choices.append((" ", 0.0))
        previous = sign if letters else previous
        following = {}
        for before, (cost, chain) in states.items():
            for letter, extra in choices:
                after, total = before, cost + extra
                if letter == " ":
                    after, total = "^" * CONTEXT, total + cost_of(before, "$")
                elif letter:
                    after, total = before[1:] + letter, total + cost_of(before, letter)
                if after not in following or total < following[after][0]:
                    following[after] = (total, (chain, letter) if letter else chain)
        states = following
    _, chain = min((cost + cost_of(before, "$"), chain or ()) for before, (cost, chain) in states.items())
    letters = []
    while chain:
        chain, letter = chain
        letters.append(letter)
    return "".join(reversed(letters))


def spaced_texts(texts: pa.Array) -> np.ndarray:
    """Which texts may hold single signs in a row: three words with one letter or digit each at most."""
    data, offsets = text_bytes(texts)
    flags = np.zeros(len(offsets) - 1, dtype=bool)
    starts, ends, _ = word_bounds(data, offsets)
    if len(starts) > 2:
        letters = np.concatenate([[0], np.cumsum(_LETTERS[data], dtype=np.int32)])
        short = np.concatenate([[0], np.cumsum(letters[ends] - letters[starts] <= 1)])
        runs = np.flatnonzero(short[3:] - short[:-3] == 3)
        flags[np.searchsorted(offsets, starts[runs], "right") - 1] = True
    return flags


def plain_forms(word: str, decode) -> set[str]:
    """The plain words that a lower-case word may stand for, restored by ``decode`` if it looks disguised."""
    out = set()
    if not word.isalpha():
        core = word.strip(EDGES)
        if word[0] in LEADING and word[1:2].isalnum():
            core = word.rstrip(EDGES)
        if not core:
            return out
        if not core.isalpha() and not core.isdigit():
            # Parts joined by signs are words as well.
            return {decode(core), *re.findall(r"[^\W\d_]{3,}", core)}
        word = core
    if TWICE.search(word):
        out.add(decode(word))
    out.add(word)
    return out


def spaced_words(text: str, decode) -> set[str]:
    """The words behind single signs in a row in a lower-case text."""
    return {word for run in SPACED.finditer(text) for word in decode(GAP.sub(" ", run[0])).split()}


def plain_words(text: str, spaced: bool, decode) -> set[str]:
    """The distinct lower-case words of a text, disguised ones restored by ``decode``."""
    text = text.lower()
    return set().union(spaced_words(text, decode) if spaced else (), *(plain_forms(word, decode) for word in set(text.split())))


def marks_of(words: set[str]) -> set[str]:
    """Everything in a text that may mark it: its words, ended by a space, and their beginnings."""
    marks = {w + " " for w in words}
    for n in BEGINNINGS:
        marks.update([w[:n] for w in words if len(w) >= n])
    return marks


@dataclass
class MarkFinder:
    """Finds in a text the marks of a list, by their places in it."""

    places: dict[str, int]
    letters: LetterModel

    def searcher(self):
        """A function from a text, and whether it may hold single signs in a row, to its marks.

        It remembers the marks of each word, as most words of a text occurred before.
        """
        decode, places, known = self.letters.decoder(), self.places, {}

        def places_of(words: set[str]) -> list[int]:
            return [places[mark] for mark in marks_of(words) if mark in places]

        def search(text: str, spaced: bool) -> list[int]:
            text = text.lower()
            found = set(places_of(spaced_words(text, decode))) if spaced else set()
            if len(known) > MAX_WORDS:
                known.clear()
            for word in set(text.split()):
                marks = known.get(word)
                if marks is None:
                    marks = known[word] = tuple(places_of(plain_forms(word, decode)))
                if marks:
                    found.update(marks)
            return sorted(found)

        return search


@dataclass
class ToxicityModel:
    """Evidence of each listed mark in nats and the score of a text without any."""

    finder: MarkFinder
    weights: np.ndarray
    base: float

    @property
    def letters(self) -> LetterModel:
        return self.finder.letters

    def score(self, found: Column) -> Column:
        """Chance that a text with the marks ``found`` is toxic; an empty one has the score of a text without marks."""
        weights, base = self.weights, self.base

        @F.pandas_udf("double")
        def chance(lists: pd.Series) -> pd.Series:
            return pd.Series([1 - (1 - base) * math.exp(-weights[marks].sum()) if len(marks) else base for marks in lists], dtype=float)

        return chance(found)


def learn_marks(examples: list[set[str]], counts: dict[str, tuple[int, int]], toxic_count: int, clean_count: int) -> tuple[dict[str, float], float]:
    """Choose marks one by one, each time the one that explains the most toxic texts not yet explained.

    ``examples`` are the marks of a sample of the toxic texts.  ``counts`` says
    how many toxic and clean ones of all labelled texts hold a mark, so what a
    mark is worth doesn't depend on the sample.  Copies of one toxic text are
    explained by its first mark, so their harmless words never become marks.
    """
    holders = defaultdict(set)
    for i, marks in enumerate(examples):
        for mark in marks:
            holders[mark].add(i)
    open_texts = set(range(len(examples)))
    # Each text of the sample stands for so many; clean counts are brought to its scale.
    weight = max(toxic_count, 1) / max(len(examples), 1)
    weights = {}
    precision = {m: counts[m][0] / (sum(counts[m]) + 0.02) for m in holders}
    share = max(toxic_count, 1) / max(toxic_count + clean_count, 1)

    def evidence(mark: str) -> float:
        """Log-likelihood ratio of a mark over the texts that are still open."""
        p = min(precision[mark], 0.999)
        if p <= share:
            return 0.0
        return len(holders[mark] & open_texts) * math.log(p / share) + counts[mark][1] / weight * math.log((1 - p) / max(1 - share, 1e-9))

    while open_texts and holders:
        best = max(holders, key=lambda m: (evidence(m), len(holders[m]), m))
        if evidence(best) < EVIDENCE:
            break
        weights[best] = -math.log(1 - precision[best])
        open_texts -= holders.pop(best)
    # Marks that are as reliable, though other marks explain their texts too.
    for mark, texts in holders.items():
        if precision[mark] > 0.99 and len(texts) >= 0.02 * len(examples) and len(texts) >= 5:
            weights[mark] = -math.log(1 - precision[mark])
    unexplained = len(open_texts) * weight
    return weights, min(0.25, (unexplained + 0.5) / (clean_count + unexplained + 1))


def _count_letters(batches):
    def counted(words):
        plain = Counter()
        for word, count in words.items():
            word = word.strip(EDGES)
            if word.isalpha():
                plain[word] += count
        found = letter_sequences(plain)
        return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["letters", "n"])

    words = Counter()
    for batch in batches:
        for at in range(batch.num_rows):
            words.update(batch.column(0)[at].as_py().lower().split())
            if len(words) > MAX_WORDS:
                yield counted(words)
                words.clear()
    yield counted(words)


def _text_marks(letters):
    def marks(batches):
        decode = letters.value.decoder()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [sorted(marks_of(plain_words(t, o, decode))) for t, o in zip(part.column(2).to_pylist(), spaced_texts(part.column(2)))]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(found, pa.list_(pa.string()))], ["toxic", "weight", "marks"])

    return marks


def find_marks(docs: DataFrame, finder: MarkFinder, text_col: str = "text", columns: tuple = ("*",)) -> DataFrame:
    """``row``, a struct of ``columns``, and ``marks``, the places of the marks in the row's whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = shared.value.searcher()
        for texts in batches:
            marks = []
            for at in range(0, len(texts), 200):
                part = texts.iloc[at : at + 200]
                spaced = spaced_texts(pa.array(part, pa.string(), from_pandas=True))
                marks.extend(search(text, s) for text, s in zip(part, spaced))
            yield pd.Series(marks, dtype=object)

    return docs.select(F.struct(*columns).alias("row"), found(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("marks"))


def _stored(marked: DataFrame) -> DataFrame:
    """``marked`` written and reread: texts are searched once, and later steps read only the columns they need."""
    path = run_folder(marked.sparkSession, "marks")
    marked.write.parquet(path)
    return marked.sparkSession.read.schema(marked.schema).parquet(path)


def list_marks(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000) -> MarkFinder:
    """List what may mark a toxic text: all that toxic texts of a sample hold over twice as often as clean ones.

    ``sample_rows`` bounds the labelled rows looked at, shared evenly by both
    labels.  Letters are learned from the words of all of ``docs``.
    """
    labelled = labels.select(F.col(id_col).alias("labelled_id"), (F.col(label_col) == 1).alias("toxic")).dropna()
    # The sample is bounded, so it is sent to the texts and not the other way round.
    chosen = class_sample(labelled, "labelled_id", "toxic", sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    letters = LetterModel.of_table(texts.select("text").mapInArrow(_count_letters, "letters string, n long"))
    shared = docs.sparkSession.sparkContext.broadcast(letters)
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("toxic", "weight", "text")
    marked = sample.mapInArrow(_text_marks(shared), "toxic boolean, weight double, marks array<string>")
    stands_for = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("weight")).otherwise(0.0))
    counts = marked.select("toxic", "weight", F.explode("marks").alias("mark")).groupBy("mark").agg(F.count_if("toxic").alias("seen"), stands_for(True).alias("in_toxic"), stands_for(False).alias("in_clean"))
    listed = counts.filter("seen >= 3 and in_toxic > 2 * in_clean").select("mark").toArrow()["mark"].to_pylist()
    return MarkFinder({mark: i for i, mark in enumerate(sorted(listed))}, letters)


def weigh_marks(marked: DataFrame, labels: DataFrame, finder: MarkFinder, id_col: str = "doc_id", label_col: str = "toxic", sample_rows: int = 10_000) -> ToxicityModel:
    """Learn what each mark is worth from all labelled rows of ``marked``, whose ``row`` holds the id.

    Only ids and marks meet the labels, not texts.  At most ``sample_rows`` toxic
    rows are examples of which marks occur together.
    """
    labelled = labels.select(F.col(id_col).alias("labelled_id"), (F.col(label_col) == 1).alias("toxic")).dropna()
    known = marked.select(F.col(f"row.{id_col}").alias("id"), "marks").join(labelled, F.col("id") == F.col("labelled_id")).select("id", "toxic", "marks")
    # Place -1 counts all texts.
    places = F.explode(F.concat(F.array(F.lit(-1)), "marks")).alias("place")
    found = {r[0]: (r[1], r[2]) for r in known.select("toxic", places).groupBy("place").agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).collect()}
    toxic_count, clean_count = found.pop(-1, (0, 0))
    found = {place: (toxic, clean) for place, (toxic, clean) in found.items() if toxic > 2 * clean}
    examples = known.filter(F.col("toxic") & (spread(F.col("id")) < sample_rows / max(toxic_count, 1))).select("marks").toArrow()["marks"].to_pylist()
    names = sorted(finder.places, key=finder.places.get)
    named = {names[place]: counts for place, counts in found.items()}
    chosen, base = learn_marks([{names[p] for p in marks if p in found} for marks in examples], named, toxic_count, clean_count)
    weights = np.zeros(len(names))
    for mark, weight in chosen.items():
        weights[finder.places[mark]] = weight
    return ToxicityModel(finder, weights, base)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000) -> ToxicityModel:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1, to score any texts later.

    Null texts and labels teach nothing.  A row whose id has several labels, or
    whose id several rows share, counts once for each pair.
    """
    finder = list_marks(docs, labels, id_col, text_col, label_col, sample_rows)
    marked = _stored(find_marks(docs.filter(F.col(text_col).isNotNull()), finder, text_col, (id_col,)))
    return weigh_marks(marked, labels, finder, id_col, label_col, sample_rows)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is more toxic) of every row's whole text."""
    marked = find_marks(docs, model.finder, text_col, (id_col,))
    return marked.select(F.col(f"row.{id_col}").alias("id"), model.score(F.col("marks")).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more, columns unchanged.

    Null and empty texts stay, and equal rows share one fate.
    """
    return find_marks(docs, model.finder, text_col).filter(model.score(F.col("marks")) < limit).select("row.*")


def drop_toxic_by_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", limit: float = 0.5) -> DataFrame:
    """As ``drop_toxic`` with a model learned from ``docs`` themselves; each text is searched once."""
    finder = list_marks(docs, labels, id_col, text_col, label_col)
    marked = _stored(find_marks(docs, finder, text_col))
    model = weigh_marks(marked, labels, finder, id_col, label_col)
    return marked.filter(model.score(F.col("marks")) < limit).select("row.*")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = labels.filter(~held_out)
    finder = list_marks(docs, labels)
    marked = _stored(find_marks(docs, finder, columns=("doc_id",)))
    model = weigh_marks(marked, labels, finder)
    found = marked.select("row.doc_id", model.score(F.col("marks")).alias("score"))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
