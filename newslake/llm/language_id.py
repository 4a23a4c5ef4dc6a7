"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
1- to 3-grams.  It is fitted by follow-the-regularized-leader with elastic-net
penalties, which leaves most weights at zero, and its confidence is calibrated
by a temperature.  N-gram frequencies are counted over all training texts; the
regression itself is fitted on a bounded sample of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.sampling import class_sample

BITS = 15
SIZE = 1 << BITS
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
# Multipliers of the n-gram hash.
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
# Characters hashed at a time.
_PIECE = 1 << 18


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a whole text, lower-cased, with their counts."""
    text = f" {(text or '').lower()} "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = 0
    for at in range(0, len(codes), _PIECE):
        piece = codes[at : at + _PIECE + 2]
        value, bins = np.zeros(len(piece), dtype=np.uint32), []
        for n in range(min(3, len(piece))):
            value = value[: len(piece) - n] * np.uint32(31) + piece[n:]
            # The piece's last two characters start the next one.
            own = value[:_PIECE] * _MIX[n]
            own ^= own >> np.uint32(15)
            bins.append((own * _MIX[2 - n]) >> np.uint32(32 - BITS))
        counts = counts + np.bincount(np.concatenate(bins), minlength=SIZE)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found]


@dataclass
class LanguageModel:
    """Labels, inverse document frequencies, weights per label and n-gram, and the temperature."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[grams]
        return values / (np.sqrt((values**2).sum()) or 1.0)

    def logits(self, grams: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.weights[:, grams] @ values + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely label and its calibrated probability."""
        if not self.labels or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        grams, counts = gram_counts(text)
        chances = softmax(self.logits(grams, self.features(grams, counts)) / self.temperature)
        best = int(chances.argmax())
        return self.labels[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_ftrl(model: LanguageModel, rows: list, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Fit the weights in place on (label index, n-grams, feature values) rows."""
    shape = (len(model.labels), SIZE)
    z, n = np.zeros(shape), np.zeros(shape)
    bias_n = np.ones(len(model.labels))

    def weights(grams=slice(None)):
        past, seen = z[:, grams], n[:, grams]
        return np.where(np.abs(past) <= l1, 0.0, (np.sign(past) * l1 - past) / ((beta + np.sqrt(seen)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, grams, values = rows[i]
            w = weights(grams)
            error = softmax(w @ values + model.bias)
            error[label] -= 1
            gradient = error[:, None] * values
            squared = gradient**2
            z[:, grams] += gradient - (np.sqrt(n[:, grams] + squared) - np.sqrt(n[:, grams])) / alpha * w
            n[:, grams] += squared
            bias_n += error**2
            model.bias -= 0.1 * error / np.sqrt(bias_n)
    model.weights = weights().astype(np.float32)


def fit_temperature(model: LanguageModel, rows: list) -> None:
    """Choose the temperature under which rows kept out of the fit are likeliest."""
    if rows:
        scored = [(label, model.logits(grams, values)) for label, grams, values in rows]
        cost = lambda t: -sum(np.log(max(softmax(x / t)[label], 1e-12)) for label, x in scored)
        model.temperature = float(min(np.geomspace(0.05, 5, 40), key=cost))


def _document_frequencies(batches):
    seen = np.zeros(SIZE, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen[gram_counts(text)[0]] += 1
    found = np.flatnonzero(seen)
    yield pa.record_batch([pa.array(found, pa.int32()), pa.array(seen[found])], ["gram", "docs"])


def _sample_features(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            grams, counts = zip(*map(gram_counts, part.column(0).to_pylist()))
            yield pa.record_batch(
                [part.column(1), pa.array([g.tobytes() for g in grams]), pa.array([c.astype(np.int32).tobytes() for c in counts])], ["label", "grams", "counts"]
            )


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample_rows: int = 3000) -> LanguageModel:
    """Learn the languages of ``labelled``; rows with a null text or label teach nothing.

    ``sample_rows`` bounds the rows that the regression is fitted on; a tenth
    of them is kept out of the fit to calibrate it.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna(subset=["text", "label"])
    sample = class_sample(rows, "id", "label", sample_rows).select("text", "label").mapInArrow(_sample_features, "label string, grams binary, counts binary").collect()
    labels = sorted({r["label"] for r in sample})
    model = LanguageModel(labels, np.zeros(SIZE), np.zeros((len(labels), SIZE), np.float32), np.zeros(len(labels)))
    if not labels:
        return model
    seen = rows.select("text").mapInArrow(_document_frequencies, "gram int, docs long").groupBy("gram").agg(F.sum("docs")).collect()
    docs = np.zeros(SIZE)
    for gram, count in seen:
        docs[gram] = count
    model.idf = np.log((1 + docs.max()) / (1 + docs)) + 1
    examples = []
    for label, grams, counts in sorted(sample, key=lambda r: (r["label"], bytes(r["grams"]), bytes(r["counts"]))):
        grams, counts = np.frombuffer(grams, np.int32), np.frombuffer(counts, np.int32)
        examples.append((labels.index(label), grams, model.features(grams, counts)))
    kept_out = examples[::10] if len(examples) >= 100 else []
    fit_ftrl(model, [e for i, e in enumerate(examples) if i % 10 or not kept_out])
    fit_temperature(model, kept_out)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every row's whole text: ``id``, ``language``, ``score``.

    Texts that are null or hold no letter get ``und`` with score 0, and so do
    all texts if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["id", "language", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, f"id {kind}, language string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
