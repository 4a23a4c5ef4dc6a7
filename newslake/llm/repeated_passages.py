"""Removal of passages that repeat earlier text, by seed and extend.

Seeds are short word sequences chosen by winnowing, which picks at least one
from every passage of the minimum length, and the same one wherever the passage
stands.  Only around seeds that occur more than once can text repeat; there the
match is extended both ways, window by window, to the earliest place with the
same words.  Overlapping matches join into maximal repeats, which are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.words import gram_hashes, hashed_texts, mix, pieces

# Words of a seed; a passage of the minimum length holds ``length - SEED + 1`` of them.
SEED = 6
_PIECE = 1 << 23  # bytes of text handled at a time


def winnow(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds: the smallest hash within every passage of ``length`` words."""
    seeds = gram_hashes(words, SEED)
    if len(words) < length:
        return np.zeros(0, np.int64), seeds[:0]
    span = length - SEED + 1
    lowest = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1) + np.arange(len(words) - length + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    within = text[: len(lowest)] == text[length - 1 :]
    chosen = np.unique(lowest[within])
    return chosen, seeds[chosen]


def repeats_here(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the index of its first occurrence, and how often each occurs."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[inverse], counts[inverse]


def _seeds(length: int):
    """Of equal seeds in a piece one travels; ``known`` marks those that surely repeat."""

    def seeds(batches):
        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                words, first = hashed_texts(part.column(1))
                at, keys = winnow(words, first, length)
                if not len(at):
                    continue
                row = np.searchsorted(first, at, "right") - 1
                origin, counts = repeats_here(keys)
                travels = origin == np.arange(len(keys))
                # What stays is spread by a key of its own.
                key = np.where(travels, keys, mix(keys + at.astype(np.uint64) + np.uint64(1)))
                yield pa.record_batch(
                    [pa.array(key.view(np.int64)), part.column(0).take(pa.array(row)), pa.array((at - first[row]).astype(np.int32)), pa.array(counts > 1)],
                    ["key", "id", "at", "known"],
                )

    return seeds


def _windows(length: int):
    """Hashes and places of the windows around repeated seeds.

    Of equal windows in a piece the earliest travels; the others are known to
    repeat and are sent as runs, whose lengths the last column holds.
    """

    def windows(batches):
        for batch in batches:
            batch = batch.sort_by([(batch.schema.names[0], "ascending")])
            for part in pieces(batch, 1, _PIECE):
                words, first = hashed_texts(part.column(1))
                if len(words) < length:
                    continue
                seeds = part.column(2).combine_chunks() if isinstance(part.column(2), pa.ChunkedArray) else part.column(2)
                row = np.repeat(np.arange(len(part)), np.asarray(seeds.value_lengths().fill_null(0)))
                at = np.asarray(seeds.flatten()).astype(np.int64) + first[row]
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, np.maximum(at - (length - SEED), first[row]), 1)
                np.add.at(edges, at + 1, -1)
                text = np.repeat(np.arange(len(part)), np.diff(first))
                last = len(words) - length + 1
                starts = np.flatnonzero((np.cumsum(edges)[:last] > 0) & (text[:last] == text[length - 1 :]))
                if not len(starts):
                    continue
                keys, row = gram_hashes(words, length)[starts], text[starts]
                ids, at = part.column(0).take(pa.array(row)), starts - first[row]
                origin, _ = repeats_here(keys)
                travels = origin == np.arange(len(keys))
                # Rows that share an id are one document here.
                number = np.unique(np.asarray(part.column(0)), return_inverse=True)[1][row]
                same = (number == number[origin]) & (at == at[origin])
                known = np.flatnonzero(~travels & ~same)
                opens = np.ones(len(known), dtype=bool)
                opens[1:] = (starts[known][1:] != starts[known][:-1] + 1) | (row[known][1:] != row[known][:-1])
                runs = np.diff(np.append(np.flatnonzero(opens), len(known)))
                head = known[opens]
                chosen = np.concatenate([np.flatnonzero(travels), head])
                single = int(travels.sum())
                key = np.concatenate([keys[travels], mix(keys[head] + starts[head].astype(np.uint64) + np.uint64(1))])
                place = pa.StructArray.from_arrays([ids.take(pa.array(chosen)), pa.array(at[chosen].astype(np.int32))], ["id", "at"])
                run = pa.array(np.concatenate([np.zeros(single), runs]).astype(np.int32), mask=np.arange(len(chosen)) < single)
                yield pa.record_batch([pa.array(key.view(np.int64)), place, run], ["key", "place", "run"])

    return windows


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                total, removed, kept = [], [], []
                for text, starts, runs in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    words = (text or "").encode().split()
                    gone = 0
                    if starts:
                        edges = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, np.minimum(np.add(starts, runs) + length - 1, len(words)), -1)
                        stays = np.cumsum(edges[:-1]) == 0
                        gone = len(words) - int(stays.sum())
                        total.append(len(words))
                        words = compress(words, stays.tolist())
                    else:
                        total.append(len(words))
                    removed.append(gone)
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch([part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "text"])

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Remove every word inside a passage of ``length`` words that also starts earlier.

    Earlier means in a row of a smaller id or further up in the same text;
    passages are judged on the texts as given.  Returns ``id``, ``n_words``,
    ``n_removed`` and ``text`` (the words that stay, joined by one space), one
    row per input row.  Null texts have no words.  Rows without an id take no
    part and keep all words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    named = rows.filter("id is not null")
    seeds = named.mapInArrow(_seeds(length), f"key long, id {kind}, at int, known boolean")
    # At most one row per piece of text has a key, however common the passage.
    others = F.count("*").over(Window.partitionBy("key"))
    repeated = seeds.withColumn("others", others).filter("known or others > 1").groupBy(F.col("id").alias("seed_id")).agg(F.collect_list("at").alias("seeds"))
    # Both joins below read the same shuffled texts: Spark sees that the
    # shuffles are one if nothing is renamed or cast before them.
    placed = docs.select(id_col, text_col).filter(F.col(id_col).isNotNull()).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), id_col)
    placed = placed.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    around = placed.join(repeated, F.col("id") == F.col("seed_id")).select("id", "text", "seeds")
    windows = around.mapInArrow(_windows(length), f"key long, place struct<id {kind}, at int>, run int")
    earliest = F.min("place").over(Window.partitionBy("key"))
    matches = windows.withColumn("earliest", earliest).filter(F.col("run").isNotNull() | (F.col("place") != F.col("earliest")))
    matches = matches.select(F.col("place.id").alias("match_id"), F.struct("place.at", F.coalesce("run", F.lit(1)).alias("run")).alias("m"))
    matches = matches.groupBy("match_id").agg(F.collect_list("m").alias("m"))
    cut = placed.join(matches, F.col("id") == F.col("match_id"), "left").select("id", "text", F.col("m.at").alias("at"), F.col("m.run").alias("run"))
    none = F.lit(None).cast("array<int>")
    unnamed = rows.filter("id is null").select("id", "text", none.alias("at"), none.alias("run"))
    return cut.unionByName(unnamed).mapInArrow(_cut(length), f"id {kind}, n_words long, n_removed long, text string")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """The words of every document, how many repeat earlier passages, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
