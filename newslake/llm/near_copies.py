"""Near-duplicate documents by min-max hashing.

A text is the set of its distinct word shingles.  Under each of half as many
permutations as usual both the smallest and the largest element are kept, and
bands of these values bring similar sets together.  Sets that share a band form
candidate families; within each family the full sets decide which documents are
linked.  Linked documents form groups, of which the smallest id stays.

With 28 bands of 5 values a pair of similarity 0.8 is missed with a chance of
2 in 100,000, and one of 0.9 in effect never.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.components import connected_components
from newslake.llm.words import gram_hashes, hashed_texts, mix, pieces
from newslake.session import materialize

BANDS, VALUES = 28, 5
_random = np.random.default_rng(20240101)
_factors = _random.integers(0, 1 << 31, BANDS * VALUES // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_masks = _random.integers(0, 1 << 32, BANDS * VALUES // 2, dtype=np.uint32)
_PIECE = 1 << 21  # bytes of text shingled at a time
# Shingles compared in one task; larger families are split into blocks of this size.
BLOCK_SHINGLES = 1 << 21


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, A-Z lower-cased; a shorter text is one shingle."""
    hashes, first = hashed_texts(texts, lower=True)
    grams = gram_hashes(hashes, words)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(gram_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per band for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(sets), BANDS * VALUES), dtype=np.uint64)
    for i, (factor, mask) in enumerate(zip(_factors, _masks)):
        shuffled = (elements ^ mask) * factor
        signature[:, 2 * i] = np.minimum.reduceat(shuffled, starts)
        signature[:, 2 * i + 1] = np.maximum.reduceat(shuffled, starts)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(sets), axis=0)
    for i in range(VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::VALUES])
    return keys.view(np.int64)


def _signatures(words: int):
    def signatures(batches):
        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                sets = shingle_sets(part.column(1), words)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = iter(band_keys([sets[i] for i in full]) if full else ())
                content = [(int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(s)).view(np.int64))) if len(s) else None for s in sets]
                yield pa.record_batch(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([c and c[0] for c in content], pa.int64()),
                        pa.array([c and c[1] for c in content], pa.int64()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set1", "set2", "bands"],
                )

    return signatures


def _sets(words: int):
    def sets(batches):
        for batch in batches:
            for part in pieces(batch, 2, _PIECE):
                found = shingle_sets(part.column(2), words)
                yield pa.record_batch([part.column(0), part.column(1), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["family", "id", "size", "shingles"])

    return sets


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets whose similarities reach ``percent``, directly or through others.

    Each set that is reached is compared with all sets not yet reached, in one
    pass over their elements; in a family of near copies few are left soon.
    """
    sizes = np.array([len(s) for s in sets])
    # Elements become places among all distinct ones, in half the memory.
    elements = np.concatenate(sets)
    elements.sort()
    distinct = elements[np.append(True, elements[1:] != elements[:-1])]
    elements = np.empty(len(elements), dtype=np.int32)
    own = np.split(elements, np.cumsum(sizes)[:-1])
    for places, found in zip(own, sets):
        places[:] = np.searchsorted(distinct, found)
    marked = np.zeros(len(distinct), dtype=bool)
    del distinct
    left, links = np.arange(len(sets)), []
    pool, starts = elements, np.cumsum(sizes) - sizes
    reached: list[int] = []
    waiting = np.ones(len(sets), dtype=bool)
    while waiting.any():
        if not reached:
            reached.append(int(left[waiting[left]][0]))
            waiting[reached[0]] = False
        current = reached.pop()
        if waiting[left].sum() * 2 < len(left):
            left = left[waiting[left]]
            if not len(left):
                break
            pool = np.concatenate([own[i] for i in left])
            starts = np.cumsum(sizes[left]) - sizes[left]
        marked[own[current]] = True
        common = np.add.reduceat(marked[pool], starts, dtype=np.int64)
        marked[own[current]] = False
        near = left[(100 * common >= percent * (sizes[left] + sizes[current] - common)) & waiting[left]]
        waiting[near] = False
        reached.extend(near.tolist())
        links.extend((current, other) for other in near.tolist())
    return links


def _family_links(percent: int):
    def family_links(rows: pa.Table) -> pa.Table:
        places = defaultdict(list)
        for place, family in enumerate(rows["family"].to_pylist()):
            places[family].append(place)
        shingles = [s for chunk in rows["shingles"].chunks for s in chunk]  # views, not copies
        a, b = [], []
        for family in places.values():
            found = links_within([np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in family], percent)
            a.extend(family[one] for one, _ in found)
            b.extend(family[other] for _, other in found)
        return pa.table({"a": rows["id"].take(pa.array(a, pa.int64())), "b": rows["id"].take(pa.array(b, pa.int64()))})

    return family_links


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles``, ``group_id`` (smallest id reachable over
    links) and ``kept``, one row per input row.  Null, empty and blank texts
    have no shingles and are linked with nothing, nor are rows without an id.
    Rows that share an id belong to one group.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(_signatures(words), f"id {kind}, n_shingles long, set1 long, set2 long, bands array<long>"))
    linkable = signed.filter("n_shingles > 0 and id is not null")
    # Copies with equal sets, however many, go on as one.
    same = ["set1", "set2", "n_shingles"]
    classes = materialize(linkable.groupBy(*same).agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    members = classes.select("id", F.posexplode("bands").alias("band", "key"))
    centres = members.groupBy("band", "key").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    families = connected_components(members.join(centres, ["band", "key"]).select(F.col("id").alias("a"), "b"))
    families = families.unionByName(families.select(F.col("root").alias("id"), "root").distinct())
    # Full sets of the documents in families; the rest need none.
    texts = rows.join(families.withColumnRenamed("id", "member"), F.col("id") == F.col("member")).select(F.col("root").alias("family"), "id", "text")
    sets = materialize(texts.mapInArrow(_sets(words), f"family {kind}, id {kind}, size long, shingles binary"))
    # Small families share tasks; a large one is dealt out in blocks, each pair of
    # which meets once, so no task holds more than two blocks.
    totals = sets.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    tasks = max(1, -(-(sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES)) * 4
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    dealt = sets.join(totals, "family").withColumn("block", block).withColumn("other", other)
    shared = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family"))
    dealt = dealt.select("family", "id", "shingles", shared.alias("task"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = dealt.groupBy("task", "low", "high").applyInArrow(_family_links(percent), f"a {kind}, b {kind}")
    groups = connected_components(links)
    named = classes.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("root", "id").alias("group_id"))
    # Equal sets may belong to a large part of all rows; that join's hot key is split at run time.
    keyed = signed.select("id", *same).join(named, same, "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))
    return keyed.select("id", "n_shingles", group.alias("group_id"), F.coalesce(group == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-copy group, the one of the smallest id; columns unchanged."""
    dropped = group_near_copies(docs, id_col, text_col, words, percent).filter("not kept").select(F.col("id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(dropped, F.col("id") == F.col("dropped_id"), "left_anti").select("row.*")


def near_copies(spark, data_dir: str) -> DataFrame:
    """The near-copy group of every document by two-word shingles."""
    found = group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"), "kept")
