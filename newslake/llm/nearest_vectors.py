"""Exact nearest neighbours by a block matrix join of int8 tiles.

Query vectors are taken in blocks of bounded size; each block meets every tile
of candidate vectors.  The product of the int8 codes gives all distances of a
tile pair at once, with a bound on the rounding error of each.  Only pairs
that the bound cannot rule out are recomputed from the original vectors, and a
heap per query keeps the nearest.  No true neighbour is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Query values sent to every task at a time (8 bytes each): 16 MiB.
QUERY_BLOCK_VALUES = 1 << 21
# Candidate vectors multiplied at a time.
TILE_ROWS = 1024


def vector_groups(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by dimension, as ids and a matrix of doubles.

    Left out: null ids and vectors, empty and zero vectors, and those that
    hold a null, NaN or infinite component.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors, ids = vectors.combine_chunks(), ids.combine_chunks()
    present = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    numbers = np.asarray(ids.fill_null(0), dtype=np.int64)
    flat = np.asarray(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=np.float64)
    begins = np.cumsum(lengths) - lengths
    groups = {}
    for dim in np.unique(lengths[present & (lengths > 0)]):
        rows = np.flatnonzero(present & (lengths == dim))
        matrix = flat[begins[rows][:, None] + np.arange(dim)]
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        groups[int(dim)] = numbers[rows[good]], matrix[good]
    return groups


class Codes:
    """Int8 codes of a matrix's rows, with what the error bounds need."""

    def __init__(self, matrix: np.ndarray):
        self.scale = np.maximum(np.abs(matrix).max(axis=1), np.finfo(np.float64).tiny) / 127
        codes = np.rint(matrix / self.scale[:, None]).astype(np.int8)
        restored = codes * self.scale[:, None]
        # Products of int8 codes stay exact in single precision up to 1,040 dimensions.
        self.codes = codes.astype(np.float32 if matrix.shape[1] <= 1040 else np.float64)
        self.error = np.sqrt(((matrix - restored) ** 2).sum(axis=1))
        self.length = np.sqrt((matrix**2).sum(axis=1))
        self.restored = np.sqrt((restored**2).sum(axis=1))


def distance_bounds(a: Codes, b: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all squared distances between the rows of ``a`` and ``b``."""
    dots = (a.codes @ b.codes.T).astype(np.float64) * a.scale[:, None] * b.scale
    middle = a.length[:, None] ** 2 + b.length**2 - 2 * dots
    slack = 2 * (a.error[:, None] * b.length + a.restored[:, None] * b.error)
    slack += 1e-12 * (a.length[:, None] ** 2 + b.length**2)
    return middle - slack, middle + slack


def nearest_in_batches(batches, queries: dict, k: int):
    """The ``k`` nearest candidates of each query among all batches of one partition."""
    coded = {dim: Codes(matrix) for dim, (_, matrix) in queries.items()}
    # A heap holds (-distance, -id), so its first entry is the worst one kept.
    heaps = {dim: [[] for _ in ids] for dim, (ids, _) in queries.items()}
    for batch in batches:
        for dim, (ids, matrix) in vector_groups(batch.column(0), batch.column(1)).items():
            if dim not in queries:
                continue
            query_ids, query_matrix = queries[dim]
            for at in range(0, len(ids), TILE_ROWS):
                tile_ids, tile = ids[at : at + TILE_ROWS], matrix[at : at + TILE_ROWS]
                low, high = distance_bounds(coded[dim], Codes(tile))
                own = query_ids[:, None] == tile_ids
                low[own], high[own] = np.inf, np.inf
                limit = np.array([-h[0][0] if len(h) == k else np.inf for h in heaps[dim]])
                limit = limit**2 * (1 + 1e-12)
                if len(tile_ids) >= k:
                    limit = np.minimum(limit, np.partition(high, k - 1, axis=1)[:, k - 1])
                q, c = np.nonzero((low <= limit[:, None]) & ~own)
                for part in range(0, len(q), 1 << 16):
                    qs, cs = q[part : part + (1 << 16)], c[part : part + (1 << 16)]
                    exact = np.sqrt(((query_matrix[qs] - tile[cs]) ** 2).sum(axis=1))
                    for row, distance, number in zip(qs.tolist(), exact.tolist(), tile_ids[cs].tolist()):
                        heap, entry = heaps[dim][row], (-distance, -number)
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
    for dim, found in heaps.items():
        rows = [(q, -n, -d) for q, heap in zip(queries[dim][0].tolist(), found) for d, n in heap]
        for at in range(0, len(rows), 10_000):
            q, n, d = zip(*rows[at : at + 10_000])
            yield pa.record_batch([pa.array(q, pa.int64()), pa.array(n, pa.int64()), pa.array(d, pa.float64())], ["query_id", "vec_id", "score"])


def nearest_vectors(
    candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest candidates of every query by Euclidean distance, itself left out.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score`` (the distance in double precision).  Vectors that are null,
    zero or hold a null or non-finite component take no part, nor do rows
    without an id; a vector meets only those of its own dimension.  Of query
    rows that share an id one is searched for.  Without usable queries the
    result is empty.
    """
    spark = candidates.sparkSession
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    wanted, rows = pick(queries).filter("id is not null"), pick(candidates)
    size = wanted.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0] or 0
    blocks = -(-2 * size // QUERY_BLOCK_VALUES) if size > QUERY_BLOCK_VALUES else 1
    found = None
    for block in range(blocks):
        part = wanted.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"])
        table = part.toArrow()
        shared = spark.sparkContext.broadcast(vector_groups(table.column(0), table.column(1)))
        near = rows.mapInArrow(
            lambda batches, shared=shared: nearest_in_batches(batches, shared.value, k),
            "query_id long, vec_id long, score double",
        )
        found = near if found is None else found.unionByName(near)
    # Each task sends at most k rows per query.
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
