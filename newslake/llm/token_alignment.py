"""Alignment of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model; both see a
text after one leading space.  Their tokens are rows of two sparse incidence
matrices whose columns are the bytes of the text.  The product of one with the
transpose of the other links the tokens that overlap.  Where an A token and a B
token end at the same byte, a group ends; the product of the token-group
matrices links all tokens of a group.

How often an id pair is linked is counted over the whole corpus.  The most
frequent pairs are looked up in a table of fixed size that every task holds;
the few links of rarer pairs are joined with the full table of pairs.
"""

from __future__ import annotations

import hashlib
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.llm import byte_bpe
from newslake.llm.subwords import SPACE, default_model_path
from newslake.llm.text_units import UnitEncoder, gather
from newslake.llm.words import pieces
from newslake.session import materialize, run_folder

_PIECE = 1 << 21  # bytes of text encoded at a time
_TOKENS = 1 << 18  # A tokens aligned at a time
_LINKS = 1 << 20  # links of one output batch
# Id pairs that a task holds at once: those it looks up, and those it counts before it passes them on.
FREQUENT_PAIRS = 1_000_000
MAX_UNITS = 100_000  # remembered for each tokenizer, as a worker holds both
UNSPELLED = 0xFFFFFFFF  # stands for a unit whose tokens don't spell it


# --------------------------------------------------------------------------
# Sparse matrices.


@dataclass
class Csr:
    """A sparse matrix by rows: row ``i`` has entries in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def times(self, other: "Csr") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gustavson's product of two 0/1 matrices: row, column and value of its entries.

        Each row of the product is the sum of the rows of ``other`` that the
        row of this matrix names.
        """
        sizes = np.diff(other.starts)[self.columns]
        column = gather(other.columns, other.starts[self.columns], sizes)
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        same_row = row[1:] == row[:-1]
        if np.any(same_row & (column[1:] < column[:-1])):
            order = np.lexsort((column, row))
            row, column = row[order], column[order]
            same_row = row[1:] == row[:-1]
        first = np.flatnonzero(np.append(True, ~same_row | (column[1:] != column[:-1])))[: len(row)]
        return row[first], column[first], np.diff(np.append(first, len(row)))


def by_token(sizes: np.ndarray) -> Csr:
    """Tokens as rows; each has the next ``sizes`` columns to itself."""
    ends = np.append(0, np.cumsum(sizes))
    return Csr(ends, np.arange(ends[-1]))


def by_place(sizes: np.ndarray) -> Csr:
    """The transpose of ``by_token``: every row names the one token it belongs to."""
    token = np.repeat(np.arange(len(sizes)), sizes)
    return Csr(np.arange(len(token) + 1), token)


def group_sizes(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of A and of B tokens in each group: groups end where tokens of both do."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    shared = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, dtype=np.uint8)
    shared[a_ends] = 1
    shared[b_ends] += 1
    last = [np.flatnonzero(shared[ends] == 2) for ends in (a_ends, b_ends)]
    return np.diff(last[0], prepend=-1), np.diff(last[1], prepend=-1)


def shared_group_links(a_counts: np.ndarray, b_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A and B token of every pair within one group, as the product of the token-group matrices."""
    return by_place(a_counts).times(by_token(b_counts))[:2]


# --------------------------------------------------------------------------
# Tokens.


class Aligner:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, a_file: str, b_file: bytes):
        self.a = byte_bpe.loaded(a_file)
        self.a_units = UnitEncoder(self.a.encode_units, max_units=MAX_UNITS)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        self.b_content = [self.piece_bytes(i) for i in range(self.library.get_piece_size())]
        self.a_sizes = np.array([len(token) for token in self.a.content])
        self.b_sizes = np.array([len(token) for token in self.b_content])
        self.b_units = UnitEncoder(self.encode_pieces, spaces_only=True, max_units=MAX_UNITS)
        # Every id in decimal with each mark that can follow it.
        self.spelled = [b"%d%c" % (i, mark) for i in range(max(len(self.a_sizes), len(self.b_sizes))) for mark in b",|;"]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        if self.library.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.library.is_control(i) or self.library.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def encode_pieces(self, units: list[str]) -> list[bytes]:
        """B's ids of units with a leading space, which the model itself adds, but to no empty text."""
        found, space = [], [self.library.piece_to_id(SPACE)]
        for unit, ids in zip(units, self.library.encode([unit[1:] for unit in units], num_threads=1)):
            ids = ids or space
            spelled = b"".join([self.b_content[i] for i in ids]) == unit.encode()
            found.append(array("I", ids if spelled else [UNSPELLED]).tobytes())
        return found

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and first positions by A and by B; texts that B can't spell have no tokens."""
        empty = pa.scalar("")
        filled = texts.fill_null(empty)
        padded = pc.binary_join_element_wise(pc.if_else(pc.equal(filled, empty), empty, pa.scalar(" ")), filled, empty)
        (a, a_first), (b, b_first) = self.a_units.ids(padded), self.b_units.ids(padded)
        bad = np.append(0, np.cumsum(b == UNSPELLED))[b_first]
        good = np.diff(bad) == 0
        out = []
        for ids, first in ((a, a_first), (b, b_first)):
            counts = np.diff(first)
            out.append((ids[np.repeat(good, counts)], np.append(0, np.cumsum(counts * good))))
        return out

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A and B token of every overlap."""
        return by_token(self.a_sizes[a]).times(by_place(self.b_sizes[b]))[:2]


@lru_cache(1)
def _loaded(a_file: str, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def _share_models(spark: SparkSession, a_path: str | None, b_path: str | None):
    with open(a_path or byte_bpe.default_tokenizer_path()) as a, open(b_path or default_model_path(), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _packed(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """Token ids of each text as 32-bit numbers in a row, which cost the JVM far less than arrays."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(ids.astype(np.uint32))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts and the position of each text's first (with a last total)."""
    first = np.append(0, np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))) // 4
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32), first


def encode_both(docs: DataFrame, models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``a`` and ``b`` (token ids as 32-bit numbers) of every row's whole text."""

    def encode(batches):
        aligner = _loaded(*models.value)
        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                columns = [_packed(*found) for found in aligner.encode(part.column(1))]
                yield pa.record_batch([part.column(0), *columns], ["id", "a", "b"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, a binary, b binary")


def _slices(batches):
    """Encoded rows in slices of bounded size: the rows, and A and B tokens with first positions."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // 4
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TOKENS, "right")))
            part = batch.slice(at, to - at)
            yield part, _unpacked(part.column(1)), _unpacked(part.column(2))
            at = to


# --------------------------------------------------------------------------
# Links.


def token_links(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None, shared_groups: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every link as ``id``, ``a_pos``, ``b_pos`` (token positions from 0), ``a_id`` and ``b_id``.

    Tokens are linked that share a byte, or with ``shared_groups`` a group.
    Null, empty and unspellable texts have no links.
    """
    models = _share_models(docs.sparkSession, a_path, b_path)
    encoded = encode_both(docs, models, id_col, text_col)

    def link(batches):
        aligner = _loaded(*models.value)
        for part, (a, a_first), (b, b_first) in _slices(batches):
            for i in range(part.num_rows):
                left, right = a[a_first[i] : a_first[i + 1]], b[b_first[i] : b_first[i + 1]]
                if shared_groups:
                    found = shared_group_links(*group_sizes(aligner.a_sizes[left], aligner.b_sizes[right]))
                else:
                    found = aligner.links(left, right)
                for at in range(0, len(found[0]), _LINKS):
                    x, y = (tokens[at : at + _LINKS] for tokens in found)
                    ids = part.column(0).take(pa.array(np.full(len(x), i)))
                    columns = map(pa.array, (x, y, left[x].astype(np.int32), right[y].astype(np.int32)))
                    yield pa.record_batch([ids, *columns], ["id", "a_pos", "b_pos", "a_id", "b_id"])

    return encoded.mapInArrow(link, f"id {encoded.schema['id'].dataType.simpleString()}, a_pos long, b_pos long, a_id int, b_id int")


def _pair_keys(aligner: Aligner, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of every link as one number, and the link's A token."""
    x, y = aligner.links(a, b)
    return a[x].astype(np.int64) << 32 | b[y], x


def count_pairs(encoded: DataFrame, models) -> DataFrame:
    """``pair``, ``links`` (how many hold it) and ``best`` (no pair of its B id has more) over all rows."""

    def count(batches):
        aligner = _loaded(*models.value)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, (a, _), (b, _) in _slices(batches):
            new, times = np.unique(_pair_keys(aligner, a, b)[0], return_counts=True)
            keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
            old, counts = counts, np.zeros(len(keys), np.int64)
            counts[where[: len(old)]] = old
            counts[where[len(old) :]] += times
            if len(keys) > FREQUENT_PAIRS:
                yield pa.record_batch([pa.array(keys), pa.array(counts)], ["pair", "links"])
                keys, counts = keys[:0], counts[:0]
        yield pa.record_batch([pa.array(keys), pa.array(counts)], ["pair", "links"])

    pairs = encoded.select("id", "a", "b").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    pairs = materialize(pairs)
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # One row for each id of tokenizer B: bounded by its vocabulary.
    most = pairs.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    return pairs.join(F.broadcast(most), b_id == F.col("b_id")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """How the tokens of both tokenizers align in every row's whole text.

    Returns for each row: ``id``; ``n_a`` and ``n_b`` tokens; ``n_groups``;
    ``n_links`` between overlapping tokens; ``n_best``, the links whose id pair
    is the most linked one of its B id in the corpus, ties included;
    ``count_sum``, the links of their id pairs in the corpus added up;
    ``n_shared``, the pairs of tokens that share a group; and ``groups_sha256``
    of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that B's pieces don't spell (such as those
    with U+2581), have no tokens: zeros and an empty digest.  Rows of one id
    are reported one by one.  Other columns are ignored.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    models = _share_models(spark, a_path, b_path)
    folder = run_folder(spark, "alignment")
    encode_both(docs, models, id_col, text_col).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    pairs = materialize(count_pairs(encoded, models))
    top = pairs.orderBy(F.desc("links"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast([top[name].to_numpy() for name in ("pair", "links", "best")])

    def describe(batches):
        aligner = _loaded(*models.value)
        known, links, best = frequent.value
        for part, (a, a_first), (b, b_first) in _slices(batches):
            keys, x = _pair_keys(aligner, a, b)
            first = np.searchsorted(x, a_first)
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            sums = lambda values: np.diff(np.append(0, np.cumsum(values))[first])
            a_counts, b_counts = group_sizes(aligner.a_sizes[a], aligner.b_sizes[b])
            a_last, b_last = np.cumsum(a_counts), np.cumsum(b_counts)
            groups = np.searchsorted(a_last, a_first, "right")
            shared = np.diff(np.append(0, np.cumsum(a_counts * b_counts))[groups])
            # In the written form the B tokens of a group follow its A tokens.
            order = np.empty(len(a) + len(b), dtype=np.int64)
            marked = 3 * a.astype(np.int64)
            marked[a_last - 1] += 1
            order[np.arange(len(a)) + np.repeat(b_last - b_counts, a_counts)] = marked
            marked = 3 * b.astype(np.int64)
            marked[b_last - 1] += 2
            order[np.arange(len(b)) + np.repeat(a_last, b_counts)] = marked
            spelled, bounds = aligner.spelled, (a_first + b_first).tolist()
            digests = [
                hashlib.sha256(b"".join([spelled[i] for i in order[lo:hi].tolist()])[:-1]).hexdigest() if hi > lo else ""
                for lo, hi in zip(bounds, bounds[1:])
            ]
            missed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~hit))[first].astype(np.int32)), pa.array(keys[~hit]))
            numbers = [np.diff(a_first), np.diff(b_first), np.diff(groups), np.diff(first)]
            numbers += [sums(best[at] & hit), sums(links[at] * hit), shared] if len(known) else [0 * shared, 0 * shared, shared]
            columns = [part.column(0), *(pa.array(n.astype(np.int64)) for n in numbers), pa.array(digests, pa.string()), missed]
            yield pa.record_batch(columns, NAMES)

    schema = f"id {encoded.schema['id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in NAMES[1:8])}, groups_sha256 string, missed array<long>"
    described = materialize(encoded.mapInArrow(describe, schema)).withColumn("row", F.monotonically_increasing_id())
    missed = described.select("row", F.explode("missed").alias("pair")).groupBy("row", "pair").count()
    rest = missed.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.col("count") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("count") * F.col("links")).alias("more_sum")
    )
    whole = lambda have, more: (F.col(have) + F.coalesce(F.col(more), F.lit(0))).alias(have)
    return described.join(rest, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", whole("n_best", "more_best"), whole("count_sum", "more_sum"), "groups_sha256", "n_shared"
    )


NAMES = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_shared", "groups_sha256", "missed"]


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level BPE tokens and SentencePiece tokens align in every document."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
