"""Token id files for model training.

A file holds its ids in segments of a few million.  Within a segment the ids
are replaced by their frequency rank, so that the common ones fit one byte,
and each rank takes as many whole bytes as it needs.  How many is kept apart,
in control bytes of four lengths each; a reader looks all lengths up in one
table and fetches all ranks at once.

A segment is, in this order and little-endian:

* four 64-bit numbers: bytes of the index, entries of the code table, number
  of ids, bytes of the ranks
* the index as an Arrow stream: ``id`` and ``n_tokens`` of its documents
* the code table: the ids by falling frequency, 32 bits each
* the control bytes, then the ranks

Tasks write files of their own names and return what they wrote.  Only files
named in the table ``files`` count, which Spark commits when all are complete;
what a lost task left behind is never read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.llm.byte_bpe import default_tokenizer_path, loaded
from newslake.llm.words import pieces
from newslake.session import run_folder

_PIECE = 1 << 23  # bytes of text encoded at a time
SEGMENT = 1 << 22  # ids after which a segment ends with its document
# Number of bytes, 1 to 4, of the four ranks that each control byte describes.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)])
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code table, control bytes and ranks of 32-bit ids.  Ids of one frequency rank by value."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    table = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[: len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return table, control, ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]


def unpack(table: np.ndarray, control: np.ndarray, ranks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    sizes = LENGTHS[control].reshape(-1)[:n]
    padded = np.append(ranks, np.zeros(3, np.uint8))
    # A 32-bit number begins at every byte; each rank is the low bytes of the one at its start.
    numbers = np.ndarray(len(ranks), "<u4", padded, strides=(1,))
    return table[numbers[np.cumsum(sizes) - sizes] & MASKS[sizes]]


def write_segment(out, index: pa.RecordBatch, ids: np.ndarray) -> None:
    table, control, ranks = pack(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_batch(index)
    described = sink.getvalue()
    out.write(np.array([len(described), len(table), len(ids), len(ranks)], dtype="<u8").tobytes())
    for part in (described, table, control, ranks):
        out.write(part if isinstance(part, pa.Buffer) else part.tobytes())


def read_segments(source):
    """Index and ids of each segment of an open file."""
    while head := source.read(32):
        described, entries, n, size = np.frombuffer(head, "<u8").tolist()
        index = pa.ipc.open_stream(source.read(described)).read_next_batch()
        table = np.frombuffer(source.read(4 * entries), "<u4")
        control = np.frombuffer(source.read(-(-n // 4)), np.uint8)
        yield index, unpack(table, control, np.frombuffer(source.read(size), np.uint8), n)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark also writes local ones as ``file:/...``."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids to files in a new ``folder``, which all executors can reach.

    Documents follow one another in ascending id order, those without an id
    first, and each ends with ``end_id``.  Null and empty texts have that id
    only.  Rows of one id are all written, ordered by a hash of their texts.
    Other columns are ignored.  An empty table gives no files.
    """
    with open(tokenizer_path or default_tokenizer_path()) as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches):
        files, path = _open_folder(folder)
        files.create_dir(path, recursive=True)
        name = f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.tokens"
        units, total, out = loaded(shared.value).units, 0, None
        index, held, size = [], [], 0

        def flush():
            rows = pa.Table.from_batches(index).combine_chunks().to_batches()[0]
            write_segment(out, rows, np.concatenate(held))

        for batch in batches:
            for part in pieces(batch, 1, _PIECE):
                out = out or files.open_output_stream(f"{path}/{name}")
                ids, first = units.ids(part.column(1))
                held.append(np.insert(ids, first[1:], end_id))
                index.append(pa.record_batch([part.column(0), pa.array(np.diff(first) + 1)], ["id", "n_tokens"]))
                index_end = part.column(0)[-1:]
                size, total = size + len(held[-1]), total + len(held[-1])
                if size >= SEGMENT:
                    flush()
                    index, held, size = [], [], 0
        if held:
            flush()
        if out:
            out.close()
            row = [pa.array([x]) for x in (TaskContext.get().partitionId(), f"{folder}/{name}", total)]
            yield pa.record_batch([*row, index_end], ["part", "path", "n_tokens", "last_id"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The hash also spreads the rows of one very common id.
    order = ["id", F.xxhash64("text")]
    schema = f"part long, path string, n_tokens long, last_id {rows.schema['id'].dataType.simpleString()}"
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, schema).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (number of ids before the document) and ``tokens`` of every document.

    ``tokens`` are the ids as little-endian unsigned 32-bit integers in a row,
    the end id included.
    """
    files = spark.read.parquet(f"{folder}/files")
    # A few small numbers for each file.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                source, path = _open_folder(path)
                with source.open_input_stream(path) as file:
                    for index, ids in read_segments(file):
                        sizes = index.column("n_tokens").to_numpy()
                        ends = np.cumsum(sizes)
                        bounds = pa.py_buffer(np.append(0, 4 * ends))
                        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, bounds, pa.py_buffer(ids)])
                        columns = [index.column("id"), pa.array(start + ends - sizes), tokens.cast(pa.binary())]
                        rows = pa.record_batch(columns, ["id", "start", "tokens"])
                        for at in range(0, len(sizes), 1000):
                            yield rows.slice(at, 1000)
                        start += len(ids)

    schema = f"id {files.schema['last_id'].dataType.simpleString()}, start long, tokens binary"
    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files and describe each document as read back from them."""
    folder = run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
