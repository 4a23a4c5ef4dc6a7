"""Exact duplicate removal with a two-pass Bloom filter.

Pass one counts how often each Bloom cell is hit and keeps the cells hit more
than once.  Pass two tests every row against those cells: a row with a cell of
its own cannot have a copy and passes straight through; only possibly repeated
rows are shuffled and compared by their full digest.  A false hit costs one
shuffled row and never changes the result.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.session import materialize

# Bits of one filter block: the size of Spark's bitmap aggregates (4 KiB).
BLOCK_BITS = 32768
# Bits per row keep false hits under one per cent.
BITS_PER_ROW = 32
# The filter is broadcast: 2048 blocks are 8 MiB. Beyond 2 million rows a
# block holds more rows and more of them are compared by digest.
MAX_BLOCKS = 2048


def normalized(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    """SHA-256 of the normalized text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normalized(text), 256))


def _cells(digest_col: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Block of a digest and its two bit positions within the block."""
    h = F.xxhash64(digest_col)
    bit = lambda shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
    return F.pmod(F.hash(digest_col), F.lit(blocks)), bit(3), bit(33)


def repeat_filter(digests: DataFrame, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """Bloom filter of the cells that more than one row hits: (block, bits), and its number of blocks."""
    blocks = max(1, min(max_blocks, -(-digests.count() * BITS_PER_ROW // BLOCK_BITS)))
    block, one, two = _cells(F.col("digest"), blocks)
    hits = digests.select(block.alias("block"), F.explode(F.array(one, two)).alias("bit"))
    repeated = hits.groupBy("block", "bit").count().filter("count > 1")
    return repeated.groupBy("block").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits")), blocks


def flag_suspects(rows: DataFrame, bloom: tuple[DataFrame, int]) -> DataFrame:
    """Add ``suspect``: false only where no other row can have the row's ``digest``."""
    cells, blocks = bloom
    block, one, two = _cells(F.col("digest"), blocks)

    def hit(bit: str) -> Column:
        return F.expr(f"shiftright(cast(conv(hex(substring(bits, {bit} div 8 + 1, 1)), 16, 10) as int), {bit} % 8) & 1 = 1")

    found = rows.withColumns({"block": block, "one": one, "two": two}).join(F.broadcast(cells), "block", "left")
    return found.withColumn("suspect", F.coalesce(hit("one") & hit("two"), F.lit(False))).drop("block", "one", "two", "bits")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row which of its exact copies stays.

    Returns one row per input row: ``id``, ``keep_id`` (smallest id among equal
    texts), ``group_size``, ``kept`` and ``digest`` (32 bytes).  Null texts are
    equal to empty ones.  Rows that share an id share its decision.  A row
    without an id stays only if none of its copies has one.  Other columns of
    ``docs`` are ignored, so their names cannot clash.  An empty table gives an
    empty result.
    """
    digests = materialize(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest")))
    flagged = flag_suspects(digests, repeat_filter(digests))
    # Copies of one text may be a large part of all rows: the aggregate combines
    # them before its shuffle, and the join's hot key is split at run time.
    suspects = flagged.filter("suspect")
    groups = suspects.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = suspects.join(groups, "digest").select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    alone = flagged.filter("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return alone.unionByName(compared)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that copy a text of a smaller id, columns unchanged.

    Unsuspicious rows pass straight through with their texts; only possibly
    repeated ones are shuffled, to be matched with the ids that stay.
    """
    digests = materialize(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest")))
    bloom = repeat_filter(digests)
    stays = (
        flag_suspects(digests, bloom).filter("suspect").groupBy("digest").agg(F.min("id").alias("keep_id"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
    flagged = flag_suspects(rows, bloom)
    kept = flagged.filter("suspect").join(
        stays.withColumnRenamed("digest", "stay_digest"),
        (F.col("digest") == F.col("stay_digest")) & F.col("id").eqNullSafe(F.col("keep_id")),
        "left_semi",
    )
    return flagged.filter("not suspect").select("row.*").unionByName(kept.select("row.*"))


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and its text's digest."""
    found = find_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
