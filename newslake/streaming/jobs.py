"""Structured Streaming versions of the collection and load jobs.

Every stream uses ``foreachBatch`` with an idempotent sink: a micro-batch
writes into a folder named by its batch id (overwritten on replay), or loads
into the star, where anti joins absorb any replayed rows.  Progress lives in
the query's checkpoint folder, so a stop and restart loses nothing and stages
nothing twice.  No watermark is used: late and undated articles are kept,
the article table itself is the deduplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import listing as L
from newslake.operators.clean import Vocabulary, clean_rows
from newslake.operators.feeds import to_raw_rows, tag_provenance
from newslake.session import stored_copy
from newslake.sources import staging

BATCH_DIR = "micro_batch"


def _start(stream_df: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def _run(stream_df: DataFrame, handler, checkpoint: str, available_now: bool = True):
    query = _start(stream_df, handler, checkpoint, available_now)
    if available_now:
        query.awaitTermination()
    return query


def parquet_stream(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """A file stream over a Parquet table given as a folder or as one file.

    A single-file table is watched through its folder with a file-name
    filter, so later files of the same name pattern stream in as well.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", max_files)
    files = static.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.rsplit("/", 1)[-1]):
        folder, name = clean.rsplit("/", 1)
        stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
        return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)
    return reader.parquet(path)


def _stage_batch(rows: DataFrame, out_root: str, batch_id: int) -> None:
    """Stage one micro-batch's raw rows under its own batch folder (replay-safe)."""
    staging.write_raw_batches(rows, f"{out_root}/{BATCH_DIR}={batch_id}")


def read_staged(spark: SparkSession, out_root: str) -> DataFrame:
    """Every micro-batch's staged rows."""
    return staging.read_raw_batches(spark, out_root)


def stream_listing_pages(
    spark: SparkSession, pages_path: str, out_root: str, checkpoint: str, max_files: int = 100, available_now: bool = True
):
    """Extract listing pages as they land; stage accepted cards, quarantine rejects."""
    source = parquet_stream(spark, pages_path, max_files)

    def handle(batch: DataFrame, batch_id: int):
        cards = L.extract_cards_df(batch).persist()
        L.rejected_cards(cards).write.mode("overwrite").parquet(f"{out_root}/_rejected_cards/{BATCH_DIR}={batch_id}")
        rows = L.cards_to_raw_rows(L.accepted_cards(cards))
        rows.write.mode("overwrite").parquet(f"{out_root}/_rows/{BATCH_DIR}={batch_id}")
        _stage_batch(rows, f"{out_root}/raw", batch_id)
        cards.unpersist()

    return _run(source, handle, checkpoint, available_now)


def stream_feed_responses(
    spark: SparkSession, responses_path: str, out_root: str, checkpoint: str, max_files: int = 100, available_now: bool = True
):
    """Normalize feed responses as they land and stage their raw rows."""
    source = parquet_stream(spark, responses_path, max_files)

    def handle(batch: DataFrame, batch_id: int):
        rows = to_raw_rows(tag_provenance(batch))
        rows.write.mode("overwrite").parquet(f"{out_root}/_rows/{BATCH_DIR}={batch_id}")
        _stage_batch(rows, f"{out_root}/raw", batch_id)

    return _run(source, handle, checkpoint, available_now)


def collect_sources(
    spark: SparkSession, pages_path: str, responses_path: str, staged_root: str, progress: str, max_files: int = 100, available_now: bool = True
) -> list:
    """Stage listing pages and feed responses side by side, in the hour folders that the hourly load reads.

    Both streams write to the same hours.  Every micro-batch has its own part
    of an hour, named by its stream and number, so that one replayed after a
    failure replaces what it wrote before.  Rejected cards are kept under
    ``progress``, with the checkpoints of both streams.
    """

    def stage_pages(batch: DataFrame, batch_id: int):
        cards = L.extract_cards_df(batch).persist()
        L.rejected_cards(cards).write.mode("overwrite").parquet(f"{progress}/rejected_cards/{BATCH_DIR}={batch_id}")
        rows = L.cards_to_raw_rows(L.accepted_cards(cards))
        staging.write_raw_batches(rows, staged_root, part=f"pages-{batch_id}")
        cards.unpersist()

    def stage_responses(batch: DataFrame, batch_id: int):
        staging.write_raw_batches(to_raw_rows(tag_provenance(batch)), staged_root, part=f"feeds-{batch_id}")

    streams = [("pages", pages_path, stage_pages), ("feeds", responses_path, stage_responses)]
    queries = [
        _start(parquet_stream(spark, path, max_files), handler, f"{progress}/{name}", available_now) for name, path, handler in streams
    ]
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def ingest_raw_stream(
    spark: SparkSession,
    staged_root: str,
    warehouse_root: str,
    vocab: Vocabulary,
    checkpoint: str,
    max_files: int = 2500,
    available_now: bool = True,
):
    """Load staged hourly CSV files into the star as they land.

    Each micro-batch is cleaned (duplicates within an hour always share one
    file, hence one micro-batch) and loaded with the same set-based loader as
    the batch jobs; replays are absorbed by its anti joins.
    """
    from newslake.plans.star import load_into_warehouse

    source = (
        spark.readStream.schema(_staged_schema())
        .options(**staging.CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", max_files)
        .option("basePath", staged_root)
        .csv(f"{staged_root}")
    )

    def handle(batch: DataFrame, batch_id: int):
        rows = batch.select(*staging.RAW_COLUMNS, "batch_date", "batch_hour")
        # The load reads its rows more than once: clean them only once.
        load_into_warehouse(spark, warehouse_root, stored_copy(clean_rows(rows, vocab)))

    return _run(source, handle, checkpoint, available_now)


def _staged_schema():
    from pyspark.sql import types as T

    return T.StructType(
        staging.RAW_SCHEMA.fields
        + [
            T.StructField("batch_date", T.DateType()),
            T.StructField("batch_hour", T.IntegerType()),
            T.StructField(staging.EXTRACTOR_PARTITION, T.StringType()),
        ]
    )
