"""Streaming jobs over the stored tables, run to completion (available-now).

Each run keeps its checkpoint in a fresh folder under the shared checkpoint
folder; running the same stream again with that checkpoint processes only
files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.search import join_star
from newslake.plans.common import vocabulary
from newslake.plans.star import NEW_ARTICLE_COLUMNS, seeded
from newslake.session import fits_broadcast, run_folder
from newslake.sources import staging
from newslake.sources import warehouse as wh
from newslake.sources.tables import raw_articles
from newslake.streaming import jobs


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages extracted as a stream; the staged rows of every micro-batch."""
    work = run_folder(spark, "page-stream")
    jobs.stream_listing_pages(spark, _table_path(data_dir, "listing_pages"), work, f"{work}/_checkpoint")
    rows = spark.read.parquet(f"{work}/_rows")
    return rows.select(
        "page_id", "item_pos", "title", "url", "publication_date", "country", "extractor", "lang",
        "batch_date", "batch_hour",
    )


def stream_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed responses normalized as a stream; the staged rows of every micro-batch."""
    work = run_folder(spark, "feed-stream")
    jobs.stream_feed_responses(spark, _table_path(data_dir, "feed_responses"), work, f"{work}/_checkpoint")
    rows = spark.read.parquet(f"{work}/_rows")
    return rows.select(
        "request_id", "item_pos", "title", "publication_date", "url", "country", "extractor", "lang", "source",
        "batch_date", "batch_hour",
    )


def star_by_name(star: wh.Star) -> DataFrame:
    """Every fact with its dimension members shown by natural key."""
    joined = join_star(star)
    ext = star.extractors.select("extractor_id", "extractor_name")
    joined = joined.join(F.broadcast(ext) if fits_broadcast(ext) else ext, "extractor_id", "left")
    return joined.select(*NEW_ARTICLE_COLUMNS)


def ingest_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw files ingested into a star as a stream; the final facts by name."""
    work = run_folder(spark, "raw-stream")
    staged, root = f"{work}/raw", f"{work}/warehouse"
    staging.write_raw_batches(raw_articles(spark, data_dir), staged)
    wh.write_star(seeded(spark, data_dir), root)
    jobs.ingest_raw_stream(spark, staged, root, vocabulary(spark, data_dir), f"{work}/_checkpoint")
    return star_by_name(wh.read_star(spark, root))
