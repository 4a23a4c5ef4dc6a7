"""Feed jobs over the stored search-feed responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from newslake.operators import feeds as FD
from newslake.schemas import RAW_COLUMNS
from newslake.session import run_folder
from newslake.sources import staging
from newslake.sources.tables import read_table

AS_OF = dt.datetime(2024, 3, 31, 23, 0, 0)
LANGUAGES = ["en", "fr"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def normalize_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.normalize_flat_feed(responses(spark, data_dir)).select(*FD.ITEM_COLUMNS)


def normalize_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.normalize_nested_feed(responses(spark, data_dir)).select(*FD.ITEM_COLUMNS)


def tag_feed_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.tag_provenance(responses(spark, data_dir)).select(
        "request_id", "item_pos", "extractor", "lang", "country", "title", "url", "publication_date"
    )


FEED_ROW_COLUMNS = ["request_id", "item_pos", *RAW_COLUMNS, "batch_date", "batch_hour"]


def feed_rows(feed_responses: DataFrame) -> DataFrame:
    """All feed responses as staged raw rows with request_id and item_pos."""
    return FD.to_raw_rows(FD.tag_provenance(feed_responses)).select(*FEED_ROW_COLUMNS)


def fetch_feed_articles(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """The feed job: every response to raw rows, staged as CSV by call hour and extractor."""
    rows = feed_rows(responses(spark, data_dir))
    staging.write_raw_batches(rows, stage_root or run_folder(spark, "feed-stage"))
    return rows


def feed_lookback_window(spark: SparkSession, data_dir: str, hours: int = 25) -> DataFrame:
    tagged = FD.tag_provenance(responses(spark, data_dir))
    return FD.lookback_filter(tagged, hours).select("request_id", "item_pos", "url", "publication_ts")


# Reference SQL (DuckDB): both languages for every distinct keyword, with the
# window of the default as-of time.
FEED_REQUEST_GRID_SQL = """
SELECT l.lang, k.keyword, '2024-03-30T22:00:00' AS from_text, '2024-03-31T23:00:00' AS to_text
FROM (SELECT DISTINCT keyword FROM feed_responses) AS k
CROSS JOIN (VALUES ('en'), ('fr')) AS l(lang)
"""


def feed_request_grid(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 25) -> DataFrame:
    keywords = responses(spark, data_dir).select("keyword").distinct()
    return FD.request_grid(keywords, LANGUAGES, as_of, hours)


def cap_items_per_request(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    items = FD.normalize_feeds(responses(spark, data_dir))
    return FD.first_n_per_group(items, ["request_id"], "item_pos", n).select("request_id", "item_pos", "url")


def feed_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring: per feed, language and keyword, how many calls, items, distinct URLs and dated items."""
    return FD.item_counts(responses(spark, data_dir))


def plan_feed_catchup(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 3, 31, 23, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The feed requests that fetch what failed or missed polls left uncovered."""
    return FD.uncovered_requests(responses(spark, data_dir), start, end)
