"""Streaming collection jobs stage the same rows as their batch versions."""

from __future__ import annotations

from collections import Counter

from newslake.plans import feeds, streams


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_feed_stream_equals_batch_job(spark, small_dir):
    cols = ["request_id", "item_pos", "title", "publication_date", "url", "country", "extractor", "lang", "source",
            "batch_date", "batch_hour"]
    assert bag(streams.stream_feed_responses(spark, small_dir), cols) == bag(
        feeds.fetch_feed_articles(spark, small_dir), cols
    )


def test_raw_stream_holds_the_backfill_facts(spark, small_dir):
    from newslake.plans.star import NEW_ARTICLE_COLUMNS, build_star

    streamed = bag(streams.ingest_raw_stream(spark, small_dir), NEW_ARTICLE_COLUMNS)
    batch = bag(streams.star_by_name(build_star(spark, small_dir).star), NEW_ARTICLE_COLUMNS)
    assert streamed == batch
    assert max(streamed.values()) == 1
