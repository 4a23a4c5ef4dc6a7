"""Search-feed normalization: stored responses to raw article rows.

Payloads are parsed against declared JSON schemas with ``from_json`` and
unnested with ``posexplode``; the request's extractor, language and keyword
travel on the same row, so provenance needs no join back to the requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.dates import epoch_seconds_text
from newslake.operators.clean import null_placeholders
from newslake.schemas import FLAT_FEED_PAYLOAD, NESTED_FEED_PAYLOAD, RAW_COLUMNS
from newslake.sources.tables import utc_date, utc_hour

FLAT_FEED = "headline_feed"
NESTED_FEED = "wire_feed"

ITEM_COLUMNS = [
    "request_id",
    "item_pos",
    "title",
    "description",
    "url",
    "image_url",
    "source",
    "publication_date",
    "author_name",
    "content",
]

REQUEST_COLUMNS = ["extractor", "lang", "keyword", "from_ts", "to_ts"]


def normalize_flat_feed(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each flat-feed JSON array, fields renamed.

    A payload that is not a JSON array yields no rows; the item datetime (ISO,
    no zone, read as UTC) becomes whole epoch seconds as text.
    """
    keep = keep or []
    parsed = responses.filter(F.col("extractor") == FLAT_FEED).select(
        "request_id",
        *keep,
        F.when(F.col("payload").rlike(r"^\s*\["), F.from_json("payload", FLAT_FEED_PAYLOAD)).alias("items"),
    )
    items = parsed.select("request_id", *keep, F.posexplode("items").alias("item_pos", "it"))
    return items.select(
        "request_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        *keep,
        F.col("it.title").alias("title"),
        F.col("it.desc").alias("description"),
        F.col("it.link").alias("url"),
        F.col("it.img").alias("image_url"),
        F.col("it.media").alias("source"),
        epoch_seconds_text(F.col("it.datetime")).alias("publication_date"),
        F.lit(None).cast("string").alias("author_name"),
        F.lit(None).cast("string").alias("content"),
    )


def normalize_nested_feed(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per article of each nested-feed response whose status is exactly ``ok``."""
    keep = keep or []
    parsed = responses.filter(F.col("extractor") == NESTED_FEED).select(
        "request_id", *keep, F.from_json("payload", NESTED_FEED_PAYLOAD).alias("p")
    )
    ok = parsed.filter(F.col("p.status") == "ok")
    items = ok.select("request_id", *keep, F.posexplode("p.articles").alias("item_pos", "it"))
    return items.select(
        "request_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        *keep,
        F.col("it.title").alias("title"),
        F.col("it.description").alias("description"),
        F.col("it.url").alias("url"),
        F.col("it.urlToImage").alias("image_url"),
        F.col("it.source.name").alias("source"),
        epoch_seconds_text(F.col("it.publishedAt")).alias("publication_date"),
        F.col("it.author").alias("author_name"),
        F.col("it.content").alias("content"),
    )


def normalize_feeds(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both feed shapes, unioned by name."""
    return normalize_flat_feed(responses, keep).unionByName(normalize_nested_feed(responses, keep))


def tag_provenance(responses: DataFrame) -> DataFrame:
    """Feed items stamped with their request's extractor, language and keyword (as country)."""
    items = normalize_feeds(responses, keep=REQUEST_COLUMNS)
    return items.withColumn("country", F.col("keyword"))


def to_raw_rows(tagged: DataFrame) -> DataFrame:
    """Tagged feed items as staged raw rows: placeholders blanked, 14 raw columns, call hour."""
    df = tagged.select(
        "request_id",
        "item_pos",
        "title",
        F.col("author_name"),
        F.lit(None).cast("string").alias("author_url"),
        "publication_date",
        "description",
        F.lit(None).cast("string").alias("category"),
        "image_url",
        "url",
        "country",
        F.lit(None).cast("string").alias("content_preview"),
        "extractor",
        "lang",
        "content",
        "source",
        utc_date(F.col("to_ts")).alias("batch_date"),
        utc_hour(F.col("to_ts")).alias("batch_hour"),
    )
    return null_placeholders(df, RAW_COLUMNS)


def lookback_filter(tagged: DataFrame, hours: int = 25) -> DataFrame:
    """Items published within [to_ts - hours, to_ts]; undated items drop."""
    ts = F.timestamp_seconds(F.col("publication_date").try_cast("bigint"))
    lo = F.col("to_ts") - F.make_dt_interval(hours=F.lit(hours))
    return tagged.withColumn("publication_ts", ts).filter(
        F.col("publication_ts").isNotNull() & F.col("publication_ts").between(lo, F.col("to_ts"))
    )


def first_n_per_group(df: DataFrame, keys: list[str], pos: str, n: int) -> DataFrame:
    """The n rows with the smallest ``pos`` in each group.

    The ``row_number() <= n`` filter is planned with a per-partition group
    limit before the shuffle, so no group ever moves more than n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(pos).asc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def request_grid(keywords: DataFrame, langs: list[str], as_of: dt.datetime, hours: int = 25) -> DataFrame:
    """One request per language and keyword with UTC window bounds ending at ``as_of``."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    fmt = "%Y-%m-%dT%H:%M:%S"
    start = (as_of - dt.timedelta(hours=hours)).strftime(fmt)
    end = as_of.strftime(fmt)
    return keywords.select(
        F.explode(F.array(*[F.lit(x) for x in langs])).alias("lang"),
        "keyword",
        F.lit(start).alias("from_text"),
        F.lit(end).alias("to_text"),
    )


def item_counts(responses: DataFrame) -> DataFrame:
    """Per request language and keyword of each feed: calls, items, distinct URLs, dated items.

    A partial aggregate per task, then one row per (extractor, lang, keyword).
    """
    calls = responses.groupBy("extractor", "lang", "keyword").agg(F.count(F.lit(1)).alias("calls"))
    items = normalize_feeds(responses, keep=["extractor", "lang", "keyword"])
    per_key = items.groupBy("extractor", "lang", "keyword").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count("publication_date").alias("dated_items"),
    )
    out = calls.join(per_key, ["extractor", "lang", "keyword"], "left")
    return out.select(
        "extractor",
        "lang",
        "keyword",
        "calls",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("items", "distinct_urls", "dated_items")],
    )


def uncovered_requests(calls: DataFrame, start: dt.datetime, end: dt.datetime, hours: int = 25) -> DataFrame:
    """The requests that fetch what no successful call covered between two instants.

    Every extractor, language and keyword with any call is planned for.  A call
    succeeded if the headline feed answered with a JSON array, or the wire feed
    with an object of status ``ok``; it covers the time from ``from_ts`` to
    ``to_ts``.  Each gap is cut from its start into requests of ``hours``.
    """
    search = ["extractor", "lang", "keyword"]
    calls = calls.filter(F.col("extractor").isin("headline_feed", "wire_feed"))
    answered = F.when(F.col("extractor") == "headline_feed", F.json_array_length("payload").isNotNull()).otherwise(
        F.get_json_object("payload", "$.status") == "ok"
    )
    first, last = F.lit(start), F.lit(end)
    covered = calls.filter(answered & (F.col("from_ts") < F.col("to_ts")) & (F.col("to_ts") > first) & (F.col("from_ts") < last))
    # The end of the period closes the last gap.  Overlapping polls of one start count once.
    ends = calls.select(*search).distinct().select(*search, last.alias("from_ts"), last.alias("to_ts"))
    windows = covered.select(*search, "from_ts", "to_ts").unionByName(ends).groupBy(*search, "from_ts").agg(F.max("to_ts").alias("to_ts"))
    before = Window.partitionBy(*search).orderBy("from_ts").rowsBetween(Window.unboundedPreceding, -1)
    gaps = windows.withColumn("gap", F.greatest(first, F.max("to_ts").over(before))).filter(F.col("from_ts") > F.col("gap"))
    step = F.make_dt_interval(hours=F.lit(hours))
    requests = gaps.select(*search, F.explode(F.sequence("gap", "from_ts", step)).alias("begin"), F.col("from_ts").alias("stop"))
    return requests.filter("begin < stop").select(*search, F.col("begin").alias("from_ts"), F.least(F.col("begin") + step, F.col("stop")).alias("to_ts"))
