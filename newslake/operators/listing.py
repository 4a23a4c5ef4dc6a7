"""Listing pages and home pages to rows, parsed in Python tasks.

Pages are spread over the cluster's task slots, and only extracted fields
(never the HTML) leave the task.  Listing pages are unpacked a few at a time,
so a task's memory doesn't grow with its number of pages.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from newslake.operators import html_cards
from newslake.operators.html_cards import CARD_FIELDS, CATALOG_LAYOUTS, PROFILES, extract_cards
from newslake.schemas import RAW_COLUMNS
from newslake.sources.tables import utc_date, utc_hour

# The page parsers travel with the task closures, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(html_cards)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("extractor", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("page_country", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in CARD_FIELDS]
    + [T.StructField("missing", T.ArrayType(T.StringType()))]
)

CATALOG_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("extractor", T.StringType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_url", T.StringType()),
        T.StructField("country_identifier", T.StringType()),
    ]
)


def spread(pages: DataFrame) -> DataFrame:
    """Give page parsing one task per core when the scan yields fewer partitions."""
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        return pages.repartition(slots, "page_id")
    return pages


# Listing pages whose text and cards a task holds as Python objects at once.
PAGES_AT_ONCE = 50


def _cards_of_batches(schema: pa.Schema):
    def parse(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = []
                for page in batch.slice(start, PAGES_AT_ONCE).to_pylist():
                    profile = PROFILES.get(page["extractor"])
                    if profile is None:
                        continue
                    for card in extract_cards(page["html"], page["url"], profile):
                        card.update(
                            page_id=page["page_id"],
                            extractor=page["extractor"],
                            lang=profile.lang,
                            page_country=page["country"],
                            fetched_at=page["fetched_at"],
                        )
                        rows.append(card)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return parse


def extract_cards_df(pages: DataFrame) -> DataFrame:
    """Every card of every listing page: fields plus the names of missing required fields."""
    cols = pages.select(
        "page_id",
        "url",
        "html",
        "extractor",
        F.col("country") if "country" in pages.columns else F.lit(None).cast("string").alias("country"),
        F.col("fetched_at").cast("timestamp") if "fetched_at" in pages.columns else F.lit(None).cast("timestamp").alias("fetched_at"),
    )
    return spread(cols).mapInArrow(_cards_of_batches(to_arrow_schema(CARD_SCHEMA)), CARD_SCHEMA)


def accepted_cards(cards: DataFrame) -> DataFrame:
    """Accepted cards with their raw-row values (the teaser country comes from the page)."""
    ok = cards.filter(F.size("missing") == 0)
    return ok.withColumn(
        "country", F.when(F.col("extractor") == "hebdo_continental", F.col("page_country")).otherwise(F.col("country"))
    )


def rejected_cards(cards: DataFrame) -> DataFrame:
    return cards.filter(F.size("missing") > 0).select("page_id", "item_pos", "extractor", "missing")


LISTING_ROW_COLUMNS = ["page_id", "item_pos", *RAW_COLUMNS, "batch_date", "batch_hour"]


def cards_to_raw_rows(accepted: DataFrame) -> DataFrame:
    """Accepted cards projected onto the fourteen raw columns, filed by fetch hour (UTC)."""
    none = F.lit(None).cast("string")
    values = {c: (F.col(c) if c in accepted.columns else none) for c in RAW_COLUMNS}
    values["content"] = none
    values["source"] = none
    return accepted.select(
        "page_id",
        "item_pos",
        *[values[c].alias(c) for c in RAW_COLUMNS],
        utc_date(F.col("fetched_at")).alias("batch_date"),
        utc_hour(F.col("fetched_at")).alias("batch_hour"),
    )


def _catalog_batches(batches):
    names = [f.name for f in CATALOG_ROW_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for page_id, url, html, extractor in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["extractor"]):
            layout = CATALOG_LAYOUTS.get(extractor)
            if layout is None:
                continue
            for r in layout(html, url):
                r.update(page_id=page_id, extractor=extractor)
                rows.append(r)
        yield pd.DataFrame(rows, columns=names)


def catalog_rows(home_pages: DataFrame) -> DataFrame:
    """Country sections listed on each publisher's home page, in that publisher's layout."""
    cols = home_pages.select("page_id", "url", "html", "extractor")
    return spread(cols).mapInPandas(_catalog_batches, CATALOG_ROW_SCHEMA)


# Listing-page URL templates for page n > 1, per publisher.
PAGE_SUFFIXES = {
    "lagune_web": ("page/", "/"),
    "hebdo_continental": ("?page=", ""),
    "sahel_brief": ("/page/", ""),
}


def page_frontier(catalog: DataFrame, max_pages: int = 1, suffixes: dict | None = None) -> DataFrame:
    """Each catalog row expanded to its listing-page URLs, pages 1..max_pages."""
    suffixes = suffixes or PAGE_SUFFIXES
    n = F.col("page_no").cast("string")
    url = F.col("country_url")
    expr = F.lit(None).cast("string")
    for extractor, (pre, post) in suffixes.items():
        expr = F.when(F.col("extractor") == extractor, F.concat(url, F.lit(pre), n, F.lit(post))).otherwise(expr)
    with_pages = catalog.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.lit(int(max_pages)))))
    return with_pages.withColumn(
        "page_url", F.when(F.col("page_no") == 1, url).otherwise(expr)
    ).withColumn("page_no", F.col("page_no").cast("int"))
