"""Declared schemas at every boundary of the pipeline.

Nothing is inferred: a staged hour that holds only feed rows would otherwise
type ``publication_date`` as a number and any other hour as a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen raw article columns, in staged-file order.
RAW_COLUMNS = [
    "title",
    "author_name",
    "author_url",
    "publication_date",
    "description",
    "category",
    "image_url",
    "url",
    "country",
    "content_preview",
    "extractor",
    "lang",
    "content",
    "source",
]

BATCH_COLUMNS = ["batch_date", "batch_hour"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

RAW_BATCH_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("batch_hour", T.IntegerType(), True),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "publication_date" else T.StringType(), True)
        for c in RAW_COLUMNS
    ]
)

CLEAN_BATCH_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + RAW_BATCH_SCHEMA.fields[-2:])

# Star schema: fact and dimension tables.
ARTICLE_COLUMNS = [
    "article_id",
    "author_id",
    "category_id",
    "extractor_id",
    "country_id",
    "source_id",
    "lang_id",
    "publication_date",
    "title",
    "description",
    "img_url",
    "url",
    "content_preview",
    "content",
]

ARTICLE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), False) for c in ARTICLE_COLUMNS[:7]]
    + [T.StructField("publication_date", T.DateType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ARTICLE_COLUMNS[8:]]
)

# Identity of a fact: every column but the surrogate id.
FACT_IDENTITY = ARTICLE_COLUMNS[1:]

AUTHOR_SCHEMA = T.StructType(
    [
        T.StructField("author_id", T.LongType(), False),
        T.StructField("author_name", T.StringType(), True),
        T.StructField("author_url", T.StringType(), True),
    ]
)
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType(), False),
        T.StructField("source_name", T.StringType(), True),
    ]
)
CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        T.StructField("category_name", T.StringType(), True),
        T.StructField("first_batch_date", T.DateType(), True),
        T.StructField("first_batch_hour", T.IntegerType(), True),
    ]
)
COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_id", T.LongType(), False),
        T.StructField("country_name", T.StringType(), True),
        T.StructField("country_code", T.StringType(), False),
    ]
)
LANGUAGE_SCHEMA = T.StructType(
    [
        T.StructField("lang_id", T.LongType(), False),
        T.StructField("lang_name", T.StringType(), False),
        T.StructField("lang_code", T.StringType(), False),
    ]
)
EXTRACTOR_SCHEMA = T.StructType(
    [
        T.StructField("extractor_id", T.LongType(), False),
        T.StructField("extractor_name", T.StringType(), False),
        T.StructField("extractor_description", T.StringType(), True),
        T.StructField("extractor_url", T.StringType(), True),
    ]
)

# Flat (headline) feed item and nested (wire) feed response.
FLAT_FEED_ITEM = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("img", T.StringType()),
    ]
)
FLAT_FEED_PAYLOAD = T.ArrayType(FLAT_FEED_ITEM)

NESTED_FEED_PAYLOAD = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("totalResults", T.LongType()),
        T.StructField(
            "articles",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "source",
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField("author", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("url", T.StringType()),
                        T.StructField("urlToImage", T.StringType()),
                        T.StructField("publishedAt", T.StringType()),
                        T.StructField("content", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

# Site catalog: union of the two per-publisher layouts.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("extractor", T.StringType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_url", T.StringType()),
        T.StructField("country_identifier", T.StringType()),
    ]
)
