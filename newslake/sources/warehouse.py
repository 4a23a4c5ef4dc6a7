"""The star warehouse: seven Parquet tables under one root folder.

Layout::

    <root>/country, language, category, extractor   (seeded dimensions)
    <root>/author, source                           (grow with loads)
    <root>/article                                  (facts, partitioned by pub_month)
    <root>/rejected                                 (quarantined rows with reasons)

Facts are partitioned by publication month (``none`` for undated facts), so
the duplicate check of an hourly load reads only the months the hour touches.
Tables are appended to; dimension members are appended before the facts that
use them.  A JDBC store can be used instead through ``write_jdbc``/``read_jdbc``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.session import materialize
from newslake.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_SCHEMA,
    AUTHOR_SCHEMA,
    CATEGORY_SCHEMA,
    COUNTRY_SCHEMA,
    EXTRACTOR_SCHEMA,
    LANGUAGE_SCHEMA,
    SOURCE_SCHEMA,
)

TABLES = ["country", "language", "category", "extractor", "author", "source", "article"]

SCHEMAS = {
    "country": COUNTRY_SCHEMA,
    "language": LANGUAGE_SCHEMA,
    "category": CATEGORY_SCHEMA,
    "extractor": EXTRACTOR_SCHEMA,
    "author": AUTHOR_SCHEMA,
    "source": SOURCE_SCHEMA,
    "article": ARTICLE_SCHEMA,
}

PUB_MONTH = "pub_month"


def pub_month(date_col) -> "F.Column":
    """Partition value of a publication date: yyyy-MM, or 'none'."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("none"))


@dataclass
class Star:
    countries: DataFrame
    languages: DataFrame
    categories: DataFrame
    extractors: DataFrame
    authors: DataFrame
    sources: DataFrame
    articles: DataFrame
    # Highest id given out so far by table, where the store keeps it.
    highest: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTR[name])

    def with_table(self, name: str, df: DataFrame) -> "Star":
        return replace(self, **{_ATTR[name]: df})


_ATTR = {
    "country": "countries",
    "language": "languages",
    "category": "categories",
    "extractor": "extractors",
    "author": "authors",
    "source": "sources",
    "article": "articles",
}


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def seed_star(spark: SparkSession, seeds) -> Star:
    """A star holding the seeded dimensions and empty author, source and article tables."""
    return Star(
        seeds.countries,
        seeds.languages,
        seeds.categories,
        seeds.extractors,
        empty(spark, "author"),
        empty(spark, "source"),
        empty(spark, "article"),
    )


def _conform(df: DataFrame, name: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to one star table."""
    out = _conform(df, name)
    writer_df = out
    if name == "article":
        writer_df = out.withColumn(PUB_MONTH, pub_month(F.col("publication_date")))
        writer_df.write.mode("append").partitionBy(PUB_MONTH).parquet(f"{root}/{name}")
    else:
        writer_df.write.mode("append").parquet(f"{root}/{name}")


def quarantine(rejected: DataFrame, root: str) -> None:
    """Append rejected rows that the quarantine doesn't hold yet.

    Only stored rows of the same hours are compared, so loading an hour again
    adds none.
    """
    spark, path = rejected.sparkSession, f"{root}/rejected"
    rejected = materialize(rejected)
    try:
        stored = spark.read.schema(rejected.schema).parquet(path)
    except AnalysisException:
        stored = None
    if stored is not None:
        hours = rejected.select("batch_date", "batch_hour").distinct()
        stored = stored.join(hours, ["batch_date", "batch_hour"], "left_semi").select(*rejected.columns)
        # Equal rejected rows are kept as often as they were rejected.
        rejected = materialize(rejected.exceptAll(stored))
    rejected.write.mode("append").parquet(path)


def write_star(star: Star, root: str) -> None:
    """Create every table of the star (dimensions first, facts last)."""
    for name in TABLES:
        append_table(star.table(name), root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    try:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")
    except AnalysisException:
        return empty(spark, name)
    return _conform(df, name)


def read_articles_in_months(spark: SparkSession, root: str, months: list[str]) -> DataFrame:
    """Stored facts of the given publication months only (partition pruning)."""
    from pyspark.sql import types as T

    schema = T.StructType(ARTICLE_SCHEMA.fields + [T.StructField(PUB_MONTH, T.StringType())])
    try:
        df = spark.read.schema(schema).parquet(f"{root}/article")
    except AnalysisException:
        return empty(spark, "article")
    return df.filter(F.col(PUB_MONTH).isin(*months)).select(*ARTICLE_COLUMNS)


def read_star(spark: SparkSession, root: str) -> Star:
    return Star(*[read_table(spark, root, n) for n in TABLES])


def read_star_for_search(spark: SparkSession, root: str) -> Star:
    """The stored star with the fact table's partition column kept, so date
    filters can prune publication months."""
    from pyspark.sql import types as T

    star = read_star(spark, root)
    schema = T.StructType(ARTICLE_SCHEMA.fields + [T.StructField(PUB_MONTH, T.StringType())])
    try:
        facts = spark.read.schema(schema).parquet(f"{root}/article")
    except AnalysisException:
        return star
    return star.with_table("article", facts)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append a star table to a relational store."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
