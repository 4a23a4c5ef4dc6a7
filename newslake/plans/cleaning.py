"""Cleaning jobs and audits over the staged raw rows.

Every function takes ``(spark, data_dir)``: the folder holding the stored
tables.  Jobs that write (staging, cleaned batches) write under a fresh run
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.dates import date_parts, parse_date
from newslake.functions.text import fold
from newslake.operators.clean import (
    clean_rows,
    dedup_exact,
    distinct_sorted,
    missing_source_rows as _missing_source,
    null_placeholders as _null_placeholders,
    published_on,
)
from newslake.plans.common import one_batch, resolve_batch, vocabulary
from newslake.schemas import RAW_COLUMNS
from newslake.session import run_folder
from newslake.sources import staging
from newslake.sources.seeds import seed_dimensions
from newslake.sources.tables import raw_articles, read_table


# Reference SQL (DuckDB, tables as views under their names) for the audits and
# row-level steps whose result SQL can state directly.
MISSING_SOURCE_ROWS_SQL = """
SELECT title, url, extractor, source, batch_date, batch_hour
FROM raw_articles
WHERE source IS NULL OR source = ''
"""

DEDUP_RAW_EXACT_SQL = (
    "SELECT DISTINCT " + ", ".join(RAW_COLUMNS + ["batch_date", "batch_hour"]) + " FROM raw_articles"
)

NULL_PLACEHOLDERS_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN {c} IN ('', '[Removed]', 'https://removed.com') THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS
    )
    + ", batch_date, batch_hour FROM raw_articles"
)


def missing_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: staged raw rows whose source is NULL or empty, duplicates kept."""
    return _missing_source(raw_articles(spark, data_dir)).select(
        "title", "url", "extractor", "source", "batch_date", "batch_hour"
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: each distinct raw date text with its tokens, their numbers and the parse."""
    texts = (
        raw_articles(spark, data_dir)
        .select("publication_date")
        .filter(F.col("publication_date").isNotNull())
        .distinct()
    )
    parts = date_parts(F.col("publication_date"))
    return texts.select(
        "publication_date",
        *[parts[k].alias(k) for k in ("day_part", "month_part", "year_part", "day_no", "month_no", "year_no", "parsed")],
    )


def _distinct_labels(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return raw_articles(spark, data_dir).select(F.col(col).alias("label")).distinct()


def fold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw country and category label, folded."""
    raw = raw_articles(spark, data_dir)
    both = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("kind"), F.col("country").alias("raw_value")),
                F.struct(F.lit("category").alias("kind"), F.col("category").alias("raw_value")),
            )
        ).alias("k")
    ).select("k.kind", "k.raw_value")
    return both.distinct().select("kind", "raw_value", fold(F.col("raw_value")).alias("folded"))


def canonical_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw country label and its canonical country (or NULL)."""
    vocab = vocabulary(spark, data_dir)
    labels = _distinct_labels(spark, data_dir, "country")
    return vocab.country(labels, "label", "country").select("label", "country")


def canonical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw category label and its canonical category."""
    vocab = vocabulary(spark, data_dir)
    labels = _distinct_labels(spark, data_dir, "category")
    return labels.select("label", vocab.category(F.col("label")).alias("category"))


def parse_publication_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text (NULL included) and its parsed date."""
    texts = raw_articles(spark, data_dir).select("publication_date").distinct()
    return texts.select("publication_date", parse_date(F.col("publication_date")).alias("parsed"))


def dedup_raw_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without exact repeats within the same hourly batch."""
    return dedup_exact(raw_articles(spark, data_dir))


def null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with whole-cell placeholders turned into NULL; every row kept."""
    return _null_placeholders(raw_articles(spark, data_dir))


def clean_hour(spark: SparkSession, data_dir: str, batch=None, work: str | None = None) -> DataFrame:
    """The hourly cleaning job for one hour (default: the busiest hour).

    Stages the hour's raw rows as CSV, reads them back with the declared
    schema, cleans them, replaces that hour's cleaned output and reads it back.
    """
    batch = resolve_batch(spark, data_dir, batch)
    work = work or run_folder(spark, "clean-hour")
    raw_root, clean_root = f"{work}/raw", f"{work}/clean"
    staging.write_raw_batches(one_batch(raw_articles(spark, data_dir), batch), raw_root)
    staged = staging.read_raw_batch(spark, raw_root, *batch)
    cleaned = clean_rows(staged, vocabulary(spark, data_dir))
    staging.write_clean_batches(cleaned, clean_root)
    out = staging.read_clean_batch(spark, clean_root, *batch)
    return out.select(*RAW_COLUMNS)


def clean_all(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean every staged hour, write the result by hour and read it back."""
    work = work or run_folder(spark, "clean-all")
    cleaned = clean_rows(raw_articles(spark, data_dir), vocabulary(spark, data_dir))
    staging.write_clean_batches(cleaned, f"{work}/clean")
    return staging.read_clean_batches(spark, f"{work}/clean")


def clean_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly cleaning over the whole history, with each row's batch."""
    return clean_all(spark, data_dir).select(*RAW_COLUMNS, "batch_date", "batch_hour")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged hour cleaned, in memory (audits need no written copy)."""
    return clean_rows(raw_articles(spark, data_dir), vocabulary(spark, data_dir))


def published_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned articles dated on the day of the batch that staged them."""
    return published_on(cleaned(spark, data_dir)).select(
        "url", "title", "publication_date", "extractor", "batch_date", "batch_hour"
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: sorted distinct canonical countries of all cleaned rows, NULL first."""
    return distinct_sorted(cleaned(spark, data_dir), "country")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: sorted distinct canonical categories of all cleaned rows, NULL first."""
    return distinct_sorted(cleaned(spark, data_dir), "category")


def _unknown_countries(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """Labels (with their counts) whose canonical country is set but not a country."""
    vocab = vocabulary(spark, data_dir)
    known = seed_dimensions(spark, read_table(spark, data_dir, "dimension_files")).countries.select(
        F.col("country_name").alias("country")
    )
    mapped = vocab.country(labels, "label", "country").filter(F.col("country").isNotNull())
    return mapped.join(known, "country", "left_anti")


def unresolved_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: raw country labels that resolve to no country, with their row counts."""
    counts = (
        raw_articles(spark, data_dir)
        .groupBy(F.col("country").alias("label"))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    return _unknown_countries(spark, data_dir, counts).select("label", "country", "raw_rows")


def unresolved_feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: feed keywords whose canonical country is no country of the dimension."""
    counts = (
        read_table(spark, data_dir, "feed_responses")
        .groupBy(F.col("keyword").alias("label"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    out = _unknown_countries(spark, data_dir, counts)
    return out.select(F.col("label").alias("keyword"), "country", "calls")


def stage_and_read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw row as hourly CSV files by extractor and read them back as declared."""
    root = f"{run_folder(spark, 'stage')}/raw"
    staging.write_raw_batches(raw_articles(spark, data_dir), root)
    return staging.read_raw_batches(spark, root)
