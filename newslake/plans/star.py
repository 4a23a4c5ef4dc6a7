"""Star jobs: seeding, validation, key resolution, loads and backfills.

The whole-history backfill and the hourly load are the same set-based
operator (``operators.warehouse.load_rows``) applied to all hours at once or
to one hour on top of the star of the earlier hours.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators.clean import clean_rows
from newslake.operators.warehouse import ClosedKeys, LoadResult, load_rows, validate
from newslake.plans.cleaning import clean_all
from newslake.plans.common import one_batch, resolve_batch, vocabulary
from newslake.schemas import ARTICLE_COLUMNS
from newslake.session import materialize, run_folder
from newslake.sources import staging
from newslake.sources import warehouse as wh
from newslake.sources.seeds import parse_seed_lines, seed_dimensions
from newslake.sources.tables import raw_articles, read_table


def seeded(spark: SparkSession, data_dir: str) -> wh.Star:
    return wh.seed_star(spark, seed_dimensions(spark, read_table(spark, data_dir, "dimension_files")))


def cleaned_history(spark: SparkSession, data_dir: str, keep_repeats: bool = False) -> DataFrame:
    """All staged hours cleaned (not written): the input of the star jobs."""
    return clean_rows(raw_articles(spark, data_dir), vocabulary(spark, data_dir), keep_repeats)


# Stars already built in this application, by input folder and cut-off hour.
# Their tables are checkpointed, so later queries in the same session read
# them instead of loading the history again, as long as the input files stay.
_BUILT: dict = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """A fingerprint of the input files' paths, sizes and times."""
    names = ("raw_articles", "country_aliases", "category_rules", "dimension_files")
    files = [read_table(spark, data_dir, n).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for n in names]
    files = reduce(DataFrame.union, files).distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def build_star(spark: SparkSession, data_dir: str, before=None) -> LoadResult:
    """The star after loading every hour (or every hour before ``before``) in order."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), before, _input_state(spark, data_dir))
    if key not in _BUILT:
        _BUILT[key] = _build_star(spark, data_dir, before)
    return _BUILT[key]


def _build_star(spark: SparkSession, data_dir: str, before=None) -> LoadResult:
    clean = cleaned_history(spark, data_dir, keep_repeats=True)
    if before is not None:
        d, h = before
        clean = clean.filter(
            (F.col("batch_date") < F.lit(d)) | ((F.col("batch_date") == F.lit(d)) & (F.col("batch_hour") < F.lit(int(h))))
        )
    return load_rows(seeded(spark, data_dir), clean)


# --------------------------------------------------------------------------
# Seeds and closed dimensions.


def seed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four seeded dimensions as (dimension, member_id, name, code, url); writes the star's tables."""
    star = seeded(spark, data_dir)
    wh.write_star(star, run_folder(spark, "seed-star"))
    return parse_seed_lines(read_table(spark, data_dir, "dimension_files"))


# Reference SQL (DuckDB) for the closed dimensions: member id = line number - 1,
# an optionally quoted name, then the code; an empty name is NULL.
LIST_COUNTRIES_SQL = """
SELECT CAST(line_no - 1 AS BIGINT) AS id,
       NULLIF(regexp_extract(line, '^"?([^"]*)"?,([^,]*)$', 1), '') AS name,
       regexp_extract(line, '^"?([^"]*)"?,([^,]*)$', 2) AS code
FROM (SELECT DISTINCT dimension, line_no, line FROM dimension_files)
WHERE dimension = 'country' AND line_no > 1
"""

LIST_LANGUAGES_SQL = """
SELECT CAST(line_no - 1 AS BIGINT) AS id,
       split_part(line, ',', 1) AS name,
       split_part(line, ',', 2) AS code
FROM (SELECT DISTINCT dimension, line_no, line FROM dimension_files)
WHERE dimension = 'language' AND line_no > 1
"""


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded(spark, data_dir).countries.select(
        F.col("country_id").alias("id"), F.col("country_name").alias("name"), F.col("country_code").alias("code")
    )


def list_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded(spark, data_dir).languages.select(
        F.col("lang_id").alias("id"), F.col("lang_name").alias("name"), F.col("lang_code").alias("code")
    )


# --------------------------------------------------------------------------
# Validation and key resolution.


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its rejection reasons; rejects are quarantined."""
    keys = ClosedKeys.of(seeded(spark, data_dir))
    checked = validate(cleaned_history(spark, data_dir), keys)
    quarantine = run_folder(spark, "rejected")
    checked.filter(F.size("reasons") > 0).write.mode("append").parquet(quarantine)
    return checked.select("batch_date", "batch_hour", "url", "title", "country", "lang", "reasons")


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every distinct cleaned (country, lang, extractor) combination."""
    keys = ClosedKeys.of(seeded(spark, data_dir))
    combos = cleaned_history(spark, data_dir).select("country", "lang", "extractor").distinct()
    resolved = keys.resolve(combos, "country", "lang", "extractor")
    return resolved.select("country", "lang", "extractor", "country_id", "lang_id", "extractor_id")


# --------------------------------------------------------------------------
# Whole-history star.


def backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[LoadResult, str]:
    """Clean every hour (written by hour), load all hours in order, write the star.

    Running it again against the same ``root`` adds nothing: the stored star
    is read back and only rows new to it are appended.
    """
    root = root or run_folder(spark, "star")
    cleaned = clean_all(spark, data_dir, work=f"{root}/_work")
    existing_root = f"{root}/warehouse"
    stored = wh.read_star(spark, existing_root)
    seeds = seeded(spark, data_dir)
    for name in ("country", "language", "category", "extractor"):
        # Each table for itself: an earlier run may have stopped between them.
        if stored.table(name).isEmpty():
            wh.append_table(seeds.table(name), existing_root, name)
            stored = stored.with_table(name, seeds.table(name))
    result = load_rows(stored, cleaned)
    wh.quarantine(result.rejected, existing_root)
    wh.append_table(result.new_authors, existing_root, "author")
    wh.append_table(result.new_sources, existing_root, "source")
    wh.append_table(result.new_categories, existing_root, "category")
    wh.append_table(result.new_facts, existing_root, "article")
    return result, existing_root


def backfill_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table after loading every staged hour in order."""
    _, root = backfill(spark, data_dir)
    return wh.read_table(spark, root, "article").select(*ARTICLE_COLUMNS)


def assign_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact's stable id with the hour that created it."""
    facts = build_star(spark, data_dir).new_facts
    return facts.select(
        "article_id",
        "url",
        "title",
        "publication_date",
        F.col("first_batch_date").alias("batch_date"),
        F.col("first_batch_hour").alias("batch_hour"),
    )


def upsert_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star(spark, data_dir).star.authors.select("author_id", "author_name", "author_url")


def upsert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_star(spark, data_dir).star.sources.select("source_id", "source_name")


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = build_star(spark, data_dir).star.categories
    return cats.select(
        "category_id",
        "category_name",
        F.col("first_batch_date").isNotNull().alias("is_new"),
        "first_batch_date",
        "first_batch_hour",
    )


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = build_star(spark, data_dir).star.categories
    return cats.select(F.col("category_id").alias("id"), F.col("category_name").alias("name"))


def list_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    authors = build_star(spark, data_dir).star.authors
    return authors.select(
        F.col("author_id").alias("id"), F.col("author_name").alias("name"), F.col("author_url").alias("URL")
    )


# --------------------------------------------------------------------------
# One hour on top of the earlier ones.


@dataclass
class HourLoad:
    before: LoadResult
    hour: LoadResult
    batch: tuple


def load_one_hour(spark: SparkSession, data_dir: str, batch=None, clean: DataFrame | None = None) -> HourLoad:
    """Load one cleaned hour into the star of all earlier hours."""
    batch = resolve_batch(spark, data_dir, batch)
    before = build_star(spark, data_dir, before=batch)
    if clean is None:
        clean = one_batch(cleaned_history(spark, data_dir), batch)
    # The new facts of the earlier hours are all facts so far, with their digests.
    return HourLoad(before, load_rows(before.star, clean, before.new_facts), batch)


NEW_ARTICLE_COLUMNS = [
    "url",
    "title",
    "publication_date",
    "description",
    "content_preview",
    "content",
    "img_url",
    "author_name",
    "author_url",
    "category_name",
    "country_name",
    "lang_code",
    "extractor_name",
    "source_name",
]


def new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour's accepted rows that no earlier hour stored, by dimension name."""
    return load_one_hour(spark, data_dir).hour.new_facts.select(*NEW_ARTICLE_COLUMNS)


def _load_staged_hour(spark: SparkSession, data_dir: str, batch, root: str | None, rows: DataFrame, work: str) -> DataFrame:
    """Write one hour's cleaned rows, read them back and load them into the star at ``root``."""
    staging.write_clean_batches(rows, f"{work}/clean")
    clean = staging.read_clean_batch(spark, f"{work}/clean", *batch)
    root = root or f"{work}/warehouse"
    if wh.read_star(spark, root).countries.isEmpty():
        wh.write_star(build_star(spark, data_dir, before=batch).star, root)
    return load_into_warehouse(spark, root, clean).select(*ARTICLE_COLUMNS)


def load_hour(spark: SparkSession, data_dir: str, batch=None, root: str | None = None) -> DataFrame:
    """The fact rows one cleaned hour adds to the star stored at ``root``.

    Where ``root`` holds no star yet, that of all earlier hours is written
    first.  Loading an hour again adds nothing and returns no rows.
    """
    batch = resolve_batch(spark, data_dir, batch)
    rows = one_batch(cleaned_history(spark, data_dir), batch)
    return _load_staged_hour(spark, data_dir, batch, root, rows, run_folder(spark, "load-hour"))


def run_hour(spark: SparkSession, data_dir: str, batch=None, root: str | None = None) -> DataFrame:
    """One named hour end to end: stage, read, clean, write, read back, load.

    ``root`` is as in ``load_hour``; running the hour again changes no table.
    """
    batch = resolve_batch(spark, data_dir, batch)
    work = run_folder(spark, "run-hour")
    staging.write_raw_batches(one_batch(raw_articles(spark, data_dir), batch), f"{work}/raw")
    staged = staging.read_raw_batch(spark, f"{work}/raw", *batch)
    return _load_staged_hour(spark, data_dir, batch, root, clean_rows(staged, vocabulary(spark, data_dir)), work)


def load_into_warehouse(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Load cleaned rows into the star stored at ``root`` and return the new facts.

    The duplicate check reads only the stored facts of the publication months
    present in ``clean``.  Rejects go to the quarantine table; new dimension
    members are appended before the facts.
    """
    star = wh.read_star(spark, root)
    months = [
        r[0]
        for r in clean.select(wh.pub_month(F.col("publication_date"))).distinct().collect()
    ]
    stored = wh.read_articles_in_months(spark, root, months)
    result = load_rows(star, clean, stored_facts=stored)
    wh.quarantine(result.rejected, root)
    new_facts = materialize(result.new_facts)
    wh.append_table(result.new_authors, root, "author")
    wh.append_table(result.new_sources, root, "source")
    wh.append_table(result.new_categories, root, "category")
    wh.append_table(new_facts, root, "article")
    return new_facts


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: rejected cleaned rows per extractor and reason, with
    the number of hours they came from (a row with two reasons counts under both)."""
    keys = ClosedKeys.of(seeded(spark, data_dir))
    checked = validate(cleaned_history(spark, data_dir), keys).filter(F.size("reasons") > 0)
    per = checked.select("extractor", "batch_date", "batch_hour", F.explode("reasons").alias("reason"))
    return per.groupBy("extractor", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_date", "batch_hour").alias("hours"),
    )
