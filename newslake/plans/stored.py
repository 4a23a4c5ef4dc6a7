"""Jobs on a stored star: catching up, repairing, tidying and publishing.

Each job opens the latest snapshot under ``root``, works on the tables and
months it needs, and publishes all its changes as one new snapshot; where
nothing changes it publishes none, so a second run adds nothing.  Without a
``root`` the star of the staged history is stored first, in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.labels import canonical_category_expr
from newslake.operators import search as S
from newslake.operators.clean import clean_rows
from newslake.operators.ids import assign_sequence
from newslake.operators.search_gaps import match_searches
from newslake.operators.warehouse import ClosedKeys, LoadResult, attach_id, fact_digest, load_rows, validate
from newslake.plans.common import one_batch, resolve_batch, vocabulary
from newslake.plans.star import NEW_ARTICLE_COLUMNS, build_star, cleaned_history, seeded
from newslake.schemas import BATCH_COLUMNS, CLEAN_SCHEMA
from newslake.session import fits_broadcast, materialize, run_folder
from newslake.sources import staging
from newslake.sources.snapshots import Snapshot, open_snapshot, publish
from newslake.sources.tables import raw_articles, read_table
from newslake.sources.warehouse import pub_month
from newslake.streaming.jobs import collect_sources

LOADED = [f.name for f in CLEAN_SCHEMA.fields] + BATCH_COLUMNS
SEEDED = ["country", "language", "category", "extractor"]


def _months(rows: DataFrame) -> list[str]:
    """The publication months of some rows: a few values."""
    return [r[0] for r in rows.select(pub_month(F.col("publication_date"))).distinct().collect()]


def _added(result: LoadResult) -> dict[str, DataFrame]:
    return {
        "author": result.new_authors,
        "source": result.new_sources,
        "category": result.new_categories,
        "article": result.new_facts,
    }


def store_history(spark: SparkSession, data_dir: str, root: str, clean: DataFrame | None = None) -> Snapshot:
    """Store the star of all staged hours, or of the given cleaned rows, as the first snapshot."""
    seeds = seeded(spark, data_dir)
    result = build_star(spark, data_dir) if clean is None else load_rows(seeds, clean)
    tables = {name: seeds.table(name) for name in SEEDED if name != "category"}
    tables |= _added(result) | {"category": result.star.categories, "rejected": result.rejected}
    return publish(spark, root, None, tables | {"hours": result.hours})


def _stored(spark: SparkSession, data_dir: str, root: str | None) -> tuple[str, Snapshot]:
    root = root or run_folder(spark, "stored-star")
    return root, open_snapshot(spark, root) or store_history(spark, data_dir, root)


# --------------------------------------------------------------------------
# Loading.


def load_hours(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Load whole cleaned hours into the stored star and return the new facts, by id and by name.

    Hours load in ascending order, whatever later hours the star holds.
    Loading an hour again adds only what it didn't hold before.
    """
    before = open_snapshot(spark, root)
    result = load_rows(before.star(_months(clean)), clean)
    hours = materialize(result.hours)
    held = before.table("rejected").join(hours, BATCH_COLUMNS, "left_semi").select(*LOADED, "reasons")
    changes = _added(result) | {
        "rejected": materialize(result.rejected.select(*LOADED, "reasons").exceptAll(held)),
        "hours": hours.join(before.table("hours"), BATCH_COLUMNS, "left_anti"),
    }
    changes = {name: rows for name, rows in changes.items() if not rows.isEmpty()}
    if changes:
        publish(spark, root, before, changes)
    return result.new_facts


def busiest_day(raw: DataFrame):
    """The batch date that staged the most rows, the earliest on ties."""
    top = raw.groupBy("batch_date").count().orderBy(F.desc("count"), "batch_date").first()
    return top and top.batch_date


def load_missed_hours(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find the staged hours that the stored star never loaded, load them, and return the facts they add.

    An article that any other hour brought, earlier or later, adds nothing.
    Without a ``root``, the star of all hours except those of the busiest day
    is stored first.
    """
    raw = raw_articles(spark, data_dir)
    history = cleaned_history(spark, data_dir)
    if root is None:
        root = run_folder(spark, "stored-star")
        others = cleaned_history(spark, data_dir, keep_repeats=True).filter(F.col("batch_date") != F.lit(busiest_day(raw)))
        store_history(spark, data_dir, root, others)
    missed = raw.select(*BATCH_COLUMNS).distinct().join(open_snapshot(spark, root).table("hours"), BATCH_COLUMNS, "left_anti")
    missed = materialize(missed)
    if missed.isEmpty():
        clean = history.limit(0)
    else:
        # A few rows for each day missed: cleaning reads no other hour.
        days = [r[0] for r in missed.select("batch_date").distinct().collect()]
        rows = history.filter(F.col("batch_date").isin(days)).join(missed, BATCH_COLUMNS, "left_semi")
        work = run_folder(spark, "missed-hours")
        staging.write_clean_batches(rows, work)
        clean = staging.read_clean_batches(spark, work)
    batch = [F.col(f"first_{c}").alias(c) for c in BATCH_COLUMNS]
    return load_hours(spark, root, clean).select("article_id", *batch, *NEW_ARTICLE_COLUMNS)


def stream_sources_to_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Collect stored pages and feed responses as streams, load every staged hour, and return the facts added.

    Both streams stage into the hour folders that the load reads.  ``root``
    keeps the staged hours, the progress of the streams and the star: a later
    run collects only what is new and adds only facts that the star lacks.
    """
    root = root or run_folder(spark, "collected")
    path = data_dir.rstrip("/")
    collect_sources(spark, f"{path}/listing_pages.parquet", f"{path}/feed_responses.parquet", f"{root}/raw", f"{root}/progress")
    rows = clean_rows(staging.read_raw_batches(spark, f"{root}/raw"), vocabulary(spark, data_dir))
    staging.write_clean_batches(rows, f"{root}/clean")
    clean = staging.read_clean_batches(spark, f"{root}/clean")
    if open_snapshot(spark, f"{root}/star") is None:
        store_history(spark, data_dir, f"{root}/star", clean.limit(0))
    batch = [F.col(f"first_{c}").alias(c) for c in BATCH_COLUMNS]
    return load_hours(spark, f"{root}/star", clean).select(*batch, *NEW_ARTICLE_COLUMNS)


def reload_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Correct the labels of quarantined rows, load those that now pass and return the facts they add.

    Languages are lower-cased; countries lose white space at both ends and go
    through the country rules again.  The facts and the quarantine change in
    one snapshot: a row is in one of them at any time.  Rows that still fail
    stay as they are.
    """
    root, before = _stored(spark, data_dir, root)
    quarantined = before.table("rejected").withColumn("was", F.struct("country", "lang", "reasons")).drop("reasons")
    trimmed = F.regexp_replace("country", r"(?U)^\s+|\s+$", "")
    fixed = quarantined.withColumns({"lang": F.lower("lang"), "country": F.when(trimmed != "", trimmed)})
    fixed = vocabulary(spark, data_dir).country(fixed, "country", "fixed").withColumn("country", F.col("fixed")).drop("fixed")
    checked = materialize(validate(fixed, ClosedKeys.of(before.star([]))))
    passed = checked.filter(F.size("reasons") == 0).select(*LOADED)
    result = load_rows(before.star(_months(passed)), passed)
    if not passed.isEmpty():
        failed = checked.filter(F.size("reasons") > 0).withColumns({c: F.col(f"was.{c}") for c in ("country", "lang", "reasons")})
        publish(spark, root, before, _added(result), {"rejected": failed})
    return result.new_facts.select(*NEW_ARTICLE_COLUMNS)


def alert_saved_searches(spark: SparkSession, data_dir: str, batch=None, root: str | None = None) -> DataFrame:
    """Load one hour into the stored star and match the articles it adds with every logged search.

    Articles stored before alert nobody, so loading the hour again returns no
    rows.  Without a ``root``, the star of all earlier hours is stored first.
    """
    batch = resolve_batch(spark, data_dir, batch)
    history = cleaned_history(spark, data_dir)
    if root is None:
        root = run_folder(spark, "stored-star")
        earlier = F.struct(*BATCH_COLUMNS) < F.struct(*[F.lit(x) for x in batch])
        store_history(spark, data_dir, root, cleaned_history(spark, data_dir, keep_repeats=True).filter(earlier))
    added = load_hours(spark, root, materialize(one_batch(history, batch)))
    return match_searches(open_snapshot(spark, root).star([]), read_table(spark, data_dir, "search_calls"), added)


# --------------------------------------------------------------------------
# Tidying.


def merge_stray_categories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Move articles from stray spellings of a category to the category meant.

    Every discovered category loses white space at both ends and goes through
    the category rules again.  Articles that become equal are merged under the
    lowest id.  Only the months with moved articles are rewritten.  Returns
    every article that moves or goes, with its category before and after and
    the id under which it remains.
    """
    root, before = _stored(spark, data_dir, root)
    categories = before.table("category")
    trimmed = F.regexp_replace("category_name", r"(?U)^\s+|\s+$", "")
    strays = materialize(categories.filter("first_batch_date is not null").withColumn("trimmed", F.when(trimmed != "", trimmed)))
    meant = canonical_category_expr(F.col("trimmed"), vocabulary(spark, data_dir).category_rules)
    strays = materialize(strays.withColumn("meant", meant).drop("trimmed"))
    strays = strays.filter(~F.col("meant").eqNullSafe(F.col("category_name")))

    first = F.min(F.struct("first_batch_date", "first_batch_hour")).alias("first")
    names = strays.groupBy(F.col("meant").alias("category_name")).agg(first).select("category_name", "first.*")
    new = names.join(categories.select(F.col("category_name").alias("known")), F.col("category_name").eqNullSafe(F.col("known")), "left_anti")
    new = assign_sequence(new, ["category_name"], "category_id", before.highest().get("category", 0) + 1)
    known = categories.unionByName(new)
    moves = attach_id(strays.select("category_id", "category_name", "meant"), known.withColumnRenamed("category_id", "new_id"), "new_id", [("meant", "category_name")])
    moves = materialize(moves.select("category_id", F.col("category_name").alias("old_category"), F.col("meant").alias("new_category"), "new_id"))
    moves_side = F.broadcast(moves) if fits_broadcast(moves) else moves

    moved = before.table("article").select("category_id", "publication_date").join(moves_side.select("category_id"), "category_id", "left_semi")
    months = _months(moved)
    articles = before.table("article", months).join(moves_side, "category_id", "left")
    articles = articles.withColumn("category_id", F.coalesce("new_id", "category_id")).withColumn("digest", fact_digest())
    # Only digests and ids are grouped; texts stay where they are unless very many articles merge.
    ids = articles.groupBy("digest").agg(F.min("article_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    ids = materialize(ids)
    articles = articles.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "digest", "left").withColumn("kept_id", F.coalesce("kept_id", "article_id"))
    articles = materialize(articles)

    changed = articles.filter("new_id is not null or kept_id != article_id")
    named = attach_id_names(changed, known)
    if not strays.isEmpty():
        replaced = {"category": known.join(strays.select("category_id"), "category_id", "left_anti")}
        if months:
            replaced["article"] = articles.filter("kept_id = article_id")
        publish(spark, root, before, {}, replaced, months)
    return named


def attach_id_names(changed: DataFrame, categories: DataFrame) -> DataFrame:
    """Changed articles with their category names; one that only went kept its category."""
    current = categories.select("category_id", "category_name")
    rows = changed.select("article_id", "category_id", "new_id", "old_category", "new_category", "kept_id")
    rows = rows.join(F.broadcast(current) if fits_broadcast(current) else current, "category_id", "left")
    old = F.when(F.col("new_id").isNull(), F.col("category_name")).otherwise(F.col("old_category"))
    return rows.select("article_id", old.alias("old_category"), F.col("category_name").alias("new_category"), "kept_id")


# --------------------------------------------------------------------------
# Publishing.


def publish_country_digest(
    spark: SparkSession, data_dir: str, root: str | None = None, start: str = "2024-03-25", end: str = "2024-03-31", limit: int = 10
) -> DataFrame:
    """The latest articles of every country within a range of dates, as an article search returns them.

    One pass over the months of the range ranks all countries; each task passes
    on no more than ``limit`` articles of a country.  Every country's page is
    also written as JSON lines, in a folder of its own.
    """
    S.SearchArgs(start_date=start, end_date=end, limit=limit).check()
    root, stored = _stored(spark, data_dir, root)
    months = F.sequence(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"), F.expr("interval 1 month"))
    months = [r[0] for r in spark.range(1).select(F.explode(months).alias("d")).select(pub_month(F.col("d"))).collect()]
    star = stored.star(months)
    best = Window.partitionBy("country_id").orderBy(*S.sort_keys("desc"))
    ranked = S.filter_date_range(star.articles, start, end).withColumn("position", F.row_number().over(best).cast("long"))
    page = materialize(ranked.filter(F.col("position") <= limit).drop("digest"))
    joined = S.join_star(star, page)
    found = joined.select("country_code", "position", *S.nest_article(joined))
    body = F.struct(*[c for c in found.columns if c not in ("country_code", "position")])
    lines = found.select("country_code", "position", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))
    lines.repartition("country_code").sortWithinPartitions("country_code", "position").select("country_code", "json").write.partitionBy(
        "country_code"
    ).text(run_folder(spark, "country-digest"))
    return found
